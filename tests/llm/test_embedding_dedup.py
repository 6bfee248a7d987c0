"""Test cell-indexed, tiled embedding deduplication against brute-force cosine similarity."""

import numpy as np
import pytest

from tariffmill.llm.embedding_dedup import CellIndexConfig, _fit_cells, embedding_groups
from tariffmill.llm.kmeans import fit_centroids, nearest_cells, l2_normalise_rows
from tests.llm.corpus import EMBEDDING_SCHEMA, reference_connected_components
from tests.support import frame, in_order, rows_of


def make_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def generate_near_duplicates(
    pairs: int, cluster: int
) -> tuple[list[tuple], np.ndarray]:
    """Generate embedding rows and their ground-truth adjacency matrix.

    The rows contain pairs near the similarity threshold, a near-duplicate cluster and an exact-duplicate cluster.
    """
    rng = np.random.default_rng(7)
    anchors = l2_normalise_rows(rng.normal(size=(pairs, 64)))
    near_duplicates = make_vectors_at_cosine(
        anchors[[0] * cluster], rng.uniform(0.95, 0.99, cluster), rng
    )
    neighbours = 3 * make_vectors_at_cosine(
        anchors, rng.uniform(0.925, 0.945, pairs), rng
    )
    vectors = np.concatenate(
        [anchors, neighbours, near_duplicates, anchors[[2] * cluster]]
    ).astype(np.float32)
    labels = np.concatenate([np.arange(pairs) % 2] * 2 + [np.zeros(2 * cluster, int)])
    adjacency = (l2_normalise_rows(vectors) @ l2_normalise_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), adjacency


def test_tiles_count_every_link_once_when_all_cells_are_probed(large_scale):
    rows, adjacency = generate_near_duplicates(pairs=100, cluster=150)
    index_config = CellIndexConfig(probes=3, max_cells=3, tile_rows=64)
    groups_df = embedding_groups(
        frame(large_scale, rows, EMBEDDING_SCHEMA), within="label", index=index_config
    )
    roots = reference_connected_components(
        range(len(rows)), zip(*np.nonzero(adjacency))
    )
    assert rows_of(groups_df) == [
        (i, count, roots[i], roots[i] == i)
        for i, count in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(
    ("probes", "recall"), [(CellIndexConfig.probes, 0.99), (2, 0.75)]
)
def test_meets_recall_near_threshold_without_false_positives(spark, probes, recall):
    rows, adjacency = generate_near_duplicates(pairs=2000, cluster=0)
    groups_df = embedding_groups(
        frame(spark, rows, EMBEDDING_SCHEMA),
        within="label",
        index=CellIndexConfig(probes=probes),
    )
    link_counts = np.array(
        [n_links for _, n_links in rows_of(groups_df, "vec_id", "n_links")]
    )
    assert (link_counts <= adjacency.sum(axis=1)).all() and (
        link_counts[:2000] == link_counts[2000:]
    ).all()
    assert link_counts.sum() >= recall * adjacency.sum() > 2000


def test_threshold_pairs_share_a_cell_in_index_sized_for_ten_million_vectors(spark):
    def make_vectors_df(vectors: np.ndarray):
        rows = [(tag, vector, 64) for tag, vector in enumerate(vectors.tolist())]
        return frame(spark, rows, "tag long, vector array<float>, dimensions int")

    rng = np.random.default_rng(9)
    cells_col = _fit_cells(
        make_vectors_df(rng.normal(size=(20_000, 64))),
        10**7,
        64,
        0.93,
        CellIndexConfig(),
    )
    anchors = l2_normalise_rows(rng.normal(size=(3000, 64)))
    left_cells, right_cells = (
        np.array(
            [
                probed
                for _, probed in sorted(
                    make_vectors_df(side).select("tag", cells_col).collect()
                )
            ]
        )
        for side in (anchors, make_vectors_at_cosine(anchors, np.full(3000, 0.93), rng))
    )
    assert (
        (left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1])
    ).any(axis=1).mean() >= 0.99


def test_groups_duplicates_and_isolates_invalid_or_incomparable_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(id, 0, id, True) for id, *_ in rows]
    rows += [
        (None, [1.0, 0.0], 1),
        (31, [3e38, 1.0], 1),
        (30, [1.0, -0.0], 1),
        *[(32, [1e-40, 0.0], 1)] * 2,
    ]
    duplicates = [(id, 4, 30, id == 30) for id, *_ in rows[len(singletons) :]]
    assert rows_of(
        embedding_groups(frame(spark, rows, EMBEDDING_SCHEMA), within="label")
    ) == in_order(singletons + duplicates)


def test_centroids_converge_to_cluster_directions():
    rng = np.random.default_rng(8)
    points = np.eye(3)[[0, 1, 2] * 50] * rng.uniform(1, 9, (150, 1)) + rng.normal(
        0, 0.05, (150, 3)
    )
    centroids = fit_centroids(points, cells=3)
    assert np.allclose(centroids, np.eye(3), atol=0.02)
    assert nearest_cells(np.array([[0.1, 0.9, 0.4]]), centroids, 5).tolist() == [
        [1, 2, 0]
    ]
