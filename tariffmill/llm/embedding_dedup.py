"""Near-duplicate detection for embeddings, partitioned into spherical k-means cells.

Exact duplicates are collapsed into one vector with a count. Each distinct vector is assigned to its nearest (primary)
cell and also probes the next nearest ones, so pairs that cross a cell boundary are still compared. A cell's primary
vectors are multiplied with all vectors probing it in size-bounded tiles, and large cells are split into as many tiles
as needed. Each tile emits one row per linked vector, with its link count and the lowest vector connected to it; pairs
are never materialised. Tiles are processed in waves so that the replicated vectors are never all on disk at once.

In column names, ``resident`` refers to the primary side of a tile and ``guest`` to the probe side.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tariffmill.llm.batches import as_matrix
from tariffmill.llm.columns import id_from_key, is_finite_vector, row_key
from tariffmill.llm.groups import (
    aggregate_salted_groups,
    member_salt,
    get_shuffle_partitions,
    union_components,
)
from tariffmill.llm.kmeans import (
    NO_CELL,
    nearest_cells_within_threshold,
    fit_centroids,
    l2_normalise_rows,
)
from tariffmill.llm.sampling import uniform_hash, bottom_k_sample
from tariffmill.operators.components import find_connected_components
from tariffmill.operators.lookups import materialize_lookup, null_safe_join
from tariffmill.storage.scratch import (
    IterationCheckpointer,
    materialise,
    create_scratch_folder,
    release_shuffles,
)

_CELL_KEY = ["scope", "dimensions", "cell"]
_TILE_KEY = [*_CELL_KEY, "resident_block", "guest_block"]
_LINKS_SCHEMA = (
    "node struct<id:long,tag:long>, root struct<id:long,tag:long>, links long"
)
_RESIDENT_BATCH_SIZE = 256
_SMALL_CELL_COUNT = 64


@dataclass(frozen=True)
class CellIndexConfig:
    """Configuration for partitioning vectors into cells.

    The cell count is the square root of the size of the largest group of comparable vectors, capped at ``max_cells``.
    Centroids are fitted on ``sample_per_cell`` vectors per cell, limited to ``sample_values`` components in total.
    Each vector probes its ``probes`` nearest cells, skipping those too distant to contain a match; more probes improve
    recall. Smaller cells separate more pairs, so above 64 cells the probe count scales with the fourth root of the
    cell count. A tile has up to about ``tile_rows`` vectors per side, and each wave of tiles shuffles about
    ``wave_copies`` times the number of vectors. Neither setting affects the result.
    """

    probes: int = 8
    max_cells: int = 8192
    sample_per_cell: int = 64
    sample_values: int = 2**23
    tile_rows: int = 4096
    wave_copies: int = 2

    def probes_among(self, num_cells: int) -> int:
        return ceil(self.probes * max(num_cells / _SMALL_CELL_COUNT, 1) ** 0.25)


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    index: CellIndexConfig = CellIndexConfig(),
) -> DataFrame:
    """Group vectors with a double-precision cosine similarity of at least ``threshold``, and keep one per group.

    Returns one row per input row: ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the lowest id in
    the connected component) and ``kept`` (true for that vector). Vectors are only compared if they have the same length
    and, when ``within`` names a column, the same non-null value in it. Vectors that are null, empty, all zeros or have
    a null or non-finite component get no links. Duplicate rows link to each other and get the same result. Null ids
    sort last.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    # Adding zero normalises -0.0 to 0.0 so that equal vectors have equal hashes.
    vector = transform("embedding", lambda component: component + lit(0).cast("float"))
    scope = col(within) if within else lit(0)
    is_valid = (
        scope.isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda component: component != 0)
    )
    content_hash = struct(
        xxhash64(scope, vector).alias("high"), xxhash64(vector, scope).alias("low")
    )
    keyed_df = embeddings.select(
        "vec_id",
        row_key("vec_id", content_hash["high"]).alias("node"),
        when(is_valid, content_hash).alias("content"),
        member_salt(embeddings, "vec_id").alias("lane"),
        scope.alias("scope"),
        vector.alias("vector"),
    )
    links_df = _link_similar_vectors(
        _assign_cells(keyed_df.filter(col("content").isNotNull()), threshold, index),
        threshold,
        index,
    )

    nodes_df = materialise(keyed_df.drop("scope", "vector"))
    valid_df = nodes_df.filter(col("content").isNotNull())
    degrees_df = links_df.groupBy(col("node").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    roots_df = find_connected_components(
        links_df.select("node", "root")
    ).withColumnRenamed("node", "leader")
    groups_df = (
        aggregate_salted_groups(valid_df, "content", "node")
        .join(degrees_df, "leader", "left")
        .join(roots_df, "leader", "left")
    )

    root = coalesce("root", "leader", "node")
    return nodes_df.join(groups_df, ["content", "lane"], "left").select(
        "vec_id",
        (coalesce(col("members") - 1, lit(0)) + coalesce("links", lit(0))).alias(
            "n_links"
        ),
        id_from_key(root).alias("component_id"),
        (root == col("node")).alias("kept"),
    )


def _assign_cells(
    valid_df: DataFrame, threshold: float, index: CellIndexConfig
) -> DataFrame:
    """Deduplicate and materialise the vectors, each with its lowest ``id``, ``copies`` count and assigned ``cells``."""
    checkpointer = IterationCheckpointer(valid_df.sparkSession)
    with checkpointer.next():
        distinct_df = materialise(
            valid_df.groupBy("scope", "vector")
            .agg(
                F.min("node.id").alias("id"),
                F.min("node.tag").alias("tag"),
                count("*").alias("copies"),
            )
            .withColumn("dimensions", size("vector"))
        )
    release_shuffles(valid_df.sparkSession)
    largest_group = (
        distinct_df.groupBy("scope", "dimensions")
        .count()
        .agg(F.max(struct("count", "dimensions")))
        .first()[0]
    )
    cells = (
        _fit_cells(distinct_df, *largest_group, threshold, index)
        if largest_group
        else lit([0])
    )
    with checkpointer.next():
        return materialise(distinct_df.withColumn("cells", cells))


def _fit_cells(
    distinct_df: DataFrame,
    max_group_size: int,
    dimensions: int,
    threshold: float,
    index: CellIndexConfig,
) -> Column:
    """Fit centroids sized for the largest comparable group and return each vector's cells, primary cell first."""
    num_cells = min(ceil(sqrt(max_group_size)), index.max_cells)
    sample_rows = max(
        min(num_cells * index.sample_per_cell, index.sample_values // dimensions), 1
    )
    eligible_df = distinct_df.filter(col("dimensions") == dimensions)
    sample = (
        bottom_k_sample(
            eligible_df, uniform_hash("tag"), sample_rows, eligible_df.count()
        )
        .select("vector")
        .toArrow()
    )
    centroids = fit_centroids(as_matrix(sample["vector"]), num_cells).astype(np.float64)
    num_probes = index.probes_among(len(centroids))

    @arrow_udf("array<int>")
    def assign(vectors: pa.Array) -> pa.Array:
        nearest = nearest_cells_within_threshold(
            l2_normalise_rows(as_matrix(vectors, dimensions)),
            centroids,
            num_probes,
            threshold,
        )
        return pa.FixedSizeListArray.from_arrays(
            nearest.ravel(), nearest.shape[1]
        ).cast(pa.list_(pa.int32()))

    return assign("vector")


def _link_similar_vectors(
    assigned_df: DataFrame, threshold: float, index: CellIndexConfig
) -> DataFrame:
    """Run :func:`_compare_tile` on every tile. Each wave is written out and its shuffle released before the next."""
    spark = assigned_df.sparkSession
    num_vectors = max(assigned_df.count(), 1)
    # Cap the tile size at roughly one task's share of the vectors.
    rows_per_task = max(
        num_vectors * index.probes // get_shuffle_partitions(assigned_df),
        _RESIDENT_BATCH_SIZE,
    )
    tiles_df = _replicate_to_tiles(assigned_df, min(index.tile_rows, rows_per_task))
    num_waves = max(round(tiles_df.count() / (num_vectors * index.wave_copies)), 1)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    links_path = create_scratch_folder(spark).path
    for wave in range(num_waves):
        wave_df = tiles_df.filter(pmod(xxhash64(*_TILE_KEY), lit(num_waves)) == wave)
        wave_df.groupBy(*_TILE_KEY).applyInArrow(compare, _LINKS_SCHEMA).write.parquet(
            links_path, mode="append"
        )
        release_shuffles(spark)
    return spark.read.schema(_LINKS_SCHEMA).parquet(links_path)


def _replicate_to_tiles(assigned_df: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each vector to the tiles that need it. A cell's primary vectors also appear on its probe side."""
    exploded_df = assigned_df.select(
        "*", posexplode("cells").alias("choice", "cell")
    ).filter(col("cell") != NO_CELL)
    oversized_cells_df = (
        exploded_df.groupBy(*_CELL_KEY)
        .agg(
            F.ceil(count_if(col("choice") == 0) / tile_rows).alias("resident_blocks"),
            F.ceil(count("*") / tile_rows).alias("guest_blocks"),
        )
        .filter(col("guest_blocks") > 1)
    )
    primary_blocks, probe_blocks = (
        greatest(name, lit(1)) for name in ("resident_blocks", "guest_blocks")
    )

    def assign_tile(
        primary_block: Column, probe_block: Column, is_primary: bool
    ) -> Column:
        blocks = primary_block.alias("resident_block"), probe_block.alias("guest_block")
        return struct(*blocks, lit(is_primary).alias("resides"))

    probe_tiles = transform(
        sequence(lit(0), primary_blocks - 1),
        lambda block: assign_tile(block, pmod("tag", probe_blocks), False),
    )
    primary_tiles = transform(
        sequence(lit(0), probe_blocks - 1),
        lambda block: assign_tile(pmod("tag", primary_blocks), block, True),
    )
    tile_assignments = when(
        col("choice") == 0, concat(primary_tiles, probe_tiles)
    ).otherwise(probe_tiles)
    joined_df = null_safe_join(
        exploded_df, materialize_lookup(oversized_cells_df), _CELL_KEY, "left"
    )
    return joined_df.select(
        *_CELL_KEY, "id", "tag", "copies", "vector", "cells", inline(tile_assignments)
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component root of each linked vector in the tile.

    Primary vectors count all their links. Probe vectors count only links that their own primary cell will not find.
    """
    nodes, row_to_node = np.unique(
        np.stack([tile["id"], tile["tag"]], axis=1), axis=0, return_inverse=True
    )
    row_to_node = row_to_node.ravel()
    vectors = l2_normalise_rows(as_matrix(tile["vector"]))
    cells = as_matrix(tile["cells"])
    copies = tile["copies"].to_numpy()
    is_primary = tile["resides"].to_numpy()
    primary_rows = np.flatnonzero(is_primary)
    probe_rows = np.flatnonzero(~is_primary)
    probe_vectors = vectors[probe_rows].T

    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(primary_rows), _RESIDENT_BATCH_SIZE):
        batch = primary_rows[start : start + _RESIDENT_BATCH_SIZE]
        is_linked = (vectors[batch] @ probe_vectors >= threshold) & (
            row_to_node[batch, None] != row_to_node[probe_rows]
        )
        primary, probe = (
            side[hits] for side, hits in zip((batch, probe_rows), np.nonzero(is_linked))
        )
        is_one_way = (cells[primary] != cells[probe, :1]).all(axis=1)
        np.add.at(links, row_to_node[primary], copies[probe])
        np.add.at(links, row_to_node[probe[is_one_way]], copies[primary[is_one_way]])
        roots = union_components(roots, row_to_node[primary], row_to_node[probe])

    linked = np.flatnonzero((links > 0) | (roots != np.arange(len(nodes))))
    keys = pa.StructArray.from_arrays(list(nodes.T.copy()), ["id", "tag"])
    return pa.table(
        {
            "node": keys.take(linked),
            "root": keys.take(roots[linked]),
            "links": links[linked],
        }
    )
