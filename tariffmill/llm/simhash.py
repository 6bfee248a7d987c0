"""Near-duplicate document detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d if and only if some variant is within ceil(d / 2) of one and
floor(d / 2) of the other. Each distinct fingerprint therefore emits the variants in its Hamming ball. Fingerprints that
share a variant form candidate pairs, which are deduplicated and verified.

At distance 3 a ball has 2,081 variants, which take more space than most documents. The shuffle key is therefore the
variants' bit prefix, called a *cell*: one row represents all variants of a fingerprint in one cell, and the receiving
task expands them. To handle skew, a cell with too many variants is split on a longer prefix, down to a single variant,
so a large cluster of near duplicates is never concentrated in one task.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    shiftleft,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from tariffmill.llm.batches import chunked_udf, ragged_range
from tariffmill.llm.columns import document_key, id_from_key, replicate_rows, row_key
from tariffmill.llm.groups import (
    aggregate_salted_groups,
    member_salt,
    get_shuffle_partitions,
    union_components,
)
from tariffmill.operators.components import find_connected_components
from tariffmill.operators.lookups import materialize_lookup
from tariffmill.storage.scratch import materialise

FINGERPRINT_BITS = 64
MAX_DISTANCE = 6
_SEED = 42
_FIRST_CELL_BITS, _FURTHER_CELL_BITS = 10, 9
# Fixed per-row overhead for a task, expressed as an equivalent number of variants.
_ROW_LOAD = 32
_CHUNK_SIZE = 2**16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a long. A bit is set if over half of the shingles' XXH64 hashes set it.

    Text is ASCII-lowercased before shingling, and duplicate shingles are counted. A text shorter than ``shingle_words``
    words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            buffer = b"".join(
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            )
            yield pa.array(np.frombuffer(buffer, np.int64))

    return chunked_udf(compute_fingerprints, "long")(coalesce(text, lit("")))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_variants: int = 2**23,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. All such pairs are found.
    ``cell_variants`` limits how many variants a task processes at once and does not affect the result.
    Null and blank texts form one group. Duplicate rows share a group, and different texts with the same id are treated
    independently. Null ids sort last: ``component_id`` is null only if every id in the group is null.
    """
    clustered = _cluster_near_duplicates(
        documents, shingle_words, max_distance, cell_variants
    )
    return clustered.select(
        "doc_id", "fingerprint", id_from_key(col("root")).alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_variants: int = 2**23,
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per group found by :func:`near_duplicate_groups`."""
    representatives = (
        _cluster_near_duplicates(documents, shingle_words, max_distance, cell_variants)
        .filter(col("node") == col("root"))
        .groupBy("fingerprint", "lane", "key")
        .count()
        .groupBy("fingerprint", "lane")
        .agg(
            F.min("key").alias("key"),
            min_by("count", "key").alias("rows"),
            lit(1).alias("copies"),
        )
    )
    return replicate_rows(documents, document_key(), representatives)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.int32)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _cluster_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_variants: int
) -> DataFrame:
    """Assign each row a ``node`` (id and fingerprint) and a ``root``, the lowest node in its connected component."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"a shingle has one word at least, and the distance is between 0 and {MAX_DISTANCE}"
        )
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    rows = (
        materialise(
            documents.select("doc_id", document_key().alias("key"), fingerprint_col)
        )
        .withColumn("node", row_key("doc_id", col("fingerprint")))
        .withColumns({"id": col("node.id"), "lane": member_salt(documents, "node.id")})
    )
    salted_groups = materialise(aggregate_salted_groups(rows, "fingerprint", "id"))
    distinct_fingerprints = salted_groups.filter(
        col("lane") == member_salt(documents, "leader")
    ).select("fingerprint", "leader")

    def find_links(cell: pa.Table) -> pa.Table:
        return _find_links_in_cell(cell, max_distance)

    links = (
        _explode_variant_cells(
            distinct_fingerprints, (max_distance + 1) // 2, cell_variants
        )
        .groupBy("cell_bits", "cell")
        .applyInArrow(
            find_links, "one struct<id:long,tag:long>, other struct<id:long,tag:long>"
        )
    )
    roots = (
        salted_groups.withColumn("node", row_key("leader", col("fingerprint")))
        .join(find_connected_components(links), "node", "left")
        .select("fingerprint", "lane", coalesce("root", "node").alias("root"))
    )
    return rows.join(roots, ["fingerprint", "lane"])


def _explode_variant_cells(
    fingerprints: DataFrame, radius: int, cell_variants: int
) -> DataFrame:
    """Return one row per fingerprint and ``cell`` (a prefix of ``cell_bits`` bits) that contains any of its variants."""
    # Repartition first so that the exploded rows are evenly distributed.
    pending = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    ).withColumn("cell", lit(0).cast("long"))
    completed, prefix_bits = [], 0
    while True:
        extra_bits = min(
            _FURTHER_CELL_BITS if prefix_bits else _FIRST_CELL_BITS,
            FINGERPRINT_BITS - prefix_bits,
        )
        pending = _split_cells(pending, prefix_bits, extra_bits, radius)
        prefix_bits += extra_bits
        loads = [
            _ROW_LOAD
            + sum(
                map(partial(comb, FINGERPRINT_BITS - prefix_bits), range(max_flips + 1))
            )
            for max_flips in range(radius, -1, -1)
        ]
        oversized_cells = materialize_lookup(
            pending.groupBy("cell")
            .agg(F.sum(lit(loads)[_prefix_hamming_distance(prefix_bits)]).alias("load"))
            .filter(col("load") > cell_variants)
        )
        if prefix_bits == FINGERPRINT_BITS or oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending)
        completed.append(pending.join(oversized_cells, "cell", "left_anti"))
        pending = pending.join(oversized_cells, "cell", "left_semi")


def _split_cells(
    rows: DataFrame, prefix_bits: int, extra_bits: int, radius: int
) -> DataFrame:
    """Extend each cell prefix with every variant of the fingerprint's next ``extra_bits`` bits within ``radius``."""
    next_bits = shiftrightunsigned(
        shiftleft("fingerprint", prefix_bits), FINGERPRINT_BITS - extra_bits
    )
    flip_masks = array(
        *(
            lit(_hamming_ball(extra_bits, max_flips).tolist())
            for max_flips in range(radius, -1, -1)
        )
    )
    return rows.withColumn(
        "flips", explode(flip_masks[_prefix_hamming_distance(prefix_bits)])
    ).select(
        "fingerprint",
        "leader",
        shiftleft("cell", extra_bits)
        .bitwiseOR(next_bits.bitwiseXOR(col("flips")))
        .alias("cell"),
        lit(prefix_bits + extra_bits).alias("cell_bits"),
    )


def _prefix_hamming_distance(prefix_bits: int) -> Column:
    return (
        bit_count(
            col("cell").bitwiseXOR(
                shiftrightunsigned("fingerprint", FINGERPRINT_BITS - prefix_bits)
            )
        )
        if prefix_bits
        else lit(0)
    )


def _hamming_ball(num_bits: int, radius: int) -> np.ndarray:
    """Return all masks of width ``num_bits`` with at most ``radius`` bits set."""
    bit_masks = [1 << bit for bit in range(num_bits)]
    return np.array(
        [
            sum(flips)
            for num_flips in range(radius + 1)
            for flips in combinations(bit_masks, num_flips)
        ],
        np.uint64,
    )


def _popcount(values: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(values.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(1, np.int8)
    )


def _find_links_in_cell(cell: pa.Table, max_distance: int) -> pa.Table:
    """Connect fingerprints that share a variant in this cell, and link each to the lowest node in its component."""
    cell = cell.sort_by([("leader", "ascending"), ("fingerprint", "ascending")])
    fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
    suffix_bits = FINGERPRINT_BITS - cell["cell_bits"][0].as_py()
    base_variants = fingerprints & np.uint64(2**suffix_bits - 1) | np.uint64(
        (cell["cell"][0].as_py() << suffix_bits) % 2**FINGERPRINT_BITS
    )
    prefix_distances = _popcount(fingerprints ^ base_variants)

    def iter_variants(radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of this cell's variants within ``radius`` of a fingerprint, with their source row indices."""
        for distance in range(radius + 1):
            row_indices = np.flatnonzero(prefix_distances == distance)
            ball = _hamming_ball(suffix_bits, radius - distance)
            for chunk in np.array_split(
                row_indices, len(row_indices) * len(ball) // _CHUNK_SIZE + 1
            ):
                yield (base_variants[chunk, None] ^ ball).ravel(), np.repeat(
                    chunk, len(ball)
                )

    build_variants, build_rows = map(
        np.concatenate, zip(*iter_variants(max_distance // 2))
    )
    order = np.argsort(build_variants)
    build_variants = build_variants[order]
    build_rows = build_rows[order]
    roots = np.arange(len(fingerprints))
    for probe_variants, probe_rows in (
        iter_variants((max_distance + 1) // 2) if len(build_variants) else ()
    ):
        match_starts = np.searchsorted(build_variants, probe_variants)
        hits = np.flatnonzero(
            build_variants.take(match_starts, mode="clip") == probe_variants
        )
        match_counts = (
            np.searchsorted(build_variants, probe_variants[hits], side="right")
            - match_starts[hits]
        )
        left = np.repeat(probe_rows[hits], match_counts)
        right = build_rows[
            np.repeat(match_starts[hits], match_counts) + ragged_range(match_counts)
        ]
        left, right = np.divmod(
            np.unique((left * len(fingerprints) + right)[left < right]),
            len(fingerprints),
        )
        is_near_duplicate = (
            _popcount(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = union_components(
            roots, left[is_near_duplicate], right[is_near_duplicate]
        )

    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    nodes = pa.StructArray.from_arrays(
        [cell["leader"].to_numpy(), fingerprints.view(np.int64)], ["id", "tag"]
    )
    return pa.table(
        {"one": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
    )
