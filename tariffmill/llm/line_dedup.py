"""Remove blocks of lines that a document shares with an earlier document, using pairwise alignment.

1. Generate candidate pairs. A shared rare line pairs a document with the first document containing that line (the
   original of a copy) and with the closest preceding one (the previous version). This gives at most two pairs per
   document and line, avoiding an all-pairs comparison. Each minimal run of lines long enough to form a block also
   pairs the document with the first one containing that run, regardless of document frequency. Every common block is
   therefore found, even one made of frequent lines, in groups of any size.
2. Align each pair with patience diff, using only the hashes and positions of its shared lines.
3. Remove from the later document the aligned runs that are consecutive on both sides, along with any runs that were
   moved or repeated.
"""

from collections.abc import Iterator
from struct import pack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lag,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from tariffmill.llm.batches import nondeterministic_arrow_udf, chunked_udf
from tariffmill.llm.columns import (
    document_key,
    unique_column_name,
    sanitised_text,
    with_lookup_columns,
)
from tariffmill.llm.groups import (
    aggregate_salted_groups,
    member_salt,
    get_shuffle_partitions,
)
from tariffmill.llm.patience import find_copied_positions, find_shortest_blocks
from tariffmill.operators.lookups import materialize_lookup, null_safe_join
from tariffmill.storage.scratch import materialise

_LINES_ARROW_TYPE = pa.list_(
    pa.struct({"line": pa.int64(), "chars": pa.int32(), "places": pa.list_(pa.int32())})
)
_PAIRS_PER_LANE = 4096


def remove_common_blocks(
    documents: DataFrame, min_block_chars: int = 50, rare_holders: int = 20
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add ``n_lines`` and ``n_removed_lines``, both excluding blank lines.

    Lines are split on line feeds and compared with surrounding whitespace stripped. Blank lines are ignored when
    forming blocks. A block is removed only if its lines total at least ``min_block_chars`` characters, so short
    coincidental matches are kept. A line is removed if and only if it is part of such a block that also occurs in an
    earlier document, regardless of where or how often. A line is rare if at most ``rare_holders`` documents contain
    it; this threshold does not affect the result.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by text hash. Rows with the same id and text are
    treated as one document and get the same result. Null and empty texts are unchanged and have zero lines.
    A fully duplicated document ends up with an empty text.
    """
    result_col = unique_column_name(documents, "cut")
    counts = {name: col(result_col)[name] for name in ("n_lines", "n_removed_lines")}
    return (
        _with_deduplicated_text(documents, result_col, min_block_chars, rare_holders)
        .withColumns(counts)
        .drop(result_col)
    )


def drop_common_blocks(
    documents: DataFrame, min_block_chars: int = 50, rare_holders: int = 20
) -> DataFrame:
    """Like :func:`remove_common_blocks`, but add no columns and drop documents whose lines are all removed.

    If an ``n_chars`` column exists, it is updated for each modified text.
    """
    result_col = unique_column_name(documents, "cut")
    remaining_text = col(result_col)["text"]
    deduped = _with_deduplicated_text(
        documents, result_col, min_block_chars, rare_holders
    ).filter(~remaining_text.eqNullSafe(""))
    if "n_chars" in deduped.columns:
        deduped = deduped.withColumn(
            "n_chars",
            coalesce(
                length(remaining_text).cast(deduped.schema["n_chars"].dataType),
                "n_chars",
            ),
        )
    return deduped.drop(result_col)


def _with_deduplicated_text(
    documents: DataFrame, result_col: str, min_block_chars: int, rare_holders: int
) -> DataFrame:
    """Deduplicate ``text`` and add the result of :func:`_remove_lines` as a struct column named by ``result_col``."""
    shared_lines = _find_shared_lines(documents)
    pairs = materialise(
        _find_candidate_pairs(shared_lines, min_block_chars, rare_holders)
    )
    positions = _find_copied_line_positions(
        struct("common", "lengths"), min_block_chars
    )
    copied_positions = (
        _join_common_lines(*_salt_for_skew_join(pairs, shared_lines))
        .select(col("later").alias("key"), explode(positions).alias("place"))
        .groupBy("key")
        .agg(collect_set("place").alias("places"))
    )
    remove_lines_udf = nondeterministic_arrow_udf(
        _remove_lines_batch, "struct<text:string,n_lines:long,n_removed_lines:long>"
    )
    annotated = with_lookup_columns(
        documents,
        document_key(),
        copied_positions,
        lambda lookup: {result_col: remove_lines_udf(sanitised_text(), lookup.places)},
    )
    return annotated.withColumn("text", coalesce(col(result_col)["text"], "text"))


def _find_shared_lines(documents: DataFrame) -> DataFrame:
    """Return one row per (document, line) for lines found in multiple rows, with the first document as ``leader``."""
    lines = chunked_udf(
        _hash_distinct_lines, "array<struct<line:long,chars:int,places:array<int>>>"
    )(sanitised_text())
    doc_lines = documents.select(document_key().alias("key"), lines.alias("lines"))
    occurrences = materialise(
        doc_lines.select("key", size(flatten("lines.places")).alias("length"), "lines")
    )
    occurrences = occurrences.select(
        "key", "length", member_salt(documents, "key").alias("lane"), inline("lines")
    )
    line_groups = aggregate_salted_groups(
        occurrences.withColumn("holder", struct("key", "length")), "line", "holder"
    )
    return materialise(
        occurrences.join(line_groups.filter(col("members") > 1), ["line", "lane"])
        .distinct()
        .drop("lane")
    )


def _find_shared_runs(shared_lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Return one row per document and shared minimal multi-line block, with the first document as ``leader``."""

    def hash_blocks(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                _hash_shortest_blocks(lines.as_py(), min_block_chars)
                for lines in documents
            ],
            pa.list_(pa.int64()),
        )

    run_hashes = nondeterministic_arrow_udf(hash_blocks, "array<long>")("lines")
    doc_lines = (
        shared_lines.groupBy("key", "length")
        .agg(collect_list(struct("line", "chars", "places")).alias("lines"))
        .filter(array_min("lines.chars") < min_block_chars)
    )
    occurrences = materialise(
        doc_lines.select("key", "length", run_hashes.alias("runs"))
    )
    occurrences = occurrences.select(
        "key",
        "length",
        member_salt(shared_lines, "key").alias("lane"),
        explode("runs").alias("run"),
    )
    run_groups = aggregate_salted_groups(
        occurrences.withColumn("holder", struct("key", "length")), "run", "holder"
    )
    return occurrences.join(
        run_groups.filter(col("members") > 1), ["run", "lane"]
    ).select("key", "length", "leader")


def _find_candidate_pairs(
    shared_lines: DataFrame, min_block_chars: int, rare_holders: int
) -> DataFrame:
    is_rare = col("members") <= rare_holders
    previous_doc = lag(struct("key", "length")).over(
        Window.partitionBy("line").orderBy("key.id", "key.tag")
    )
    return (
        shared_lines.filter(is_rare | (col("chars") >= min_block_chars))
        .union(shared_lines.filter(is_rare).withColumn("leader", previous_doc))
        .select("key", "length", "leader")
        .union(_find_shared_runs(shared_lines, min_block_chars))
        .filter(col("key") != col("leader.key"))
        .select(
            col("key").alias("later"),
            col("leader.key").alias("earlier"),
            struct(
                col("length").alias("later"), col("leader.length").alias("earlier")
            ).alias("lengths"),
        )
        .distinct()
    )


def _salt_for_skew_join(
    pairs: DataFrame, shared_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``lane``, to both tables, since much of the corpus may be copied from one earlier document.

    A hot key's pairs are spread across several salt values and its lines replicated to each. Other keys use salt 0.
    """
    num_partitions = get_shuffle_partitions(pairs)
    num_salts = least(ceil(count("*") / _PAIRS_PER_LANE), lit(num_partitions)).alias(
        "lanes"
    )
    hot_keys = materialize_lookup(
        pairs.groupBy("earlier").agg(num_salts).filter(col("lanes") > 1)
    )
    salt = zeroifnull(pmod(xxhash64("later"), "lanes"))
    salted_pairs = null_safe_join(pairs, hot_keys, ["earlier"], "left").select(
        *pairs.columns, salt.alias("lane")
    )
    replicated_lines = (
        shared_lines.join(hot_keys.withColumnRenamed("earlier", "key"), "key")
        .repartition(num_partitions, "key", "line")
        .select(
            *shared_lines.columns,
            explode(sequence(lit(1), col("lanes") - 1)).alias("lane"),
        )
    )
    return salted_pairs, shared_lines.withColumn("lane", lit(0)).unionByName(
        replicated_lines
    )


def _join_common_lines(pairs: DataFrame, shared_lines: DataFrame) -> DataFrame:
    """Collect each pair's common lines with their positions in both documents.

    The shorter document's lines are looked up in the longer one, to avoid replicating a very long document per pair.
    """

    def if_later_shorter(then_col: str, else_col: str) -> Column:
        return when(
            col("lengths.later") <= col("lengths.earlier"), col(then_col)
        ).otherwise(col(else_col))

    def salted_key(key_col: str, salt: Column) -> Column:
        return col(key_col).withField("lane", salt.cast("int"))

    keyed_pairs = pairs.withColumns(
        {
            "own": salted_key("later", lit(0)),
            "origin": salted_key("earlier", col("lane")),
        }
    ).withColumns(
        {
            "shorter": if_later_shorter("own", "origin"),
            "longer": if_later_shorter("origin", "own"),
        }
    )
    join_key = salted_key("key", col("lane"))
    shorter_doc_lines = shared_lines.select(
        join_key.alias("shorter"), "line", "chars", col("places").alias("in_shorter")
    )
    longer_doc_lines = shared_lines.select(
        join_key.alias("longer"), "line", col("places").alias("in_longer")
    )
    common_line = struct(
        "chars",
        if_later_shorter("in_shorter", "in_longer").alias("later"),
        if_later_shorter("in_longer", "in_shorter").alias("earlier"),
    )
    return (
        null_safe_join(
            null_safe_join(keyed_pairs, shorter_doc_lines, ["shorter"]),
            longer_doc_lines,
            ["longer", "line"],
        )
        .groupBy("later", "earlier", "lengths")
        .agg(collect_list(common_line).alias("common"))
    )


def _hash_distinct_lines(pieces: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the hash, length and positions of each distinct line per text. Positions count non-blank lines only."""
    for texts in pieces:
        doc_lines = []
        for text in texts.to_pylist():
            positions_by_line: dict[str, list[int]] = {}
            for pos, line in enumerate(filter(None, map(str.strip, text.split("\n")))):
                positions_by_line.setdefault(line, []).append(pos)
            doc_lines.append(
                [
                    (xxh3_64_intdigest(line.encode()) - 2**63, len(line), positions)
                    for line, positions in positions_by_line.items()
                ]
            )
        yield pa.array(doc_lines, _LINES_ARROW_TYPE)


def _hash_shortest_blocks(lines: list[dict], min_block_chars: int) -> list[int]:
    """Return the distinct hashes of the minimal blocks in ``lines``, skipping single lines (already hashed)."""
    line_by_pos = {pos: line for line in lines for pos in line["places"]}
    blocks = find_shortest_blocks(
        {pos: line["chars"] for pos, line in line_by_pos.items()}, min_block_chars
    )
    runs = (
        [line_by_pos[pos]["line"] for pos in range(start, stop)]
        for start, stop in blocks
        if stop - start > 1
    )
    return list(
        {xxh3_64_intdigest(pack(f"<{len(run)}q", *run)) - 2**63 for run in runs}
    )


def _find_copied_line_positions(pair: Column, min_block_chars: int) -> Column:
    def align_pairs(pairs: pa.Array) -> pa.Array:
        return pa.array(
            [_align_pair(pair.as_py(), min_block_chars) for pair in pairs],
            pa.list_(pa.int32()),
        )

    return nondeterministic_arrow_udf(align_pairs, "array<int>")(pair)


def _align_pair(pair: dict, min_block_chars: int) -> list[int]:
    """Return the later document's line positions that belong to blocks copied from the earlier document."""
    later, positions = _build_alignment_sequence(pair, "later")
    earlier, _ = _build_alignment_sequence(pair, "earlier")
    line_lengths = [
        0 if line == "later" else pair["common"][line]["chars"] for line in later
    ]
    return [
        positions[index]
        for index in find_copied_positions(
            later, earlier, line_lengths, min_block_chars
        )
    ]


def _build_alignment_sequence(
    pair: dict, side: str
) -> tuple[list[int | str], list[int]]:
    """Return one side's common-line indexes and positions. Each run of other lines becomes one unmatched sentinel."""
    index_by_pos = {
        pos: index for index, line in enumerate(pair["common"]) for pos in line[side]
    }
    positions = sorted(
        {0, *index_by_pos, *(pos + 1 for pos in index_by_pos)} - {pair["lengths"][side]}
    )
    return [index_by_pos.get(pos, side) for pos in positions], positions


def _remove_lines_batch(texts: pa.Array, copied: pa.Array) -> pa.Array:
    results = [
        _remove_lines(text.as_py(), positions or [])
        for text, positions in zip(texts, copied.to_pylist())
    ]
    return pa.array(
        results,
        pa.struct(
            {"text": pa.string(), "n_lines": pa.int64(), "n_removed_lines": pa.int64()}
        ),
    )


def _remove_lines(text: str, places: list[int]) -> tuple[str | None, int, int]:
    """Remove the non-blank lines at positions ``places``, along with any blank lines directly after them.

    Returns the remaining text (None if unchanged), the original non-blank line count and the number removed.
    """
    lines = text.split("\n")
    non_blank_indexes = [
        index for index, line in enumerate(lines) if line and not line.isspace()
    ]
    if not places:
        return None, len(non_blank_indexes), 0
    ends = [*non_blank_indexes[1:], len(lines)]
    removed_indexes = {
        index for pos in places for index in range(non_blank_indexes[pos], ends[pos])
    }
    remaining_text = "\n".join(
        line for index, line in enumerate(lines) if index not in removed_indexes
    )
    return (
        "" if remaining_text.isspace() else remaining_text,
        len(non_blank_indexes),
        len(places),
    )
