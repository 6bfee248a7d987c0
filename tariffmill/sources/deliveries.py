"""Read delivered text files into a DataFrame of numbered lines.

Large files are read in parallel splits. The text is materialized once, and line numbers and headers are resolved
without sorting or shuffling the lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from tariffmill.concurrency import run_concurrently
from tariffmill.operators.lookups import materialize_lookup, create_local_lookup
from tariffmill.schemas import INT, LONG, TEXT, build_schema
from tariffmill.sources.headers import (
    BYTE_ORDER_MARK,
    encode_header_layout,
    aggregate_lines,
    strip_carriage_return,
)
from tariffmill.sources.inbox import (
    DEFAULT_PATTERN,
    EMPTY_HOST_PATTERN,
    Delivery,
    group_into_deliveries,
    assign_file_numbers_from_names,
    open_inbox,
)
from tariffmill.storage.scratch import materialise

_PART_SCHEMA = build_schema(path=TEXT, file_no=LONG, part_no=INT)


def read_deliveries(
    spark: SparkSession, inbox: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """The lines of every delivery under ``inbox``, ready to be parsed. Each name must end in a number of its own."""
    text = open_inbox(spark, inbox, pattern)
    deliveries = assign_file_numbers_from_names(
        group_into_deliveries(text.inputFiles())
    )
    if rejected_paths := [delivery.path for delivery in deliveries if delivery.refusal]:
        raise ValueError(
            f"a delivery needs a number of its own in its name: {rejected_paths[0]}"
        )
    return assign_line_numbers(text, deliveries)


def assign_line_numbers(text: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Add ``file_no``, a 1-based ``line_no`` and header metadata to each line read from ``deliveries``.

    The line number is the position within the split plus the line count of the delivery's preceding splits. The scan
    is materialized first because Spark may split files differently on recomputation, e.g. after executor loss.
    """
    path = col("_metadata.file_path")
    split_start = col("_metadata.file_block_start")
    lines = text.select(
        path.alias("path"),
        split_start.alias("split_start"),
        xxhash64(path, split_start).alias("split"),
        col("_metadata.file_modification_time").alias("saved_at"),
        monotonically_increasing_id().alias("sequence"),
        col("value").alias("line_text"),
    )
    spark = text.sparkSession
    part_rows = [
        (part, d.file_no, part_no)
        for d in deliveries
        for part_no, part in enumerate(d.parts)
    ]
    scanned_lines, parts = run_concurrently(
        spark,
        lambda: materialise(lines),
        lambda: create_local_lookup(spark, part_rows, _PART_SCHEMA),
    )

    line = col("line_text")
    sequence = col("sequence")
    original_text = when(
        sequence == col("lost_mark"), concat(lit(BYTE_ORDER_MARK), line)
    ).otherwise(line)
    return scanned_lines.join(
        materialize_lookup(_summarize_splits(scanned_lines, parts)), "split"
    ).select(
        "file_no",
        (sequence + col("shift")).alias("line_no"),
        original_text.alias("line_text"),
        "header_hash",
        "layout",
        "saved_at",
    )


def _summarize_splits(scanned_lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Return one row per ``split`` with its ``file_no``, line number offset (``shift``) and header metadata.

    Spark strips a byte-order mark (BOM) at the start of a file. This only matters if a second BOM follows, as it would
    be stripped too. ``lost_mark`` identifies such a line, which is evaluated here as if the first BOM were restored.
    """
    bom_sequence = when(
        (col("split_start") == 0) & col("line_text").startswith(BYTE_ORDER_MARK),
        col("sequence"),
    )
    bom_line_hash = min_by(
        when(
            bom_sequence.isNotNull(), xxhash64(strip_carriage_return(col("line_text")))
        ),
        bom_sequence,
    )
    line_stats = aggregate_lines(
        scanned_lines,
        ["split", "path", "split_start"],
        "sequence",
        count("*").alias("lines"),
        F.min("sequence").alias("first"),
        F.min(bom_sequence).alias("marked_at"),
        bom_line_hash.alias("marked_hash"),
    )

    def build_header_struct(header_text: Column, header_hash: Column) -> Column:
        return struct(header_text.alias("heading"), header_hash.alias("header_hash"))

    stripped_bom_sequence = when(F.min("marked_at") == F.min("first"), F.min("first"))
    header_candidate = when(
        stripped_bom_sequence.isNotNull(),
        build_header_struct(
            lit(None).cast("string"), min_by("marked_hash", "marked_at")
        ),
    ).otherwise(
        min_by(build_header_struct(col("heading"), col("header_hash")), "opening")
    )
    splits = (
        line_stats.withColumn("path", regexp_replace("path", EMPTY_HOST_PATTERN, ""))
        .join(parts, "path", "left")
        .repartition("file_no")
        .groupBy("file_no", "part_no", "split_start", "split")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first").alias("first"),
            stripped_bom_sequence.alias("lost_mark"),
            header_candidate.alias("header"),
        )
    )

    # These windows process only one row per split.
    file_window = Window.partitionBy("file_no").orderBy("part_no", "split_start")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_offset = F.sum("lines").over(file_window) - col("lines") + 1 - col("first")
    return splits.withColumns(
        {
            "shift": line_offset,
            "header": first("header", ignorenulls=True).over(full_file_window),
        }
    ).select(
        "split",
        coalesce("file_no", raise_error("a file was read that has no number")).alias(
            "file_no"
        ),
        "shift",
        "lost_mark",
        "header.header_hash",
        encode_header_layout(col("header.heading")).alias("layout"),
    )
