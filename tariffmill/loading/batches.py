"""Number records and split each file into batches, the unit in which loads are tracked and retried.

File sizes can be heavily skewed, so files are never sorted. Instead, line numbers are grouped into *blocks* of
64, each a bitmap of the lines present. A running total over the blocks gives the number of records before each
block, and a bit count gives a record's rank within its block.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    sequence,
    zeroifnull,
)

from tariffmill.functions.numbers import floor_div, ceil_div
from tariffmill.operators.running import with_running_aggregates
from tariffmill.storage.scratch import materialise

DEFAULT_BATCH_SIZE = 1000
BATCH_KEY = ["file_no", "batch_start"]

_BLOCK_KEY = ["file_no", "_block"]
_LINE_BLOCK_EXPR = "shiftright(line_no, 6)"
_LINE_BIT_EXPR = "shiftleft(1L, int(line_no & 63))"
# Shift out the bits of later lines so that only this line and earlier ones are counted.
_RANK_IN_BLOCK_EXPR = "bit_count(shiftleft(_lines, 63 - int(line_no & 63)))"


def check_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")


def compute_batch_totals(
    charged: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Compute ``records``, ``rows_charged``, ``charge_sum``, ``running_rows`` and ``running_sum`` for each batch.

    Charges are collected into an array per block to avoid a join. A single running aggregation over the blocks both
    numbers the records within each file and accumulates row counts and amounts across files.
    """
    check_batch_size(batch_size)
    amount = zeroifnull("calculated_rate")
    line_bitmap = bit_or(expr(_LINE_BIT_EXPR))
    blocks = charged.groupBy("file_no", expr(_LINE_BLOCK_EXPR).alias("_block")).agg(
        line_bitmap.alias("_lines"),
        bit_count(line_bitmap).alias("_size"),
        count("*").alias("_rows"),
        F.sum(amount).alias("_sum"),
        collect_list(expr("tinyint(line_no & 63)")).alias("_bits"),
        collect_list(amount).alias("_amounts"),
    )
    cross_file_totals = {"_rows_before": "_rows", "_sum_before": "_sum"}
    totals = cross_file_totals | {"_before": "_size"}
    blocks = with_running_aggregates(
        blocks,
        totals,
        ["_block"],
        ["file_no"],
        carried_on=cross_file_totals,
        inclusive=False,
    ).fillna(0)

    def filter_amounts(lower_exclusive: Column, upper_inclusive: Column) -> Column:
        return F.filter(
            "_amounts",
            lambda _, i: col("_indexes")[i].between(
                lower_exclusive + 1, upper_inclusive
            ),
        )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    block_start = col("_before")
    block_end = col("_before") + col("_size")
    batch_start = col("batch_start")
    batch_starts = sequence(
        floor_div(block_start, batch_size) * batch_size, block_end - 1, lit(batch_size)
    )
    batch_amounts = filter_amounts(batch_start, batch_start + batch_size)
    prefix_amounts = filter_amounts(block_start, batch_start + batch_size)
    return (
        blocks.withColumn(
            "_indexes",
            expr(f"transform(_bits, line_no -> _before + {_RANK_IN_BLOCK_EXPR})"),
        )
        .withColumn("batch_start", explode(batch_starts))
        .groupBy(*BATCH_KEY)
        .agg(
            F.max(least(block_end - batch_start, lit(batch_size))).alias("records"),
            F.sum(F.size(batch_amounts)).alias("rows_charged"),
            F.sum(sum_array(batch_amounts)).alias("charge_sum"),
            F.max(col("_rows_before") + F.size(prefix_amounts)).alias("running_rows"),
            max_by(col("_sum_before") + sum_array(prefix_amounts), "_block").alias(
                "running_sum"
            ),
        )
    )


@dataclass(frozen=True)
class Batching:
    """Splits ``records``, uniquely keyed by ``file_no`` and ``line_no``, into batches that never span files."""

    records: DataFrame
    size: int = DEFAULT_BATCH_SIZE

    def __post_init__(self):
        check_batch_size(self.size)

    def numbered(self) -> DataFrame:
        """Return the records with ``file_index`` (a consecutive row number within the file) and ``batch_start``."""
        return self._place(self.records, self._blocks).select(
            *self.records.columns, "file_index", "batch_start"
        )

    def numbered_across_files(self) -> DataFrame:
        """Return :meth:`numbered` plus the global record number ``run_index`` and batch number ``run_batch``."""

        def count_batches(record_count_col: str) -> Column:
            return ceil_div(col(record_count_col), self.size)

        blocks = self._blocks.withColumns(
            {
                "_records": bit_count("_lines"),
                "_batches": count_batches("_through") - count_batches("_before"),
            }
        )
        blocks = with_running_aggregates(
            blocks, {"_run_records": "_records", "_run_batches": "_batches"}, _BLOCK_KEY
        )
        records_in_prior_files = col("_run_records") - col("_through")
        batches_in_prior_files = col("_run_batches") - count_batches("_through")
        return self._place(self.records, materialise(blocks)).select(
            *self.records.columns,
            "file_index",
            (records_in_prior_files + col("file_index")).alias("run_index"),
            "batch_start",
            (batches_in_prior_files + count_batches("file_index")).alias("run_batch"),
        )

    def batches(self) -> DataFrame:
        """Return the ``file_no`` and ``batch_start`` of every batch."""
        return (
            self._blocks_by_batch()
            .filter(col("batch_start") >= col("_before"))
            .select(*BATCH_KEY)
        )

    def records_of(self, batches: DataFrame) -> DataFrame:
        """Return :meth:`numbered` for the given ``batches`` only. The semi-join runs on blocks rather than records."""
        blocks = self._blocks_by_batch().join(batches, BATCH_KEY, "left_semi")
        indexed = self._place(
            self.records,
            materialise(blocks.withColumnRenamed("batch_start", "_wanted")),
        )
        selected = indexed.filter(
            col("file_index").between(col("_wanted") + 1, col("_wanted") + self.size)
        )
        return selected.select(*self.records.columns, "file_index", "batch_start")

    @cached_property
    def _blocks(self) -> DataFrame:
        """Each block's ``_lines`` bitmap and per-file running record counts: exclusive ``_before``, inclusive ``_through``."""
        blocks = (
            self.records.groupBy("file_no", expr(_LINE_BLOCK_EXPR).alias("_block"))
            .agg(bit_or(expr(_LINE_BIT_EXPR)).alias("_lines"))
            .withColumn("_size", bit_count("_lines"))
        )
        blocks = with_running_aggregates(
            blocks, {"_through": "_size"}, ["_block"], partition_by=["file_no"]
        )
        return materialise(
            blocks.withColumn("_before", col("_through") - col("_size")).drop("_size")
        )

    def _blocks_by_batch(self) -> DataFrame:
        """Explode each block into one row per batch it overlaps."""
        first_start = self._batch_start(col("_before") + 1)
        last_start = self._batch_start(col("_through"))
        return self._blocks.withColumn(
            "batch_start", explode(sequence(first_start, last_start, lit(self.size)))
        )

    def _place(self, records: DataFrame, blocks: DataFrame) -> DataFrame:
        return (
            records.withColumn("_block", expr(_LINE_BLOCK_EXPR))
            .join(blocks, _BLOCK_KEY)
            .withColumn("file_index", col("_before") + expr(_RANK_IN_BLOCK_EXPR))
            .withColumn("batch_start", self._batch_start(col("file_index")))
        )

    def _batch_start(self, file_index: Column) -> Column:
        return floor_div(file_index - 1, self.size) * self.size
