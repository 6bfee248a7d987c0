"""Replay stored tables as incoming files, to run archived deliveries through the file and streaming jobs."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright, xxhash64

from tariffmill.loading.batches import Batching
from tariffmill.storage.folder import Folder
from tariffmill.storage.scratch import create_scratch_folder

# Files over 2**14 lines may be split into several part files, so no single task has to write the whole file.
_PART_BITS = 14


def write_deliveries(
    lines: DataFrame, inbox: Folder, *extra_partition_cols: str
) -> None:
    """Write ``lines`` as one text delivery per ``file_no`` into the new folder ``inbox``."""
    partition_cols = [*extra_partition_cols, "file_no"]
    (
        lines.repartitionByRange("file_no", shiftright("line_no", _PART_BITS))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(inbox.path)
    )


def with_stored_line_numbers(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Restore the original line numbers from ``lines`` on ``rows`` read from :func:`write_deliveries` output.

    Text file lines are numbered consecutively from 1. If the table's lines are too, ``rows`` is returned unchanged.
    """
    is_consecutive = (F.min("line_no") == 1) & (F.max("line_no") == count("*"))
    if (
        lines.groupBy("file_no")
        .agg(is_consecutive.alias("agrees"))
        .filter(~col("agrees"))
        .isEmpty()
    ):
        return rows
    line_mapping = Batching(lines.select("file_no", "line_no")).numbered()
    return (
        rows.withColumnRenamed("line_no", "file_index")
        .join(line_mapping, ["file_no", "file_index"])
        .select(*rows.columns)
    )


def replay_files(lines: DataFrame, inbox: Folder, num_increments: int) -> Iterator[int]:
    """Replay ``lines`` into ``inbox`` as complete files arriving out of order, yielding after each increment."""
    staging = create_scratch_folder(inbox.spark) / "waiting"
    write_deliveries(
        lines.withColumn("increment", _assign_increment(num_increments, "file_no")),
        staging,
        "increment",
    )
    return _release_increments(staging, inbox, num_increments)


def replay_records(
    records: DataFrame, landing: Folder, num_increments: int
) -> Iterator[int]:
    """Replay ``records`` into ``landing`` as Parquet in arbitrary order, yielding after each increment."""
    staging = create_scratch_folder(landing.spark) / "waiting"
    assigned_records = records.withColumn(
        "increment", _assign_increment(num_increments, "file_no", "line_no")
    )
    assigned_records.write.parquet(staging.path, partitionBy="increment")
    return _release_increments(staging, landing, num_increments)


def _assign_increment(num_increments: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(num_increments))


def _release_increments(
    staging: Folder, target: Folder, num_increments: int
) -> Iterator[int]:
    target.create()
    for increment in range(num_increments):
        partition_folder = staging / f"increment={increment}"
        if partition_folder.exists():
            partition_folder.move_to(target / f"increment={increment}")
        yield increment
