"""Streaming file sources. Files must be added to the source directory atomically, by a rename.

``max_bytes`` splits a backlog into micro-batches of about that size, so a restart reprocesses at most one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from tariffmill.schemas import CONSUMPTION
from tariffmill.sources.inbox import DEFAULT_PATTERN

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_file_stream(
    spark: SparkSession,
    inbox_path: str,
    pattern: str = DEFAULT_PATTERN,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the ``uri`` of each new file anywhere under ``inbox_path``, with the glob ``pattern`` it matched.

    File contents are not read here, so a job can read an entire delivery as soon as one of its parts is discovered.
    """
    files = _build_stream_reader(spark, max_bytes).load(
        inbox_path,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    return files.select(
        col("_metadata.file_path").alias("uri"), lit(pattern).alias("pattern")
    )


def read_record_stream(
    spark: SparkSession, landing_path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream typed records from new Parquet files anywhere under ``landing_path``."""
    return (
        _build_stream_reader(spark, max_bytes)
        .schema(CONSUMPTION)
        .parquet(landing_path, recursiveFileLookup=True)
    )


def _build_stream_reader(
    spark: SparkSession, max_bytes: int | None
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest, but deliveries can be years late.
    reader = spark.readStream.option("maxFileAge", "100000d")
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
