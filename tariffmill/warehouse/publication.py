"""Publish the fact table for downstream consumers as plain Parquet, partitioned by year."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tariffmill.operators.lookups import broadcast_if_small
from tariffmill.schemas import FACT, TEXT, build_schema
from tariffmill.storage.folder import Folder

PUBLISHED_SCHEMA = build_schema(FACT, sector_name=TEXT)


def publish_by_year(facts_df: DataFrame, sectors_df: DataFrame, folder: Folder) -> None:
    """Replace all of ``<folder>/current`` with the facts and their sector names, partitioned by ``charge_year``.

    The output is written to a staging folder and then swapped in, so a failed write leaves the current version intact.
    The replaced version is kept under ``<folder>/previous`` for rollback.
    """
    version_id = uuid4().hex
    staging_folder = folder / f"_draft-{version_id}"
    current_folder = folder / "current"
    enriched_df = facts_df.join(
        broadcast_if_small(sectors_df), "sector_id", "left"
    ).select(*PUBLISHED_SCHEMA.names)
    # Rebalance to write a few well-sized files per year while still splitting large years across tasks.
    enriched_df.hint("rebalance", "charge_year").write.parquet(
        staging_folder.path, partitionBy="charge_year"
    )
    if current_folder.exists():
        current_folder.move_to((folder / "previous").create() / version_id)
    staging_folder.move_to(current_folder)


def read_published(folder: Folder) -> DataFrame:
    """Read the published facts. Filters on ``charge_year`` use partition pruning."""
    return (
        folder.spark.read.schema(PUBLISHED_SCHEMA)
        .parquet((folder / "current").path)
        .select(*PUBLISHED_SCHEMA.names)
    )


def summarize_published_years(folder: Folder) -> DataFrame:
    """Return counts and totals for each year partition, read back from the published files."""
    return (
        read_published(folder)
        .withColumn("data_file", col("_metadata.file_name"))
        .groupBy("charge_year", "sector_name", "data_file")
        .agg(
            count("*").alias("facts"),
            F.sum("consumption").alias("consumed"),
            F.sum("calculated_rate").alias("charged"),
        )
        .groupBy("charge_year")
        .agg(
            F.sum("facts").alias("row_count"),
            count_distinct("sector_name").alias("sectors"),
            F.sum("consumed").alias("consumption_sum"),
            F.sum("charged").alias("charge_sum"),
            count_distinct("data_file").alias("data_files"),
        )
    )
