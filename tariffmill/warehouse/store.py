"""The warehouse as a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, lit, struct, when

from tariffmill import schemas
from tariffmill.storage.folder import Folder
from tariffmill.storage.table import StagedWrite, Table
from tariffmill.warehouse.constraints import is_accepted, validate_and_mark_duplicates
from tariffmill.warehouse.corrections import apply_corrections

# Seed rows for an empty sector dimension.
STANDARD_SECTORS = [
    (1, "Comercial"),
    (2, "Industrial"),
    (3, "Oficial"),
    (4, "Especial"),
    (5, "Otros"),
    (6, "Residencial"),
]

# Null and out-of-range years share one partition, so bad data cannot create an unbounded number of partitions.
_FIRST_YEAR = 1990
_LAST_YEAR = 2099
_OTHER_YEARS = 0


def get_year_partition(year: int) -> int:
    """Return the fact table partition for ``year``."""
    return year if _FIRST_YEAR <= year <= _LAST_YEAR else _OTHER_YEARS


def fact_partition() -> Column:
    """Return the column expression equivalent to :func:`get_year_partition` applied to ``charge_year``."""
    year = col("charge_year")
    return when(year.between(_FIRST_YEAR, _LAST_YEAR), year).otherwise(_OTHER_YEARS)


def collect_partitions(df: DataFrame, partition_column: Column | str) -> list[int]:
    """Collect the distinct values of a :func:`fact_partition` column. There are at most about a hundred."""
    return df.agg(collect_set(partition_column)).first()[0]


def create_standard_sectors(spark: SparkSession) -> DataFrame:
    sectors = array(
        *(
            struct(lit(sector_id).cast("long"), lit(name))
            for sector_id, name in STANDARD_SECTORS
        )
    )
    return spark.tvf.inline(sectors).toDF(*schemas.SECTOR.names)


class Warehouse:
    """The tables under ``path``: the star schema, load metadata and streaming outputs.

    Facts are partitioned by year, with lineage columns recording their source. The rejects and quarantine tables
    cover the latest load, or all batches of a stream or of the recurring incremental file load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = folder = Folder(spark, path)
        self.sectors = Table(folder / "dim_sectors", schemas.SECTOR)
        self.facts = Table(
            folder / "fact_consumptions",
            schemas.FACT,
            fact_partition,
            schemas.LINEAGE,
            apply_corrections,
        )

        self.rejects = Table(
            folder / "rejects", schemas.REJECT, lineage=schemas.FILE_NAME
        )
        self.quarantine = Table(
            folder / "quarantine", schemas.QUARANTINE, lineage=schemas.FILE_NAME
        )
        self.deliveries = Table(folder / "deliveries", schemas.DELIVERY)
        self.batch_ledger = Table(folder / "batch_ledger", schemas.BATCH_LEDGER)
        self.file_ledger = Table(folder / "file_ledger", schemas.FILE_LEDGER)
        self.batch_outcomes = Table(folder / "batch_outcomes", schemas.BATCH_OUTCOME)
        self.load_progress = Table(folder / "load_progress", schemas.LOAD_PROGRESS)
        self.file_decisions = Table(folder / "file_decisions", schemas.FILE_DECISION)
        self.adjustments = Table(
            folder / "adjustments", schemas.ADJUSTMENT, lineage=schemas.AUDIT_RUN
        )
        self.withdrawals = Table(
            folder / "withdrawals", schemas.WITHDRAWAL, lineage=schemas.AUDIT_RUN
        )
        self.runs = Table(folder / "runs", schemas.RUN)
        self.journal = Table(folder / "journal", schemas.JOURNAL)
        self.monthly_balances = Table(
            folder / "monthly_balances", schemas.MONTHLY_BALANCE
        )

        self.watched_files = Table(folder / "watched_files", schemas.WATCHED_FILE)
        self.charges = Table(folder / "charges", schemas.CHARGE)
        self.edition_charges = Table(folder / "edition_charges", schemas.EDITION_CHARGE)
        self.distinct_records = Table(folder / "distinct_records", schemas.RECORD)
        self.running_report = Table(folder / "running_report", schemas.RUNNING_REPORT)
        self.daily_intake = Table(folder / "daily_intake", schemas.DAILY_INTAKE)

    def tables(self) -> dict[str, Table]:
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def create(self) -> None:
        """Create the dimension and fact tables if they are missing, and seed the dimension if it is empty."""
        if self.sectors.read().isEmpty():
            self.sectors.replace(create_standard_sectors(self.spark))
        self.facts.create()

    def prepare(self) -> None:
        """Call :meth:`create`, then truncate the load metadata, rejects and facts for a full reload."""
        self.create()
        self.forget_loads()
        self.rejects.truncate()
        self.facts.truncate()

    def stage_facts(
        self, charges_df: DataFrame, stored: DataFrame | None = None
    ) -> StagedWrite:
        """Stage the valid, deduplicated rows of ``charges_df`` whose ids are not in ``stored``, separating out rejects."""
        return self.facts.stage(
            validate_and_mark_duplicates(charges_df, self.sectors.read(), stored),
            keep=is_accepted(),
        )

    def forget_loads(self) -> None:
        """Truncate the metadata on loaded batches and files. Call this before deleting the facts it describes."""
        for table in (self.load_progress, self.batch_outcomes, self.deliveries):
            if table.exists():
                table.truncate()
