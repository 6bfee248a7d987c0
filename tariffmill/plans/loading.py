"""Plans that load the warehouse, maintain its audit ledgers and reconcile the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tariffmill.charging.charges import charge, price_records
from tariffmill.concurrency import run_concurrently
from tariffmill.loading.admission import admit_files
from tariffmill.loading.atomic import load_whole_batches, replay_lost_batches
from tariffmill.loading.batches import Batching
from tariffmill.loading.closing import close_months
from tariffmill.loading.incremental import (
    append_facts,
    merge_corrections,
    replace_year,
    withdraw_files,
)
from tariffmill.loading.ledger import (
    compute_file_totals,
    build_batch_ledger,
    build_file_ledger,
)
from tariffmill.loading.onboarding import onboard_sectors
from tariffmill.loading.reconcile import reconcile_by_year, find_mismatched_facts
from tariffmill.loading.refresh import full_refresh, replace_facts
from tariffmill.loading.relational import (
    append_to_database,
    extract_database,
    refresh_database,
)
from tariffmill.loading.rerating import rerate_facts
from tariffmill.loading.resumable import ResumableLoad, build_progress_report
from tariffmill.operators.lookups import broadcast_if_small
from tariffmill.plans.sandbox import Sandbox
from tariffmill.quality.files import apply_quality_gate
from tariffmill.schemas import FACT
from tariffmill.sources.dataset import Dataset
from tariffmill.sources.replay import write_deliveries
from tariffmill.sources.sheets import write_sheets
from tariffmill.storage.scratch import scratch_scope
from tariffmill.warehouse.constraints import validate_rows, is_accepted
from tariffmill.warehouse.database import Database, configured_or_embedded_database
from tariffmill.warehouse.publication import publish_by_year, summarize_published_years
from tariffmill.warehouse.store import Warehouse


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: read the inbox files and rule sheets, charge, refresh facts, write ledgers and report.

    Returns one row with the run's file, line and row counts and the final report on the new facts.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(with_facts=True)
    with scratch_scope(spark) as scratch:
        inbox = scratch / "inbox"
        run_concurrently(
            spark,
            lambda: write_deliveries(data.inbox_lines(), inbox / "deliveries"),
            lambda: write_sheets(data.sheets(), inbox.path),
        )
        return full_refresh(inbox.path, warehouse).drop("run_id")


def setup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare a fresh and an existing warehouse for a run, twice each to show that setup is idempotent.

    Returns one row per warehouse and sector. Both fact tables end up empty; only the fresh dimension is seeded.
    """
    data = Sandbox(spark, data_dir)

    def prepare_and_summarize(name: str, warehouse: Warehouse) -> DataFrame:
        warehouse.prepare()
        warehouse.prepare()
        fact_count = lit(warehouse.facts.read().count()).cast("long")
        return warehouse.sectors.read().select(
            lit(name).alias("warehouse"), "*", fact_count.alias("fact_rows")
        )

    fresh_summary, existing_summary = run_concurrently(
        spark,
        lambda: prepare_and_summarize("fresh", data.empty_warehouse("fresh")),
        lambda: prepare_and_summarize(
            "existing", data.warehouse("existing", with_facts=True)
        ),
    )
    return fresh_summary.union(existing_summary)


def load_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact table with the charged records, enforcing primary key, length and not-null constraints.

    Returns the loaded table: the first valid row for each id, by file and line number.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(with_facts=True)
    replace_facts(data.charged(), warehouse)
    return warehouse.facts.read()


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the charged rows between the fact table and the rejects table.

    Returns each rejected row with all its rejection reasons. Every charged row ends up in exactly one table.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    replace_facts(data.charged(), warehouse)
    return warehouse.rejects.read()


def load_fact_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table of a relational database and query it for the final report.

    Only the database plans can write outside the scratch folder. They use the database configured in
    ``spark.tariffmill.database.url`` and fall back to a private in-memory database if it is unset.
    """
    data = Sandbox(spark, data_dir)
    with configured_or_embedded_database(spark) as database:
        database.create(data.sectors())
        return refresh_database(
            data.consumptions(), data.rules, database, data.empty_warehouse().rejects
        )


def append_fact_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts with new ids to a relational database, and report on it before and after the load.

    Returns two rows, labelled by ``stage``. An empty database is first seeded with the stored facts.
    """
    data = Sandbox(spark, data_dir)
    with configured_or_embedded_database(spark) as database:
        _seed_if_empty(database, data)
        before = database.report()
        append_to_database(
            data.consumptions(), data.rules, database, data.empty_warehouse().rejects
        )
        after = database.report()
    return before.select(lit("before").alias("stage"), "*").union(
        after.select(lit("after"), "*")
    )


def extract_fact_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the facts and sectors from a relational database into a warehouse, and verify the copy.

    Returns the extracted facts with their sector names. An empty database is first seeded with the stored facts.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.empty_warehouse()
    with configured_or_embedded_database(spark) as database:
        _seed_if_empty(database, data)
        extract_database(database, warehouse)
    enriched_facts = warehouse.facts.read().join(
        broadcast_if_small(warehouse.sectors.read()), "sector_id", "left"
    )
    return enriched_facts.select(*FACT.names, "sector_name")


def onboard_new_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a load, add a sector for each priced category that lacks one and reload the rows rejected for that.

    Returns the facts of the new sectors, with their sector names.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    replace_facts(data.charged(), warehouse)
    new_sectors = onboard_sectors(data.consumptions(), data.rules, warehouse)
    return (
        warehouse.facts.read()
        .join(broadcast_if_small(new_sectors), "sector_id")
        .select(*FACT.names, "sector_name")
    )


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end close for each month: journal postings and reversals, and compute closing balances.

    Returns one row per arrival month and consumption year that has a posting or reversal.
    """
    data = Sandbox(spark, data_dir)
    charged = charge(
        data.consumptions(), data.rules, data.sectors(), keep=["received_at"]
    )
    return close_months(charged, data.empty_warehouse())


def number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a batch and deterministic, consecutive row numbers within its file and across the run.

    Returns one row per record. A batch is 1000 consecutive records of one file, identified by its starting offset.
    """
    return Batching(
        Dataset(spark, data_dir).consumptions().select("file_no", "line_no", "id")
    ).numbered_across_files()


def batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit ledger of row counts and charges per file and batch, with running totals.

    Returns one row per batch. Running totals accumulate across files, so the last row has the totals for the run.
    """
    data = Sandbox(spark, data_dir)
    ledger = data.empty_warehouse().batch_ledger
    ledger.replace(build_batch_ledger(price_records(data.consumptions(), data.rules)))
    return ledger.read()


def file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger of per-file totals and running totals.

    Returns one row per file. Running totals are ordered by file number, not by arrival time.
    """
    data = Sandbox(spark, data_dir)
    ledger = data.empty_warehouse().file_ledger
    ledger.replace(
        build_file_ledger(compute_file_totals(data.consumptions(), data.rules))
    )
    return ledger.read()


def load_atomic_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch atomically, and report which batches failed and why.

    Returns one row per batch, with its ``outcome`` and what it loaded into the fact table.
    """
    data = Sandbox(spark, data_dir)
    return load_whole_batches(data.consumptions(), data.rules, data.warehouse())


def replay_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """After an atomic batch load, replay only the failed batches to recover their valid rows.

    Returns one row per failed batch, with its recovered and still-rejected row counts.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    load_whole_batches(data.consumptions(), data.rules, warehouse)
    return replay_lost_batches(data.consumptions(), data.rules, warehouse)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: interrupt a load between writing and committing batches, then resume with a new load.

    Returns one row per batch, with loaded and rejected row counts that match those of an uninterrupted load.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    rules = data.rules.stored()
    with scratch_scope(spark):
        interrupted_load = ResumableLoad(data.consumptions(), rules, warehouse)
        if interrupted_load.waves_left > 1:
            interrupted_load.commit_next()
            interrupted_load.store_next()
    with scratch_scope(spark):
        ResumableLoad(data.consumptions(), rules, warehouse, waves=1).finish()
    return build_progress_report(warehouse)


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records with new ids to the fact table, leaving existing facts unchanged.

    Returns the resulting table; ``origin`` marks each fact as ``stored`` or ``appended``.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(with_facts=True)
    append_facts(data.charged(), warehouse)
    # Pre-existing facts have null lineage columns, so no join is needed to identify them.
    origin = when(col("file_no").isNull(), "stored").otherwise("appended")
    return warehouse.facts.read(with_lineage=True).select(
        *FACT.names, origin.alias("origin")
    )


def load_admitted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files that pass the quality gate and are not duplicates, and report each file's outcome.

    Returns one row per file, with the ``decision``, the metrics behind it and what was loaded from the file.
    """
    data = Sandbox(spark, data_dir)
    return admit_files(data.consumptions(), data.rules, data.warehouse())


def withdraw_held_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, then roll back those that fail the quality gate.

    Returns one row per deleted fact, with the file and charge of the record that replaced it, if any.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    charged = data.charged()
    replace_facts(charged, warehouse)
    held_files = apply_quality_gate(
        data.consumptions(), data.rules, data.sectors()
    ).filter(col("verdict") == "hold")
    return withdraw_files(held_files, charged, warehouse)


def upsert_corrected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered records into the fact table, keeping the latest valid correction for each id.

    Returns the resulting table; ``action`` marks each fact as ``inserted``, ``updated`` or ``unchanged``.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(with_facts=True)
    merge_corrections(data.charged(), warehouse)
    action = coalesce("merge_action", lit("unchanged"))
    return warehouse.facts.read(with_lineage=True).select(
        *FACT.names, action.alias("action")
    )


def reload_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Overwrite one year of the fact table from the deliveries, and aggregate the whole table by year and sector.

    An id already stored under another year stays there. A year without valid records ends up empty.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(with_facts=True)
    replace_year(data.charged(), warehouse, year)
    aggregations = [
        count("*").alias("row_count"),
        F.sum("calculated_rate").alias("charge_sum"),
    ]
    return warehouse.facts.read().groupBy("charge_year", "sector_id").agg(*aggregations)


def rerate_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate and update the charges of the stored facts under the current rules.

    Returns one row per fact, with its old and new rate and charge. Facts that no rule prices are left unchanged.
    """
    data = Sandbox(spark, data_dir)
    return rerate_facts(data.warehouse(with_facts=True), data.rules)


def publish_facts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facts with their sector names, partitioned by year, and summarise the written output.

    Returns one row of totals per year, plus one for facts with a null year.
    """
    data = Sandbox(spark, data_dir)
    publish_by_year(data.facts(), data.sectors(), data.folder)
    return summarize_published_years(data.folder)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load, then reconcile the yearly totals of stored facts plus rejects against the processed rows.

    Returns one row per year. After a correct load every row is ``balanced``.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    charged = data.charged()
    replace_facts(charged, warehouse)
    return reconcile_by_year(charged, warehouse.facts.read(), warehouse.rejects.read())


def reconcile_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored fact table row by row with the expected result of a full refresh.

    Returns one row per id that is missing from either side or has mismatched values, with the differing columns.
    """
    data = Sandbox(spark, data_dir)
    return find_mismatched_facts(data.charged(), data.facts())


def _seed_if_empty(database: Database, data: Dataset) -> None:
    """Create the tables and, if the fact table is empty, seed it with the dataset's valid facts."""
    database.create(data.sectors())
    if not database.has_facts():
        database.append_facts(
            validate_rows(data.facts(), database.sectors()).filter(is_accepted())
        )
