"""CLI command handlers. Each handler's docstring is its help text, and its return value is displayed."""

import os
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tariffmill.charging.charges import charge, charge_keeping_caps, charge_once
from tariffmill.charging.editions import RuleEditionStore
from tariffmill.charging.rules import Rules
from tariffmill.loading.admission import admit_files
from tariffmill.loading.atomic import load_whole_batches, replay_lost_batches
from tariffmill.loading.closing import close_months
from tariffmill.loading.incremental import (
    append_facts,
    merge_corrections,
    replace_year,
    withdraw_files,
)
from tariffmill.loading.new_files import load_new_files
from tariffmill.loading.onboarding import onboard_sectors
from tariffmill.loading.refresh import full_refresh, ingest
from tariffmill.loading.relational import append_to_database, extract_database
from tariffmill.loading.rerating import rerate_facts
from tariffmill.loading.resumable import ResumableLoad, build_progress_report
from tariffmill.loading.snapshot import take_snapshot
from tariffmill.plans.catalogue import get_all_plans
from tariffmill.quality.rules import find_rule_problems
from tariffmill.reports.summary import build_final_report, run_report_script
from tariffmill.schemas import CONSUMPTION, PROPOSAL_SHEET
from tariffmill.sources.arriving import read_file_stream, read_record_stream
from tariffmill.sources.dataset import Dataset
from tariffmill.sources.deliveries import read_deliveries
from tariffmill.sources.records import find_recoverable_records
from tariffmill.sources.sheets import SHEET_FILES, RuleSheets, read_sheet, read_sheets
from tariffmill.storage.folder import Folder
from tariffmill.storage.scratch import materialise
from tariffmill.streaming.charging import (
    charge_new_files,
    charge_with_current_rules,
    start_fact_upsert,
    deduplicate_stream,
)
from tariffmill.streaming.monitors import (
    maintain_daily_intake,
    maintain_file_ledger,
    maintain_running_report,
)
from tariffmill.warehouse.database import Database, DatabaseConfig
from tariffmill.warehouse.publication import publish_by_year, summarize_published_years
from tariffmill.warehouse.store import Warehouse

PASSWORD_ENV_VAR = "TARIFFMILL_DATABASE_PASSWORD"
PRICING_STRATEGIES = {
    "billing": charge,
    "keep-caps": charge_keeping_caps,
    "normalised": charge_once,
}
STREAMING_TABLES = [
    "facts",
    "file_ledger",
    "running_report",
    "daily_intake",
    "distinct_records",
    "edition_charges",
]


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a full refresh: overwrite the facts with the charged deliveries, write the ledgers and report."""
    database = _get_database(spark, options) if options.database else None
    warehouse = Warehouse(spark, options.warehouse)
    return full_refresh(
        options.inbox,
        warehouse,
        options.batch_size,
        _load_rules(spark, options),
        options.pattern,
        database,
    )


def load_new(spark: SparkSession, options: Namespace) -> DataFrame:
    """Register, charge and append deliveries not fully processed by an earlier run, regardless of file name."""
    return load_new_files(
        options.inbox,
        Warehouse(spark, options.warehouse),
        options.pattern,
        **_get_sheet_paths(options),
    )


def prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create missing tables, seed the dimension if it is empty and truncate the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.prepare()
    return warehouse.sectors.read()


def append(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append delivered records whose ids are not yet in the fact table."""
    warehouse = _create_warehouse(spark, options)
    append_facts(_ingest_and_charge(warehouse, options), warehouse)
    return build_final_report(warehouse.facts.read())


def append_database(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append delivered records with new ids to a database. Rejected and quarantined rows go to the warehouse."""
    warehouse = _create_warehouse(spark, options)
    database = _get_database(spark, options)
    database.create(warehouse.sectors.read())
    append_to_database(
        _ingest_records(warehouse, options),
        _load_rules(spark, options),
        database,
        warehouse.rejects,
    )
    return database.report()


def report_database(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the final report from the facts in a database."""
    return _get_database(spark, options).report()


def extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the warehouse's sectors and facts with a verified copy of those in a database."""
    warehouse = Warehouse(spark, options.warehouse)
    extract_database(_get_database(spark, options), warehouse)
    return build_final_report(warehouse.facts.read())


def onboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create a sector for each priced category without one, and load the records rejected for a missing sector."""
    warehouse = _open_warehouse(spark, options)
    return onboard_sectors(
        _ingest_records(warehouse, options), _load_rules(spark, options), warehouse
    )


def close(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the journal and monthly balances for all records in the landing folder, using the published rules."""
    warehouse = _open_warehouse(spark, options)
    records = spark.read.schema(CONSUMPTION).parquet(
        options.landing, recursiveFileLookup=True
    )
    rules = _get_edition_store(warehouse).edition().rules
    return close_months(
        charge(records, rules, warehouse.sectors.read(), keep=["received_at"]),
        warehouse,
    )


def admit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append records with new ids, skipping resent files and files with too many bad records."""
    warehouse = _create_warehouse(spark, options)
    return admit_files(
        _ingest_records(warehouse, options),
        _load_rules(spark, options),
        warehouse,
        options.tolerated_percent,
    )


def recover(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append records with new ids from lines quarantined only for Spanish-format amounts or semicolon delimiters."""
    warehouse = _open_warehouse(spark, options)
    records = materialise(
        find_recoverable_records(read_deliveries(spark, options.inbox, options.pattern))
    )
    return append_facts(
        PRICING_STRATEGIES[options.pricing](
            records, _load_rules(spark, options), warehouse.sectors.read()
        ),
        warehouse,
    )


def withdraw(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete the facts loaded from the given files, falling back to other deliveries of the same ids."""
    warehouse = _open_warehouse(spark, options)
    file_numbers = spark.tvf.explode(lit(options.files).cast("array<bigint>")).toDF(
        "file_no"
    )
    return withdraw_files(
        file_numbers, _ingest_and_charge(warehouse, options), warehouse
    )


def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert the latest valid correction for each delivered id."""
    warehouse = _create_warehouse(spark, options)
    merge_corrections(_ingest_and_charge(warehouse, options), warehouse)
    return build_final_report(warehouse.facts.read())


def reload_year(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the facts for one year, leaving other years unchanged."""
    warehouse = _create_warehouse(spark, options)
    replace_year(_ingest_and_charge(warehouse, options), warehouse, options.year)
    return build_final_report(warehouse.facts.read())


def load_batches(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the facts with the batches that can be loaded in full."""
    warehouse = _create_warehouse(spark, options)
    return load_whole_batches(
        _ingest_records(warehouse, options),
        _load_rules(spark, options),
        warehouse,
        options.batch_size,
    )


def replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recover the good rows of the batches that load-batches lost."""
    warehouse = _open_warehouse(spark, options)
    return replay_lost_batches(
        _ingest_records(warehouse, options), _load_rules(spark, options), warehouse
    )


def resume(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the batches not yet marked complete. Rerun to resume after an interruption."""
    warehouse = _create_warehouse(spark, options)
    records = _ingest_records(warehouse, options)
    rules = _load_rules(spark, options)
    ResumableLoad(records, rules, warehouse, options.batch_size, options.waves).finish()
    return build_progress_report(warehouse)


def watch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Charge each new delivery exactly once and write the results to the charges table."""
    warehouse = _create_warehouse(spark, options)
    file_stream = read_file_stream(
        spark, options.inbox, options.pattern, options.max_bytes
    )
    charge_new_files(
        file_stream, _load_rules(spark, options), warehouse, options.interval
    ).awaitTermination()
    return build_final_report(warehouse.charges.read())


def publish_rules(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the inbox's rule sheets as the edition used by the follow command, and list any rule problems."""
    warehouse = _create_warehouse(spark, options)
    rules = _load_rules(spark, options)
    _get_edition_store(warehouse).publish(options.edition, rules)
    return find_rule_problems(rules, warehouse.sectors.read())


def follow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update one table from a stream of typed records in Parquet files, using the published rules."""
    warehouse = _create_warehouse(spark, options)
    table = warehouse.tables()[options.table]
    edition_store = _get_edition_store(warehouse)
    sectors = warehouse.sectors.read()
    records = read_record_stream(spark, options.landing, options.max_bytes)
    interval = options.interval
    match options.table:
        case "facts":
            query = start_fact_upsert(
                records, edition_store.edition().rules, warehouse, interval
            )
        case "file_ledger":
            query = maintain_file_ledger(
                records, edition_store.edition().rules, table, interval
            )
        case "running_report":
            query = maintain_running_report(
                records, edition_store.edition().rules, sectors, table, interval
            )
        case "daily_intake":
            query = maintain_daily_intake(
                records, edition_store.edition().rules, sectors, table, interval
            )
        case "distinct_records":
            query = deduplicate_stream(records, table, interval)
        case _:
            query = charge_with_current_rules(
                records, edition_store, sectors, table, interval
            )
    query.awaitTermination()
    return table.read()


def rerate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recalculate charges for the stored facts using the inbox's rule sheets, and list the adjustments."""
    return rerate_facts(_open_warehouse(spark, options), _load_rules(spark, options))


def publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the facts with their sector names as plain Parquet, partitioned by year."""
    warehouse = _open_warehouse(spark, options)
    target = Folder(spark, options.target)
    publish_by_year(warehouse.facts.read(), warehouse.sectors.read(), target)
    return summarize_published_years(target)


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the final report, or run a SQL script that references tables as {facts}, {rejects} and so on."""
    warehouse = _open_warehouse(spark, options)
    if not options.script:
        return build_final_report(warehouse.facts.read())
    return run_report_script(
        spark, Path(options.script).read_text(encoding="utf-8"), warehouse.tables()
    )


def show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a table, such as facts, rejects, quarantine, batch_ledger or runs."""
    tables = _open_warehouse(spark, options).tables()
    if options.table not in tables:
        raise SystemExit(f"the tables are: {', '.join(tables)}")
    df = tables[options.table].read()
    return df if options.output else df.orderBy(*df.columns[:2])


def compact(spark: SparkSession, options: Namespace) -> None:
    """Permanently apply merged corrections and compact the small files left by appends. Stop streams first."""
    for table in _open_warehouse(spark, options).tables().values():
        table.compact()


def unused(spark: SparkSession, options: Namespace) -> None:
    """List paths no longer referenced by any table. Delete them only while no job is running."""
    for table in _open_warehouse(spark, options).tables().values():
        for path in table.unused_paths():
            print(path)


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Snapshot the inbox and the warehouse to a folder of Parquet tables for plans to read."""
    proposals = (
        read_sheet(spark, options.proposals, PROPOSAL_SHEET)
        if options.proposals
        else None
    )
    warehouse = _create_warehouse(spark, options)
    dataset = Dataset(spark, options.data_dir)
    take_snapshot(
        options.inbox,
        _read_rule_sheets(spark, options),
        warehouse,
        dataset,
        proposals,
        options.pattern,
    )


def plan(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named check, report, model or dry run over a folder of Parquet tables."""
    return get_all_plans()[options.name](spark, options.data_dir)


def _get_database(spark: SparkSession, options: Namespace) -> Database:
    overrides = {
        "url": options.database,
        "driver": options.jdbc_driver,
        "password": os.environ.get(PASSWORD_ENV_VAR),
    }
    return Database(spark, DatabaseConfig.from_settings(spark.conf.getAll, **overrides))


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.create()
    return warehouse


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.facts.exists():
        raise SystemExit(f"there is no warehouse in {options.warehouse}")
    return warehouse


def _get_sheet_paths(options: Namespace) -> dict[str, str]:
    return {sheet: path for sheet in SHEET_FILES if (path := getattr(options, sheet))}


def _read_rule_sheets(spark: SparkSession, options: Namespace) -> RuleSheets:
    return read_sheets(spark, options.inbox, **_get_sheet_paths(options))


def _load_rules(spark: SparkSession, options: Namespace) -> Rules:
    return Rules.parse(_read_rule_sheets(spark, options)).stored()


def _get_edition_store(warehouse: Warehouse) -> RuleEditionStore:
    return RuleEditionStore(warehouse.folder / "rule_editions")


def _ingest_records(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return ingest(options.inbox, warehouse, options.pattern).records()


def _ingest_and_charge(warehouse: Warehouse, options: Namespace) -> DataFrame:
    rules = _load_rules(warehouse.spark, options)
    return PRICING_STRATEGIES[options.pricing](
        _ingest_records(warehouse, options), rules, warehouse.sectors.read()
    )
