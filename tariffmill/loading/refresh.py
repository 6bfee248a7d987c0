"""Full-refresh loads of the fact table, including the end-to-end job from delivered files to the final report."""

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from tariffmill.charging.charges import charge
from tariffmill.charging.rules import Rules
from tariffmill.concurrency import run_concurrently
from tariffmill.functions.money import sum_or_zero
from tariffmill.functions.text import warm_up_case_tables
from tariffmill.loading.batches import DEFAULT_BATCH_SIZE, check_batch_size
from tariffmill.loading.ledger import roll_up_ledger_by_file, build_batch_ledger
from tariffmill.loading.new_files import build_register_entries
from tariffmill.reports.summary import build_final_report, write_report_file
from tariffmill.sources.deliveries import assign_line_numbers, read_deliveries
from tariffmill.sources.inbox import (
    DEFAULT_PATTERN,
    Delivery,
    group_into_deliveries,
    assign_file_numbers_from_names,
    assign_missing_file_numbers,
    open_inbox,
)
from tariffmill.sources.records import ParsedLines, parse_lines
from tariffmill.sources.sheets import read_sheets
from tariffmill.storage.scratch import scratch_scope
from tariffmill.storage.table import StagedWrite, Table
from tariffmill.warehouse.database import Database
from tariffmill.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def ingest(
    inbox: str, warehouse: Warehouse, pattern: str = DEFAULT_PATTERN
) -> ParsedLines:
    """Parse the deliveries under ``inbox`` and overwrite the quarantine table with their malformed lines."""
    parsed = parse_lines(read_deliveries(warehouse.spark, inbox, pattern))
    warehouse.quarantine.replace(parsed.malformed())
    return parsed


def replace_facts(charged: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the fact table with the accepted rows of ``charged``, and the rejects table with the rest.

    The fact table is replaced last and atomically, so a failed write raises and leaves the existing facts intact.
    """
    staged = warehouse.stage_facts(charged)
    warehouse.rejects.replace(staged.set_aside())
    warehouse.forget_loads()
    warehouse.facts.replace(staged)


def full_refresh(
    inbox: str,
    warehouse: Warehouse,
    batch_size: int = DEFAULT_BATCH_SIZE,
    rules: Rules | None = None,
    pattern: str = DEFAULT_PATTERN,
    database: Database | None = None,
) -> DataFrame:
    """Run the end-to-end job: read and charge the deliveries, replace the facts, and write the ledgers and report.

    Deliveries without a unique numeric suffix are numbered after the others; the delivery register maps each number
    to its path. Rule sheets are also read from ``inbox`` unless ``rules`` is given. If ``database`` is given, it
    supplies the sector dimension, receives a copy of the facts, and produces the report.
    Each record is charged once. Facts and ledgers are committed only after all are staged and their counts reconcile.

    Returns this run's row in the ``runs`` table. The report is also written to ``reports/<run_id>.txt``.
    """
    check_batch_size(batch_size)
    spark = warehouse.spark
    run = _RefreshRun(warehouse)
    log.info("run %s reads %s", run.figures["run_id"], inbox)
    with scratch_scope(spark):
        (deliveries, parsed), rules, *_ = run_concurrently(
            spark,
            lambda: _read_inbox(spark, inbox, pattern),
            lambda: rules or Rules.parse(read_sheets(spark, inbox)).stored(),
            lambda: _create_tables(warehouse, database),
            lambda: warm_up_case_tables(spark),
        )
        run.figures["files"] = len(deliveries)
        staged_facts, *_ = run_concurrently(
            spark,
            lambda: warehouse.stage_facts(
                charge(parsed.records(), rules, warehouse.sectors.read())
            ),
            lambda: run.stage(
                warehouse.quarantine, parsed.malformed(), malformed_lines=count("*")
            ),
            lambda: run.stage(
                warehouse.deliveries,
                build_register_entries(warehouse, deliveries, run_no=1),
            ),
        )
        report, *_ = run_concurrently(
            spark,
            lambda: _store_and_report(staged_facts, database).first(),
            lambda: run.stage(
                warehouse.rejects, staged_facts.set_aside(), rows_rejected=count("*")
            ),
            lambda: run.stage_ledgers(staged_facts.all_rows(), batch_size),
        )
    run.figures |= report.asDict()
    return run.commit(staged_facts)


class _RefreshRun:
    """Tracks the staged writes of a full refresh and the metrics observed while writing them."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.figures = {
            "run_id": datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        }
        self._drafts: list[tuple[Table, StagedWrite]] = []

    def stage(self, table: Table, rows: DataFrame, **metrics: Column) -> StagedWrite:
        observation = Observation()
        rows = rows.select(*table.schema.names)
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        self._drafts.append((table, staged := table.stage(rows)))
        self.figures.update(observation.get if metrics else {})
        return staged

    def stage_ledgers(self, charged: DataFrame, batch_size: int) -> None:
        batch_ledger = self.stage(
            self.warehouse.batch_ledger, build_batch_ledger(charged, batch_size)
        )
        totals = {
            "records_read": sum_or_zero("records"),
            "rows_charged": sum_or_zero("rows_charged"),
        }
        self.stage(
            self.warehouse.file_ledger,
            roll_up_ledger_by_file(batch_ledger.kept()),
            **totals,
        )

    def commit(self, staged_facts: StagedWrite) -> DataFrame:
        """Commit the facts first, then the audit tables. Return this run's row in the ``runs`` table."""
        warehouse, metrics = self.warehouse, self.figures
        if metrics["rows_charged"] != metrics["row_count"] + metrics["rows_rejected"]:
            raise RuntimeError(
                f"the stored and the rejected rows do not add up to the charged ones: {metrics}"
            )
        run_columns = (
            lit(metrics[name]).alias(name) for name in warehouse.runs.schema.names
        )
        staged_run = warehouse.runs.stage(
            warehouse.spark.range(1, numPartitions=1).select(*run_columns)
        )

        warehouse.forget_loads()
        warehouse.facts.replace(staged_facts)
        for table, staged in self._drafts:
            table.replace(staged)
        write_report_file(
            metrics, warehouse.folder / "reports", f"{metrics['run_id']}.txt"
        )
        warehouse.runs.append(staged_run)
        log.info(
            "run finished: %s",
            ", ".join(
                f"{name} {metrics[name]}" for name in warehouse.runs.schema.names
            ),
        )
        return staged_run.kept()


def _read_inbox(
    spark: SparkSession, inbox: str, pattern: str
) -> tuple[list[Delivery], ParsedLines]:
    raw_lines = open_inbox(spark, inbox, pattern)
    deliveries = assign_missing_file_numbers(
        assign_file_numbers_from_names(group_into_deliveries(raw_lines.inputFiles()))
    )
    if not deliveries:
        log.warning(
            "no delivery in %s matches %s, so the fact table will be empty",
            inbox,
            pattern,
        )
    return deliveries, parse_lines(assign_line_numbers(raw_lines, deliveries))


def _create_tables(warehouse: Warehouse, database: Database | None) -> None:
    warehouse.create()
    if database:
        database.create(warehouse.sectors.read())
        warehouse.sectors.replace(database.sectors())


def _store_and_report(
    staged_facts: StagedWrite, database: Database | None
) -> DataFrame:
    """Build the final report for ``staged_facts``. If ``database`` is given, write them there and report from it."""
    if database is None:
        return build_final_report(staged_facts.kept())
    database.replace_facts(staged_facts.kept())
    return database.report()
