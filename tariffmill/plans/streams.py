"""Plans that replay the stored deliveries through the streaming jobs.

All rows are replayed, out of order and in several increments. The query stops after each increment and restarts
from its checkpoint.
"""

from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tariffmill.charging.editions import RuleEditionStore
from tariffmill.charging.rules import Rules, proposal_names
from tariffmill.plans.sandbox import Sandbox
from tariffmill.schemas import FACT, POSITION
from tariffmill.sources.arriving import read_file_stream, read_record_stream
from tariffmill.sources.replay import (
    replay_files,
    replay_records,
    with_stored_line_numbers,
)
from tariffmill.storage.scratch import scratch_scope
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

FILE_INCREMENTS = 2
RECORD_INCREMENTS = 3


def stream_charge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder and charge each new file exactly once, even across restarts.

    Returns the charged rows after the last file, which match those of a batch run over all files.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    rules = data.rules.stored()
    with scratch_scope(spark) as scratch:
        inbox = scratch / "inbox"
        for _ in replay_files(data.inbox_lines(), inbox, FILE_INCREMENTS):
            charge_new_files(
                read_file_stream(spark, inbox.path), rules, warehouse
            ).awaitTermination()
    return with_stored_line_numbers(warehouse.charges.read(), data.inbox_lines())


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order records and corrections into the fact table.

    Returns the final table: the latest valid row for each id by source position, with its file and line number.
    """
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    _replay_increments(
        data, lambda records: start_fact_upsert(records, data.rules, warehouse)
    )
    return warehouse.facts.read(with_lineage=True).select(*FACT.names, *POSITION.names)


def stream_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ledger of per-file row counts, charges and running totals from a stream of records.

    Returns the final ledger, one row per file. A late-arriving file updates the running totals of subsequent files.
    """
    data = Sandbox(spark, data_dir)
    ledger = data.empty_warehouse().file_ledger
    _replay_increments(
        data, lambda records: maintain_file_ledger(records, data.rules, ledger)
    )
    return ledger.read().drop("batches")


def stream_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the charge report by year and sector from a stream of records.

    Returns the final report. Years are never finalised, so late-arriving records are included.
    """
    data = Sandbox(spark, data_dir)
    report = data.empty_warehouse().running_report
    _replay_increments(
        data,
        lambda records: maintain_running_report(
            records, data.rules, data.sectors(), report
        ),
    )
    return report.read()


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor ingestion by arrival date: rows charged, rows the warehouse would reject, and total charges.

    Returns the final metrics, one row per day. Records count towards their arrival date, not their processing time.
    """
    data = Sandbox(spark, data_dir)
    intake = data.empty_warehouse().daily_intake
    _replay_increments(
        data,
        lambda records: maintain_daily_intake(
            records, data.rules, data.sectors(), intake
        ),
    )
    return intake.read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, dropping duplicate lines and resent files while keeping corrections.

    Returns the distinct records with an id, plus all null-id records, which cannot be identified as duplicates.
    """
    data = Sandbox(spark, data_dir)
    output = data.empty_warehouse().distinct_records
    _replay_increments(data, lambda records: deduplicate_stream(records, output))
    return output.read()


def stream_charge_changing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge a stream while the rule sheets change, and record which rule edition priced each row.

    The first increment uses the current rules. The next tariff proposal is published before each later increment.
    """
    data = Sandbox(spark, data_dir)
    editions = [("current", data.sheets())] + [
        (
            name,
            data.sheets()._replace(
                tariffs=data.proposals().filter(col("proposal") == name)
            ),
        )
        for name in proposal_names(data.proposals())
    ]
    edition_store = RuleEditionStore(data.folder / "rules")
    charges = data.empty_warehouse().edition_charges
    pending_editions = deque(editions)

    def publish_and_charge(records: DataFrame) -> StreamingQuery:
        name, sheets = pending_editions.popleft()
        edition_store.publish(name, Rules.parse(sheets))
        return charge_with_current_rules(
            records, edition_store, data.sectors(), charges
        )

    _replay_increments(data, publish_and_charge, increments=len(editions))
    return charges.read()


def _replay_increments(
    data: Sandbox,
    start_query: Callable[[DataFrame], StreamingQuery],
    increments: int = RECORD_INCREMENTS,
) -> None:
    """Replay the delivered records in ``increments``, running the streaming query to completion after each."""
    with scratch_scope(data.spark) as scratch:
        landing = scratch / "landing"
        for _ in replay_records(data.consumptions(), landing, increments):
            start_query(read_record_stream(data.spark, landing.path)).awaitTermination()
