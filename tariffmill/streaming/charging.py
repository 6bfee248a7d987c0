"""Streaming jobs that compute charges for incoming records and write the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tariffmill.charging.charges import charge
from tariffmill.charging.editions import RuleEditionStore
from tariffmill.charging.rules import Rules
from tariffmill.concurrency import run_concurrently
from tariffmill.loading.incremental import merge_corrections
from tariffmill.schemas import RECORD
from tariffmill.sources.deliveries import assign_line_numbers
from tariffmill.sources.inbox import open_locations
from tariffmill.sources.records import parse_lines
from tariffmill.storage.table import Table
from tariffmill.streaming.admission import register_deliveries
from tariffmill.streaming.runner import (
    foreach_micro_batch,
    start,
    with_rocksdb_state_store,
)
from tariffmill.warehouse.store import Warehouse


def charge_new_files(
    files_df: DataFrame, rules: Rules, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each delivery from ``read_file_stream`` to the charges and quarantine tables, in full and exactly once.

    ``watched_files`` records the path and number of every file, or the reason it was skipped.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not (
            deliveries := register_deliveries(
                batch_df, warehouse.watched_files, batch_label
            )
        ):
            return
        text_df = open_locations(
            warehouse.spark,
            [part for delivery in deliveries for part in delivery.parts],
        )
        parsed = parse_lines(assign_line_numbers(text_df, deliveries))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.charges.append(
                charge(parsed.records(), rules, warehouse.sectors.read()), batch_label
            ),
            lambda: warehouse.quarantine.append(parsed.malformed(), batch_label),
        )

    writer = foreach_micro_batch(
        files_df,
        "append",
        process_batch,
        warehouse.watched_files,
        warehouse.charges,
        warehouse.quarantine,
    )
    return start(writer, warehouse.charges.folder, interval)


def charge_with_current_rules(
    records_df: DataFrame,
    edition_store: RuleEditionStore,
    sectors_df: DataFrame,
    target: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Charge each whole micro-batch with the latest edition in ``edition_store``, tagging every row with that edition."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        edition = edition_store.edition()
        edition_columns = {
            "edition_no": lit(edition.number),
            "edition": lit(edition.name),
        }
        target.append(
            charge(batch_df, edition.rules, sectors_df).withColumns(edition_columns),
            batch_label,
        )

    return start(
        foreach_micro_batch(records_df, "append", process_batch, target),
        target.folder,
        interval,
    )


def start_fact_upsert(
    records_df: DataFrame,
    rules: Rules,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert records and corrections into the fact table, keeping each id's latest line regardless of arrival order."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        merge_corrections(
            charge(batch_df, rules, warehouse.sectors.read()), warehouse, batch_label
        )

    writer = foreach_micro_batch(
        records_df, "append", process_batch, warehouse.facts, warehouse.rejects
    )
    return start(writer, warehouse.facts.folder, interval)


def deduplicate_stream(
    records_df: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct record to ``target`` once, however late its duplicates arrive. All null-id records are kept.

    ``dropDuplicates`` would shuffle every copy of a record to one task, whereas partial aggregation combines them
    before the shuffle. The state tracks when each record was first and last seen, and a record is emitted only if
    both are in the same micro-batch.
    """
    values_df = records_df.select(*RECORD.names)
    has_id = col("id").isNotNull()
    flagged_df = (
        values_df.filter(has_id)
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        .withColumn("seen_at", current_timestamp())
        .groupBy(*RECORD.names)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )
    deduplicated_df = (
        flagged_df.filter("is_new").drop("is_new").union(values_df.filter(~has_id))
    )
    return start(
        foreach_micro_batch(
            with_rocksdb_state_store(deduplicated_df), "update", target.append, target
        ),
        target.folder,
        interval,
    )
