"""Tests that streams commit after each micro-batch and never double-count, wherever they are interrupted."""

import os
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tariffmill.charging.charges import charge
from tariffmill.charging.editions import RuleEditionStore
from tariffmill.charging.rules import Rules
from tariffmill.operators.lookups import BROADCAST_BYTES_CONF_KEY
from tariffmill.plans.streams import stream_charge_changing_rules
from tariffmill.schemas import CHARGE, POSITION
from tariffmill.session import build_session
from tariffmill.sources.arriving import read_file_stream, read_record_stream
from tariffmill.sources.dataset import Dataset
from tariffmill.sources.deliveries import read_deliveries
from tariffmill.sources.records import parse_lines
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
from tariffmill.streaming.runner import (
    foreach_micro_batch,
    start,
    with_rocksdb_state_store,
)
from tests import examples
from tests.examples import HEADER, make_record
from tests.support import rows_of, settings, stopped_after, stopped_at


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a helper that appends records to the landing folder and returns a stream over that folder."""

    def append_and_read_stream(*rows):
        if rows:
            examples.records(spark, *rows).coalesce(1).write.parquet(
                str(tmp_path / "landing"), mode="append"
            )
        return read_record_stream(spark, str(tmp_path / "landing"))

    return append_and_read_stream


def test_micro_batch_labels_are_unique_across_streams(folder, arriving):
    labels = []
    stream_df = arriving(make_record(1, 1, "a"))
    for output_name in ("one", "other"):
        writer = foreach_micro_batch(
            stream_df, "append", lambda _batch_df, label: labels.append(label)
        )
        start(writer, folder / output_name, interval=None).awaitTermination()
    assert len(set(labels)) == 2


def test_unbounded_state_uses_rocksdb_with_configured_shuffle_partitions(
    spark, rules, warehouse, arriving
):
    stream_df = arriving(make_record(1, 1, "a"))
    with settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        original_conf = spark.conf.getAll
        with patch.object(
            spark.conf,
            "set",
            side_effect=AssertionError("the caller's session was changed"),
        ):
            queries = [
                deduplicate_stream(stream_df, warehouse.distinct_records),
                maintain_file_ledger(stream_df, rules, warehouse.file_ledger),
            ]
        for query in queries:
            query.awaitTermination()
            state = query.lastProgress.stateOperators[0]
            assert (
                "rocksdbPutCount" in state.customMetrics
                and state.numStateStoreInstances == 17
            )
        assert spark.conf.getAll == original_conf


def test_stream_inherits_conf_of_session_reused_with_different_executor_memory(
    spark, tmp_path
):
    runtime_conf = {
        "spark.sql.shuffle.partitions": "17",
        BROADCAST_BYTES_CONF_KEY: "123",
    }
    with patch.object(SparkSession, "_instantiatedSession", spark.newSession()):
        reused_session = build_session(
            settings=runtime_conf | {"spark.executor.memory": "3g"}
        )
    stream_session = with_rocksdb_state_store(
        read_record_stream(reused_session, str(tmp_path))
    ).sparkSession
    assert (
        stream_session is not reused_session
        and runtime_conf.items() <= stream_session.conf.getAll.items()
    )
    assert stream_session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    ).endswith("RocksDBStateStoreProvider")


def test_backlog_is_processed_in_micro_batches_regardless_of_file_age(
    spark, warehouse, arriving, tmp_path
):
    def run_stream() -> int:
        stream_df = read_record_stream(spark, str(tmp_path / "landing"), max_bytes=1)
        query = deduplicate_stream(stream_df, warehouse.distinct_records)
        query.awaitTermination()
        return len(query.recentProgress)

    arriving(make_record(1, 1, "a"))
    arriving(make_record(2, 1, "a"), make_record(2, 2, "b"))
    assert run_stream() == 2
    arriving(make_record(0, 1, "from the archive"))
    for file in (tmp_path / "landing").iterdir():
        os.utime(file, (1e9, 1e9))
    assert run_stream() == 1
    assert rows_of(warehouse.distinct_records.read(), "id") == [
        ("a",),
        ("b",),
        ("from the archive",),
    ]


def test_each_file_is_charged_and_quarantined_exactly_once_across_restarts(
    spark, rules, warehouse, tmp_path
):
    def run_stream(deliveries):
        files_df = read_file_stream(
            spark, examples.write_inbox(tmp_path / "inbox", deliveries)
        )
        query = charge_new_files(files_df, rules, warehouse)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    # The malformed lines are synthetic test data.
    run_stream({5: ["a,2024,Oficial,,10000", "broken"]})
    with stopped_at(warehouse.quarantine):
        run_stream({2: ["a,2024,Oficial,,20000", "also broken"]})
    assert [run_stream({}), run_stream({})] == [1, 0]
    assert rows_of(
        warehouse.charges.read(), "file_no", "line_no", "calculated_rate"
    ) == [(2, 2, 200.0), (5, 2, 100.0)]
    assert rows_of(warehouse.quarantine.read(), "line_text") == [
        ("also broken",),
        ("broken",),
    ]


def test_multipart_delivery_is_read_in_full_regardless_of_micro_batch_size(
    spark, rules, warehouse, tmp_path
):
    def run_stream() -> int:
        query = charge_new_files(
            read_file_stream(spark, inbox, max_bytes=1), rules, warehouse
        )
        query.awaitTermination()
        return len(query.recentProgress)

    # The malformed line is synthetic. The second part file has the older mtime, so the stream discovers it first.
    inbox = examples.write_inbox(tmp_path / "inbox", {})
    delivery_dir = tmp_path / "inbox" / "d [a]-7"
    delivery_dir.mkdir()
    for part_no, lines in enumerate(
        [[HEADER, "a,2024,Oficial,,10000"], ["c,2024,Oficial,,30000", "broken"]]
    ):
        (delivery_dir / f"part-0000{part_no}.txt").write_text(
            "\n".join(lines), encoding="utf-8"
        )
    os.utime(delivery_dir / "part-00001.txt", (1e9, 1e9))
    expected = parse_lines(read_deliveries(spark, inbox))

    with stopped_after(warehouse.watched_files):
        run_stream()
    assert run_stream() == 2
    (delivery_dir / "part-00002.txt").write_text("late,2024,Oficial,,1")
    assert run_stream() == 1
    assert rows_of(warehouse.charges.read(), "line_no", "id") == [(2, "a"), (3, "c")]
    assert rows_of(warehouse.charges.read()) == rows_of(
        charge(expected.records(), rules, warehouse.sectors.read())
    )
    assert (
        rows_of(warehouse.quarantine.read())
        == rows_of(expected.malformed())
        == [(7, 4, "broken", "bad_fields")]
    )
    assert rows_of(warehouse.watched_files.read(), "file_no", "refusal") == [
        (None, "late_part"),
        (7, None),
        (7, None),
    ]


def test_missing_or_duplicate_file_numbers_are_rejected_without_failing_stream(
    spark, rules, warehouse, tmp_path
):
    inbox = examples.write_inbox(tmp_path / "inbox", {})
    for names in (["notes.txt", "d-1.txt"], ["e-1.txt", "año 100%+2.txt"]):
        for name in names:
            Path(inbox, name).write_text(
                f"{HEADER}\n{name},2024,Oficial,,10000", encoding="utf-8"
            )
        charge_new_files(
            read_file_stream(spark, inbox), rules, warehouse
        ).awaitTermination()

    assert rows_of(warehouse.charges.read(), "file_no", "id") == [
        (1, "d-1.txt"),
        (2, "año 100%+2.txt"),
    ]
    assert rows_of(warehouse.watched_files.read(), "path", "file_no", "refusal") == [
        (f"file:{inbox}/año 100%+2.txt", 2, None),
        (f"file:{inbox}/d-1.txt", 1, None),
        (f"file:{inbox}/e-1.txt", None, "number_taken"),
        (f"file:{inbox}/notes.txt", None, "unnumbered_file"),
    ]


def test_late_arriving_record_does_not_overwrite_newer_fact(rules, warehouse, arriving):
    def run_stream(*rows):
        start_fact_upsert(arriving(*rows), rules, warehouse).awaitTermination()

    with stopped_after(warehouse.facts):
        run_stream(
            make_record(5, 1, "a", 50),
            make_record(5, 2, "b", 51),
            make_record(5, 3, None),
        )
    run_stream(make_record(4, 9, "a", 40), make_record(6, 1, "b", 60, year=2023))
    assert rows_of(warehouse.facts.read(), "id", "calculated_rate") == [
        ("a", 50.0),
        ("b", 60.0),
    ]
    assert rows_of(warehouse.rejects.read(), "line_no", "reasons") == [(3, "null_id")]


def test_late_arriving_file_updates_subsequent_running_totals(
    rules, warehouse, arriving
):
    def run_stream(*rows):
        maintain_file_ledger(
            arriving(*rows), rules, warehouse.file_ledger
        ).awaitTermination()

    with stopped_after(warehouse.file_ledger):
        run_stream(make_record(5, 1, "a", 50))
    assert rows_of(warehouse.file_ledger.read(), "file_no", "running_sum") == [
        (5, 50.0)
    ]
    run_stream(make_record(2, 1, "b", 30), make_record(5, 2, "c", 40))
    assert rows_of(
        warehouse.file_ledger.read(), "file_no", "records", "running_sum"
    ) == [(2, 1, 30.0), (5, 2, 120.0)]


def test_running_report_updates_while_stream_is_active(rules, warehouse, arriving):
    report = warehouse.running_report
    query = maintain_running_report(
        arriving(make_record(1, 1, "a", 50)),
        rules,
        warehouse.sectors.read(),
        report,
        "1 second",
    )
    try:
        query.processAllAvailable()
        assert rows_of(report.read()) == [(2024, 3, 1, 50.0, 50.0, 50.0, 50.0)]
        arriving(make_record(2, 1, "a", 30))
        query.processAllAvailable()
        assert rows_of(report.read()) == [(2024, 3, 2, 40.0, 80.0, 30.0, 50.0)]
    finally:
        query.stop()


def test_late_arriving_record_is_counted_under_its_event_date(
    rules, warehouse, arriving
):
    def run_stream(*rows):
        maintain_daily_intake(
            arriving(*rows), rules, warehouse.sectors.read(), warehouse.daily_intake
        ).awaitTermination()

    with stopped_after(warehouse.daily_intake):
        run_stream(make_record(0, 1, "a", 50), make_record(20, 1, "b", 60, year=2025))
    run_stream(make_record(0, 2, None, 30))
    assert rows_of(warehouse.daily_intake.read()) == [
        (date(2025, 1, 1), 2, 1, 2, 80),
        (date(2025, 1, 21), 1, 0, 0, 60),
    ]


@pytest.mark.parametrize("stop", [stopped_at, stopped_after])
def test_deduplicates_across_restarts_and_keeps_corrections(warehouse, arriving, stop):
    def run_stream(*rows):
        deduplicate_stream(
            arriving(*rows), warehouse.distinct_records
        ).awaitTermination()

    run_stream(
        make_record(1, 1, "a", 0.0),
        make_record(1, 2, "a", 0.0),
        make_record(1, 3, None, 1),
    )
    with stop(warehouse.distinct_records):
        run_stream(
            make_record(2, 1, "a", -0.0),
            make_record(2, 2, "a", 2),
            make_record(2, 3, None, 1),
        )
    run_stream(make_record(3, 1, "a", 2))
    deduplicated_rows = rows_of(warehouse.distinct_records.read(), "id", "consumo")
    assert deduplicated_rows == [(None, 100), (None, 100), ("a", 0), ("a", 200)]


def test_new_tariffs_caps_and_floors_take_effect_without_a_restart(
    spark, rules, warehouse, folder, arriving
):
    edition_store = RuleEditionStore(folder / "rules")
    charges_table = warehouse.edition_charges
    edition_store.publish("old", rules)
    stream_df = arriving(make_record(1, 1, "before", 100))
    query = charge_with_current_rules(
        stream_df, edition_store, warehouse.sectors.read(), charges_table, "1 second"
    )
    try:
        query.processAllAvailable()
        sheets = (
            [("Oficial", None, "2%")],
            [("2024", "Oficial", "500")],
            [("2024", "70")],
        )
        edition_store.publish("new", examples.rules(spark, *sheets))
        arriving(
            make_record(2, 1, "dearer", 100),
            make_record(2, 2, "capped", 900),
            make_record(2, 3, "floored", 1),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(
        charges_table.read(), "id", "calculated_rate", "edition_no", "edition"
    ) == [
        ("before", 100.0, 1, "old"),
        ("capped", 500.0, 2, "new"),
        ("dearer", 200.0, 2, "new"),
        ("floored", 70.0, 2, "new"),
    ]


def test_each_replayed_record_is_priced_by_its_recorded_rule_edition(
    spark, awkward_data
):
    dataset = Dataset(spark, awkward_data)
    result_df = stream_charge_changing_rules(spark, awkward_data)
    record_editions = set(rows_of(result_df, *POSITION.names, "edition_no", "edition"))
    assert Counter(row[:2] for row in record_editions) == Counter(
        rows_of(dataset.consumptions(), *POSITION.names)
    )

    editions = sorted({row[2:] for row in record_editions})
    assert editions == list(
        enumerate(["current", "", "Dearer", "dearer", "same"], start=1)
    )
    for edition_no, name in editions:
        proposal_sheets = dataset.sheets()._replace(
            tariffs=dataset.proposals().filter(col("proposal") == name)
        )
        actual_df = result_df.filter(col("edition_no") == edition_no)
        records_df = dataset.consumptions().join(actual_df, POSITION.names, "left_semi")
        expected_df = charge(
            records_df,
            Rules.parse(proposal_sheets if edition_no > 1 else dataset.sheets()),
            dataset.sectors(),
        )
        assert rows_of(actual_df, *CHARGE.names) == rows_of(expected_df)
