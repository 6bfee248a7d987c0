"""Tests that warehouse loads are correct, idempotent and safe to resume after a failure."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import when

from tariffmill import schemas
from tariffmill.loading.atomic import load_whole_batches, replay_lost_batches
from tariffmill.loading.incremental import (
    append_facts,
    merge_corrections,
    replace_year,
    withdraw_files,
)
from tariffmill.loading.reconcile import reconcile_by_year
from tariffmill.loading.refresh import full_refresh, replace_facts
from tariffmill.loading.rerating import rerate_facts
from tariffmill.loading.resumable import ResumableLoad, build_progress_report
from tariffmill.operators.lookups import BROADCAST_BYTES_CONF_KEY
from tariffmill.plans.catalogue import get_cross_check_sql
from tariffmill.plans.loading import publish_facts_by_year
from tariffmill.sources.dataset import Dataset
from tariffmill.storage.folder import Folder
from tariffmill.warehouse.publication import publish_by_year, read_published
from tariffmill.warehouse.store import STANDARD_SECTORS, Warehouse
from tests import examples
from tests.examples import charged, make_record, records
from tests.support import (
    assert_same_table,
    frame,
    get_physical_plan,
    rows_of,
    run_sql,
    settings,
    stopped_at,
)


def collect_charges(warehouse: Warehouse) -> list[tuple]:
    return rows_of(warehouse.facts.read(), "id", "calculated_rate")


def collect_reject_reasons(warehouse: Warehouse) -> list[tuple]:
    return rows_of(warehouse.rejects.read(), "file_no", "line_no", "reasons")


@pytest.fixture
def filled(spark, warehouse):
    """Return a warehouse seeded with the facts ``old`` (2023) and ``kept`` (2024), both from file 1."""
    warehouse.facts.replace(
        charged(
            spark,
            make_record(1, 1, "old", 30, year=2023),
            make_record(1, 2, "kept", 40),
        )
    )
    return warehouse


def test_prepare_seeds_dimension_only_if_empty_and_truncates_facts(spark, filled):
    assert rows_of(filled.sectors.read()) == STANDARD_SECTORS
    filled.sectors.replace(frame(spark, [(9, "Rural")], schemas.SECTOR))
    filled.prepare()
    assert (rows_of(filled.sectors.read()), collect_charges(filled)) == (
        [(9, "Rural")],
        [],
    )


def test_full_refresh_accounts_for_every_line_regardless_of_batch_size(
    filled, tmp_path
):
    # The malformed lines are synthetic.
    deliveries = {
        10: ["a,2024,Oficial,,90000", "c,2024,Rural,,5"],
        2: [
            "a,2024,Oficial,,10000",
            "broken",
            "b,2024,Residencial,1,7",
            ",2023,Oficial,,5000",
        ],
        11: [],
    }
    inbox = examples.write_inbox(tmp_path / "inbox", deliveries)
    for batch_size in (1000, 2):
        run_id, *metrics = full_refresh(inbox, filled, batch_size).first()
        assert metrics == [3, 1, 5, 5, 3, 2, 62.625, 125.25, 25.25, 100.0]
        assert collect_charges(filled) == [("a", 100.0), ("b", 25.25)]

    assert rows_of(filled.quarantine.read()) == [(2, 3, "broken", "bad_fields")]
    assert collect_reject_reasons(filled) == [
        (2, 5, "null_id"),
        (10, 2, "repeated_id"),
        (10, 3, "null_sector,null_rate"),
    ]
    assert rows_of(filled.batch_ledger.read()) == [
        (2, 0, 2, 2, 2, 125.25, 2, 125.25),
        (2, 2, 4, 1, 1, 50.0, 3, 175.25),
        (10, 0, 2, 2, 2, 925.25, 5, 1100.5),
    ]
    assert rows_of(filled.file_ledger.read()) == [
        (2, 3, 2, 3, 175.25, 3, 175.25),
        (10, 2, 1, 2, 925.25, 5, 1100.5),
    ]
    assert filled.runs.read().count() == 2
    report = Path(filled.folder.path, "reports", f"{run_id}.txt").read_text()
    assert (
        report
        == "row_count: 2\ncharge_avg: 62.625\ncharge_sum: 125.25\ncharge_min: 25.25\ncharge_max: 100.0\n"
    )


def test_full_refresh_accepts_any_file_name_and_counts_empty_files(warehouse, tmp_path):
    inbox = examples.write_inbox(tmp_path / "inbox", {4: ["a,2024,Oficial,,10000"]})
    Path(inbox, "enero.txt").write_text(
        f"{examples.HEADER}\nb,2024,Oficial,,20000", encoding="utf-8"
    )
    Path(inbox, "empty-2.txt").touch()
    assert rows_of(full_refresh(inbox, warehouse), "files", "row_count") == [(3, 2)]
    registered_files = rows_of(warehouse.deliveries.read(), "delivery_no", "file_name")
    assert registered_files == [
        (2, "empty-2.txt"),
        (4, "readings-4.txt"),
        (5, "enero.txt"),
    ]


def test_failed_fact_write_aborts_run_without_recording_it(filled, tmp_path):
    with stopped_at(filled.facts):
        full_refresh(
            examples.write_inbox(tmp_path / "inbox", {1: ["a,2024,Oficial,,10000"]}),
            filled,
        )
    assert collect_charges(filled) == [("kept", 40.0), ("old", 30.0)]
    assert not any(
        table.exists()
        for table in (filled.batch_ledger, filled.file_ledger, filled.runs)
    )


def test_load_is_correct_after_task_retries(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    charged_df = charged(
        spark, *(make_record(1, line, str(line % 50), line) for line in range(200))
    ).coalesce(2)
    replace_facts(
        charged_df.mapInArrow(fail_on_first_attempt, charged_df.schema), warehouse
    )
    assert collect_charges(warehouse) == sorted((str(line), line) for line in range(50))
    assert collect_reject_reasons(warehouse) == [
        (1, line, "repeated_id") for line in range(50, 200)
    ]


@pytest.mark.parametrize("load", [replace_facts, append_facts, merge_corrections])
def test_unknown_sector_is_rejected_without_blocking_valid_rows(spark, warehouse, load):
    df = charged(
        spark,
        make_record(1, 1, "a", 30),
        make_record(1, 2, "a", 40),
        make_record(1, 3, "a", 50),
    )
    load(
        df.withColumn("sector_id", when(df.line_no == 2, df.sector_id).otherwise(99)),
        warehouse,
    )
    assert collect_charges(warehouse) == [("a", 40.0)]
    assert collect_reject_reasons(warehouse) == [
        (1, 1, "unknown_sector"),
        (1, 3, "unknown_sector"),
    ]


def test_append_preserves_existing_facts_and_is_idempotent(spark, filled):
    charged_df = charged(
        spark,
        make_record(2, 1, "kept", 99),
        make_record(2, 2, "KEPT", 50),
        make_record(2, 3, "KEPT", 60),
    )
    existing_files = set(filled.facts.read().inputFiles())
    append_facts(charged_df, filled)
    assert collect_reject_reasons(filled) == [
        (2, 1, "already_stored"),
        (2, 3, "repeated_id"),
    ]
    append_facts(charged_df, filled)
    assert collect_charges(filled) == [("KEPT", 50.0), ("kept", 40.0), ("old", 30.0)]
    assert existing_files < set(filled.facts.read().inputFiles())


def test_interrupted_merge_loses_no_data_and_can_be_retried(spark, filled):
    corrections_df = charged(
        spark,
        make_record(3, 1, "old", 31),
        make_record(2, 9, "old", 77),
        make_record(3, 2, "new", 50, year=None),
    )
    with stopped_at(filled.facts):
        merge_corrections(corrections_df, filled)
    assert collect_charges(filled) == [("kept", 40.0), ("old", 30.0)]
    for delivery_df in (
        corrections_df,
        corrections_df.filter("file_no = 2"),
        corrections_df,
    ):
        merge_corrections(delivery_df, filled)
        assert collect_charges(filled) == [("kept", 40.0), ("new", 50.0), ("old", 31.0)]


def test_merge_does_not_rewrite_existing_files_until_compaction(spark, filled):
    existing_files = set(filled.facts.read().inputFiles())
    merge_corrections(
        charged(
            spark,
            make_record(2, 1, "old", 31, year=2023),
            make_record(2, 2, "kept", 41),
        ),
        filled,
    )
    merge_corrections(
        charged(
            spark,
            make_record(2, 2, "kept", 45),
            make_record(0, 1, "old", 99),
            make_record(3, 1, "new"),
        ),
        filled,
    )
    expected = [
        ("kept", 45.0, "updated"),
        ("new", 100.0, "inserted"),
        ("old", 31.0, "updated"),
    ]
    assert existing_files < set(filled.facts.read().inputFiles())
    assert (
        rows_of(
            filled.facts.read(with_lineage=True),
            "id",
            "calculated_rate",
            "merge_action",
        )
        == expected
    )

    filled.facts.compact()
    assert "Join" not in get_physical_plan(filled.facts.read())
    assert (
        rows_of(
            filled.facts.read(with_lineage=True),
            "id",
            "calculated_rate",
            "merge_action",
        )
        == expected
    )


def test_facts_without_corrections_are_not_shuffled(spark, filled):
    merge_corrections(charged(spark, make_record(2, 1, "old", 31)), filled)
    with settings(spark, {BROADCAST_BYTES_CONF_KEY: "64"}):
        assert "LeftAnti" in get_physical_plan(filled.facts.read())
        assert collect_charges(filled) == [("kept", 40.0), ("old", 31.0)]


def test_replace_year_uses_corrected_year_of_merged_facts(spark, filled):
    merge_corrections(
        charged(
            spark,
            make_record(2, 1, "old", 31, year=2024),
            make_record(2, 2, "kept", year=2022),
        ),
        filled,
    )
    assert rows_of(filled.facts.read([2023, 2024]), "id") == [("old",)]
    replace_year(charged(spark), filled, 2024)
    assert collect_charges(filled) == [("kept", 100.0)]


def test_replace_year_does_not_rewrite_other_partitions(spark, filled):
    charged_df = charged(
        spark,
        make_record(2, 1, "old", 99),
        make_record(2, 2, "new", 50),
        make_record(2, 3, "ignored", year=2023),
    )
    other_year_files = filled.facts.read([2023]).inputFiles()
    for _ in range(2):
        replace_year(charged_df, filled, 2024)
        assert (collect_charges(filled), collect_reject_reasons(filled)) == (
            [("new", 50.0), ("old", 30.0)],
            [(2, 1, "already_stored")],
        )
    assert filled.facts.read([2023]).inputFiles() == other_year_files


def test_replacing_mistyped_year_preserves_other_years_in_its_partition(
    spark, warehouse
):
    warehouse.facts.replace(
        charged(
            spark,
            *(make_record(1, 1, str(year), year=year) for year in (21, 2205, None)),
        )
    )
    replace_year(charged(spark), warehouse, 21)
    assert rows_of(warehouse.facts.read(), "charge_year") == [(None,), (2205,)]


def test_withdrawing_file_matches_loading_without_it(spark, filled):
    charged_df = charged(
        spark,
        make_record(1, 1, "old", 30),
        make_record(3, 1, "old", 33),
        make_record(2, 5, "old", 32),
        make_record(2, 6, "x"),
    )
    files_df = frame(spark, [(1,), (1,), (8,)], "file_no long")
    assert rows_of(withdraw_files(files_df, charged_df, filled)) == [
        ("kept", 1, 40.0, None, None),
        ("old", 1, 30.0, 2, 32.0),
    ]
    assert withdraw_files(files_df, charged_df, filled).isEmpty()
    assert collect_charges(filled) == [("old", 32.0)]


def test_facts_and_rejects_account_for_all_charged_rows_after_withdrawal(
    spark, warehouse
):
    ids_by_file = {1: ["a", "a", "b"], 2: ["a", None, "c"], 3: ["a", "c"]}
    charged_df = charged(
        spark,
        *(
            make_record(file, line, id)
            for file in ids_by_file
            for line, id in enumerate(ids_by_file[file])
        ),
    )
    files_df = frame(spark, [(1,)], "file_no long")
    replace_facts(charged_df, warehouse)
    with stopped_at(warehouse.facts):
        withdraw_files(files_df, charged_df, warehouse)
    for _ in range(2):
        withdraw_files(files_df, charged_df, warehouse)

    assert rows_of(warehouse.facts.read(with_lineage=True), "file_no", "line_no") == [
        (2, 0),
        (2, 2),
    ]
    assert collect_reject_reasons(warehouse) == [
        (1, 0, "withdrawn_file"),
        (1, 1, "repeated_id"),
        (1, 2, "withdrawn_file"),
        (2, 1, "null_id"),
        (3, 0, "repeated_id"),
        (3, 1, "repeated_id"),
    ]
    assert rows_of(warehouse.withdrawals.read()) == [
        ("a", 1, 100.0, 2, 100.0),
        ("b", 1, 100.0, None, None),
    ]


def test_rerating_updates_facts_idempotently(spark, filled):
    higher_rate_rules = examples.rules(spark, tariffs=[("Oficial", None, "2%")])
    assert rows_of(rerate_facts(filled, higher_rate_rules), "status", "adjustment") == [
        ("raised", 30.0),
        ("raised", 40.0),
    ]
    facts_df = filled.facts.read(with_lineage=True)
    assert rows_of(facts_df, "rate", "calculated_rate", "line_no") == [
        (2, 60, 1),
        (2, 80, 2),
    ]
    assert rows_of(rerate_facts(filled, higher_rate_rules), "status") == [("same",)] * 2
    assert (
        rows_of(filled.adjustments.read(), "status")
        == [("raised",)] * 2 + [("same",)] * 2
    )


def test_changing_floor_for_one_year_does_not_rewrite_other_partitions(spark, filled):
    other_year_files = filled.facts.read([2024]).inputFiles()
    rerate_facts(filled, examples.rules(spark, floors=[("2023", "35")]))
    assert collect_charges(filled) == [("kept", 40.0), ("old", 35.0)]
    assert filled.facts.read([2024]).inputFiles() == other_year_files


def test_rejected_batches_write_no_facts_and_replay_is_idempotent(
    spark, rules, warehouse
):
    ids_by_file = {1: ["a", "b", "b", "c", "c", "d"], 2: ["e", None, "f", "f", "e"]}
    records_df = records(
        spark,
        *(
            make_record(file, 3 * index, id)
            for file in ids_by_file
            for index, id in enumerate(ids_by_file[file])
        ),
    )
    assert rows_of(load_whole_batches(records_df, rules, warehouse, batch_size=2)) == [
        (1, 0, "committed", 2, 2, 200.0),
        (1, 2, "already_stored", 2, 0, 0.0),
        (1, 4, "committed", 2, 2, 200.0),
        (2, 0, "invalid_row", 2, 0, 0.0),
        (2, 2, "repeated_id", 2, 0, 0.0),
        (2, 4, "committed", 1, 1, 100.0),
    ]
    recovered = rows_of(replay_lost_batches(records_df, rules, warehouse))
    assert recovered == [(1, 2, 0, 2, 0.0), (2, 0, 0, 2, 0.0), (2, 2, 1, 1, 100.0)]
    assert (
        rows_of(replay_lost_batches(records_df, rules, warehouse), "rows_recovered")
        == [(0,)] * 3
    )
    assert collect_charges(warehouse) == [(id, 100.0) for id in "abcdef"]


def test_resumable_load_writes_rows_exactly_once_despite_failure_at_each_step(
    spark, rules, warehouse
):
    records_df = records(
        spark,
        *(
            make_record(line // 4, line, id, 30 + line)
            for line, id in enumerate("abacdbe")
        ),
    )

    def restart_load(waves: int) -> ResumableLoad:
        return ResumableLoad(records_df, rules, warehouse, batch_size=2, waves=waves)

    restart_load(waves=4).commit_next()
    committed_files = set(warehouse.facts.read().inputFiles())
    for table, waves in [
        (warehouse.load_progress, 1),
        (warehouse.rejects, 2),
        (warehouse.facts, 3),
    ]:
        with stopped_at(table):
            restart_load(waves).finish()
    restart_load(waves=2).finish()

    assert collect_charges(warehouse) == [
        ("a", 30.0),
        ("b", 31.0),
        ("c", 33.0),
        ("d", 34.0),
        ("e", 36.0),
    ]
    assert collect_reject_reasons(warehouse) == [
        (0, 2, "repeated_id"),
        (1, 5, "repeated_id"),
    ]
    batches = rows_of(build_progress_report(warehouse))
    assert batches == [
        (0, 0, 2, 0, 61),
        (0, 2, 1, 1, 33),
        (1, 0, 1, 1, 34),
        (1, 2, 1, 0, 36),
    ]
    assert committed_files < set(warehouse.facts.read().inputFiles())
    assert restart_load(waves=4).waves_left == 0
    with pytest.raises(ValueError, match="batches of 2 records"):
        ResumableLoad(records_df, rules, warehouse, batch_size=3)


def test_reconciliation_detects_missing_row_and_changed_charge(spark):
    processed_df = charged(
        spark,
        *(
            make_record(1, line, "a", year=year)
            for line in (1, 2)
            for year in (2022, 2023, 2024)
        ),
    )
    stored_df = charged(
        spark,
        make_record(1, 1, "a", year=2022),
        make_record(1, 1, "a", 100.02, year=2024),
    )
    reconciliation_df = reconcile_by_year(
        processed_df, stored_df, processed_df.filter("line_no = 2")
    )
    assert rows_of(reconciliation_df, "charge_year", "balanced") == [
        (2022, True),
        (2023, False),
        (2024, False),
    ]


def test_republishing_overwrites_output_and_supports_partition_pruning(
    spark, filled, folder
):
    target = folder / "published"
    publish_by_year(filled.facts.read(), filled.sectors.read(), target)
    publish_by_year(
        charged(spark, make_record(1, 1, "a"), make_record(1, 2, "b", year=None)),
        filled.sectors.read(),
        target,
    )
    assert (target / "current").names() == [
        "charge_year=2024",
        "charge_year=__HIVE_DEFAULT_PARTITION__",
    ]
    single_year_df = read_published(target).filter("charge_year = 2024")
    assert rows_of(single_year_df, "id", "sector_name") == [("a", "Oficial")]
    assert "PartitionFilters: [isnotnull(charge_year" in get_physical_plan(
        single_year_df
    )


def test_every_fact_is_published_once_and_unchanged(
    large_scale, awkward_data, tmp_path
):
    dataset = Dataset(large_scale, awkward_data)
    target = Folder(large_scale, str(tmp_path))
    publish_by_year(dataset.facts(), dataset.sectors(), target)
    join_sql = "fact_consumptions LEFT JOIN dim_sectors USING (sector_id)"
    assert_same_table(
        read_published(target).toArrow(), run_sql(f"FROM {join_sql}", awkward_data)
    )

    yearly_totals = publish_facts_by_year(large_scale, awkward_data).toArrow()
    assert_same_table(
        yearly_totals.drop_columns("data_files"),
        run_sql(get_cross_check_sql("yearly_totals"), awkward_data),
    )
    assert sum(yearly_totals["data_files"].to_pylist()) == len(
        list(tmp_path.glob("current/*/*.parquet"))
    )
