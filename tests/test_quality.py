"""Tests for data quality checks, using cases small enough to verify by hand."""

from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tariffmill.quality.files import (
    find_duplicate_files,
    apply_quality_gate,
    group_linked_files,
)
from tariffmill.quality.history import build_version_history
from tariffmill.quality.readings import find_flat_estimates, find_outlier_readings
from tariffmill.warehouse.store import create_standard_sectors
from tests.examples import make_record, records
from tests.support import rows_of


def make_file_records_df(spark, ids_by_file: dict[int, list[str | None] | str]):
    return records(
        spark,
        *(
            make_record(file, line, id)
            for file, ids in ids_by_file.items()
            for line, id in enumerate(ids)
        )
    )


def test_quality_gate_holds_only_files_above_error_threshold(spark, rules):
    records_df = make_file_records_df(
        spark, {1: "abca", 2: ["a", None, None, "b"], 3: "abcd"}
    )
    assert rows_of(
        apply_quality_gate(
            records_df, rules, create_standard_sectors(spark), tolerated_percent=25
        )
    ) == [
        (1, 4, 1, 0.25, "accept"),
        (2, 4, 2, 0.5, "hold"),
        (3, 4, 0, 0.0, "accept"),
    ]


def test_hash_collision_does_not_mark_files_as_duplicates(spark):
    records_df = make_file_records_df(spark, {1: "aab", 2: "abb", 3: "baa"})
    real_hash = xxhash64
    calls = []

    def collide_on_first_call(*columns):
        calls.append(columns)
        return real_hash(*columns) if len(calls) > 1 else lit(0)

    with patch.object(F, "xxhash64", collide_on_first_call):
        duplicates_df = find_duplicate_files(records_df)
    assert rows_of(duplicates_df) == [
        (1, 3, 1, False),
        (2, 3, 2, False),
        (3, 3, 1, True),
    ]


def test_files_are_linked_transitively_but_not_by_null_ids(spark):
    groups_df = group_linked_files(
        make_file_records_df(spark, {9: "ab", 4: "bc", 7: ["c", None], 5: ["A", None]})
    )
    assert rows_of(groups_df) == [
        (4, 4, 3, 6),
        (5, 5, 1, 2),
        (7, 4, 3, 6),
        (9, 4, 3, 6),
    ]


def test_hot_id_versions_can_span_partitions_and_repeat_earlier_values(large_scale):
    runs = {1: (10, 3), 2: (20, 500), 3: (20, 200), 4: (10, 1), 5: (30, 96)}
    hot_rows = [
        make_record(file, line, "hot", charge)
        for file, (charge, count) in runs.items()
        for line in range(count)
    ]
    history_df = build_version_history(
        records(large_scale, *hot_rows, make_record(1, 9, "once", 5))
    )
    assert rows_of(
        history_df,
        "id",
        "version_no",
        "consumo",
        "file_no",
        "times_sent",
        "replaced_in_file",
    ) == [
        ("hot", 1, 1000, 1, 3, 2),
        ("hot", 2, 2000, 2, 700, 4),
        ("hot", 3, 1000, 4, 1, 5),
        ("hot", 4, 3000, 5, 96, None),
        ("once", 1, 500, 1, 1, None),
    ]


def test_outliers_must_be_strictly_outside_iqr_fences_and_have_enough_peers(spark):
    charges = [-1, 0, 10, 11, 12, 13, 14, 15, 20, 25, 30, 31]
    eligible_group = [
        make_record(1, line, "a", charge) for line, charge in enumerate(charges)
    ]
    undersized_group = [
        make_record(2, line, "a", charge, year=2023)
        for line, charge in enumerate([*[1] * 10, 900])
    ]
    outliers_df = find_outlier_readings(
        records(spark, *eligible_group, *undersized_group), spreads=1, min_peers=12
    )
    assert rows_of(outliers_df, "consumo", "q1", "q3", "side") == [
        (-100, 1000, 2000, "low"),
        (3100, 1000, 2000, "high"),
    ]


def test_flat_estimate_must_be_much_more_frequent_than_neighbouring_values(spark):
    charges = [5000] * 20 + [5000.25, 5000.5] + [70, 70.0078125, 70.015625] * 20
    records_df = records(
        spark,
        *(make_record(1, line, "a", charge) for line, charge in enumerate(charges))
    )
    assert rows_of(find_flat_estimates(records_df)) == [(500000.0, 20, 1.0)]
