"""Tests that table writes are atomic and that only scratch folders are ever deleted."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, upper

from tariffmill.schemas import INT, LONG, TEXT, build_schema
from tariffmill.storage.folder import Folder
from tariffmill.storage.scratch import (
    IterationCheckpointer,
    materialise,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from tariffmill.storage.table import Table
from tests.support import inject_failure, frame, rows_of, stopped_at

ENTRY_SCHEMA = build_schema(name=TEXT, shelf=INT)


@pytest.fixture
def table(folder):
    return Table(
        folder / "entries",
        ENTRY_SCHEMA,
        lambda: col("shelf"),
        build_schema(origin=LONG),
    )


@pytest.fixture
def entries(spark):
    return lambda *rows: frame(spark, rows, ENTRY_SCHEMA)


def test_create_initialises_empty_table_and_is_idempotent(table, entries):
    assert not table.exists()
    table.create()
    assert (
        table.exists()
        and table.read().dtypes == [("name", "string"), ("shelf", "int")]
        and table.read().isEmpty()
    )
    table.append(entries(("a", 1)))
    table.create()
    assert rows_of(table.read()) == [("a", 1)]


def test_overwriting_table_from_itself_preserves_reader_snapshot(table, entries):
    table.replace(entries(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("name", upper("name")))
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([("a", 1)], [("A", 1)])


def test_failed_and_interrupted_writes_raise_and_leave_table_unchanged(table, entries):
    table.replace(entries(("a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(inject_failure(table.read(), "name"))
    with stopped_at(table):
        table.replace(entries(("b", 2)))
    with pytest.raises(ValueError, match="lack the columns: shelf"):
        table.replace(entries(("b", 2)).drop("shelf"))
    assert rows_of(table.read()) == [("a", 1)]


def test_concurrent_write_conflict_fails_the_later_commit(table, entries):
    original_stage = Table.stage

    def stage_with_concurrent_commit(*args):
        table.truncate()
        return original_stage(*args)

    with patch.object(Table, "stage", stage_with_concurrent_commit), pytest.raises(
        OSError, match="cannot move"
    ):
        table.append(entries(("a", 1)))
    assert table.read().isEmpty()


def test_replace_partitions_does_not_rewrite_other_partitions(table, entries):
    table.replace(entries(("a", 1), ("b", 2)))
    other_partition_files = table.read([2]).inputFiles()
    table.replace_partitions([1], entries(("c", 1)))
    assert rows_of(table.read()) == [("b", 2), ("c", 1)]
    assert table.read([2]).inputFiles() == other_partition_files


def test_unused_paths_cover_all_files_outside_current_version(table, entries):
    table.replace(entries(("superseded", 1)))
    table.replace(entries(("dropped", 1), ("kept", 2)))
    table.replace_partitions([1])
    unused_paths = [Path(path) for path in table.unused_paths()]
    all_files = [
        file
        for pattern in ("*.json", "*.parquet")
        for file in Path(table.folder.path).rglob(pattern)
    ]
    version_file, *data_files = [
        file for file in all_files if not any(map(file.is_relative_to, unused_paths))
    ]
    assert int(version_file.stem) == 3
    assert [f"file://{file}" for file in data_files] == table.read().inputFiles()


def test_staged_write_is_invisible_until_committed_and_separates_rejected_rows(
    table, entries
):
    staged = table.stage(entries(("a", 1), (None, 1)), keep=col("name").isNotNull())
    assert table.read().isEmpty()
    table.append(staged)
    assert (rows_of(table.read()), rows_of(staged.set_aside())) == (
        [("a", 1)],
        [(None, 1)],
    )


def test_labelled_append_can_be_retried_or_rolled_back_after_compaction(table, entries):
    for name in "abc":
        table.append(entries((name, 1)).withColumn("origin", lit(7)), label=name)
    table.compact()
    assert len(table.read().inputFiles()) == 2
    table.append(entries(("C", 1)), label="c")
    assert rows_of(table.read(with_lineage=True)) == [
        ("C", 1, None),
        ("a", 1, 7),
        ("b", 1, 7),
    ]
    table.withdraw("c")
    assert rows_of(table.read(), "name") == [("a",), ("b",)]


def test_tiered_compaction_limits_file_count_and_keeps_last_write_retryable(
    table, entries
):
    with patch("tariffmill.storage.table._WRITES_PER_TIER", 2):
        for name in "abcdef":
            table.append(entries((name, 1)), label=name)
            table.tidy()
    assert len(table.read().inputFiles()) == 3
    table.append(entries(("F", 1)), label="f")
    assert rows_of(table.read(), "name") == [(name,) for name in "Fabcde"]


def test_commit_lists_versions_only_after_another_writer_commits(table, entries):
    table.create()
    with patch.object(
        Folder, "last_name", side_effect=AssertionError("the versions were listed")
    ):
        table.append(entries(("a", 1)))
    Table(table.folder, ENTRY_SCHEMA).truncate()
    assert (table.version(), table.read().isEmpty()) == (3, True)


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark, shared_folder):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        (scratch_file,) = materialise(spark.range(1, numPartitions=1)).inputFiles()
        scratch_file = Path(scratch_file.removeprefix("file://"))
        assert scratch_file.exists() and shared_folder in scratch_file.parents
    assert outer_folder.exists() and not scratch_file.exists()


def test_previous_checkpoint_is_deleted_only_after_next_iteration_succeeds(spark):
    checkpointer = IterationCheckpointer(spark)
    with checkpointer.next():
        first_df = materialise(spark.range(1, numPartitions=1))
    (first_file,) = (Path(uri.removeprefix("file://")) for uri in first_df.inputFiles())
    unrelated_folder = create_scratch_folder(spark)
    with pytest.raises(InterruptedError), checkpointer.next():
        raise InterruptedError
    with checkpointer.next():
        second_df = materialise(first_df.withColumn("id", col("id") + 1))
    assert (
        rows_of(second_df) == [(1,)]
        and unrelated_folder.exists()
        and not first_file.exists()
    )


def test_scratch_root_requires_checkpoint_dir_on_a_cluster(spark):
    with patch.object(type(spark.conf), "get", return_value=None), patch.object(
        spark.sparkContext, "master", "yarn"
    ):
        with patch.object(spark.sparkContext, "getCheckpointDir", return_value=None):
            with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
                get_scratch_root(spark)
