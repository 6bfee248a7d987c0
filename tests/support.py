"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, rand, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tariffmill.sources.dataset import TABLES
from tariffmill.storage.folder import Folder
from tariffmill.storage.table import Table

# Floating-point aggregates depend on summation order, so they are compared with a tolerance. Other columns are exact.
_AGGREGATE_SUFFIXES = (
    "_sum",
    "_avg",
    "_share",
    "_revenue",
    "factor",
    "_change",
    "estimated_consumption",
    "metric_value",
)
_AGGREGATE_RATE_COLUMNS = ("nominal_rate", "effective_rate", "median_rate")


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling omitted trailing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Return ``rows`` as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    return in_order(result.select(*columns or "*").collect())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    approx_columns = [
        name
        for name in actual.column_names
        if name.endswith(_AGGREGATE_SUFFIXES + _AGGREGATE_RATE_COLUMNS)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=approx_columns.__contains__)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        for name in approx_columns:
            if None not in (actual_row[name], expected_row[name]) and math.isclose(
                actual_row[name], expected_row[name], abs_tol=1e-9
            ):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row


def get_physical_plan(result: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan of ``result`` as printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        result.explain(mode)
    return stdout.getvalue()


def largest_task_share(result: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest output partition of ``result``."""
    partition_ids = (
        result.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def inject_failure(rows: DataFrame, column: str) -> DataFrame:
    """Return a copy of ``rows`` that raises an error when ``column`` is evaluated."""
    return rows.withColumn(
        column, when(rand() < 2, raise_error("made-up failure")).otherwise(col(column))
    )


@contextmanager
def stopped_at(table: Table, lets_change_through: bool = False) -> Iterator[None]:
    """Simulate a crash of the enclosed job just before its first commit to ``table``."""
    original_move_to = Folder.move_to

    def move_or_fail(source: Folder, target: Folder) -> None:
        should_fail = target.path.startswith(f"{table.folder.path}/")
        if lets_change_through or not should_fail:
            original_move_to(source, target)
        if should_fail:
            raise OSError("made-up stop")

    with patch.object(Folder, "move_to", move_or_fail), pytest.raises(
        Exception, match="made-up stop"
    ):
        yield


def stopped_after(table: Table) -> AbstractContextManager[None]:
    """Simulate a crash of the enclosed job just after its first commit to ``table``, before it records its progress."""
    return stopped_at(table, lets_change_through=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
