"""Test the JDBC sink against a database embedded in the Spark JVM."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from tariffmill import schemas
from tariffmill.cli import main
from tariffmill.loading.refresh import full_refresh
from tariffmill.warehouse.database import (
    DRIVERS,
    DATABASE_CONF_PREFIX,
    Database,
    DatabaseConfig,
    embedded_database,
)
from tariffmill.warehouse.store import STANDARD_SECTORS, create_standard_sectors
from tests import examples
from tests.examples import charged, make_record, records
from tests.support import frame, in_order, rows_of, settings


@pytest.fixture(scope="module")
def database(spark):
    conf = {
        f"{DATABASE_CONF_PREFIX}schema": "billing",
        f"{DATABASE_CONF_PREFIX}fact_table": "facts",
    }
    with settings(spark, conf), embedded_database(spark) as db:
        db.create(create_standard_sectors(spark))
        yield db


def with_config_overrides(database: Database, **overrides) -> Database:
    """Return a new handle to ``database`` with the given config overrides."""
    return Database(database.spark, replace(database.config, **overrides))


def test_config_parses_settings_and_hides_password_in_repr():
    # These are dummy credentials.
    options = {
        "url": "jdbc:postgresql://db.example/billing",
        "user": "loader",
        "connections": "4",
    }
    config = DatabaseConfig.from_settings(
        {DATABASE_CONF_PREFIX + name: options[name] for name in options},
        password="made-up",
    )
    assert (config.dialect, config.user, config.password, config.connections) == (
        "postgresql",
        "loader",
        "made-up",
        4,
    )
    assert "made-up" not in repr(config)


@pytest.mark.parametrize(
    "given",
    [{}, {"url": "jdbc:other:x"}, {"url": "jdbc:derby:x", "schema": "a; DROP TABLE b"}],
)
def test_rejects_invalid_config(given):
    with pytest.raises(ValueError):
        DatabaseConfig.from_settings({}, **given)


def test_create_preserves_existing_sector_dimension(spark, database):
    database.create(frame(spark, [(9, "Rural")], schemas.SECTOR))
    assert rows_of(database.sectors()) == STANDARD_SECTORS


def test_round_trip_preserves_ids_and_doubles(spark, database):
    ids = ["a", "a ", "A", "", "'; --", "é", "e\N{COMBINING ACUTE ACCENT}", "😀" * 255]
    facts = [(id, None, 1, None, 0.1 + 0.2, 1.7000000476837158, -1e300) for id in ids]
    database.replace_facts(frame(spark, facts, schemas.FACT))
    stored_rows = rows_of(database.query("SELECT * FROM billing.facts"))
    assert [row[: len(schemas.FACT)] for row in stored_rows] == in_order(facts)


@pytest.mark.parametrize(
    ("column", "value"),
    [("id", "same"), ("id", "x" * 256), ("sector_id", 99), ("rate", None)],
)
def test_constraint_violation_fails_job(spark, database, column, value):
    facts_df = charged(spark, make_record(1, 1, "a"), make_record(1, 2, "same"))
    with pytest.raises(Exception, match="(?i)constraint|null value"):
        database.replace_facts(
            facts_df.withColumn(
                column, when(facts_df.id == "a", value).otherwise(col(column))
            )
        )


def test_duplicate_range_write_is_idempotent_and_does_not_rewrite_other_ranges(
    spark, database
):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def write_second_range_twice(*args):
        calls.append(original_jdbc(*args))
        if len(calls) == 2:
            original_jdbc(*args)

    facts_df = charged(spark, *(make_record(1, 1, id) for id in "abcdef"))
    with patch.object(DataFrameWriter, "jdbc", write_second_range_twice):
        with_config_overrides(database, connections=1, range_rows=2).replace_facts(
            facts_df
        )
    assert len(calls) == 3
    assert rows_of(database.read_facts("id")) == [(id,) for id in "abcdef"]
    with pytest.raises(Exception, match="duplicate key"):
        database.append_facts(
            charged(spark, make_record(1, 1, "a"), make_record(1, 1, "new"))
        )


def test_all_operations_use_configured_jdbc_driver(spark, database):
    bad_driver_db = with_config_overrides(database, driver="made.up.Jdbc")
    facts_df = charged(spark, make_record(1, 1, "a"))
    with patch.object(Database, "_holds", return_value=False):
        for operation in (
            bad_driver_db.has_facts,
            bad_driver_db.report,
            bad_driver_db.read_facts,
            lambda: bad_driver_db.append_facts(facts_df),
        ):
            with pytest.raises(Exception, match="ClassNotFoundException: made.up.Jdbc"):
                operation()
    with pytest.raises(
        Exception, match="ClassNotFoundException: org.postgresql.Driver"
    ):
        Database(spark, DatabaseConfig("jdbc:postgresql://db.example/billing")).report()


def test_append_report_and_extract_run_as_standalone_commands(
    spark, warehouse, tmp_path, capsys
):
    inbox = examples.write_inbox(tmp_path / "inbox", {1: ["z,2024,Oficial,,12300"]})
    with embedded_database(spark) as db:
        main(["append-database", inbox, warehouse.folder.path, db.config.url])
        capsys.readouterr()
        main(["report-database", db.config.url, "--jdbc-driver", DRIVERS["derby"]])
        assert "123.0" in capsys.readouterr().out
        main(["extract", db.config.url, warehouse.folder.path])
    assert rows_of(warehouse.facts.read(), "id", "calculated_rate") == [("z", 123.0)]


def test_rejects_embedded_database_on_cluster(spark):
    with patch.object(spark.sparkContext, "master", "yarn"), pytest.raises(
        RuntimeError, match="cannot reach"
    ):
        with embedded_database(spark):
            pass


def test_full_refresh_writes_facts_to_database(database, warehouse, tmp_path):
    inbox = examples.write_inbox(tmp_path / "inbox", {1: ["z,2024,Oficial,,10000"]})
    assert full_refresh(inbox, warehouse, database=database).first().charge_sum == 100.0
    assert rows_of(database.query('SELECT "ID", "YEAR" FROM billing.facts')) == [
        ("z", 2024)
    ]
