"""JDBC access to a warehouse in a relational database that enforces its own constraints."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field, fields
from functools import partial
from importlib.resources import files
from itertools import pairwise
from math import ceil
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tariffmill.concurrency import run_concurrently
from tariffmill.schemas import FACT, INT, SECTOR, build_schema
from tariffmill.storage.scratch import materialise, scratch_scope

log = logging.getLogger(__name__)

DATABASE_CONF_PREFIX = "spark.tariffmill.database."
# The default JDBC driver class for each dialect that has DDL scripts.
DRIVERS = {
    "postgresql": "org.postgresql.Driver",
    "derby": "org.apache.derby.jdbc.EmbeddedDriver",
}

_DUPLICATE_KEY_MESSAGE = "duplicate key value"
_FETCH_SIZE = 10_000
# Ranges with fewer rows than this do not justify a separate connection.
_MIN_RANGE_SIZE = 10_000


@dataclass(frozen=True)
class DatabaseConfig:
    """Database connection settings and table names.

    ``driver`` is the JDBC driver class and defaults to the dialect's. Facts are transferred in id ranges of about
    ``range_rows`` rows, over at most ``connections`` concurrent connections, and inserted in batches of ``batch_size``.
    """

    url: str
    driver: str = ""
    user: str = ""
    password: str = field(default="", repr=False)
    schema: str = "consumptions"
    fact_table: str = "fact_consumptions"
    dimension_table: str = "dim_sectors"
    batch_size: int = 1000
    connections: int = 16
    range_rows: int = 100_000

    def __post_init__(self):
        if self.dialect not in DRIVERS:
            raise ValueError(
                f"the URL must start with one of: {', '.join(f'jdbc:{name}:' for name in DRIVERS)}"
            )
        for name in (self.schema, self.fact_table, self.dimension_table):
            if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
                raise ValueError(f"not a plain SQL name: {name!r}")
        if min(self.batch_size, self.connections, self.range_rows) < 1:
            raise ValueError(
                "batch_size, connections and range_rows must be at least 1"
            )

    @property
    def dialect(self) -> str:
        return self.url.removeprefix("jdbc:").partition(":")[0]

    @classmethod
    def from_settings(
        cls, settings: Mapping[str, str], **overrides: str | None
    ) -> DatabaseConfig:
        """Build a config from ``overrides``, falling back to the ``spark.tariffmill.database.<field>`` settings."""
        field_values = {
            option.name: int(value) if isinstance(option.default, int) else value
            for option in fields(cls)
            if (
                value := overrides.get(option.name)
                or settings.get(DATABASE_CONF_PREFIX + option.name)
            )
        }
        if "url" not in field_values:
            raise ValueError(
                f"set {DATABASE_CONF_PREFIX}url to the JDBC URL of the database"
            )
        return cls(**field_values)


class Database:
    """JDBC client for the dimension and fact tables in the database specified by ``config``."""

    def __init__(self, spark: SparkSession, config: DatabaseConfig):
        self.spark = spark
        self.config = config
        self.facts = f"{config.schema}.{config.fact_table}"
        self.dimension = f"{config.schema}.{config.dimension_table}"
        properties = {
            "driver": config.driver or DRIVERS[config.dialect],
            "user": config.user,
            "password": config.password,
        }
        self._access = {name: value for name, value in properties.items() if value}

    def create(self, sectors_df: DataFrame) -> None:
        """Create any missing tables with their constraints, and seed the dimension from ``sectors_df`` if it is empty."""
        ddl_steps = [
            (None, f"CREATE SCHEMA {self.config.schema}"),
            (
                self.config.dimension_table,
                self._script(f"{self.config.dialect}/create_dimension.sql"),
            ),
            (
                self.config.fact_table,
                self._script(f"{self.config.dialect}/create_facts.sql"),
            ),
        ]
        for table, script in ddl_steps:
            if not self._exists(table):
                self.execute(script)
        if not self._has_rows(self.dimension):
            self._insert(sectors_df.select(*SECTOR.names), self.dimension)

    def has_facts(self) -> bool:
        return self._has_rows(self.facts)

    def sectors(self) -> DataFrame:
        """Return a snapshot of the sector dimension."""
        return materialise(self.query(f"SELECT * FROM {self.dimension}").to(SECTOR))

    def replace_facts(self, facts_df: DataFrame) -> None:
        """Truncate the fact table, keeping its constraints, then call :meth:`append_facts`."""
        self.execute(f"TRUNCATE TABLE {self.facts}")
        self.append_facts(facts_df)

    def append_facts(self, facts_df: DataFrame) -> None:
        """Append the already materialised ``facts_df``, whose ids must not be in the table yet.

        Each id range is inserted in one transaction, sorted so that the primary key index fills page by page.
        A rejected write raises, and earlier ranges stay committed. A failed range is retried on its own. If the retry
        hits a duplicate key because a lost executor had just committed the range, it counts as successful.
        """
        df = facts_df.select(*FACT.names).withColumnRenamed("charge_year", "year")
        row_count, config = df.count(), self.config
        num_ranges = max(
            ceil(row_count / config.range_rows),
            min(config.connections, ceil(row_count / _MIN_RANGE_SIZE)),
            1,
        )
        with scratch_scope(self.spark) as scratch:
            staging_folder = scratch / "ranges"
            partitioned_df = df.repartitionByRange(num_ranges, "id")
            partitioned_df.withColumn("range", spark_partition_id()).write.parquet(
                staging_folder.path, partitionBy="range"
            )
            staged_df = self.spark.read.schema(
                build_schema(df.schema, range=INT)
            ).parquet(staging_folder.path)
            write_tasks = (
                partial(
                    self._send_range,
                    staged_df.filter(col("range") == range_id).drop("range"),
                    min_id,
                )
                for range_id, min_id in sorted(
                    staged_df.groupBy("range").agg(F.min("id")).collect()
                )
            )
            run_concurrently(self.spark, *write_tasks, at_once=config.connections)

    def read_facts(self, *columns: str) -> DataFrame:
        """Read the fact table, or only ``columns``, in parallel id ranges, using the warehouse's column names."""
        bound_rows = sorted(
            self.query(self._script("id_bounds.sql")).collect(),
            key=lambda row: row["PLACE"],
        )
        # Any id works as a partition bound, so skip those with a backslash, which a dialect might treat as an escape.
        bounds = [
            "'" + row["ID"].replace("'", "''") + "'"
            for row in bound_rows
            if "\\" not in row["ID"]
        ]
        predicates = [
            " AND ".join(
                f'"ID" {op} {bound}'
                for op, bound in ((">=", lower), ("<", upper))
                if bound
            )
            or "1 = 1"
            for lower, upper in pairwise([None, *bounds, None])
        ]
        properties = self._access | {"fetchsize": str(_FETCH_SIZE)}
        df = self.spark.read.jdbc(
            self.config.url, self.facts, predicates=predicates, properties=properties
        )
        typed_columns = (
            col(name).cast(FACT[name].dataType).alias(name)
            for name in columns or FACT.names
        )
        return (
            df.withColumnRenamed("YEAR", "charge_year")
            .select(*typed_columns)
            .coalesce(self.config.connections)
        )

    def report(self) -> DataFrame:
        """Return the charge report, computed in the database from the table's current contents."""
        return materialise(self.query(self._script("stored_report.sql")))

    def query(self, sql: str) -> DataFrame:
        """Read the result of a small SELECT query over a single connection."""
        return self.spark.read.jdbc(
            self.config.url, f"({sql}) AS result", properties=self._access
        )

    def execute(self, script: str) -> None:
        """Run the semicolon-separated statements in ``script`` in a single transaction."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in filter(str.strip, script.split(";")):
                statement.execute(sql)

    def _script(self, name: str) -> str:
        template = (
            files(__package__).joinpath(f"sql/{name}").read_text(encoding="utf-8")
        )
        return template.format(
            facts=self.facts,
            dimension=self.dimension,
            range_rows=self.config.range_rows,
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        """Insert ``df`` over a single connection, and therefore in a single transaction."""
        properties = self._access | {
            "batchsize": str(self.config.batch_size),
            "numPartitions": "1",
        }
        df.toDF(*map(str.upper, df.columns)).write.jdbc(
            self.config.url, table, "append", properties
        )

    def _send_range(self, range_df: DataFrame, min_id: str) -> None:
        """Insert one id range. The insert is atomic, so a newly present ``min_id`` proves the range was committed."""
        was_absent = not self._holds(min_id)
        try:
            self._insert(range_df.coalesce(1).sortWithinPartitions("id"), self.facts)
        except (Py4JJavaError, PySparkException) as error:
            if not (
                _DUPLICATE_KEY_MESSAGE in str(error)
                and was_absent
                and self._holds(min_id)
            ):
                raise
            log.warning("a range of %s was sent twice and is stored once", self.facts)

    def _holds(self, fact_id: str) -> bool:
        sql = f'SELECT "ID" FROM {self.facts} WHERE "ID" = ?'
        with self._transaction() as connection, closing(
            connection.prepareStatement(sql)
        ) as statement:
            statement.setString(1, fact_id)
            result_set = statement.executeQuery()
            # Some databases ignore trailing spaces in comparisons, so check for an exact match.
            return any(
                result_set.getString(1) == fact_id for _ in iter(result_set.next, False)
            )

    def _has_rows(self, table: str) -> bool:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            return statement.executeQuery(
                f"SELECT 1 FROM {table} FETCH FIRST ROW ONLY"
            ).next()

    def _exists(self, table: str | None) -> bool:
        """Return whether ``table`` exists in the schema, or whether the schema exists if ``table`` is None."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            schema = fold_case(self.config.schema)
            result_set = (
                metadata.getTables(None, schema, fold_case(table), None)
                if table
                else metadata.getSchemas(None, schema)
            )
            with closing(result_set):
                return result_set.next()

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a connection in a transaction. Uses Spark's JDBC connection factory so ``--jars`` drivers are found."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        properties = self.spark._jvm.PythonUtils.toScalaMap(self._access)
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.config.url, self.facts, properties
        )
        factory = jvm_sql.jdbc.JdbcDialects.get(
            self.config.url
        ).createConnectionFactory(options)
        with closing(factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database in the driver JVM, for local testing without a database server."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {DATABASE_CONF_PREFIX}url"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    try:
        yield Database(
            spark,
            DatabaseConfig.from_settings(spark.conf.getAll, url=f"{url};create=true"),
        )
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def configured_or_embedded_database(
    spark: SparkSession,
) -> AbstractContextManager[Database]:
    """Return a context manager for the database in the session config, falling back to :func:`embedded_database`."""
    if spark.conf.get(f"{DATABASE_CONF_PREFIX}url", None):
        return nullcontext(
            Database(spark, DatabaseConfig.from_settings(spark.conf.getAll))
        )
    return embedded_database(spark)
