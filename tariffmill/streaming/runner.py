"""Shared helpers for writing micro-batches and starting streaming queries."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tariffmill.storage.folder import Folder
from tariffmill.storage.scratch import scratch_scope
from tariffmill.storage.table import Table

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Tracking the row count metric would cost an extra read for every write.
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def with_rocksdb_state_store(stream_df: DataFrame) -> DataFrame:
    """Return ``stream_df`` with its state off-heap in RocksDB, unless the session already configures a provider.

    The provider is a session config, so the stream is rebound to a copy of the session to leave the caller's unchanged.
    """
    spark = stream_df.sparkSession
    stream_session = stream_df.sparkSession.newSession()
    inherited_conf = stream_session.conf.getAll
    for name, value in (_ROCKSDB_CONF | spark.conf.getAll).items():
        if inherited_conf.get(name) != value:
            try:
                stream_session.conf.set(name, value)
            except AnalysisException as error:
                # A reused session also lists startup configs, such as memory, that were set too late to take effect.
                if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise

    view_name = f"stream_{uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def foreach_micro_batch(
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, str], None],
    *tables_to_compact: Table,
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and a label that is stable across replays.

    ``tables_to_compact`` are the tables it appends to. They are compacted as needed so small files do not accumulate.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"stream-{query_id}-{batch_id}")
        for table in tables_to_compact:
            table.tidy()

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch)


def start(
    writer: DataStreamWriter, output_folder: Folder, interval: str | None
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint under ``output_folder``."""
    writer = writer.option("checkpointLocation", (output_folder / "_progress").path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
