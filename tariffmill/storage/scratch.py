"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tariffmill.storage.folder import Folder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may do without it."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    return Folder(spark, f"file://{tempfile.gettempdir()}")


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    scope = _scope.get()
    folder = ((scope or get_scratch_root(spark)) / f"tariffmill-{uuid4().hex}").create()
    if scope is None:
        folder._file_system.deleteOnExit(folder._location)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new folder for all intermediate results created inside the block, and delete it on exit."""
    folder = create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield folder
    finally:
        _scope.reset(token)
        folder._file_system.cancelDeleteOnExit(folder._location)
        folder._file_system.delete(folder._location, True)


class IterationCheckpointer:
    """Manage checkpoints for a loop where each iteration reads only the previous one. At most two are on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: Folder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Open a scratch scope for the next iteration, and delete the previous iteration's results on success."""
        folder = create_scratch_folder(self._spark)
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)
        previous, self._latest = self._latest, folder
        if previous is not None:
            previous._file_system.cancelDeleteOnExit(previous._location)
            previous._file_system.delete(previous._location, True)


def materialise(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they are computed once and their lineage is truncated.

    Unlike an RDD checkpoint, the Parquet copy supports column pruning and predicate pushdown in downstream reads.
    """
    spark = rows.sparkSession
    path = (create_scratch_folder(spark) / "rows").path
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of completed jobs' shuffle files. Spark only does so after a GC, by default every 30 minutes.

    Spark retains a reference to the most recent query, so a trivial query is run first to replace it.
    """
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()
