"""Helpers for joining a large DataFrame to a lookup table that is usually, but not always, small."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tariffmill.storage.scratch import materialise

BROADCAST_BYTES_CONF_KEY = "spark.tariffmill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_CELL_BYTES = 16

# Files this many times smaller than the broadcast threshold, such as the rule sheets, do not need a sizing job.
_NEGLIGIBLE_SIZE_DIVISOR = 1024
# Files up to this multiple of the broadcast threshold are cheaper to shuffle than to prefilter.
_CHEAP_SHUFFLE_FACTOR = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits within ``spark.tariffmill.broadcastBytes`` in memory. Assumes a flat schema."""
    threshold = _get_broadcast_threshold(df)
    if _estimate_size_bytes(df) * _NEGLIGIBLE_SIZE_DIVISOR < threshold:
        return True
    size_exprs = [
        F.sum(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_count, *text_bytes = df.agg(count("*"), *size_exprs).first()
    return (
        row_count * len(df.columns) * _CELL_BYTES + sum(filter(None, text_bytes))
        <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if it is small enough. Otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def build_aggregated_lookup(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn`` to a materialized ``df``. A small input is aggregated in one task and broadcast."""
    return (
        broadcast(aggregate_fn(df.coalesce(1)))
        if fits_broadcast(df)
        else aggregate_fn(df)
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so its size is known before joining it to a large table, and broadcast it if small."""
    return broadcast_if_small(materialise(df))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side ``rows``, such as a file listing. Omitted trailing fields are null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def create_local_lookup(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame with :func:`create_local_df` and add a broadcast hint if it is small enough."""
    df = create_local_df(spark, rows, schema)
    size_bytes = sum(
        _CELL_BYTES + (len(cell.encode()) if isinstance(cell, str) else 0)
        for row in rows
        for cell in row
    )
    return broadcast(df) if size_bytes <= _get_broadcast_threshold(df) else df


def find_existing_values(df: DataFrame, column: str, values: Sequence) -> set:
    """Return the subset of ``values`` present in ``column`` of ``df``."""
    if not values:
        return set()
    values_df = create_local_lookup(
        df.sparkSession, [(value,) for value in values], df.select(column).schema
    )
    return set(
        df.select(column)
        .join(values_df, column, "left_semi")
        .distinct()
        .toArrow()[column]
        .to_pylist()
    )


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` treating nulls as equal, as ``groupBy`` does, and keep the key columns of ``df``.

    Also use this for keys that may be skewed. Adaptive query execution splits a skewed join only if no downstream
    operator relies on its output partitioning, and none can rely on that of a null-safe join.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Prefilter a large ``df`` to reduce the shuffle in a later join with ``keys_df``.

    Every row whose key is in ``keys_df`` is kept. Filtering is skipped if ``df`` is cheap to shuffle anyway or
    if there are too many keys to broadcast.
    """
    return split_by_keys(df, keys_df, key_col)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows :func:`prefilter_by_keys` keeps and the rest (None if filtering is skipped)."""
    key_hash = xxhash64(key_col)
    hashes_df = keys_df.select(key_hash.alias("_digest"))
    if _estimate_size_bytes(df) < _CHEAP_SHUFFLE_FACTOR * _get_broadcast_threshold(
        df
    ) or not fits_broadcast(hashes_df):
        return df, None
    matched_df, unmatched_df = (
        df.join(broadcast(hashes_df), key_hash == col("_digest"), how)
        for how in ("left_semi", "left_anti")
    )
    return matched_df, unmatched_df


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to choose a join strategy, derived from the source file sizes."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
