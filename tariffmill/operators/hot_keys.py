"""Single-shuffle per-key operations that avoid sending a hot key (such as a placeholder id) to one task.

Hot keys are detected from a small sample, much as Spark picks range bounds for a sort. The sample only affects
partitioning: every row is processed, and results do not depend on which rows were sampled.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tariffmill.operators.lookups import (
    materialize_lookup,
    fits_broadcast,
    null_safe_join,
    create_local_df,
)
from tariffmill.schemas import LONG, build_schema

SAMPLE_FRACTION_CONF_KEY = "spark.tariffmill.hotKeySampleFraction"
_DEFAULT_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_COUNT = 10
_MAX_HOT_KEYS = 10_000

FIRST, TAKEN, REPEAT = "first", "taken", "repeat"


def split_hot_keys(df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows whose key fits in one task and rows with a hot key (None if no key is hot)."""
    hot_hashes = [
        key_hash
        for (key_hash,) in _find_hot_key_hashes(
            df.sample(_get_sample_fraction(df), seed=0), key_col
        ).collect()
    ]
    if not hot_hashes:
        return df, None
    is_hot = xxhash64(key_col).isin(hot_hashes)
    return df.filter(~is_hot), df.filter(is_hot)


def prefilter_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Filter ``df`` to duplicate candidates, keeping every row whose key occurs more than once."""
    regular_df, hot_df = split_hot_keys(df, key_col)
    counted_df = regular_df.withColumn(
        "_rows", F.count("*").over(Window.partitionBy(key_col))
    )
    duplicates_df = counted_df.filter(col("_rows") > 1).drop("_rows")
    return duplicates_df if hot_df is None else duplicates_df.unionByName(hot_df)


def with_min_per_key(df: DataFrame, key_col: str, value: Column | str) -> DataFrame:
    """Add a ``lowest`` column with the minimum ``value`` for each row's key."""
    regular_df, hot_df = split_hot_keys(df, key_col)
    result_df = regular_df.withColumn(
        "lowest", F.min(value).over(Window.partitionBy(key_col))
    )
    if hot_df is None:
        return result_df
    return result_df.unionByName(
        null_safe_join(
            hot_df,
            materialize_lookup(
                hot_df.groupBy(key_col).agg(F.min(value).alias("lowest"))
            ),
            [key_col],
        )
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left :func:`~tariffmill.operators.lookups.null_safe_join` with a materialized lookup of any size.

    ``lookup_df`` is broadcast if it is small enough. Otherwise each hot key's rows are spread over a proportional
    number of buckets by hashing the ``salt`` columns, and its lookup rows are replicated to each bucket.
    The join keys must have the same types on both sides.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), join_keys, how)
    key_struct = struct(*join_keys)
    hot_keys_df = broadcast(_allocate_salt_buckets(df, key_struct))
    num_buckets = coalesce("_lanes", lit(1))

    def with_salt_bucket(side_df: DataFrame, bucket: Column) -> DataFrame:
        return side_df.join(
            hot_keys_df, xxhash64(key_struct) == col("_digest"), "left"
        ).select(*side_df.columns, bucket.alias("_lane"))

    salted_df = with_salt_bucket(df, pmod(xxhash64(*salt), num_buckets))
    replicated_df = with_salt_bucket(
        lookup_df, explode(sequence(lit(0), num_buckets - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*join_keys, "_lane"], how).drop(
        "_lane"
    )


def mark_duplicates(
    df: DataFrame,
    key_col: str,
    is_eligible: Column,
    order_by: Sequence[str],
    tie_breakers: Sequence[str] = (),
    taken: DataFrame | None = None,
) -> DataFrame:
    """Add a ``standing`` column: ``first`` for each key's earliest eligible row, ``repeat`` for its other eligible rows.

    Rows are sorted by ``order_by``, which should be nearly unique, then by ``tie_breakers``. If a key already exists
    in ``taken``, its earliest row is marked ``taken`` instead. Eligible rows must have a short key and no nulls in
    ``order_by``.
    """
    salted_df = _with_salt(
        df.withColumns({"_competes": is_eligible, "_is_holder": lit(False)}),
        key_col,
        order_by,
    )
    if taken is not None:
        existing_keys_df = taken.select(key_col, lit(True).alias("_is_holder"))
        salted_df = salted_df.unionByName(existing_keys_df, allowMissingColumns=True)

    # An existing key's marker row has null salt and sort columns, so it sorts just before that key's earliest row.
    previous_is_existing = lag("_is_holder").over(
        Window.partitionBy(key_col, "_lane").orderBy(*order_by, *tie_breakers)
    )
    duplicate_status = (
        when(~col("_competes"), None)
        .when(col("_lane").isNotNull(), REPEAT)
        .when(previous_is_existing.isNull(), FIRST)
        .when(previous_is_existing, TAKEN)
        .otherwise(REPEAT)
    )
    return (
        salted_df.withColumn("standing", duplicate_status)
        .filter(~col("_is_holder"))
        .select(*df.columns, "standing")
    )


def _with_salt(df: DataFrame, key_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add a salt, ``_lane``, to rows that cannot be first for their key and so need not be co-located.

    These are the ineligible rows and the rows that sort after a sampled eligible row with the same hot key.
    For a hot key, only the rows up to its earliest sampled row stay unsalted, about a thousand.
    """
    salt = xxhash64(*order_by)
    position = struct(*order_by)
    # Sample by a hash of the sort columns so Spark can filter at the scan, before anything else is computed.
    sample_df = df.filter(F.abs(salt / 2.0**63) <= _get_sample_fraction(df)).filter(
        "_competes"
    )
    hot_keys_df = _find_hot_key_hashes(
        sample_df,
        key_col,
        F.min(struct(position.alias("position"), key_col)).alias("_earliest"),
    )
    is_after_earliest = (col(key_col) == col("_earliest")[key_col]) & (
        position > col("_earliest.position")
    )
    return (
        df.join(broadcast(hot_keys_df), xxhash64(key_col) == col("_digest"), "left")
        .withColumn("_lane", when(~col("_competes") | is_after_earliest, salt))
        .drop("_digest", "_earliest")
    )


def _get_sample_fraction(df: DataFrame) -> float:
    return float(
        df.sparkSession.conf.get(
            SAMPLE_FRACTION_CONF_KEY, str(_DEFAULT_SAMPLE_FRACTION)
        )
    )


def _allocate_salt_buckets(df: DataFrame, key_col: Column) -> DataFrame:
    """Return each hot key's salt bucket count, ``_lanes``, dividing the shuffle partitions by sampled row count."""
    key_counts = _find_hot_key_hashes(
        df.sample(_get_sample_fraction(df), seed=0), key_col, F.count("*")
    ).collect()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = sum(count for _, count in key_counts)
    bucket_counts = [
        (key_hash, ceil(num_partitions * count / total))
        for key_hash, count in key_counts
    ]
    return create_local_df(
        df.sparkSession, bucket_counts, build_schema(_digest=LONG, _lanes=LONG)
    )


def _find_hot_key_hashes(
    sample_df: DataFrame, key_col: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the hashes of up to 10,000 hot keys. Any other key has under about 10,000 rows or 0.01% of all rows."""
    return (
        sample_df.groupBy(xxhash64(key_col).alias("_digest"))
        .agg(F.count("*").alias("_sightings"), *aggregates)
        .filter(col("_sightings") >= _MIN_SAMPLE_COUNT)
        .orderBy(desc("_sightings"))
        .limit(_MAX_HOT_KEYS)
        .drop("_sightings")
    )
