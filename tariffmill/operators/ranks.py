"""Exact ranks and quantiles for groups of any size, without a full sort of each group.

The first scan builds a histogram over ordered value ranges (*bands*) to find the few that contain the target
ranks. The second scan sorts only the rows in those bands, distributed over as many tasks as needed.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    encode,
    floor,
    lit,
    log1p,
    signum,
    substring,
    when,
)

from tariffmill.functions.numbers import ceil_div
from tariffmill.operators.lookups import materialize_lookup, null_safe_join
from tariffmill.operators.running import with_running_aggregates

Position = Callable[[Column], Column]


def number_band(value: Column | str) -> Column:
    """Map ``value`` to an order-preserving log-scale band about 1 percent wide. All doubles fit in 182,000 bands."""
    return (signum(value) * floor(log1p(F.abs(value)) * 128) + 0.0).alias("band")


def text_band(text: Column | str) -> Column:
    """Map ``text`` to a prefix band that preserves code point order. All strings fit in a few million bands.

    Bands only narrow the search. Rows within a band are sorted by the full string.
    """
    return substring(encode(text, "UTF-8"), 1, 3).alias("band")


def compute_band_totals(
    df: DataFrame, group_cols: Sequence[str], weight: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per group and ``band`` with its cumulative weights and the group's ``total``.

    ``before`` excludes the band and ``through`` includes it. The windows process one row per band, regardless
    of group size.
    """
    group_window = Window.partitionBy(*group_cols)
    running_weight = F.sum("_weight").over(group_window.orderBy("band"))
    return (
        df.groupBy(*group_cols, "band")
        .agg(F.sum(weight).alias("_weight"), *aggregates)
        .withColumns(
            {
                "before": running_weight - col("_weight"),
                "through": running_weight,
                "total": F.sum("_weight").over(group_window),
            }
        )
        .drop("_weight")
    )


def filter_to_bands(
    df: DataFrame, bands_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to ``bands_df``, a subset of :func:`compute_band_totals` output, adding ``before`` and ``total``."""
    return null_safe_join(
        df,
        materialize_lookup(bands_df.select(*group_cols, "band", "before", "total")),
        [*group_cols, "band"],
    )


def rank_in_bands(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Compute the group's cumulative weight ``before`` and ``through`` each row returned by :func:`filter_to_bands`."""
    ranked_df = with_running_aggregates(
        df.withColumn("_weight", weight),
        {"_in_band": "_weight"},
        order_by,
        [*group_cols, "band"],
    )
    running_weight = col("before") + col("_in_band")
    return ranked_df.withColumns(
        {"through": running_weight, "before": running_weight - col("_weight")}
    ).drop("_weight", "_in_band")


def nearest_rank(percentile: int) -> Position:
    """Return a function mapping group size n to the nearest rank, ``ceil(percentile * n / 100)``."""
    return lambda group_size: ceil_div(group_size * percentile, 100)


def get_values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    rank_fns: Mapping[str, Position],
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per group with its ``row_count`` and the ``value`` at each rank named in ``rank_fns``.

    Each function maps the group size to a 1-based rank. ``value`` must be non-null. Groups with fewer than
    ``min_rows`` rows are omitted.
    """
    rank_conditions = {
        name: rank_fn(col("total")).between(col("before") + 1, col("through"))
        for name, rank_fn in rank_fns.items()
    }
    banded_df = df.select(*group_cols, value, number_band(value))
    target_bands_df = compute_band_totals(banded_df, group_cols, lit(1)).filter(
        (col("total") >= min_rows) & reduce(or_, rank_conditions.values())
    )
    # Pre-aggregate by value so that any number of tied rows collapses to one.
    value_counts_df = (
        filter_to_bands(banded_df, target_bands_df, group_cols)
        .groupBy(*group_cols, "band", "before", "total", value)
        .count()
    )
    return (
        rank_in_bands(value_counts_df, group_cols, [value], col("count"))
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("row_count"),
            *(
                F.max(when(contains_rank, col(value))).alias(name)
                for name, contains_rank in rank_conditions.items()
            ),
        )
    )
