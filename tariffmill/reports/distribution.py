"""Charge distribution reports: top charges, quantiles, concentration and audit sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    inline,
    lit,
    percentile_approx,
    row_number,
)

from tariffmill.functions.numbers import floor_div, ceil_div
from tariffmill.operators.ranks import (
    compute_band_totals,
    nearest_rank,
    number_band,
    rank_in_bands,
    filter_to_bands,
    text_band,
    get_values_at_ranks,
)
from tariffmill.reports.revenue import safe_ratio
from tariffmill.storage.scratch import materialise

_YEAR = ["charge_year"]
_YEAR_AND_SECTOR = ["charge_year", "sector_id"]


def get_top_charges(facts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` largest charges per year and sector, breaking ties by consumption and then id.

    Spark applies the rank limit in each task before the shuffle, so a full group is never shuffled to one task.
    """
    sort_order = [desc("calculated_rate"), desc_nulls_last("consumption"), "id"]
    rank = row_number().over(Window.partitionBy(*_YEAR_AND_SECTOR).orderBy(*sort_order))
    ranked = facts.select(
        *_YEAR_AND_SECTOR, rank.alias("place"), "id", "consumption", "calculated_rate"
    )
    return ranked.filter(col("place") <= top_n)


def compute_exact_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute nearest-rank charge percentiles (``p05``, ``p25``, ...) per year and sector, without interpolation."""
    rank_fns = {f"p{pct:02d}": nearest_rank(pct) for pct in percentiles}
    return get_values_at_ranks(facts, _YEAR_AND_SECTOR, "calculated_rate", rank_fns)


def compute_approx_quantiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate charge quantiles per sector and overall (null sector) in one scan, using mergeable sketches."""
    quantiles = percentile_approx(
        "calculated_rate", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    sector_quantiles = facts.rollup("sector_id").agg(
        count("*").alias("row_count"), quantiles.alias("charge")
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "charge")
    return sector_quantiles.select("sector_id", "row_count", inline(pairs)).select(
        "sector_id", "pct", "row_count", "charge"
    )


def sum_charges_by_decile(facts: DataFrame) -> DataFrame:
    """Sum each year's charges by exact consumption decile, from lowest to highest consumption.

    Consumption bands that fall within one decile are aggregated directly; only the bands that span a decile
    boundary (at most nine per year) are sorted.
    """

    def to_decile(rank: Column) -> Column:
        return ceil_div(10 * rank, col("total")).cast("int")

    aggregates = [
        F.sum("row_count").alias("row_count"),
        F.min("consumption_min").alias("consumption_min"),
        F.max("consumption_max").alias("consumption_max"),
        F.sum("charge_sum").alias("charge_sum"),
    ]
    banded = facts.filter(
        col("charge_year").isNotNull() & col("consumption").isNotNull()
    ).select(
        "charge_year",
        "id",
        number_band("consumption"),
        lit(1).alias("row_count"),
        col("consumption").alias("consumption_min"),
        col("consumption").alias("consumption_max"),
        col("calculated_rate").alias("charge_sum"),
    )
    bands = materialise(compute_band_totals(banded, _YEAR, lit(1), *aggregates))
    spans_boundary = to_decile(col("before") + 1) != to_decile(col("through"))
    ranked = rank_in_bands(
        filter_to_bands(banded, bands.filter(spans_boundary), _YEAR),
        _YEAR,
        ["consumption_min", "id"],
        lit(1),
    )

    year_window = Window.partitionBy("charge_year")
    return (
        bands.filter(~spans_boundary)
        .unionByName(ranked.drop("id"))
        .groupBy("charge_year", to_decile(col("through")).alias("decile"))
        .agg(*aggregates)
        .withColumn(
            "charge_share",
            safe_ratio(col("charge_sum"), F.sum("charge_sum").over(year_window)),
        )
        .withColumn(
            "cumulative_share",
            F.sum("charge_share").over(year_window.orderBy("decile")),
        )
    )


def draw_monetary_unit_sample(facts: DataFrame, points: int = 200) -> DataFrame:
    """Draw a deterministic audit sample, weighted by charge amount.

    Each year's positive charges are accumulated in cents in id order. The cumulative total is sampled at
    ``points`` evenly spaced points, starting at half the sampling interval. ``hits`` is the number of points
    that fall within a fact's range.
    """

    def count_points_up_to(cents_col: str) -> Column:
        return floor_div(2 * points * col(cents_col) + col("total"), 2 * col("total"))

    # Use decimals because a year's total cents multiplied by the number of points can overflow 64 bits.
    weight = col("cents").cast("decimal(20,0)")
    hits = count_points_up_to("through") - count_points_up_to("before")
    cents = floor(col("calculated_rate") * 100 + 0.5)
    population = facts.select(
        "id",
        *_YEAR_AND_SECTOR,
        "calculated_rate",
        cents.alias("cents"),
        text_band("id"),
    )
    population = population.filter(col("cents") >= 1)

    candidates = filter_to_bands(
        population,
        compute_band_totals(population, _YEAR, weight).filter(hits > 0),
        _YEAR,
    )
    return (
        rank_in_bands(candidates, _YEAR, ["id"], weight)
        .filter(hits > 0)
        .select(
            "id",
            *_YEAR_AND_SECTOR,
            "calculated_rate",
            col("through").try_cast("long").alias("running_cents"),
            hits.cast("int").alias("hits"),
        )
    )
