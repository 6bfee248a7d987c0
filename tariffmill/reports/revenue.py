"""Revenue reports by year, sector and stratum."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    get,
    grouping_id,
    lag,
    lit,
    when,
)

from tariffmill.charging.rules import RESIDENTIAL
from tariffmill.functions.numbers import floor_div, ceil_div
from tariffmill.operators.lookups import broadcast_if_small, null_safe_join
from tariffmill.operators.ranks import get_values_at_ranks

_HALF_A_CENT = 0.005


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is less than half a cent."""
    return when(denominator >= _HALF_A_CENT, numerator / denominator)


def compute_rollup_totals(facts: DataFrame) -> DataFrame:
    """Roll up totals by year, sector and stratum. ``grain`` distinguishes subtotal rows from null keys."""
    keys = ["charge_year", "sector_id", "stratum"]
    # Pre-aggregate at the finest grain so the rollup does not expand every fact row once per grouping set.
    base_totals = facts.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.sum("consumption").alias("consumption_sum"),
        F.sum("calculated_rate").alias("charge_sum"),
    )
    metric_cols = base_totals.drop(*keys).columns
    # Add a zero-count row so the grand total appears even for an empty table.
    zero_row = facts.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("row_count")
    )
    grain = get(lit(["stratum", "sector", "year", "total"]), bit_count(grouping_id()))
    return (
        base_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in metric_cols))
        .filter((col("row_count") > 0) | (col("grain") == "total"))
        .select("grain", *keys, *metric_cols)
    )


def compute_yearly_totals(facts: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``row_count``, ``charge_sum`` and any extra ``aggregates`` per sector and year, excluding null years."""
    return (
        facts.filter(col("charge_year").isNotNull())
        .groupBy("sector_id", "charge_year")
        .agg(
            count("*").alias("row_count"),
            F.sum("calculated_rate").alias("charge_sum"),
            *aggregates
        )
    )


def compute_yearly_growth(facts: DataFrame) -> DataFrame:
    """Compute year-over-year growth and the running total of charges for each sector."""
    return (
        compute_yearly_totals(facts)
        .withColumn("previous_sum", _prior_year_value("charge_sum"))
        .withColumn("growth_factor", safe_ratio(col("charge_sum"), col("previous_sum")))
        .withColumn("running_sum", F.sum("charge_sum").over(_sector_year_window()))
    )


def decompose_yearly_growth(facts: DataFrame) -> DataFrame:
    """Decompose each sector's year-over-year change in charges into three additive components.

    ``volume_change`` comes from the number of facts, ``usage_change`` from the consumption per fact, and
    ``price_change`` from the charge per unit consumed. Only facts with positive consumption are included.
    """
    yearly_totals = compute_yearly_totals(
        facts.filter(col("consumption") > 0), F.sum("consumption").alias("consumed")
    )
    previous_sum = _prior_year_value("charge_sum")
    current_sum = col("charge_sum")
    volume_adjusted = previous_sum * col("row_count") / _prior_year_value("row_count")
    usage_adjusted = previous_sum * col("consumed") / _prior_year_value("consumed")
    return yearly_totals.select(
        "sector_id",
        "charge_year",
        previous_sum.alias("previous_sum"),
        (volume_adjusted - previous_sum).alias("volume_change"),
        (usage_adjusted - volume_adjusted).alias("usage_change"),
        (current_sum - usage_adjusted).alias("price_change"),
        "charge_sum",
    ).dropna(subset="previous_sum")


def compute_effective_rates_by_stratum(
    facts: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Compare residential charges per unit consumed (overall and exact median) with the nominal tariff."""
    keys = ["charge_year", "stratum"]
    residential_sectors = broadcast_if_small(
        sectors.filter(col("sector_name") == RESIDENTIAL)
    )
    residential_facts = facts.filter(col("consumption") > 0).join(
        residential_sectors, "sector_id", "left_semi"
    )

    totals = residential_facts.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.sum("consumption").alias("consumption_sum"),
        F.sum("calculated_rate").alias("charge_sum"),
        (F.sum(col("rate") * col("consumption")) / F.sum("consumption")).alias(
            "nominal_rate"
        ),
        (100 * F.sum("calculated_rate") / F.sum("consumption")).alias("effective_rate"),
    )
    median_rank_fns = {
        "lower": lambda size: ceil_div(size, 2),
        "upper": lambda size: floor_div(size, 2) + 1,
    }
    unit_rates = residential_facts.withColumn(
        "own_rate", 100 * col("calculated_rate") / col("consumption")
    )
    medians = get_values_at_ranks(unit_rates, keys, "own_rate", median_rank_fns)
    medians = medians.select(
        *keys, ((col("lower") + col("upper")) / 2).alias("median_rate")
    )
    return null_safe_join(totals, medians, keys)


def _sector_year_window() -> WindowSpec:
    return Window.partitionBy("sector_id").orderBy("charge_year")


def _prior_year_value(metric_col: str) -> Column:
    """Return the prior year's value of a :func:`compute_yearly_totals` column, or null if that year is missing."""
    is_consecutive = lag("charge_year").over(_sector_year_window()) + 1 == col(
        "charge_year"
    )
    return when(is_consecutive, lag(metric_col).over(_sector_year_window()))
