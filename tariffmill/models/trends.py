"""Least-squares models of yearly trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    log,
    regr_slope,
    regr_sxx,
    regr_sxy,
    try_divide,
    zeroifnull,
)

from tariffmill.functions.numbers import finite_or_null
from tariffmill.operators.lookups import broadcast_if_small, null_safe_join
from tariffmill.reports.revenue import compute_yearly_totals
from tariffmill.storage.scratch import materialise


def estimate_consumption(facts_df: DataFrame) -> DataFrame:
    """Impute consumption for fact rows where it is null.

    Log consumption is regressed on year, with an intercept per sector and stratum and one shared slope.
    The slope is the ratio of the groups' summed co-moments, so a single aggregation fits the model.
    """
    group_cols = ["sector_id", "stratum"]
    year = col("charge_year")
    log_consumption = log("consumption")
    moments_df = materialise(
        facts_df.filter((col("consumption") > 0) & year.isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("training_rows"),
            avg(year).alias("mean_year"),
            avg(log_consumption).alias("mean_level"),
            regr_sxy(log_consumption, year).alias("co_moment"),
            regr_sxx(log_consumption, year).alias("year_moment"),
        )
    )
    slope = (
        moments_df.agg(try_divide(F.sum("co_moment"), F.sum("year_moment"))).first()[0]
        or 0.0
    )
    fitted = col("mean_level") + slope * (year - col("mean_year"))
    return null_safe_join(
        facts_df.filter(col("consumption").isNull()),
        broadcast_if_small(moments_df),
        group_cols,
        "left",
    ).select(
        "id",
        "charge_year",
        *group_cols,
        zeroifnull("training_rows").alias("training_rows"),
        finite_or_null(exp(fitted)).alias("estimated_consumption"),
    )


def forecast_revenue(facts_df: DataFrame) -> DataFrame:
    """Extrapolate the linear trend of each sector's yearly charges to the year after the latest in the table."""
    trends_df = (
        compute_yearly_totals(facts_df)
        .groupBy("sector_id")
        .agg(
            count("*").alias("years_used"),
            F.max("charge_year").cast("long").alias("last_year"),
            regr_slope("charge_sum", "charge_year").alias("yearly_change"),
            avg("charge_year").alias("mean_year"),
            avg("charge_sum").alias("mean_sum"),
        )
    )
    # The unpartitioned window is safe because there is only one row per sector.
    forecast_year = F.max("last_year").over(Window.partitionBy()) + 1
    return trends_df.select(
        "sector_id",
        "years_used",
        forecast_year.alias("forecast_year"),
        "yearly_change",
        (
            col("mean_sum") + col("yearly_change") * (forecast_year - col("mean_year"))
        ).alias("forecast_sum"),
    )
