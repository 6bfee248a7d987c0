"""Solve for the factor by which all of a year's tariffs must be scaled to reach a revenue target.

A row's charge increases only between the factor at which it exceeds its floor and the factor at which it
reaches its cap. Yearly revenue is therefore piecewise linear, with up to two breakpoints (``bend``) per row, and
can be solved without an iterative search. One scan aggregates the breakpoints on a grid to find the cell where
revenue reaches the target; a second sorts the breakpoints within that cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tariffmill.charging.charges import apply_cap_and_floor
from tariffmill.operators.lookups import materialize_lookup, null_safe_join
from tariffmill.operators.running import with_running_aggregates

_GRID_CELLS = 4096


def solve_factor_for_target(
    priced: DataFrame, target_ratio: float = 1.05, max_factor: float = 10.0
) -> DataFrame:
    """Return, per year in ``priced``, the smallest ``factor`` that yields ``target_ratio`` times the base revenue.

    The factor is null if ``max_factor`` misses the target. Rows with a negative or null raw charge are excluded.
    """
    breakpoints = _compute_breakpoints(priced, max_factor)
    target_cells = materialize_lookup(
        _find_target_cell_by_year(breakpoints, target_ratio, max_factor)
    )

    candidates = (
        null_safe_join(breakpoints, target_cells, ["charge_year", "cell"])
        .groupBy(
            "charge_year",
            "shortfall",
            "slope_before",
            "moment_before",
            "next_bend",
            "bend",
        )
        .agg(F.sum("slope").alias("slope"), F.sum("moment").alias("moment"))
    )
    candidates = with_running_aggregates(
        candidates,
        {"cell_slope": "slope", "cell_moment": "moment"},
        ["bend"],
        ["charge_year"],
    )
    slope = col("slope_before") + col("cell_slope")
    moment = col("moment_before") + col("cell_moment")
    is_below_target = _revenue_gain(col("bend"), slope, moment) < col("shortfall")
    crossing_factor = try_divide(col("shortfall") + moment, greatest(slope, lit(0)))
    # Revenue reaches the target after the last breakpoint below it, and no later than the next breakpoint.
    solutions = candidates.groupBy("charge_year").agg(
        least(
            max_by(crossing_factor, when(is_below_target, col("bend"))),
            F.min(when(is_below_target, col("next_bend")).otherwise(col("bend"))),
        ).alias("solution")
    )
    return solutions.join(target_cells, "charge_year", "right").select(
        "charge_year",
        "row_count",
        "base_revenue",
        (target_ratio * col("base_revenue")).alias("target_revenue"),
        when(col("shortfall") <= 0, 1.0).otherwise(col("solution")).alias("factor"),
    )


def _revenue_gain(factor: Column, slope: Column, moment: Column) -> Column:
    """Return the gain over base revenue at ``factor``, given the cumulative slope and moment up to that point."""
    return slope * factor - moment


def _compute_breakpoints(priced: DataFrame, max_factor: float) -> DataFrame:
    """Emit two breakpoints per row, where its charge starts and stops increasing. The first holds the base charge."""
    raw = col("raw_charge")
    cap = col("cap_amount")
    floor = col("floor_amount")

    def clamp_factor(factor: Column) -> Column:
        return least(greatest(factor, lit(1.0)), lit(max_factor))

    def build_point(factor: Column, slope: Column, base: Column) -> Column:
        return struct(
            factor.alias("bend"),
            slope.alias("slope"),
            (slope * factor).alias("moment"),
            base.alias("base"),
        )

    cap_factor = coalesce(
        when(floor.isNotNull(), try_divide(cap, raw)), lit(max_factor)
    )
    start, stop = col("start"), col("stop")
    row_slope = when(start < stop, raw).otherwise(0.0)
    breakpoints = array(
        build_point(start, row_slope, apply_cap_and_floor(raw, cap, floor)),
        build_point(stop, -row_slope, lit(None).cast("double")),
    )
    return (
        priced.filter(col("charge_year").isNotNull() & (raw >= 0))
        .withColumns(
            {
                "start": clamp_factor(try_divide(floor, raw)),
                "stop": clamp_factor(cap_factor),
            }
        )
        .select("charge_year", inline(breakpoints))
        .withColumn("cell", F.floor(col("bend") * (_GRID_CELLS / max_factor)))
    )


def _find_target_cell_by_year(
    breakpoints: DataFrame, target_ratio: float, max_factor: float
) -> DataFrame:
    """Return each year's totals and the grid ``cell``, if any, containing the last breakpoint before the target."""
    year_window = Window.partitionBy("charge_year")
    ordered_window = year_window.orderBy("cell")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    base_revenue = F.sum("base").over(year_window)
    cells = (
        breakpoints.groupBy("charge_year", "cell")
        .agg(
            count("base").alias("rows"),
            F.min("bend").alias("first_bend"),
            *(F.sum(name).alias(name) for name in ("base", "slope", "moment")),
        )
        .withColumns(
            {
                "shortfall": target_ratio * base_revenue - base_revenue,
                "slope_before": zeroifnull(F.sum("slope").over(preceding_window)),
                "moment_before": zeroifnull(F.sum("moment").over(preceding_window)),
                "next_bend": lead("first_bend", default=max_factor).over(
                    ordered_window
                ),
            }
        )
    )
    gain = _revenue_gain(
        col("next_bend"),
        col("slope_before") + col("slope"),
        col("moment_before") + col("moment"),
    )
    candidate_cell = when(
        gain >= col("shortfall"),
        struct("cell", "slope_before", "moment_before", "next_bend"),
    )
    return (
        cells.groupBy("charge_year", "shortfall")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("base").alias("base_revenue"),
            F.min(candidate_cell).alias("deciding"),
        )
        .select("charge_year", "row_count", "base_revenue", "shortfall", "deciding.*")
    )
