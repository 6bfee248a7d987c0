"""Tests for reports and fitted models, using cases small enough to verify by hand."""

import math
from datetime import datetime

import pytest

from tariffmill import schemas
from tariffmill.models.calibration import solve_factor_for_target
from tariffmill.models.trends import estimate_consumption, forecast_revenue
from tariffmill.reports.arrivals import summarize_late_arrivals
from tariffmill.reports.distribution import (
    sum_charges_by_decile,
    draw_monetary_unit_sample,
)
from tariffmill.reports.revenue import (
    decompose_yearly_growth,
    compute_rollup_totals,
    compute_yearly_growth,
)
from tests.examples import records
from tests.support import frame, rows_of


def make_fact(
    id: str,
    year: int | None,
    charge: float,
    consumption: float | None = 1.0,
    sector: int = 1,
) -> tuple:
    return id, year, sector, None, consumption, 1.0, charge


def facts(spark, *rows: tuple):
    return frame(spark, rows, schemas.FACT)


def test_monetary_unit_sample_selects_fact_covering_each_sampling_point(spark):
    # With a total of 800 cents, the four sampling points are 100, 300, 500 and 700.
    charges = {"a": 1.0, "b": 1.99, "c": -5.0, "d": 2.01, "e": 0.004, "f": 3.0}
    sample_df = draw_monetary_unit_sample(
        facts(spark, *(make_fact(id, 2024, charge) for id, charge in charges.items())),
        points=4,
    )
    assert rows_of(sample_df, "id", "running_cents", "hits") == [
        ("a", 100, 1),
        ("d", 500, 2),
        ("f", 800, 1),
    ]


def test_deciles_break_consumption_ties_by_id(spark):
    tied_df = facts(
        spark,
        make_fact("b", 2024, 30),
        make_fact("B", 2024, 10),
        make_fact("a", 2024, 20),
        make_fact("c", 2024, 40),
    )
    deciles = rows_of(sum_charges_by_decile(tied_df), "decile", "charge_share")
    assert deciles == [(3, 0.1), (5, 0.2), (8, 0.3), (10, 0.4)]


def test_rollup_distinguishes_null_year_from_subtotal(spark):
    totals_df = compute_rollup_totals(
        facts(spark, make_fact("a", None, 5), make_fact("b", 2024, 7))
    ).filter("charge_year IS NULL")
    assert rows_of(totals_df, "grain", "charge_sum") == [
        ("sector", 5),
        ("stratum", 5),
        ("total", 12),
        ("year", 5),
    ]


def test_growth_requires_nonzero_charges_in_previous_calendar_year(spark):
    totals_by_year = {2020: 10, 2021: 0, 2022: 30, 2024: 40, 2025: 60}
    growth_df = compute_yearly_growth(
        facts(
            spark,
            *(make_fact("a", year, charge) for year, charge in totals_by_year.items())
        )
    )
    assert rows_of(
        growth_df, "charge_year", "previous_sum", "growth_factor", "running_sum"
    ) == [
        (2020, None, None, 10),
        (2021, 10, 0, 10),
        (2022, 0, None, 40),
        (2024, None, None, 80),
        (2025, 40, 1.5, 140),
    ]


def test_growth_is_decomposed_into_count_usage_and_price_effects(spark):
    facts_df = facts(
        spark,
        make_fact("a", 2023, 10, 1000),
        make_fact("b", 2024, 30, 1500),
        make_fact("c", 2024, 30, 1500),
    )
    assert rows_of(decompose_yearly_growth(facts_df)) == [(1, 2024, 10, 10, 10, 30, 60)]


def test_record_is_out_of_order_only_if_higher_numbered_file_arrived_strictly_earlier(
    spark,
):
    files_and_days = [(1, 5), (2, 9), (3, 5), (3, 7)]
    input_rows = [
        ("a", 2020 + file, "Oficial", None, 1.0, file, day, datetime(2024, 1, day))
        for file, day in files_and_days
    ]
    late_arrivals_df = summarize_late_arrivals(records(spark, *input_rows))
    assert rows_of(late_arrivals_df, "charge_year", "years_late", "overtaken") == [
        (2021, 3, 0),
        (2022, 2, 1),
        (2023, 1, 0),
    ]


def test_tariff_factor_accounts_for_caps_and_floors(spark):
    cases_by_year = {
        # Without a floor the cap is ignored.
        2020: ([(100, 50, None)], 1.5),
        # Revenue does not increase until the scaled charge exceeds its floor.
        2021: ([(50, None, 100)], 3.0),
        # The first row is capped, so it contributes only 20 of the required increase of 100.
        2022: ([(100, 120, 0), (100, None, 0)], 1.8),
        # The target is met exactly at the cap; the smallest factor that meets it is returned.
        2023: ([(100, 150, 0)], 1.5),
        2024: ([(100, 149, 0)], None),
        2025: ([(0, None, 0)], 1.0),
    }
    rows = [
        (year, *row)
        for year, (priced_rows, _) in cases_by_year.items()
        for row in priced_rows
    ]
    priced_df = frame(
        spark,
        rows,
        "charge_year int, raw_charge double, cap_amount double, floor_amount double",
    )
    factors = dict(
        rows_of(
            solve_factor_for_target(priced_df, target_ratio=1.5),
            "charge_year",
            "factor",
        )
    )
    assert factors == pytest.approx(
        {year: factor for year, (_, factor) in cases_by_year.items()}
    )


def test_single_year_group_uses_pooled_trend(spark):
    observed_rows = [
        make_fact("a", 2020, 0, 100),
        make_fact("b", 2021, 0, 200),
        make_fact("c", 2020, 0, math.pi, sector=2),
    ]
    rows_to_impute = [
        make_fact("x", 2022, 0, None, sector=2),
        make_fact("y", None, 0, None),
        make_fact("z", 2022, 0, None, sector=3),
    ]
    estimates = dict(
        rows_of(
            estimate_consumption(facts(spark, *observed_rows, *rows_to_impute)),
            "id",
            "estimated_consumption",
        )
    )
    assert estimates == pytest.approx({"x": 4 * math.pi, "y": None, "z": None})


def test_forecast_targets_year_after_latest_year_across_all_sectors(spark):
    facts_df = facts(
        spark,
        make_fact("a", 2018, 10),
        make_fact("b", 2020, 30),
        make_fact("c", 2023, 5, sector=2),
        make_fact("d", None, 99),
    )
    assert rows_of(forecast_revenue(facts_df)) == [
        (1, 2, 2024, 10, 70),
        (2, 1, 2024, None, None),
    ]
