"""Tests of data quality checks and reports on a small synthetic dataset, against hand-calculated results."""

from datetime import datetime

import pytest

from tariffmill.plans.catalogue import get_all_plans
from tariffmill.quality.rules import find_rule_problems
from tariffmill.reports.pricing import compute_precision_drift
from tariffmill.warehouse.store import create_standard_sectors
from tests import examples
from tests.support import in_order, rows_of, write_dataset

SECTORS = [(1, "Comercial"), (3, "Oficial"), (6, "Residencial"), (9, "x" * 256)]
TARIFFS = [
    ("Comercial", None, "2%"),
    ("Oficial", None, "1%"),
    ("Residencial", "1", "0%"),
    ("Residencial", "6", "2%"),
]
CAPS = [("2024", "Comercial", "500")]
FLOORS = [("2024", "25")]

SOURCE_ROWS = [
    ("a", 2024, "Oficial", None, 10_000.0, 1, 1),  # 100
    ("b", 2024, "Comercial", None, 50_000.0, 1, 2),  # 1000, capped at 500
    ("c", 2024, "Residencial", 1, 700.0, 1, 3),  # 0, floored at 25
    ("a", 2024, "Oficial", None, 10_000.0, 2, 1),  # duplicate record
    ("b", 2024, "Comercial", None, 20_000.0, 2, 2),  # a correction to 400
    (" A", 2023, "Oficial", None, 3000.0, 2, 3),  # 30, in a year without a floor
    (
        None,
        2024,
        "residencial",
        6,
        5000.0,
        3,
        1,
    ),  # no sector; matches both residential tariffs: 25 and 100
    ("d", 2023, "Rural", None, None, 3, 2),  # no sector, tariff or charge
]
FACT_ROWS = [
    ("a", 2024, 3, None, 10_000.0, 1.0, 100.0),
    ("b", 2024, 1, None, 50_000.0, 2.0, 450.0),
    ("c", 2023, 6, 1, 1000.0, 0.0, 20.0),
    ("e", 2023, 6, 1, 3000.0, 1.0, 30.0),
    ("f", 2023, 6, 1, None, 1.0, 20.0),
    ("g", None, 7, None, -2000.0, 1.0, -20.0),
]
CSV_LINES = [
    (1, 1, 'ID,año,"consumo",nota'),
    (1, 2, "7,3000000000,1.5,"),
    (1, 3, "8,2024,2,"),
    (1, 4, "too,few"),
]

FACT_RULES = [
    "null_id",
    "repeated_id",
    "long_id",
    "null_sector",
    "unknown_sector",
    "null_rate",
    "null_charge",
]
VIOLATION_COUNTS = {
    ("charged", 9): dict(zip(FACT_RULES, [2, 2, 0, 3, 0, 1, 1])),
    ("stored", 6): dict(zip(FACT_RULES, [0, 0, 0, 0, 1, 0, 0])),
    ("dimension", 4): {"null_id": 0, "repeated_id": 0, "null_name": 0, "long_name": 1},
}

EXPECTED_RESULTS = {
    "constraint_summary": [
        (subject, rule, row_count, violation_count, violation_count == 0)
        for (subject, row_count), counts_by_rule in VIOLATION_COUNTS.items()
        for rule, violation_count in counts_by_rule.items()
    ],
    "rule_fanout": [(2024, "residencial", 6, 1, 2, 0, 1, 1)],
    "rule_coverage_gaps": [
        (2023, "Oficial", None, True, False, False, 1, 3000.0),
        (2023, "Rural", None, False, False, False, 1, None),
    ],
    "report_metric_lines": [
        (1, "row_count", 6.0),
        (2, "charge_avg", 100.0),
        (3, "charge_sum", 600.0),
        (4, "charge_min", -20.0),
        (5, "charge_max", 450.0),
    ],
    "report_by_sector": [
        (1, "Comercial", 1, 450.0, 450.0, 450.0, 450.0, 0.75),
        (3, "Oficial", 1, 100.0, 100.0, 100.0, 100.0, 100 / 600),
        (6, "Residencial", 3, 70 / 3, 70.0, 20.0, 30.0, 70 / 600),
        (9, "x" * 256, 0, None, None, None, None, None),
    ],
    "stratum_burden": [(2023, 1, 2, 4000.0, 50.0, 0.75, 1.25, 1.5)],
    "top_charges": [
        (None, 7, 1, "g", -2000.0, -20.0),
        (2023, 6, 1, "e", 3000.0, 30.0),
        (2023, 6, 2, "c", 1000.0, 20.0),
        (2023, 6, 3, "f", None, 20.0),
        (2024, 1, 1, "b", 50_000.0, 450.0),
        (2024, 3, 1, "a", 10_000.0, 100.0),
    ],
    "cap_floor_effects": [
        (2023, None, "no_charge", 1, 0.0, 0.0, 0.0),
        (2023, 3, "plain", 1, 30.0, 30.0, 0.0),
        (2024, None, "floored", 1, 0.0, 25.0, 25.0),
        (2024, None, "plain", 1, 100.0, 100.0, 0.0),
        (2024, 1, "capped", 1, 1000.0, 500.0, -500.0),
        (2024, 1, "plain", 1, 400.0, 400.0, 0.0),
        (2024, 3, "plain", 2, 200.0, 200.0, 0.0),
        (2024, 6, "floored", 1, 0.0, 25.0, 25.0),
    ],
    "reconcile_fact_rows": [
        (" A", "not_stored", None, 30.0, None),
        ("b", "charge_differs", "calculated_rate", 500.0, 450.0),
        ("c", "record_differs", "charge_year,consumption,calculated_rate", 25.0, 20.0),
        ("e", "not_expected", None, None, 30.0),
        ("f", "not_expected", None, None, 20.0),
        ("g", "not_expected", None, None, -20.0),
    ],
    "id_spelling_variants": [("a", 2, 3, 1, 2)],
    "orphan_categories": [
        ("Rural", 1, 1, None, None),
        ("residencial", 1, 1, 5000.0, 6),
    ],
    "file_corrections": [(2, 1, 1, 1, -30_000.0)],
    "profile_consumptions": [
        ("id", 8, 1, 5, None, None, 1, 2),
        ("anio", 8, 0, 2, 2023.0, 2024.0, None, None),
        ("destino", 8, 0, 5, None, None, 5, 11),
        ("estrato", 8, 6, 2, 1.0, 6.0, None, None),
        ("consumo", 8, 1, 6, 700.0, 50_000.0, None, None),
    ],
    "infer_file_schemas": [
        (1, 1, "ID", 2, "int", True),
        (1, 2, "año", 2, "bigint", False),
        (1, 3, "consumo", 2, "double", True),
        (1, 4, "nota", 0, "string", False),
    ],
    "recover_applied_rules": [
        ("tariff", None, 1, None, 2.0, 1, 1, 2.0, 2.0),
        ("tariff", None, 3, None, 1.0, 1, 1, 1.0, 1.0),
        ("tariff", None, 6, 1, 1.0, 3, 2, 0.0, 1.0),
        ("tariff", None, 7, None, 1.0, 1, 1, 1.0, 1.0),
        ("cap", 2024, 1, None, 450.0, 1, 1, 450.0, 450.0),
        ("floor", 2023, None, None, 20.0, 2, 2, 20.0, 20.0),
    ],
}


@pytest.fixture(scope="module")
def tiny_data(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("tiny"),
        consumptions=[(*row, datetime(2025, 1, 1)) for row in SOURCE_ROWS],
        inbox_lines=CSV_LINES,
        fact_consumptions=FACT_ROWS,
        dim_sectors=SECTORS,
        tariff_rates=TARIFFS,
        charge_caps=CAPS,
        charge_floors=FLOORS,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_plan_matches_hand_calculated_results(spark, tiny_data, name):
    assert rows_of(get_all_plans()[name](spark, tiny_data)) == in_order(
        EXPECTED_RESULTS[name]
    )


def test_detects_all_rule_sheet_problems(spark):
    tariffs = [
        ("Oficial", None, "1%"),
        ("OFICIAL", "3", "much"),
        ("Residencial", None, "1%"),
        ("Rural", None, "1%"),
    ]
    caps = [
        ("2023", "Oficial", "10"),
        ("2024", "Oficial", "99"),
        ("2023", "comercial", "50"),
        ("2023", "Otros", "20"),
    ]
    rules = examples.rules(
        spark, tariffs, caps, floors=[("2023", "20"), ("2024", "?"), (None, "5")]
    )
    assert rows_of(find_rule_problems(rules, create_standard_sectors(spark))) == [
        ("cap", 2023, "Oficial", None, "cap_below_floor", 1),
        ("cap", 2023, "comercial", None, "unknown_category", 1),
        ("cap", 2024, "Oficial", None, "cap_without_floor", 1),
        ("floor", None, None, None, "missing_key", 1),
        ("floor", 2024, None, None, "unreadable_amount", 1),
        ("tariff", None, "oficial", None, "repeated_key", 2),
        ("tariff", None, "oficial", None, "unreadable_amount", 1),
        ("tariff", None, "residencial", None, "missing_key", 1),
        ("tariff", None, "rural", None, "unknown_category", 1),
    ]


def test_precision_drift_is_in_cents_and_null_on_int64_overflow(spark):
    # As 32-bit floats, 16,777,217 and 16,777,219 round to 16,777,216 and 16,777,220.
    floors = [
        ("2021", "16.777.217"),
        ("2021", "16.777.219"),
        ("2022", "25"),
        ("2023", "25"),
        ("2024", "25"),
    ]
    # The very large amounts overflow the decimal type, so the decimal calculation falls back to the floor.
    amounts = [
        (2021, 1.0),
        (2022, 1e20),
        (2022, 1e4),
        (2023, 1e300),
        (2023, 1e4),
        (2024, 5e18),
        (2024, 5e18),
    ]
    records_df = examples.records(
        spark, *(("a", year, "Oficial", None, amount, 1, 1) for year, amount in amounts)
    )
    assert rows_of(
        compute_precision_drift(
            records_df,
            examples.rules(spark, floors=floors),
            create_standard_sectors(spark),
        )
    ) == [
        (2021, 3, 2, 2, 0, 200, 100),
        (2022, 3, 2, 1, None, None, None),
        (2023, 3, 2, 1, None, None, None),
        (2024, 3, 2, 2, None, None, 5 * 10**18 - 2500),
    ]
