"""Test charges against values calculated by hand from the example rule sheets."""

from decimal import Decimal

import numpy as np
import pytest

from tariffmill.charging.charges import (
    charge,
    charge_with_decimals,
    charge_keeping_caps,
    charge_once,
    price_records,
)
from tariffmill.charging.editions import RuleEditionStore
from tariffmill.warehouse.store import create_standard_sectors
from tests import examples
from tests.support import in_order, rows_of

# Each case pairs an input (year, category, stratum, consumption) with its expected (sector, charge, outcome) rows.
CASES = {
    "ordinary": ((2024, "Comercial", None, 1e6), [(1, 17000.0, "plain")]),
    "capped": ((2024, "Comercial", None, 2e8), [(1, 1500000.0, "capped")]),
    "cap in a year without a floor": (
        (2025, "Comercial", None, 1e6),
        [(1, 17000.0, "cap_ignored")],
    ),
    "exactly the floor": ((2024, "Oficial", None, 2525.0), [(3, 25.25, "plain")]),
    "tariff of zero": ((2024, "Residencial", 1, 5e6), [(6, 25.25, "floored")]),
    "tariff of the stratum": ((2024, "Residencial", 6, 5e6), [(6, 100000.0, "plain")]),
    "stratum of a business": ((2024, "Oficial", 6, 5e6), [(3, 50000.0, "plain")]),
    "home without a stratum": (
        (2024, "Residencial", None, 5e6),
        [(6, 25.25, "floor_by_default")],
    ),
    "no reading": ((2023, "Oficial", None, None), [(3, 20.6, "floor_by_default")]),
    "refund under a floor": ((2023, "Oficial", None, -1e4), [(3, 20.6, "floored")]),
    "refund without a year": ((None, "Oficial", None, -100.5), [(3, -1.01, "plain")]),
    "unknown category": (
        (2024, "Rural", None, 5e6),
        [(None, 25.25, "floor_by_default")],
    ),
    "no category and no floor": ((2025, None, None, 5e6), [(None, None, "no_charge")]),
    "outer spaces": ((2024, " Comercial ", None, 1e6), [(1, 17000.0, "plain")]),
    "outer tab": (
        (2024, "Comercial\t", None, 1e6),
        [(None, 25.25, "floor_by_default")],
    ),
    "business in lower case": (
        (2024, "comercial", None, 2e8),
        [(None, 3400000.1, "plain")],
    ),
    "home in lower case": (
        (2024, "residencial", 1, 5e6),
        [(None, 25.25, "floored"), (None, 100000.0, "plain")],
    ),
}


@pytest.fixture(scope="module")
def records(spark):
    return examples.records(
        spark,
        *((name, *CASES[name][0], 1, line_no) for line_no, name in enumerate(CASES)),
    )


@pytest.fixture(scope="module")
def sectors(spark):
    return create_standard_sectors(spark)


def test_assigns_expected_sector_and_charge(records, rules, sectors):
    expected = [
        (name, sector, amount)
        for name, (_, rows) in CASES.items()
        for sector, amount, _ in rows
    ]
    assert rows_of(
        charge(records, rules, sectors), "id", "sector_id", "calculated_rate"
    ) == in_order(expected)


def test_outcome_identifies_applied_rule(records, rules):
    expected = [
        (name, outcome) for name, (_, rows) in CASES.items() for *_, outcome in rows
    ]
    assert rows_of(price_records(records, rules), "id", "outcome") == in_order(expected)


def test_charge_keeping_caps_only_affects_years_without_floor(records, rules, sectors):
    capped_df = charge_keeping_caps(records, rules, sectors)
    assert rows_of(capped_df.filter("cap_restored"), "id", "calculated_rate") == [
        ("cap in a year without a floor", 1000.0)
    ]
    unaffected_df = charge(records, rules, sectors).filter(
        "id != 'cap in a year without a floor'"
    )
    assert rows_of(
        capped_df.filter("NOT cap_restored").drop("cap_restored")
    ) == rows_of(unaffected_df)


def test_decimal_charges_are_exact_to_the_cent_and_null_on_overflow(spark, sectors):
    rules = examples.rules(
        spark, tariffs=[("Comercial", None, "1,7%"), ("Oficial", None, "0,5%")]
    )
    readings = [
        ("drifts", "comercial", 2e8),
        ("half", "Oficial", 600001.0),
        ("huge", "Oficial", 1e16),
    ]
    records_df = examples.records(
        spark,
        *(
            (id, None, category, None, consumption)
            for id, category, consumption in readings
        ),
    )
    expected = [
        ("drifts", Decimal("3400000.00")),
        ("half", Decimal("3000.01")),
        ("huge", None),
    ]
    assert (
        rows_of(
            charge_with_decimals(records_df, rules, sectors), "id", "calculated_rate"
        )
        == expected
    )


def test_duplicate_rules_cause_join_fan_out(spark, sectors):
    rules = examples.rules(
        spark,
        examples.TARIFFS * 2,
        examples.CAPS * 3,
        [*examples.FLOORS, ("2024", "n/a")],
    )
    charges_df = charge(
        examples.records(spark, ("a", 2024, "Comercial", None, 2e8)), rules, sectors
    )
    assert (
        rows_of(charges_df, "calculated_rate")
        == [(1500000.0,)] * 6 + [(3400000.1,)] * 6
    )


def test_charge_once_ignores_case_padding_and_duplicate_rules(
    spark, records, rules, sectors
):
    baseline = rows_of(
        charge_once(records, rules, sectors), "id", "sector_id", "calculated_rate"
    )
    assert len(baseline) == len(CASES)
    assert {
        ("business in lower case", 1, 1500000.0),
        ("home in lower case", 6, 25.25),
    } < set(baseline)

    tariffs = [(f"\t{name.upper()}", *rest) for name, *rest in examples.TARIFFS]
    caps = [
        (year, f"{name.lower()}\xa0", amount) for year, name, amount in examples.CAPS
    ]
    dirty_rules = examples.rules(
        spark, tariffs * 2, caps * 2, [*examples.FLOORS, ("2024", "99"), ("2024", None)]
    )
    assert (
        rows_of(
            charge_once(records, dirty_rules, sectors),
            "id",
            "sector_id",
            "calculated_rate",
        )
        == baseline
    )


def test_parses_spanish_format_rule_amounts_as_float32(spark):
    percents = {
        "1,35%": 1.35,
        "0.5": 0.5,
        " 2,499 % ": 2.5,
        "1.000,5%": None,
        "exento": None,
        "1e39": None,
    }
    amounts = {
        "1.250.300,40": 1250300.4,
        '"7,5"': 7.5,
        "980.5": 9805,
        "1,2,3": None,
        "NaN": None,
        "": None,
    }
    tariffs = [("a", str(n), text) for n, text in enumerate(percents)]
    floors = list(zip("012345", amounts))
    rules = examples.rules(spark, tariffs, [], floors)
    parsed = [
        amount for *_, amount in rows_of(rules.rows, "charge_year", "stratum", "amount")
    ]
    assert parsed == [
        amount and float(np.float32(amount))
        for amount in [*percents.values(), *amounts.values()]
    ]


def test_rule_store_retains_all_editions(spark, rules, folder):
    store = RuleEditionStore(folder)
    with pytest.raises(LookupError):
        store.edition()
    assert [
        store.publish("spring", rules),
        store.publish("autumn", examples.rules(spark, caps=[])),
    ] == [1, 2]
    assert store.edition()[:2] == (2, "autumn")
    assert store.edition().rules.of_kind("cap").isEmpty()
    assert rows_of(store.edition(1).rules.rows) == rows_of(rules.rows)
