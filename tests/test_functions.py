"""Test column functions for strict number parsing, rounding to cents and splitting delimited lines."""

import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col, transform

from tariffmill.functions.delimited import split_fields, unquote
from tariffmill.functions.money import round_to_cents
from tariffmill.functions.numbers import (
    floor_div,
    ceil_div,
    to_integer,
    to_number,
    to_spanish_number,
)
from tariffmill.functions.text import (
    all_matching_labels,
    first_matching_label,
    loose_name,
)
from tests.support import frame


def apply_to_values(spark, function, values, data_type="string") -> dict:
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            to_integer,
            {"7": 7, " +04 ": 4, "-2147483648": -(2**31)},
            ["2147483648", "4.0", "1e2", "VII", "7\n", "\t7", "٧", "- 7"],
        ),
        (
            to_number,
            {"1.5": 1.5, " -.5 ": -0.5, "5.": 5.0, "+1E3": 1000.0},
            ["NaN", "Infinity", "1e999", "1.5f", "0x10", "1,5", "1_0", ".", "1e"],
        ),
        (
            to_spanish_number,
            {
                "1.234,56": 1234.56,
                "2.500.000": 2500000.0,
                " -7,5 ": -7.5,
                "1234,5": 1234.5,
            },
            ["1,234.56", "12.34.5,6", "1234.567,8", "+1,5", "1,", ",5"],
        ),
    ],
)
def test_parses_numbers_strictly(spark, function, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None, "", " "])
    assert apply_to_values(spark, function, expected) == expected


def test_rounds_half_up_using_shortest_decimal_representation(spark):
    rng = random.Random(1)
    integer_parts = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(12)
        for _ in range(300)
    ]
    ties = [
        float(f"{integer_part}.{rng.randrange(100):02d}5")
        for integer_part in integer_parts
    ]
    amounts = [
        1.005,
        2.675,
        0.0,
        5e-324,
        *ties,
        *(rng.lognormvariate(8, 5) for _ in range(3000)),
    ]
    expected = {
        amount: float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for amount in amounts
    }
    assert apply_to_values(spark, round_to_cents, amounts, "double") == expected


def test_rounding_avoids_overflow_and_negative_zero(spark):
    rounded = apply_to_values(spark, round_to_cents, [1.7e308, -0.001, None], "double")
    assert {amount: repr(result) for amount, result in rounded.items()} == {
        1.7e308: "1.7e+308",
        -0.001: "0.0",
        None: "None",
    }


def test_integer_division_is_exact_beyond_double_precision(spark):
    dividend = 2**60 + 1
    assert apply_to_values(
        spark, lambda value: floor_div(value, 2), [dividend], "long"
    ) == {dividend: 2**59}
    assert apply_to_values(
        spark, lambda value: ceil_div(value, 2), [dividend], "long"
    ) == {dividend: 2**59 + 1}


def reference_parse_csv_line(line: str) -> list[str] | None:
    """Parse an RFC 4180 CSV line character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_for_short_and_long_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('ñ",', repeat=length)
    ]
    lines.append('"' + 'a"",' * 200_000 + '",b')
    parsed = apply_to_values(
        spark, lambda line: transform(split_fields(line), unquote), lines
    )
    assert parsed == {line: reference_parse_csv_line(line) for line in lines}


def test_name_normalisation_only_lowercases_and_trims(spark):
    expected = {
        "\t\xa0 OFICIAL \xa0": "oficial",
        "Público  Rural": "público  rural",
        "a\n": "a\n",
        None: None,
    }
    assert apply_to_values(spark, loose_name, expected) == expected


def test_labels_follow_condition_order(spark):
    def build_conditions(value):
        return {"large": value > 1, "positive": value > 0}

    def build_labels(value):
        return array(
            first_matching_label(build_conditions(value), otherwise="other"),
            all_matching_labels(build_conditions(value)),
        )

    expected = {
        2: ["large", "large,positive"],
        1: ["positive", "positive"],
        0: ["other", None],
        None: ["other", None],
    }
    assert apply_to_values(spark, build_labels, expected, "int") == expected
