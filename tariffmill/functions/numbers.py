"""Strict parsing of numbers from text. Invalid input becomes null and never fails a job.

Spark's casts alone are too lenient here: they accept ``1.5f``, ``0x1p3``, ``NaN`` and control characters.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, translate, when

_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_SPANISH_NUMBER_PATTERN = r"^ *+-?(?:\d++|\d{1,3}(?:\.\d{3})++)(?:,\d++)? *+\z"


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is infinite or NaN."""
    return when(F.abs(number) <= sys.float_info.max, number)


def to_integer(text: Column, kind: str = "int") -> Column:
    """Parse optionally signed digits as the integer type ``kind``, returning null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def to_number(text: Column, kind: str = "double") -> Column:
    """Parse a finite number with optional sign, decimal point and exponent as ``kind`` (float, double or decimal)."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast(kind)))


def normalise_spanish_amount(text: Column) -> Column:
    """Rewrite a Spanish amount for parsing: ``"1.250.300,40"`` becomes ``1250300.40``."""
    return translate(text, ',."', ".")


def normalise_percent(text: Column) -> Column:
    """Normalise a percentage for parsing: ``1,35%`` and ``1.35%`` both become ``1.35``."""
    return translate(text, ",%", ".")


def to_spanish_number(text: Column) -> Column:
    """Parse a Spanish-format number as a double. Invalid grouping, as in ``1,234.56`` or ``12.34.5,6``, gives null."""
    return when(
        text.rlike(_SPANISH_NUMBER_PATTERN),
        finite_or_null(normalise_spanish_amount(text).try_cast("double")),
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers exactly, rounding down; ``/`` would convert them to doubles."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers exactly, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)
