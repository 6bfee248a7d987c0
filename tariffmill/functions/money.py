"""Rounding and aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

MONEY_TYPE = "decimal(18,2)"

# Below this many cents, the floating-point error from scaling by 100 is less than a thousandth of a cent.
_MAX_SAFE_CENTS = 1e12
_SAFE_ROUNDING_THRESHOLD = 0.499


def round_to_cents(amount: Column) -> Column:
    """Round a double like ``round(amount, 2)``: half away from zero, based on its shortest decimal representation.

    Spark's ``round`` converts every value to a string and parses it back, which would be the costliest step of charging.
    Plain arithmetic gives the same double unless the amount is very large or near a half-cent boundary, so only those
    amounts fall back to ``round``. Adding zero normalises -0.0 to 0.0, as ``round`` does.
    """
    scaled = amount * 100
    cents = rint(scaled)
    can_use_fast_path = (F.abs(scaled) < _MAX_SAFE_CENTS) & (
        F.abs(scaled - cents) < _SAFE_ROUNDING_THRESHOLD
    )
    return when(can_use_fast_path, cents / 100 + 0.0).otherwise(F.round(amount, 2))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null values of ``amount``, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))
