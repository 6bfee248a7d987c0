"""Plans that calculate charges for the input records."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.charging.charges import (
    charge_with_decimals,
    charge_keeping_caps,
    charge_once,
    price_records,
)
from tariffmill.plans.sandbox import Sandbox


def charge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each record's tariff, then the year's cap and floor, and encode its category as a sector.

    Returns one row per record and combination of matching rules, so a duplicate rule charges a record twice.
    Records are not validated or dropped here.
    """
    return Sandbox(spark, data_dir).charged()


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the tariff, cap and floor matched to each record, and which one determined the charge.

    Returns the rows of :func:`charge_records`, with the ``raw_charge`` before any cap or floor and an ``outcome``.
    """
    sandbox = Sandbox(spark, data_dir)
    amount_cols = [
        "rate",
        "raw_charge",
        "cap_amount",
        "floor_amount",
        "calculated_rate",
    ]
    priced_df = price_records(sandbox.consumptions(), sandbox.rules)
    return priced_df.select(
        "file_no", "line_no", "charge_year", "category", *amount_cols, "outcome"
    )


def charge_records_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate charges with exact decimals, avoiding the cent-level rounding errors of 32-bit rule amounts.

    Returns the rows of :func:`charge_records`. Amounts with more than 16 integer digits are treated as null.
    """
    sandbox = Sandbox(spark, data_dir)
    return charge_with_decimals(
        sandbox.consumptions(), sandbox.rules, sandbox.sectors()
    )


def charge_records_keep_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate charges, applying caps even in years that have no floor.

    Returns the rows of :func:`charge_records`; ``cap_restored`` flags those whose charge differs from that plan's.
    """
    sandbox = Sandbox(spark, data_dir)
    return charge_keeping_caps(sandbox.consumptions(), sandbox.rules, sandbox.sectors())


def charge_records_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge each record exactly once, ignoring category case and padding and deduplicating rules.

    Returns one row per record. If several rules of the same type match, the lowest amount is used.
    """
    sandbox = Sandbox(spark, data_dir)
    return charge_once(sandbox.consumptions(), sandbox.rules, sandbox.sectors())
