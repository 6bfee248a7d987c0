"""Calculate charges for records. Every variant is a scan with lookup joins, so records are never shuffled.

The raw charge is a percentage of the consumption. Billing applies the cap first and then the floor. Two
quirks are preserved on purpose for consistency with stored facts: the cap is ignored when there is no
floor, and a record with a null raw charge is charged the floor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, trim, when

from tariffmill.charging.rules import RESIDENTIAL, Rules
from tariffmill.functions.money import MONEY_TYPE, round_to_cents
from tariffmill.functions.text import first_matching_label, loose_name
from tariffmill.operators.lookups import build_aggregated_lookup
from tariffmill.schemas import CHARGE

# Records with equal values in these columns match the same rules.
PEER_GROUP = ["charge_year", "category", "stratum"]


def add_warehouse_columns(records: DataFrame) -> DataFrame:
    """Copy the source columns to their warehouse names. The category is only trimmed of surrounding spaces."""
    return records.withColumns(
        {
            "charge_year": col("anio"),
            "category": trim("destino"),
            "stratum": col("estrato"),
            "consumption": col("consumo"),
        }
    )


def with_sector_id(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add the lowest ``sector_id`` whose name exactly matches the row's ``category``, or null if none does."""
    join_key = col("sector_name").alias("category")
    min_sector_id = F.min("sector_id").alias("sector_id")
    return df.join(
        build_aggregated_lookup(
            sectors, lambda rows: rows.groupBy(join_key).agg(min_sector_id)
        ),
        "category",
        "left",
    )


def raw_charge(rate: Column) -> Column:
    """Return ``rate`` percent of the consumption, rounded to cents."""
    return round_to_cents(col("consumption") * rate / 100)


def apply_cap_and_floor(raw: Column, cap: Column, floor: Column) -> Column:
    """Apply the cap, if any, and then the floor to ``raw``. If the floor is null, return ``raw`` unchanged.

    ``least`` and ``greatest`` skip nulls. Referencing ``raw`` once keeps the generated code small when Spark inlines it.
    """
    return greatest(least(coalesce(raw, floor), when(floor.isNotNull(), cap)), floor)


def min_billed_charge(raw: Column) -> Column:
    """Return the lowest non-null charge for ``raw`` over all matching caps and floors, from ``Rules.attach_summary``.

    The charge is non-decreasing in both cap and floor, so there is no need to enumerate the combinations.
    """
    return least(
        apply_cap_and_floor(raw, col("lowest_cap"), col("lowest_floor")),
        when(col("floor_is_missing"), raw),
    )


def price_records(records: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per record and combination of matching rules, with all intermediate amounts.

    ``raw_charge`` and ``calculated_rate`` are the amounts billing computes; ``outcome`` labels the rule that applied.
    """
    raw = col("raw_charge")
    cap = col("cap_amount")
    floor = col("floor_amount")
    outcome = first_matching_label(
        {
            "no_charge": raw.isNull() & floor.isNull(),
            "floor_by_default": raw.isNull(),
            "cap_ignored": floor.isNull() & (raw > cap),
            "floored": (floor > raw) | (floor > cap),
            "capped": raw > cap,
        },
        otherwise="plain",
    )
    return (
        rules.attach_all(add_warehouse_columns(records))
        .withColumn("raw_charge", raw_charge(col("rate")))
        .withColumns(
            {
                "calculated_rate": apply_cap_and_floor(
                    raw, col("cap_money"), col("floor_money")
                ),
                "outcome": outcome,
            }
        )
    )


def with_exact_charge(priced_df: DataFrame) -> DataFrame:
    """Add ``exact_consumption`` and ``exact_charge`` to :func:`price_records` output. Decimal overflow counts as null."""
    hundredth = lit("0.01").cast("decimal(2,2)")
    return (
        priced_df.withColumn(
            "exact_consumption", col("consumption").try_cast(MONEY_TYPE)
        )
        .withColumn(
            "exact_raw",
            (col("exact_consumption") * col("exact_rate") * hundredth).try_cast(
                MONEY_TYPE
            ),
        )
        .withColumn(
            "exact_charge",
            apply_cap_and_floor(col("exact_raw"), col("exact_cap"), col("exact_floor")),
        )
    )


def charge(
    records: DataFrame, rules: Rules, sectors: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Charge ``records`` with the billing logic and return the ``CHARGE`` columns plus the ``keep`` columns."""
    return with_sector_id(price_records(records, rules), sectors).select(
        *CHARGE.names, *keep
    )


def charge_with_decimals(
    records: DataFrame, rules: Rules, sectors: DataFrame
) -> DataFrame:
    """Like :func:`charge`, but use decimal arithmetic to avoid the cent errors caused by 32-bit rule amounts."""
    exact_columns = {
        "consumption": "exact_consumption",
        "rate": "exact_rate",
        "calculated_rate": "exact_charge",
    }
    charged_df = with_exact_charge(
        with_sector_id(price_records(records, rules), sectors)
    )
    return charged_df.select(
        *(col(exact_columns.get(name, name)).alias(name) for name in CHARGE.names)
    )


def charge_keeping_caps(
    records: DataFrame, rules: Rules, sectors: DataFrame
) -> DataFrame:
    """Like :func:`charge`, but apply caps even without a floor; ``cap_restored`` flags the affected rows."""
    is_cap_restored = col("outcome") == "cap_ignored"
    return (
        with_sector_id(price_records(records, rules), sectors)
        .withColumn(
            "calculated_rate",
            when(is_cap_restored, col("cap_money")).otherwise(col("calculated_rate")),
        )
        .select(*CHARGE.names, is_cap_restored.alias("cap_restored"))
    )


def charge_once(records: DataFrame, rules: Rules, sectors: DataFrame) -> DataFrame:
    """Return exactly one row per record, using the lowest matching amounts and ignoring category case and padding."""

    def normalise_category(col_name: str) -> Column:
        return when(loose_name(col_name) == RESIDENTIAL.lower(), RESIDENTIAL).otherwise(
            loose_name(col_name)
        )

    normalised_df = add_warehouse_columns(records).withColumn(
        "category", normalise_category("category")
    )
    matched_df = Rules(
        rules.rows.withColumn("category", normalise_category("category"))
    ).attach_summary(normalised_df)
    return (
        with_sector_id(
            matched_df,
            sectors.withColumn("sector_name", normalise_category("sector_name")),
        )
        .withColumns(
            {"rate": col("lowest_rate"), "raw_charge": raw_charge(col("lowest_rate"))}
        )
        .withColumn(
            "calculated_rate",
            apply_cap_and_floor(
                col("raw_charge"), col("lowest_cap"), col("lowest_floor")
            ),
        )
        .select(*CHARGE.names)
    )
