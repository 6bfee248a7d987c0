"""Infer the tariffs, caps and floors applied to stored facts when the original rule sheets are unavailable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, struct, when

from tariffmill.charging.rules import RESIDENTIAL
from tariffmill.operators.lookups import broadcast_if_small
from tariffmill.schemas import FACT

_KEY = ["charge_year", "sector_id", "stratum"]
# Largest difference between a charge and consumption * rate / 100 that is attributed to rounding.
_ROUNDING_TOLERANCE = 0.01


def infer_applied_rules(facts: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return the most frequent ``amount`` (lowest on ties) per rule kind and key, with the count of agreeing facts.

    Every fact is evidence of its tariff. A fact with a year is also evidence of a cap if its charge is below the
    tariff-based charge, or of a floor if its charge is above it or its consumption is null.
    """
    year = col("charge_year")
    sector = col("sector_id")
    charge = col("calculated_rate")
    delta = charge - col("consumption") * col("rate") / 100
    stratum = when(col("sector_name") == RESIDENTIAL, col("stratum"))
    tariff = _rule_evidence_struct(
        "tariff", col("rate"), sector_id=sector, stratum=stratum
    )
    cap_or_floor = when(
        delta < -_ROUNDING_TOLERANCE,
        _rule_evidence_struct("cap", charge, charge_year=year, sector_id=sector),
    ).when(
        (delta > _ROUNDING_TOLERANCE) | col("consumption").isNull(),
        _rule_evidence_struct("floor", charge, charge_year=year),
    )
    return (
        facts.join(broadcast_if_small(sectors), "sector_id", "left")
        .select(inline(array(tariff, when(year.isNotNull(), cap_or_floor))))
        .filter(col("rule_kind").isNotNull())
        .groupBy("rule_kind", *_KEY, "value")
        .count()
        .groupBy("rule_kind", *_KEY)
        .agg(
            min_by("value", struct(-col("count"), "value")).alias("amount"),
            F.sum("count").alias("evidence_facts"),
            F.max("count").alias("agreeing_facts"),
            F.min("value").alias("amount_min"),
            F.max("value").alias("amount_max"),
        )
    )


def _rule_evidence_struct(kind: str, value: Column, **key_values: Column) -> Column:
    key_columns = (
        lit(key_values.get(name)).cast(FACT[name].dataType).alias(name) for name in _KEY
    )
    return struct(lit(kind).alias("rule_kind"), *key_columns, value.alias("value"))
