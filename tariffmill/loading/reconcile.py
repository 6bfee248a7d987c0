"""Reconcile the fact table against the processed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tariffmill.functions.money import sum_or_zero
from tariffmill.functions.text import all_matching_labels, first_matching_label
from tariffmill.warehouse.constraints import get_first_per_id, is_invalid

# Floating-point sums depend on summation order, so allow one cent plus a fraction of the sum of absolute charges.
_ABSOLUTE_TOLERANCE = 0.01
_RELATIVE_TOLERANCE = 1e-9

_RECORD_COLUMNS = ["charge_year", "sector_id", "stratum", "consumption"]
_CHARGE_COLUMNS = ["rate", "calculated_rate"]


def reconcile_by_year(
    processed: DataFrame, stored: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return yearly row counts and charge totals per input, and whether stored plus rejected equals processed."""
    sources = {"processed": processed, "stored": stored, "rejected": rejected}
    processed, stored, rejected = (
        df.select("charge_year", "calculated_rate", lit(source).alias("side"))
        for source, df in sources.items()
    )
    charges = {
        source: when(col("side") == source, col("calculated_rate"))
        for source in sources
    }
    agg_exprs = [sum_or_zero(F.abs(charges["processed"])).alias("volume")]
    for source in sources:
        agg_exprs.append(count_if(col("side") == source).alias(f"{source}_rows"))
        agg_exprs.append(sum_or_zero(charges[source]).alias(f"{source}_sum"))

    counts_match = col("processed_rows") == col("stored_rows") + col("rejected_rows")
    sum_diff = F.abs(col("processed_sum") - (col("stored_sum") + col("rejected_sum")))
    return (
        processed.union(stored)
        .union(rejected)
        .groupBy("charge_year")
        .agg(*agg_exprs)
        .withColumn("fully_stored", col("stored_rows") == col("processed_rows"))
        .withColumn(
            "balanced",
            counts_match
            & (sum_diff <= _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * col("volume")),
        )
        .drop("volume")
    )


def find_mismatched_facts(charged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each ID for which ``stored`` differs from a fresh load of ``charged``, with details of the mismatch."""
    values = struct(*_RECORD_COLUMNS, *_CHARGE_COLUMNS)
    expected = get_first_per_id(charged.filter(~is_invalid())).select(
        "id", values.alias("expected")
    )
    joined = expected.join(stored.select("id", values.alias("stored")), "id", "full")

    def diff_columns(columns: list[str]) -> Column:
        return all_matching_labels(
            {
                name: ~col(f"expected.{name}").eqNullSafe(col(f"stored.{name}"))
                for name in columns
            }
        )

    status = first_matching_label(
        {
            "not_stored": col("stored").isNull(),
            "not_expected": col("expected").isNull(),
            "record_differs": diff_columns(_RECORD_COLUMNS).isNotNull(),
            "charge_differs": diff_columns(_CHARGE_COLUMNS).isNotNull(),
        }
    )
    exists_in_both = col("stored").isNotNull() & col("expected").isNotNull()
    return joined.select(
        "id",
        status.alias("status"),
        when(exists_in_both, diff_columns(_RECORD_COLUMNS + _CHARGE_COLUMNS)).alias(
            "differing_columns"
        ),
        col("expected.calculated_rate").alias("expected_charge"),
        col("stored.calculated_rate").alias("stored_charge"),
    ).filter(col("status").isNotNull())
