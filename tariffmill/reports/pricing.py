"""Revenue impact of caps and floors, 32-bit precision and proposed tariffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    try_sum,
    when,
    zeroifnull,
)

from tariffmill.charging.charges import (
    add_warehouse_columns,
    min_billed_charge,
    price_records,
    raw_charge,
    with_exact_charge,
    with_sector_id,
)
from tariffmill.charging.rules import (
    Rules,
    parse_tariffs,
    proposal_names,
    summarise_tariffs,
)
from tariffmill.functions.money import sum_or_zero
from tariffmill.operators.lookups import materialize_lookup


def compute_cap_and_floor_effects(
    records: DataFrame, rules: Rules, sectors: DataFrame
) -> DataFrame:
    """Count the charges determined by each rule and sum the revenue gained or lost (``effect_sum``)."""
    return (
        with_sector_id(price_records(records, rules), sectors)
        .groupBy("charge_year", "sector_id", "outcome")
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("raw_charge").alias("raw_sum"),
            sum_or_zero("calculated_rate").alias("charge_sum"),
            F.sum(zeroifnull("calculated_rate") - zeroifnull("raw_charge")).alias(
                "effect_sum"
            ),
        )
    )


def compute_precision_drift(
    records: DataFrame, rules: Rules, sectors: DataFrame
) -> DataFrame:
    """Compute the difference in cents between billed charges and exact decimal charges.

    Both are computed on the same row, so comparing them needs no join. Metrics that overflow 64 bits are null.
    """
    billed_charge = col("calculated_rate").try_cast("decimal(30,2)")
    drift = col("drift")

    def to_long_or_null(metric: Column) -> Column:
        # A drift that overflows the decimal type is null, and aggregates would silently skip it without this check.
        return when(count(drift) == count_if("is_pair"), metric.try_cast("long"))

    return (
        with_exact_charge(with_sector_id(price_records(records, rules), sectors))
        .withColumn(
            "is_pair",
            col("calculated_rate").isNotNull() & col("exact_charge").isNotNull(),
        )
        .withColumn("drift", (billed_charge - col("exact_charge")) * 100)
        .groupBy("charge_year", "sector_id")
        .agg(
            count_if("is_pair").alias("pairs"),
            count_if(col("is_pair") & ~drift.eqNullSafe(0)).alias("differing"),
            to_long_or_null(try_sum(drift)).alias("net_cents"),
            to_long_or_null(try_sum(F.abs(drift))).alias("gross_cents"),
            to_long_or_null(F.max(F.abs(drift))).alias("max_cents"),
        )
        .filter(col("pairs") > 0)
    )


def compare_proposals(
    records: DataFrame, rules: Rules, sectors: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Compare current and proposed charges and revenue by sector, evaluating all tariff proposals in one scan.

    Each record with a current charge is counted once per proposal, using its lowest current and proposed charges.
    """

    def with_min_charge(df: DataFrame, output_col: str) -> DataFrame:
        rate = when(col("consumption") < 0, col("highest_rate")).otherwise(
            col("lowest_rate")
        )
        return (
            df.withColumn("raw_charge", raw_charge(rate))
            .withColumn(
                output_col, when(rate.isNotNull(), min_billed_charge(col("raw_charge")))
            )
            .drop("tariff_matches", "lowest_rate", "highest_rate")
        )

    baseline = with_min_charge(
        with_sector_id(rules.attach_summary(add_warehouse_columns(records)), sectors),
        "current",
    )
    comparison = with_min_charge(
        baseline.join(
            materialize_lookup(_get_proposed_rates(rules, proposals)), "tariff_key"
        ),
        "proposed",
    )

    current = col("current")
    proposed = col("proposed")
    return (
        comparison.groupBy("proposal", "sector_id")
        .agg(
            count(current).alias("records"),
            count_if(current.isNotNull() & proposed.isNull()).alias("unpriced"),
            count_if(proposed > current).alias("raised"),
            count_if(proposed < current).alias("lowered"),
            count_if(proposed == current).alias("unchanged"),
            sum_or_zero(when(proposed.isNotNull(), current)).alias("current_sum"),
            sum_or_zero(when(current.isNotNull(), proposed)).alias("proposed_sum"),
        )
        .filter(col("records") > 0)
    )


def _get_proposed_rates(rules: Rules, proposals: DataFrame) -> DataFrame:
    """Return each proposal's rates for every current tariff key, with nulls for keys the proposal omits."""
    names = lit(proposal_names(proposals)).cast("array<string>")
    expected_keys = summarise_tariffs(rules.of_kind("tariff")).select(
        "tariff_key", explode(names).alias("proposal")
    )
    proposed_rates = summarise_tariffs(parse_tariffs(proposals, "proposal"), "proposal")
    return expected_keys.join(proposed_rates, ["proposal", "tariff_key"], "left")
