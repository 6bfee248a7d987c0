"""Validation of the rule sheets, both for internal consistency and against delivered records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, lower, when

from tariffmill.charging.charges import PEER_GROUP, add_warehouse_columns
from tariffmill.charging.rules import RESIDENTIAL, RULE_KEY, Rules

_MATCH_COUNT_COLUMNS = ["tariff_matches", "cap_matches", "floor_matches"]


def find_rule_problems(rules: Rules, sectors: DataFrame) -> DataFrame:
    """Return one row per rule key and problem, with the number of affected rows in ``rule_rows``."""
    year, category, stratum, amount = map(
        col, ("charge_year", "category", "stratum", "amount")
    )
    is_tariff, is_cap, is_floor = (
        col("rule_kind") == kind for kind in ("tariff", "cap", "floor")
    )
    is_residential = is_tariff & (lower(category) == RESIDENTIAL.lower())

    # Normalize keys as rule matching does: tariffs are case-insensitive, and only residential ones use the stratum.
    normalized_rules = rules.rows.withColumns(
        {
            "category": when(is_tariff, lower(category)).otherwise(category),
            "stratum": when(is_residential, stratum),
        }
    )
    sector_names = (
        sectors.select(
            lower("sector_name").alias("tariff"), col("sector_name").alias("cap")
        )
        .unpivot(
            [lit(True).alias("is_sector")], ["tariff", "cap"], "rule_kind", "category"
        )
        .distinct()
    )
    floors = (
        rules.of_kind("floor")
        .groupBy("charge_year")
        .agg(F.max("amount").alias("highest_floor"))
    )

    problem_conditions = {
        "unreadable_amount": amount.isNull(),
        "missing_key": (~is_tariff & year.isNull())
        | (~is_floor & category.isNull())
        | (is_residential & stratum.isNull()),
        "unknown_category": category.isNotNull() & col("is_sector").isNull(),
        "cap_below_floor": is_cap & (amount < col("highest_floor")),
        "cap_without_floor": is_cap
        & year.isNotNull()
        & amount.isNotNull()
        & col("highest_floor").isNull(),
    }
    counts = {
        name: count_if(condition) for name, condition in problem_conditions.items()
    }
    counts["repeated_key"] = when(F.count("*") > 1, F.count("*"))
    return (
        normalized_rules.join(sector_names, ["rule_kind", "category"], "left")
        .join(floors, "charge_year", "left")
        .groupBy(*RULE_KEY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .unpivot(RULE_KEY, list(counts), "problem", "rule_rows")
        .filter(col("rule_rows") > 0)
    )


def find_rule_fanout(records: DataFrame, rules: Rules) -> DataFrame:
    """Return (year, category, stratum) groups matching multiple rules of one kind, and the resulting ``extra_rows``."""
    tariff_fanout, cap_fanout, floor_fanout = (
        greatest(name, lit(1)) for name in _MATCH_COUNT_COLUMNS
    )
    extra_rows = col("records") * (tariff_fanout * cap_fanout * floor_fanout - 1)
    return (
        _match_groups_to_rules(records, rules)
        .select(
            *PEER_GROUP,
            "records",
            *_MATCH_COUNT_COLUMNS,
            extra_rows.alias("extra_rows"),
        )
        .filter(col("extra_rows") > 0)
    )


def find_rule_coverage_gaps(records: DataFrame, rules: Rules) -> DataFrame:
    """Return delivered (year, category, stratum) groups that lack a usable tariff or floor. Caps are optional."""
    return (
        _match_groups_to_rules(records, rules)
        .select(
            *PEER_GROUP,
            col("lowest_rate").isNotNull().alias("has_tariff"),
            col("lowest_cap").isNotNull().alias("has_cap"),
            col("lowest_floor").isNotNull().alias("has_floor"),
            "records",
            "consumption_sum",
        )
        .filter(~(col("has_tariff") & col("has_floor")))
    )


def _match_groups_to_rules(records: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate records by peer group before joining the rules, since all records in a group match the same ones."""
    groups = add_warehouse_columns(records).groupBy(*PEER_GROUP)
    return rules.attach_summary(
        groups.agg(
            F.count("*").alias("records"), F.sum("consumption").alias("consumption_sum")
        )
    )
