"""Recalculate charges for stored facts after a rule change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, when

from tariffmill.charging.charges import min_billed_charge, raw_charge
from tariffmill.charging.rules import Rules
from tariffmill.functions.money import round_to_cents
from tariffmill.functions.text import first_matching_label
from tariffmill.operators.lookups import broadcast_if_small
from tariffmill.schemas import ADJUSTMENT
from tariffmill.warehouse.store import Warehouse, fact_partition, collect_partitions


def rerate(facts: DataFrame, rules: Rules, sectors: DataFrame) -> DataFrame:
    """Recalculate charges for ``facts`` under ``rules`` and add the ``ADJUSTMENT`` columns, without a shuffle.

    If several rules match, use the lowest rate, then the lowest charge. Facts for which the rules yield
    no rate or no charge are marked ``unratable`` and keep their existing values.
    """
    enriched = facts.join(broadcast_if_small(sectors), "sector_id", "left").withColumn(
        "category", trim("sector_name")
    )
    rate = col("lowest_rate")
    candidate = col("offer")
    old_charge = col("calculated_rate")
    statuses = {
        "unratable": candidate.isNull(),
        "raised": candidate > old_charge,
        "lowered": candidate < old_charge,
    }
    new_charge = coalesce(candidate, old_charge)
    return (
        rules.attach_summary(enriched)
        .withColumn("raw_charge", raw_charge(rate))
        .withColumn(
            "offer", when(rate.isNotNull(), min_billed_charge(col("raw_charge")))
        )
        .select(
            *facts.columns,
            first_matching_label(statuses, otherwise="same").alias("status"),
            col("rate").alias("old_rate"),
            when(candidate.isNotNull(), rate).otherwise(col("rate")).alias("new_rate"),
            old_charge.alias("old_charge"),
            new_charge.alias("new_charge"),
            round_to_cents(new_charge - old_charge).alias("adjustment"),
        )
    )


def rerate_facts(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Update the stored facts to reflect ``rules`` and return this run's adjustments.

    Adjustments are appended to the audit table before any fact changes, under a run label that is stable across retries.
    Only partitions with changed facts are rewritten, so a new floor for one year rewrites only that year.
    """
    sectors = warehouse.sectors.read()
    label = f"rerating-{warehouse.facts.version()}"
    is_changed = (col("new_rate") != col("old_rate")) | (
        col("new_charge") != col("old_charge")
    )
    adjustments = warehouse.adjustments.stage(
        rerate(warehouse.facts.read(), rules, sectors).select(
            *ADJUSTMENT.names,
            lit(label).alias("run"),
            when(is_changed, fact_partition()).alias("changed_partition"),
        )
    )
    warehouse.adjustments.append(adjustments, label)

    if changed_partitions := collect_partitions(
        adjustments.kept(), "changed_partition"
    ):
        rerated = rerate(
            warehouse.facts.read(changed_partitions, with_lineage=True), rules, sectors
        )
        new_values = {"rate": col("new_rate"), "calculated_rate": col("new_charge")}
        warehouse.facts.replace_partitions(
            changed_partitions, rerated.withColumns(new_values)
        )
    return adjustments.kept().select(*ADJUSTMENT.names)
