"""Load with file-level quality checks, skipping duplicate files and files with too many invalid records entirely."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tariffmill.charging.charges import charge
from tariffmill.charging.rules import Rules
from tariffmill.functions.money import sum_or_zero
from tariffmill.functions.text import first_matching_label
from tariffmill.loading.incremental import append_facts
from tariffmill.operators.hot_keys import skew_join
from tariffmill.quality.files import (
    DEFAULT_TOLERATED_PERCENT,
    find_duplicate_files,
    apply_quality_gate,
)
from tariffmill.storage.scratch import scratch_scope
from tariffmill.warehouse.constraints import is_accepted
from tariffmill.warehouse.store import Warehouse


def admit_files(
    records: DataFrame,
    rules: Rules,
    warehouse: Warehouse,
    tolerated_percent: float = DEFAULT_TOLERATED_PERCENT,
) -> DataFrame:
    """Classify each file as ``resend``, ``hold`` or ``load``, and append the new ids from files marked ``load``.

    The decisions are persisted first. Returns them with each file's ``rows_stored`` and ``stored_sum``.
    """
    sectors = warehouse.sectors.read()
    decision = first_matching_label(
        {"resend": col("is_resend"), "hold": col("verdict") == "hold"}, otherwise="load"
    )
    with scratch_scope(warehouse.spark):
        quality_results = apply_quality_gate(records, rules, sectors, tolerated_percent)
        duplicate_flags = find_duplicate_files(records)
        file_checks = quality_results.join(duplicate_flags.drop("records"), "file_no")
        warehouse.file_decisions.replace(file_checks.withColumn("decision", decision))

    decisions = warehouse.file_decisions.read()
    files_to_load = decisions.filter(col("decision") == "load").select("file_no")
    records_to_load = skew_join(records, files_to_load, ["file_no"], salt=["line_no"])
    validated = append_facts(charge(records_to_load, rules, sectors), warehouse)
    accepted_by_file = validated.filter(is_accepted()).groupBy("file_no")
    totals = accepted_by_file.agg(
        count("*").alias("rows_stored"),
        sum_or_zero("calculated_rate").alias("stored_sum"),
    )
    return decisions.join(totals, "file_no", "left").fillna(0)
