"""Plans that run data quality checks on deliveries and rule sheets before a load."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.plans.sandbox import Sandbox
from tariffmill.quality.files import (
    find_duplicate_files,
    apply_quality_gate,
    group_linked_files,
    trace_redeliveries,
)
from tariffmill.quality.history import build_version_history
from tariffmill.quality.readings import find_flat_estimates, find_outlier_readings
from tariffmill.quality.records import (
    find_unmatched_categories,
    count_violations,
    profile_columns,
    find_duplicate_ids,
    find_id_spelling_variants,
)
from tariffmill.quality.rules import (
    find_rule_fanout,
    find_rule_problems,
    find_rule_coverage_gaps,
)
from tariffmill.sources.dataset import Dataset


def constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the rows to be loaded, the stored facts and the sector dimension.

    Returns one row per subject and constraint, including constraints with no violations.
    """
    data = Sandbox(spark, data_dir)
    return count_violations(
        {"charged": data.charged(), "stored": data.facts()}, data.sectors()
    )


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality gate to decide which files to load and which to return to their senders.

    Returns one row per file. The verdict is ``hold`` if more than 5 percent of its records are bad.
    """
    data = Sandbox(spark, data_dir)
    return apply_quality_gate(data.consumptions(), data.rules, data.sectors())


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that would violate the primary key, distinguishing exact duplicates from conflicting versions.

    Returns one row per duplicated id, with its record, file and variant counts.
    """
    return find_duplicate_ids(Dataset(spark, data_dir).consumptions())


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that differ only in case or padding, which would pass the primary key check and be billed twice.

    Returns one row per such id, lowercased and trimmed.
    """
    return find_id_spelling_variants(Dataset(spark, data_dir).consumptions())


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each id from its deliveries, and flag the current version.

    Returns one row per id and version, with where it first appeared, its delivery count and the superseding file.
    """
    return build_version_history(Dataset(spark, data_dir).consumptions())


def orphan_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered categories with no match in the sector dimension, with their volume and likely sector.

    Returns one row per unmatched category. A sector is suggested if its name differs only in case or padding.
    """
    data = Dataset(spark, data_dir)
    return find_unmatched_categories(data.consumptions(), data.sectors())


def profile_consumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delivered columns: nulls, distinct values, ranges and string lengths.

    Returns one row for each of the five columns. All statistics are exact.
    """
    return profile_columns(Dataset(spark, data_dir).consumptions())


def consumption_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier readings within each year, category and stratum before they are billed.

    Returns one row per reading more than 3 * IQR outside the quartiles of a group of at least 20 readings.
    """
    return find_outlier_readings(Dataset(spark, data_dir).consumptions())


def flat_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumption values frequent enough to indicate flat estimates rather than meter readings.

    Returns one row per such value, with its record count and the typical count for nearby values.
    """
    return find_flat_estimates(Dataset(spark, data_dir).consumptions())


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate files resent under a different file number, so that they are not loaded twice.

    Returns one row per file, with the lowest-numbered file that contains the same records in any order.
    """
    return find_duplicate_files(Dataset(spark, data_dir).consumptions())


def file_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which earlier files each file duplicates or corrects, to detect amended resends and correction runs.

    Returns one row per file and earlier file that first delivered some of its ids.
    """
    return trace_redeliveries(Dataset(spark, data_dir).consumptions())


def linked_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files connected by shared ids, which must be reloaded or rolled back together.

    Returns one row per file, with the lowest file number in its group and the group size.
    """
    return group_linked_files(Dataset(spark, data_dir).consumptions())


def audit_rule_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rule sheets for duplicate or invalid keys, unparseable amounts and conflicting caps and floors.

    Returns one row per rule key and problem, or no rows if the sheets are valid.
    """
    data = Sandbox(spark, data_dir)
    return find_rule_problems(data.rules, data.sectors())


def rule_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect join fan-out, where records match multiple rules and would be charged more than once.

    Returns one row per affected year, category and stratum, with match counts by rule type and the extra row count.
    """
    data = Sandbox(spark, data_dir)
    return find_rule_fanout(data.consumptions(), data.rules)


def rule_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered combinations of year, category and stratum that have no valid tariff or floor.

    Returns one row per such combination, with the affected record count and consumption.
    """
    data = Sandbox(spark, data_dir)
    return find_rule_coverage_gaps(data.consumptions(), data.rules)
