"""Plans that report on stored facts, pricing rule impact and record arrivals."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.plans.sandbox import Sandbox
from tariffmill.reports.arrivals import (
    estimate_distinct_ids_by_month,
    summarize_late_arrivals,
)
from tariffmill.reports.distribution import (
    sum_charges_by_decile,
    compute_exact_percentiles,
    get_top_charges,
    draw_monetary_unit_sample,
    compute_approx_quantiles,
)
from tariffmill.reports.pricing import (
    compare_proposals,
    compute_precision_drift,
    compute_cap_and_floor_effects,
)
from tariffmill.reports.revenue import (
    compute_effective_rates_by_stratum,
    decompose_yearly_growth,
    compute_rollup_totals,
    compute_yearly_growth,
)
from tariffmill.reports.summary import (
    build_final_report,
    unpivot_report,
    build_sector_report,
    write_report_file,
)
from tariffmill.sources.dataset import Dataset
from tariffmill.storage.scratch import materialise


def charge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, mean, sum, minimum and maximum of the charges in the fact table.

    Returns one row, even if the table is empty.
    """
    return build_final_report(Dataset(spark, data_dir).facts())


def report_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final report to a text file in the run log format, one named metric per line.

    Returns the five numbered lines of that file.
    """
    data = Sandbox(spark, data_dir)
    report = materialise(build_final_report(data.facts()))
    write_report_file(report.first(), data.folder, "report.txt")
    return unpivot_report(report)


def report_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final report for each sector, with its name and share of total charges.

    Returns one row per sector in the dimension, including sectors with no facts.
    """
    data = Dataset(spark, data_dir)
    return build_sector_report(data.facts(), data.sectors())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up consumption and charges by year, sector and stratum, with subtotals and a grand total.

    ``grain`` identifies each row's aggregation level, because year and stratum can also be null in the data.
    """
    return compute_rollup_totals(Dataset(spark, data_dir).facts())


def yearly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year growth and running total of each sector's charges.

    Returns one row per sector and year. The growth factor is null if the previous year had no charges.
    """
    return compute_yearly_growth(Dataset(spark, data_dir).facts())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sector's year-over-year change in charges into fact count, consumption and price effects.

    Returns one row per sector and pair of consecutive years. The three effects sum to the total change.
    """
    return decompose_yearly_growth(Dataset(spark, data_dir).facts())


def stratum_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute households' effective rate per unit consumed by stratum, to show the impact of floors on low strata.

    Returns one row per year and stratum, with the nominal, effective and median rates as percentages.
    """
    data = Dataset(spark, data_dir)
    return compute_effective_rates_by_stratum(data.facts(), data.sectors())


def top_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 charges per year and sector, for review.

    Many charges tie at a cap, so the rank (``place``) breaks ties by consumption and then id.
    """
    return get_top_charges(Dataset(spark, data_dir).facts())


def charge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact charge percentiles by year and sector, as a basis for floors and caps.

    Returns one row per year and sector. Percentiles are discrete: each is an actual charge, with no interpolation.
    """
    return compute_exact_percentiles(Dataset(spark, data_dir).facts())


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast approximate charge quantiles for each sector and for the whole table.

    Returns one row per sector (null for all facts) and percentile. The relative rank error is below 0.001.
    """
    return compute_approx_quantiles(Dataset(spark, data_dir).facts())


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each year's charges by decile, from the smallest to the largest consumers.

    Returns one row per year and decile, with its individual and cumulative share of the year's charges.
    """
    return sum_charges_by_decile(Dataset(spark, data_dir).facts())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible monetary unit sample for each year's audit, weighted by charge amount.

    Returns one row per sampled fact. ``hits`` sums to 200 for each year.
    """
    return draw_monetary_unit_sample(Dataset(spark, data_dir).facts())


def cap_floor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often caps and floors determine a charge, and their impact on revenue.

    Returns one row per year, sector and applied rule. A negative ``effect_sum`` means forgone revenue.
    """
    data = Sandbox(spark, data_dir)
    return compute_cap_and_floor_effects(
        data.consumptions(), data.rules, data.sectors()
    )


def precision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many charges differ, and by how many cents, with 32-bit float versus exact decimal rule amounts.

    Returns one row per year and sector, with the net, gross and maximum difference.
    """
    data = Sandbox(spark, data_dir)
    return compute_precision_drift(data.consumptions(), data.rules, data.sectors())


def tariff_proposal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge all records under each tariff proposal, and compare revenue and per-record charges with current rules.

    Returns one row per proposal and sector. Records it cannot price are counted separately and excluded from sums.
    """
    data = Sandbox(spark, data_dir)
    return compare_proposals(
        data.consumptions(), data.rules, data.sectors(), data.proposals()
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise records that arrive after their year has closed or out of order, to identify years to reload.

    Returns one row per consumption year and arrival year.
    """
    return summarize_late_arrivals(Dataset(spark, data_dir).consumptions())


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct id counts, to size the table and monitor redeliveries.

    Returns one row per arrival month. The estimates are typically within one percent.
    """
    return estimate_distinct_ids_by_month(Dataset(spark, data_dir).consumptions())
