"""Plans that fit models for setting tariffs and imputing missing values."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.charging.charges import price_records
from tariffmill.models.applied_rules import infer_applied_rules
from tariffmill.models.bands import fit_bands
from tariffmill.models.calibration import solve_factor_for_target
from tariffmill.models.strata import compute_holdout_accuracy, predict_strata
from tariffmill.models.trends import estimate_consumption, forecast_revenue
from tariffmill.plans.sandbox import Sandbox
from tariffmill.sources.dataset import Dataset


def calibrate_tariff_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the tariff multiplier that raises each year's revenue by 5 percent, given its caps and floors.

    Returns one row per year. The factor is null if even a tenfold increase would miss the target.
    """
    data = Sandbox(spark, data_dir)
    return solve_factor_for_target(price_records(data.consumptions(), data.rules))


def consumption_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each sector's consumption into four bands, as a basis for tiered tariffs.

    Returns one row per sector and band, with its range, centroid and fact count.
    """
    return fit_bands(Dataset(spark, data_dir).facts())


def predict_missing_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the stratum for households without a valid one, and for a holdout set used to evaluate the model.

    Returns one row per household outside the training set; ``use_case`` is ``fill`` or ``test``.
    """
    return predict_strata(Dataset(spark, data_dir).consumptions())


def stratum_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stratum model on the holdout set, to show which strata it predicts reliably.

    Returns one row per stratum, with its recall and precision.
    """
    return compute_holdout_accuracy(
        predict_strata(Dataset(spark, data_dir).consumptions())
    )


def estimate_missing_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute consumption from sector, stratum and year for facts that were billed without a reading.

    Returns one row per such fact. The estimate is null if the year is missing or there are no comparable facts.
    """
    return estimate_consumption(Dataset(spark, data_dir).facts())


def forecast_sector_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sector's charges for the coming year from the trend of its yearly totals.

    Returns one row per sector. A sector with only one year of data has no forecast.
    """
    return forecast_revenue(Dataset(spark, data_dir).facts())


def recover_applied_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from the stored facts which tariffs, caps and floors earlier loads applied, and how consistently.

    Returns one row per rule type and key, with the most frequent amount, its fact count, and the min and max.
    """
    data = Dataset(spark, data_dir)
    return infer_applied_rules(data.facts(), data.sectors())
