"""Predict the stratum of households with a missing or invalid one, based on their consumption.

The model is linear discriminant analysis (LDA) on log consumption, adjusted for each year's price level.
Year is categorical and its effect is shrunk towards zero when it has few records, so missing and mistyped
years need no special handling.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    lit,
    log,
    struct,
    trim,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tariffmill.charging.rules import RESIDENTIAL
from tariffmill.functions.text import first_matching_label
from tariffmill.operators.lookups import materialize_lookup, null_safe_join
from tariffmill.storage.scratch import materialise

LOWEST_STRATUM, HIGHEST_STRATUM = 1, 6

# Pseudo-count that regularizes each year effect, equivalent to this many extra records with zero deviation.
_YEAR_SHRINKAGE = 10
_MIN_VARIANCE = 1e-9


def predict_strata(records_df: DataFrame, holdout_interval: int = 5) -> DataFrame:
    """Predict the stratum of unlabelled households (``fill``) and of the labelled holdout set (``test``).

    A labelled household is held out if its line number is a multiple of ``holdout_interval``.
    """
    is_labelled = col("estrato").between(LOWEST_STRATUM, HIGHEST_STRATUM)
    is_held_out = col("line_no") % holdout_interval == 0
    households_df = records_df.filter(
        (trim("destino") == RESIDENTIAL) & (col("consumo") > 0)
    ).withColumns(
        {
            "level": log("consumo"),
            "use_case": first_matching_label(
                {"test": is_labelled & is_held_out, "train": is_labelled},
                otherwise="fill",
            ),
        }
    )
    year_effects_df, prediction = _fit_stratum_model(
        households_df.filter(col("use_case") == "train")
    )
    return null_safe_join(
        households_df.filter(col("use_case") != "train"),
        year_effects_df,
        ["anio"],
        "left",
    ).select(
        "file_no",
        "line_no",
        "estrato",
        "use_case",
        prediction.alias("predicted_stratum"),
    )


def compute_holdout_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return actual, predicted and correct counts, plus recall and precision, per stratum on the holdout set."""
    test_df = predictions_df.filter(col("use_case") == "test")
    confusion_df = test_df.groupBy("estrato", "predicted_stratum").count()
    unpivoted_df = confusion_df.withColumn(
        "is_right", col("estrato") == col("predicted_stratum")
    ).unpivot(
        ["count", "is_right"], ["estrato", "predicted_stratum"], "side", "stratum"
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_actual = col("side") == "estrato"
    actual = count_where(is_actual)
    predicted = count_where(~is_actual)
    correct = count_where(is_actual & col("is_right"))
    return unpivoted_df.groupBy("stratum").agg(
        actual.alias("test_rows"),
        predicted.alias("predicted_rows"),
        correct.alias("right_rows"),
        try_divide(correct, actual).alias("recall"),
        try_divide(correct, predicted).alias("precision"),
    )


def _fit_stratum_model(train_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the year effects and an expression that predicts the stratum from ``level`` and ``year_level``."""
    weight = col("homes")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    stats_df = materialise(
        train_df.groupBy("anio", "estrato").agg(
            count("*").alias("homes"),
            avg("level").alias("level"),
            var_pop("level").alias("variance"),
        )
    )
    means_df = stats_df.groupBy("estrato").agg(
        weighted_mean(col("level")).alias("stratum_level")
    )
    deviation = F.sum(weight * (col("level") - col("stratum_level"))) / (
        F.sum(weight) + _YEAR_SHRINKAGE
    )
    year_effects_df = materialize_lookup(
        stats_df.join(means_df, "estrato")
        .groupBy("anio")
        .agg(deviation.alias("year_level"))
    )

    adjusted_level = col("level") - zeroifnull("year_level")
    strata = (
        null_safe_join(stats_df, year_effects_df, ["anio"])
        .groupBy("estrato")
        .agg(
            F.sum(weight).alias("homes"),
            weighted_mean(adjusted_level).alias("centre"),
            (
                weighted_mean(col("variance") + adjusted_level**2)
                - weighted_mean(adjusted_level) ** 2
            ).alias("variance"),
        )
        .take(HIGHEST_STRATUM - LOWEST_STRATUM + 1)
    )
    if not strata:
        return year_effects_df, lit(None).cast("int")

    pooled_variance = max(
        sum(row.homes * row.variance for row in strata)
        / sum(row.homes for row in strata),
        _MIN_VARIANCE,
    )
    candidates = [
        struct(
            (
                math.log(row.homes)
                - (adjusted_level - row.centre) ** 2 / (2 * pooled_variance)
            ).alias("score"),
            lit(row.estrato).alias("stratum"),
        )
        for row in strata
    ]
    return year_effects_df, array_max(array(*candidates))["stratum"]
