"""Data quality checks that flag consumption readings that should not be billed as is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tariffmill.charging.charges import PEER_GROUP, add_warehouse_columns
from tariffmill.functions.text import first_matching_label
from tariffmill.operators.hot_keys import skew_join
from tariffmill.operators.lookups import null_safe_join
from tariffmill.operators.ranks import nearest_rank, number_band, get_values_at_ranks
from tariffmill.storage.scratch import materialise


def find_outlier_readings(
    records: DataFrame, spreads: float = 3.0, min_peers: int = 20
) -> DataFrame:
    """Return readings more than ``spreads`` interquartile ranges outside their peer group's exact quartiles.

    Peer groups are defined by year, category and stratum. Groups with fewer than ``min_peers`` readings are skipped.
    """
    readings = add_warehouse_columns(records).dropna(subset="consumo")
    quartiles = get_values_at_ranks(
        readings,
        PEER_GROUP,
        "consumo",
        {"q1": nearest_rank(25), "q3": nearest_rank(75)},
        min_peers,
    )
    value = col("consumo")
    margin = spreads * (col("q3") - col("q1"))
    side = first_matching_label(
        {"high": value > col("q3") + margin, "low": value < col("q1") - margin}
    )
    return (
        skew_join(
            readings, materialise(quartiles), PEER_GROUP, salt=["file_no", "line_no"]
        )
        .select(
            "file_no",
            "line_no",
            "id",
            *PEER_GROUP,
            "consumo",
            "q1",
            "q3",
            side.alias("side")
        )
        .filter(col("side").isNotNull())
    )


def find_flat_estimates(
    records: DataFrame, min_records: int = 10, min_frequency_ratio: float = 8.0
) -> DataFrame:
    """Return values reported far more often than nearby values, which suggests estimated rather than metered usage.

    ``usual_records`` is the mean count of the other values in a band about 1 percent wide, or 1 if there are none.
    Comparing against this baseline lets the check scale with the number of records.
    """
    value_counts = records.dropna(subset="consumo").groupBy("consumo").count()
    # Collapse rare values into one group per band, so the value counts are computed once and never materialized.
    frequent_value = when(col("count") >= min_records, col("consumo")).alias("consumo")
    grouped_counts = materialise(
        value_counts.groupBy(number_band("consumo"), frequent_value).agg(
            F.sum("count").alias("records"), count("*").alias("amounts")
        )
    )
    bands = grouped_counts.groupBy("band").agg(
        F.sum("records").alias("band_records"), F.sum("amounts").alias("band_amounts")
    )
    baseline = coalesce(
        try_divide(col("band_records") - col("records"), col("band_amounts") - 1),
        lit(1.0),
    )
    return (
        null_safe_join(grouped_counts.dropna(subset="consumo"), bands, ["band"])
        .select("consumo", "records", baseline.alias("usual_records"))
        .filter(col("records") >= min_frequency_ratio * col("usual_records"))
    )
