"""Arrival reports: late-arriving records and distinct id counts over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    when,
    xxhash64,
    year,
)

from tariffmill.operators.running import with_running_aggregates

# 2**14 HyperLogLog registers give a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def summarize_late_arrivals(records: DataFrame) -> DataFrame:
    """Aggregate records by consumption year and arrival year.

    ``overtaken`` counts out-of-order records, meaning those that arrived after a higher-numbered file.
    """
    arrivals = records.groupBy(
        "file_no", "received_at", col("anio").alias("charge_year")
    ).agg(count("*").alias("records"), F.sum("consumo").alias("consumption_sum"))
    # With rows sorted by file number and arrival time descending, a running minimum earlier than the current
    # row's arrival time must come from a higher-numbered file.
    sort_order = [desc("file_no"), desc("received_at"), col("charge_year")]
    arrivals = with_running_aggregates(
        arrivals, {"earliest_seen": "received_at"}, sort_order, aggregate=F.min
    )
    out_of_order_count = when(
        col("earliest_seen") < col("received_at"), col("records")
    ).otherwise(0)
    return (
        arrivals.withColumn("received_year", year("received_at"))
        .groupBy("charge_year", "received_year")
        .agg(
            (col("received_year").cast("long") - col("charge_year")).alias(
                "years_late"
            ),
            F.sum("records").alias("records"),
            count_distinct("file_no").alias("files"),
            F.sum("consumption_sum").alias("consumption_sum"),
            F.sum(out_of_order_count).alias("overtaken"),
        )
    )


def estimate_distinct_ids_by_month(records: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct id counts. Only HyperLogLog sketches are shuffled, never ids."""
    # HLL sketches ignore empty strings, so hash the id first.
    id_hash = when(col("id").isNotNull(), xxhash64("id"))
    monthly_sketches = records.groupBy(
        trunc(col("received_at").cast("date"), "month").alias("received_month")
    ).agg(
        count("id").alias("records_with_id"),
        hll_sketch_agg(id_hash, _SKETCH_BITS).alias("sketch"),
    )
    # The unpartitioned window is safe because there is only one row per calendar month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("received_month"))
    return monthly_sketches.select(
        "received_month",
        "records_with_id",
        hll_sketch_estimate("sketch").alias("month_ids"),
        hll_sketch_estimate(cumulative_sketch).alias("ids_to_date"),
    )
