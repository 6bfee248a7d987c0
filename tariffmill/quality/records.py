"""Data quality checks for individual records and their ids."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from tariffmill.charging.charges import add_warehouse_columns, with_sector_id
from tariffmill.functions.text import loose_name
from tariffmill.operators.hot_keys import prefilter_duplicate_keys
from tariffmill.operators.lookups import materialize_lookup, null_safe_join
from tariffmill.schemas import READING, RECORD, TEXT
from tariffmill.warehouse.constraints import (
    MAX_TEXT_LENGTH,
    mark_unknown_sectors,
    row_violation_conditions,
)


def count_violations(
    fact_sets: Mapping[str, DataFrame], sectors: DataFrame
) -> DataFrame:
    """Count violations per warehouse constraint for each named set of facts and for the sector dimension.

    Constraints are counted independently, so one row can violate several.
    """
    fact_conditions = row_violation_conditions() | {
        "unknown_sector": col("unknown_sector")
    }
    sector_conditions = {
        "null_id": col("sector_id").isNull(),
        "null_name": col("sector_name").isNull(),
        "long_name": length("sector_name") > MAX_TEXT_LENGTH,
    }
    counts = [
        _count_subject_violations(
            subject, mark_unknown_sectors(facts, sectors), "id", fact_conditions
        )
        for subject, facts in fact_sets.items()
    ]
    counts.append(
        _count_subject_violations("dimension", sectors, "sector_id", sector_conditions)
    )
    passed = (col("violations") == 0).alias("passed")
    return reduce(DataFrame.union, counts).select(
        "subject", "rule_name", "rows_checked", "violations", passed
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return duplicate ids. ``variants`` is 1 for exact duplicates and higher for conflicting versions."""
    candidates = prefilter_duplicate_keys(
        records.select("id", "file_no", *READING.names).dropna(subset="id"), "id"
    )
    return (
        candidates.groupBy("id")
        .agg(
            F.count("*").alias("occurrences"),
            count_distinct("file_no").alias("files"),
            count_distinct(struct(*READING.names)).alias("variants"),
            F.min("file_no").alias("first_file_no"),
            F.max("file_no").alias("last_file_no"),
        )
        .filter(col("occurrences") > 1)
    )


def find_id_spelling_variants(records: DataFrame) -> DataFrame:
    """Return ids that differ only in case or padding, so they pass the key constraint and can be billed twice.

    Of any two variants, at least one differs from the normalized id. Finding those first avoids shuffling other ids.
    """
    ids = records.select("id", "file_no", loose_name("id").alias("plain_id")).dropna(
        subset="id"
    )
    candidate_ids = materialize_lookup(
        ids.filter(col("id") != col("plain_id")).select("plain_id").distinct()
    )
    return (
        null_safe_join(ids, candidate_ids, ["plain_id"], "left_semi")
        .groupBy("plain_id")
        .agg(
            count_distinct("id").alias("spellings"),
            F.count("*").alias("records"),
            F.min("file_no").alias("first_file_no"),
            F.max("file_no").alias("last_file_no"),
        )
        .filter(col("spellings") > 1)
    )


def find_unmatched_categories(records: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return categories that match no sector, with their volume and a suggested match ignoring case and padding."""
    unmatched = (
        with_sector_id(add_warehouse_columns(records), sectors)
        .filter(col("sector_id").isNull())
        .groupBy(col("category").alias("delivered"))
        .agg(
            F.count("*").alias("records"),
            count_distinct("file_no").alias("files"),
            F.sum("consumption").alias("consumption_sum"),
        )
    )
    suggestions = with_sector_id(
        unmatched.withColumn("category", loose_name("delivered")),
        sectors.withColumn("sector_name", loose_name("sector_name")),
    )
    return suggestions.select(
        col("delivered").alias("category"),
        "records",
        "files",
        "consumption_sum",
        col("sector_id").alias("suggested_sector_id"),
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts, value ranges and string lengths per input column in one scan."""

    def to_value_struct(name: str, is_text: bool) -> Column:
        text, number = (col(name), lit(None)) if is_text else (lit(None), col(name))
        return struct(
            lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = records.select(
        inline(
            array(
                *(
                    to_value_struct(field.name, field.dataType == TEXT)
                    for field in RECORD
                )
            )
        )
    )
    # Add zero-count rows so that every column appears in the output, even for empty input.
    zero_counts = (
        records.sparkSession.tvf.explode(lit(RECORD.names))
        .toDF("column_name")
        .withColumn("count", lit(0))
    )
    counts = (
        unpivoted.groupBy("column_name", "text", "number")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )

    is_null = col("text").isNull() & col("number").isNull()
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.min(length("text")).alias("min_length"),
        F.max(length("text")).alias("max_length"),
    )


def _count_subject_violations(
    subject: str, df: DataFrame, key: str, conditions: Mapping[str, Column]
) -> DataFrame:
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    counts["repeated_id"] = F.count(key) - count_distinct(key)
    totals = df.agg(
        lit(subject).alias("subject"),
        F.count("*").alias("rows_checked"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return totals.unpivot(
        ["subject", "rows_checked"], list(counts), "rule_name", "violations"
    )
