"""File-level data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tariffmill.charging.charges import (
    add_warehouse_columns,
    min_billed_charge,
    raw_charge,
    with_sector_id,
)
from tariffmill.charging.rules import Rules
from tariffmill.functions.money import sum_or_zero
from tariffmill.operators.components import find_connected_components
from tariffmill.operators.hot_keys import skew_join, with_min_per_key
from tariffmill.operators.lookups import materialize_lookup
from tariffmill.schemas import POSITION, READING, RECORD
from tariffmill.storage.scratch import materialise
from tariffmill.warehouse.constraints import is_invalid

DEFAULT_TOLERATED_PERCENT = 5

_FINGERPRINT_SEEDS = range(3)


def apply_quality_gate(
    records: DataFrame,
    rules: Rules,
    sectors: DataFrame,
    tolerated_percent: float = DEFAULT_TOLERATED_PERCENT,
) -> DataFrame:
    """Mark each file ``accept`` or ``hold`` based on its percentage of bad records, independently of other files.

    A record is bad if it would be charged more than once, violates a row-level constraint, or duplicates
    the id of an earlier line in the same file.
    """
    charged = (
        with_sector_id(rules.attach_summary(add_warehouse_columns(records)), sectors)
        .withColumns(
            {"rate": col("lowest_rate"), "raw_charge": raw_charge(col("lowest_rate"))}
        )
        .withColumn("calculated_rate", min_billed_charge(col("raw_charge")))
    )
    is_valid = ~is_invalid() & (
        greatest("tariff_matches", "cap_matches", "floor_matches") <= 1
    )
    id_stats = charged.groupBy("file_no", "id").agg(
        count("*").alias("records"), min_by(is_valid, "line_no").alias("first_is_good")
    )
    total_count = F.sum("records")
    bad_count = F.sum("records") - count_if("first_is_good")
    return id_stats.groupBy("file_no").agg(
        total_count.alias("records"),
        bad_count.alias("bad_records"),
        (bad_count / total_count).alias("bad_share"),
        when(bad_count * 100 > total_count * tolerated_percent, "hold")
        .otherwise("accept")
        .alias("verdict"),
    )


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Map each file to the lowest-numbered file with the same records and occurrence counts, in any order.

    Grouping by an order-independent fingerprint avoids pairwise comparisons. Only files that share a fingerprint
    are reread and compared record by record; a hash collision triggers a retry with a different seed.
    """
    for seed in _FINGERPRINT_SEEDS:
        files = _group_by_fingerprint(records, seed)
        if _groups_have_identical_records(records, files):
            is_resend = col("original_file_no") != col("file_no")
            return files.select(
                "file_no", "records", "original_file_no", is_resend.alias("is_resend")
            )
    raise RuntimeError("different files share their fingerprints under every seed")


def group_linked_files(records: DataFrame) -> DataFrame:
    """Group files into connected components, linked directly or transitively by shared ids."""
    # Linking each file to the lowest-numbered file with the same id gives the same components as linking all pairs.
    edges = with_min_per_key(
        records.select("id", "file_no").dropna(subset="id"), "id", "file_no"
    ).drop("id")
    components = find_connected_components(edges).toDF("file_no", "root")
    files = materialise(
        records.groupBy("file_no")
        .count()
        .join(components, "file_no", "left")
        .withColumn("group_file_no", coalesce("root", "file_no"))
    )
    groups = files.groupBy("group_file_no").agg(
        count("*").alias("group_files"), F.sum("count").alias("group_records")
    )
    return files.join(materialize_lookup(groups), "group_file_no").select(
        "file_no", *groups.columns
    )


def trace_redeliveries(records: DataFrame) -> DataFrame:
    """Count each file's duplicate and corrected records, grouped by the earlier file that first delivered the id.

    This catches cases that :func:`find_duplicate_files` misses, such as a file resent with a few corrected lines.
    Each record is compared only with the first record for its id, which avoids enumerating all file pairs.
    """
    keyed_records = records.dropna(subset="id").select(
        "id", struct(*POSITION.names, *READING.names).alias("this")
    )
    is_unchanged = col("this").dropFields(*POSITION.names) == col("lowest").dropFields(
        *POSITION.names
    )
    return (
        with_min_per_key(keyed_records, "id", "this")
        .filter(col("this.file_no") > col("lowest.file_no"))
        .groupBy(
            col("this.file_no").alias("file_no"),
            col("lowest.file_no").alias("origin_file_no"),
        )
        .agg(
            count_if(is_unchanged).alias("repeated_records"),
            count_if(~is_unchanged).alias("corrected_records"),
            sum_or_zero(col("this.consumo") - col("lowest.consumo")).alias(
                "consumption_change"
            ),
        )
    )


def _group_by_fingerprint(records: DataFrame, seed: int) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        lit(seed), *RECORD.names, *(isnull(name) for name in RECORD.names)
    )
    files = records.groupBy("file_no").agg(
        count("*").alias("records"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("fingerprint"),
    )
    files = materialise(files)
    groups = files.groupBy("records", "fingerprint").agg(
        F.min("file_no").alias("original_file_no"), count("*").alias("copies")
    )
    return files.join(materialize_lookup(groups), ["records", "fingerprint"])


def _groups_have_identical_records(records: DataFrame, files: DataFrame) -> bool:
    """Return whether each record occurs the same number of times in every file of its fingerprint group."""
    candidate_files = materialise(
        files.filter(col("copies") > 1).select("file_no", "original_file_no", "copies")
    )
    grouping_columns = ["original_file_no", "copies", *RECORD.names]
    return (
        skew_join(records, candidate_files, ["file_no"], salt=["line_no"])
        .groupBy(*grouping_columns, "file_no")
        .count()
        .groupBy(*grouping_columns)
        .agg(
            ((count("*") == col("copies")) & (F.min("count") == F.max("count"))).alias(
                "is_even"
            )
        )
        .filter(~col("is_even"))
        .isEmpty()
    )
