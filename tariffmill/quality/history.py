"""Version history for ids that were delivered more than once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tariffmill.operators.hot_keys import split_hot_keys
from tariffmill.operators.lookups import materialize_lookup
from tariffmill.operators.running import SLICE_COLUMN, with_range_slices
from tariffmill.schemas import POSITION, READING
from tariffmill.storage.scratch import materialise


def build_version_history(records: DataFrame) -> DataFrame:
    """Return one row per id and version, where a version is a run of consecutive deliveries with equal values.

    Reverting to earlier values starts a new version. A non-skewed id is processed in a single task; the records
    of a hot id are split into ordered slices, and the per-slice versions are then merged.
    """
    deliveries = records.dropna(subset="id").select(
        "id", *POSITION.names, struct(*READING.names).alias("reading")
    )
    regular_rows, hot_rows = split_hot_keys(deliveries, "id")
    versions = _find_versions_in_group(regular_rows, ["id"])
    if hot_rows is not None:
        sliced = with_range_slices(hot_rows, ["id", *POSITION.names])
        hot_versions = _merge_slice_versions(
            materialise(_find_versions_in_group(sliced, ["id", SLICE_COLUMN]))
        )
        versions = versions.union(hot_versions.select(*versions.columns))
    return versions.select(
        "id",
        "version_no",
        "reading.*",
        *POSITION.names,
        (col("next_place") - col("place")).alias("times_sent"),
        "replaced_in_file",
        col("replaced_in_file").isNull().alias("is_current"),
    )


def _find_versions_in_group(
    deliveries: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Return each version's first delivery, with its row number in the group (``place``) and the next version's."""
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*POSITION.names)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = deliveries.withColumns(
        {
            "place": row_number().over(ordered_window).cast("long"),
            "deliveries": count("*").over(unbounded_window),
            "is_start": ~lag("reading").over(ordered_window).eqNullSafe(col("reading")),
        }
    ).filter("is_start")
    return version_starts.withColumns(
        {
            "version_no": row_number().over(ordered_window).cast("long"),
            "next_place": coalesce(
                lead("place").over(ordered_window), col("deliveries") + 1
            ),
            "replaced_in_file": lead("file_no").over(ordered_window),
        }
    )


def _merge_slice_versions(versions: DataFrame) -> DataFrame:
    """Merge per-slice versions into per-id versions, using one summary row per id and slice."""

    def get_version_start(version_no: int) -> Column:
        return F.max(when(col("version_no") == version_no, struct("place", "file_no")))

    slice_summaries = versions.groupBy("id", SLICE_COLUMN).agg(
        F.max("deliveries").alias("deliveries"),
        count("*").alias("versions"),
        min_by("reading", "version_no").alias("first_reading"),
        max_by("reading", "version_no").alias("last_reading"),
        get_version_start(1).alias("first_start"),
        get_version_start(2).alias("second_start"),
    )

    slice_window = Window.partitionBy("id").orderBy(SLICE_COLUMN)
    later_slices = (
        Window.partitionBy("id")
        .orderBy(desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A slice's first version is not new if it continues the last version of the previous slice.
    is_continuation = col("continues")
    row_offset = col("places_before")
    new_version_count = col("versions") - is_continuation.cast("int")
    local_start = when(is_continuation, col("second_start")).otherwise(
        col("first_start")
    )
    global_start = local_start.withField("place", local_start["place"] + row_offset)
    slice_boundaries = slice_summaries.withColumns(
        {
            "continues": lag("last_reading")
            .over(slice_window)
            .eqNullSafe(col("first_reading")),
            "places_before": F.sum("deliveries").over(slice_window) - col("deliveries"),
        }
    ).select(
        "id",
        SLICE_COLUMN,
        "continues",
        "places_before",
        (F.sum(new_version_count).over(slice_window) - col("versions")).alias(
            "version_shift"
        ),
        last(global_start, ignorenulls=True).over(later_slices).alias("next_start"),
        (F.sum("deliveries").over(Window.partitionBy("id")) + 1).alias("end_place"),
    )

    next_in_slice = when(
        col("replaced_in_file").isNotNull(), col("next_place") + row_offset
    )
    return (
        versions.join(materialize_lookup(slice_boundaries), ["id", SLICE_COLUMN])
        .filter(~is_continuation | (col("version_no") > 1))
        .withColumns(
            {
                "version_no": col("version_no") + col("version_shift"),
                "place": col("place") + row_offset,
                "next_place": coalesce(next_in_slice, "next_start.place", "end_place"),
                "replaced_in_file": coalesce("replaced_in_file", "next_start.file_no"),
            }
        )
    )
