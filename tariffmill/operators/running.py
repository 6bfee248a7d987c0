"""Running aggregates over groups of any size, or over a whole table.

A plain window sends each group to a single task. Here rows are range-partitioned into slices of similar size;
each slice runs its own window, seeded with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, spark_partition_id

from tariffmill.storage.scratch import materialise

SLICE_COLUMN = "_slice"


def with_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the non-decreasing partition id as ``_slice``.

    By default there is at most one slice per shuffle partition. Spark resamples the range bounds on every
    execution, so the result is materialized to give all consumers the same slices.
    """
    partitioned_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return materialise(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def with_running_aggregates(
    df: DataFrame,
    agg_cols: Mapping[str, str],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    aggregate: Callable[[str], Column] = F.sum,
    carried_on: Collection[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add a running aggregate for each ``output name: source column`` entry in ``agg_cols``.

    ``order_by`` must be unique within a group. ``aggregate`` is ``sum``, ``min`` or ``max``. Outputs named in
    ``carried_on`` do not reset between groups; for these, a single task processes one row per slice and group.
    If ``inclusive`` is false, the current row is excluded and the result is null when no rows precede it.
    """
    sliced_df = with_range_slices(df, [*partition_by, *order_by])
    sliced_df = sliced_df.withColumns(
        {name: col(source_col) for name, source_col in agg_cols.items()}
    )
    slice_keys = [*partition_by, SLICE_COLUMN]

    def aggregate_preceding_slices(name: str) -> Column:
        window = (
            Window.orderBy(*slice_keys)
            if name in carried_on
            else Window.partitionBy(*partition_by).orderBy(SLICE_COLUMN)
        )
        return aggregate(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    # One seed row per group and slice holds the starting value. Unioning it into the slice avoids a join.
    seeds_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(aggregate(name).alias(name) for name in agg_cols))
        .withColumns(
            {
                "_opening": lit(True),
                **{name: aggregate_preceding_slices(name) for name in agg_cols},
            }
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        sliced_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(running_window) for name in agg_cols})
        .filter(col("_opening").isNull())
        .drop(SLICE_COLUMN, "_opening")
    )
