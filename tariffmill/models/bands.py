"""Cluster consumption into bands using one-dimensional k-means on log consumption.

Spark aggregates each sector into a few thousand narrow *bins*, each with an exact count, min, max and sum. Optimal
split points between bins are then found by dynamic programming, one task per sector. If any bins are too
coarse, another scan subdivides only those bins.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, floor, log, when, xxhash64

from tariffmill.operators.lookups import materialize_lookup
from tariffmill.schemas import INT, build_schema
from tariffmill.storage.scratch import materialise

_BINS_PER_UNIT = 256
_BINS_PER_SPLIT = 256


def fit_bands(
    facts: DataFrame, num_bands: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Split each sector's positive consumptions into ``num_bands`` ranges; ``centre`` is a band's geometric mean.

    ``tolerance`` is the maximum fraction of a sector's facts that may be closer to another band's centroid than
    to their own. Sectors with fewer distinct values than bands are omitted.
    """
    binned = facts.where(col("consumption") > 0).select(
        "sector_id",
        "consumption",
        floor(log("consumption") * _BINS_PER_UNIT).alias("bin"),
    )
    while True:
        bins = materialise(_assign_bands(_aggregate_bins(binned), num_bands))
        coarse_bins = _find_coarse_bins(bins, tolerance)
        if coarse_bins.isEmpty():
            break
        binned = _split_bins(binned, coarse_bins)

    return (
        bins.where(col("band").isNotNull())
        .groupBy("sector_id", "band")
        .agg(
            F.sum("facts").alias("row_count"),
            F.min("low").alias("consumption_min"),
            F.max("high").alias("consumption_max"),
            exp(F.sum("level_sum") / F.sum("facts")).alias("centre"),
        )
    )


def _aggregate_bins(binned: DataFrame) -> DataFrame:
    return binned.groupBy("sector_id", "bin").agg(
        count("*").alias("facts"),
        F.min("consumption").alias("low"),
        F.max("consumption").alias("high"),
        F.sum(log("consumption")).alias("level_sum"),
    )


def _assign_bands(bins: DataFrame, num_bands: int) -> DataFrame:
    """Add each bin's ``band`` in the optimal clustering of its sector, or null if the sector has too few bins."""

    # Nested helpers are serialized with the UDF, so executors do not need this package installed.
    def add_band(scores, cum_count, cum_sum, bands_used):
        """Given the best ``scores`` per bin prefix with ``bands_used`` bands, return scores and splits for one more.

        The optimal last split is non-decreasing in the prefix length, which allows a divide-and-conquer search.
        """
        num_bins = len(scores) - 1
        new_scores = np.zeros(num_bins + 1)
        last_splits = np.zeros(num_bins + 1, dtype=int)
        stack = [
            (
                num_bins if bands_used == num_bands - 1 else bands_used + 1,
                num_bins,
                bands_used,
                num_bins - 1,
            )
        ]
        while stack:
            min_end, max_end, min_split, max_split = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                splits = slice(min_split, min(max_split + 1, end))
                split_scores = scores[splits] + (
                    cum_sum[end] - cum_sum[splits]
                ) ** 2 / (cum_count[end] - cum_count[splits])
                best_split = min_split + split_scores.argmax()
                new_scores[end], last_splits[end] = (
                    split_scores[best_split - min_split],
                    best_split,
                )
                stack += [
                    (min_end, end - 1, min_split, best_split),
                    (end + 1, max_end, best_split, max_split),
                ]
        return new_scores, last_splits

    def find_band_ends(cum_count, cum_sum):
        """Return each band's end index. Maximizing the total of sum**2 / count over bands minimizes squared error."""
        scores = cum_sum**2 / np.maximum(cum_count, 1)
        backpointers = []
        for bands_used in range(1, num_bands):
            scores, last_splits = add_band(scores, cum_count, cum_sum, bands_used)
            backpointers.append(last_splits)
        ends = [len(scores) - 1]
        for last_splits in reversed(backpointers):
            ends.insert(0, last_splits[ends[0]])
        return ends

    def assign_sector_bands(pdf):
        if len(pdf) < num_bands:
            return pdf.assign(band=None)
        pdf = pdf.sort_values("low")
        centred = pdf["level_sum"] - pdf["facts"] * (
            pdf["level_sum"].sum() / pdf["facts"].sum()
        )
        cum_count, cum_sum = (
            np.concatenate([[0], np.cumsum(column)])
            for column in (pdf["facts"], centred)
        )
        return pdf.assign(
            band=np.searchsorted(
                find_band_ends(cum_count, cum_sum), np.arange(len(pdf)), side="right"
            )
            + 1
        )

    return bins.groupBy("sector_id").applyInPandas(
        assign_sector_bands, build_schema(bins.schema, band=INT)
    )


def _find_coarse_bins(bins: DataFrame, tolerance: float) -> DataFrame:
    """Return the bins to subdivide: all splittable bins of a sector with too few, or those extending past the
    midpoint between two centroids, if their combined share of the sector's facts exceeds ``tolerance``.
    """
    sector_window = Window.partitionBy("sector_id")

    def centroid_at(offset: int) -> Column:
        band_window = sector_window.orderBy("band").rangeBetween(offset, offset)
        return F.sum("level_sum").over(band_window) / F.sum("facts").over(band_window)

    band_limits = (
        bins.groupBy("sector_id", "band")
        .agg(F.sum("facts").alias("facts"), F.sum("level_sum").alias("level_sum"))
        .select(
            "sector_id",
            "band",
            ((centroid_at(-1) + centroid_at(0)) / 2).alias("lower_limit"),
            ((centroid_at(0) + centroid_at(1)) / 2).alias("upper_limit"),
        )
    )
    exceeds_limits = (log("low") < col("lower_limit")) | (
        log("high") > col("upper_limit")
    )
    is_coarse = (col("low") < col("high")) & (col("band").isNull() | exceeds_limits)
    coarse_share = F.sum(when(is_coarse, col("facts"))).over(sector_window) / F.sum(
        "facts"
    ).over(sector_window)
    return (
        bins.join(band_limits, ["sector_id", "band"], "left")
        .withColumn("matters", col("band").isNull() | (coarse_share > tolerance))
        .where(is_coarse & col("matters"))
        .select("sector_id", "bin", "low", "high")
    )


def _split_bins(binned: DataFrame, coarse_bins: DataFrame) -> DataFrame:
    """Subdivide each coarse bin into equal-width bins. Its min and max always fall into different bins."""
    sub_bin = floor(
        (col("consumption") - col("low")) / (col("high") - col("low")) * _BINS_PER_SPLIT
    )
    new_bin = when(col("low").isNull(), col("bin")).otherwise(xxhash64("bin", sub_bin))
    return binned.join(
        materialize_lookup(coarse_bins), ["sector_id", "bin"], "left"
    ).select("sector_id", "consumption", new_bin.alias("bin"))
