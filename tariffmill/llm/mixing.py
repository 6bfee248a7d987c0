"""Mix sources to target weights by systematic sampling.

Each document has an expected copy count of ``target / source_size``. The running sum of these counts, shifted by one
random offset per source, assigns each document an interval, and the document is sampled once per integer in that
interval. Documents are ordered by size, so a source misses its target by at most the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    pmod,
    row_number,
    size,
    try_divide,
    when,
    xxhash64,
)

from tariffmill.llm.columns import replicate_rows, row_key, sanitised_text, split_words
from tariffmill.operators.hot_keys import skew_join
from tariffmill.operators.running import with_running_aggregates
from tariffmill.storage.scratch import materialise

# Decimal sums are order-independent, so the sample does not depend on how rows are partitioned.
_COPIES_TYPE = "decimal(18,12)"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is assigned cyclically to the sources
    in code point order, nulls last. The mix has ``volume`` times as many words as the corpus. Each source is capped at
    ``max_epochs`` passes, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures may be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each row of ``documents``, which must also have a ``source`` column.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``, and ``copies``.
    Null is treated as its own source. A null or blank text has size 0 and is sampled like the rest of its source, but
    a source with no words is never sampled. Duplicate rows and rows without an id each count as a separate document.
    """
    return _sample_copy_counts(documents, config).drop("key")


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``documents`` unchanged, each replicated by its copy count from :func:`plan_mix`."""
    copy_counts = (
        _sample_copy_counts(documents, config)
        .groupBy("key")
        .agg(count("*").alias("rows"), F.sum("copies").alias("copies"))
    )
    return replicate_rows(documents, _mix_row_key(), copy_counts)


def with_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to ``sources``, which has one row per ``source`` with its ``source_size``.

    Uses water-filling: sources reach their caps in order of cap per unit weight. Assuming a source is the first to stay
    below its cap, the budget left for it and later sources gives a candidate level in words per unit weight. The true
    level is the maximum of these candidates.
    """
    global_window = Window.partitionBy()
    cap = col("source_size") * float(config.max_epochs)
    asc_window = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source")
    allocated = coalesce(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0.0)
    )
    desc_window = Window.orderBy(
        try_divide(cap, "weight").desc_nulls_first(), desc("source")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    budget = F.sum("source_size").over(global_window) * float(config.volume)
    share = coalesce(col("weight") * F.max("level").over(global_window), lit(0.0))
    return (
        sources.withColumn("weight", _source_weight(config.weights))
        .withColumn("level", try_divide(budget - allocated, remaining_weight))
        .select("source", "source_size", least(cap, share).alias("target"))
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _mix_row_key() -> Column:
    return row_key("doc_id", xxhash64(sanitised_text(), "source"))


def _sample_copy_counts(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count = size(split_words(sanitised_text())).cast("long")
    doc_sizes = materialise(
        documents.select(
            _mix_row_key().alias("key"), "doc_id", "source", word_count.alias("size")
        )
    )
    targets = with_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )

    seed = lit(config.seed)
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES_TYPE
    )
    running_totals = with_running_aggregates(
        skew_join(doc_sizes, materialise(targets), ["source"], salt=["key"]).withColumn(
            "expected", expected_copies
        ),
        {"through": "expected"},
        order_by=["size", xxhash64("key", seed), "key"],
        partition_by=["source"],
    )
    offset = (pmod(xxhash64("source", seed), lit(10**9)) / 1e9).cast(_COPIES_TYPE)
    interval_end = col("through").cast("decimal(30,12)") + offset
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("long")
    return running_totals.select(
        "key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )
