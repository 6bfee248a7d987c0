"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value between 0 and 1."""
    return F.abs(xxhash64(*columns) / 2.0**63)


def oversampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a fraction of ``total_rows`` that yields at least ``sample_size`` rows with very high probability."""
    return (2 * sample_size + 50) / max(total_rows, 1)


def bottom_k_sample(
    df: DataFrame, sample_key: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``sample_key``. ``total_rows`` may be an estimate.

    Rows are prefiltered. Otherwise every task would emit a full sample, and the total would grow with the input size.
    """
    return (
        df.filter(sample_key <= oversampling_fraction(sample_size, total_rows))
        .orderBy(sample_key)
        .limit(sample_size)
    )
