"""Fact table constraints, validated before anything is written.

The id must be unique, non-null and at most 255 characters; sector, rate and charge must be non-null; and the sector
must exist in the dimension. Validation adds a ``reasons`` column of rejection reasons, which is null for valid rows.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    max_by,
    min_by,
    negative,
    struct,
)

from tariffmill.functions.text import all_matching_labels, first_matching_label
from tariffmill.operators.hot_keys import REPEAT, TAKEN, mark_duplicates
from tariffmill.operators.lookups import build_aggregated_lookup, prefilter_by_keys
from tariffmill.schemas import POSITION

MAX_TEXT_LENGTH = 255

# Rows are loaded in file and line order. These columns break ties between rows from the same line.
_TIE_BREAKERS = ["rate", "calculated_rate"]


def row_violation_conditions() -> dict[str, Column]:
    """Return the violation condition of each row-level constraint, keyed by name."""
    return {
        "null_id": isnull("id"),
        "long_id": length("id") > MAX_TEXT_LENGTH,
        "null_sector": isnull("sector_id"),
        "null_rate": isnull("rate"),
        "null_charge": isnull("calculated_rate"),
    }


def is_invalid() -> Column:
    """Return whether a row matches any of :func:`row_violation_conditions`; never null."""
    return reduce(or_, row_violation_conditions().values())


def is_accepted() -> Column:
    """Return whether a row passed :func:`validate_rows` or :func:`validate_and_mark_duplicates`."""
    return isnull("reasons")


def mark_unknown_sectors(df: DataFrame, sectors_df: DataFrame) -> DataFrame:
    """Add ``unknown_sector``, which is true if a row's sector is non-null and missing from the dimension."""
    sector_ids_df = build_aggregated_lookup(
        sectors_df,
        lambda dim_df: dim_df.select(col("sector_id").alias("_known")).distinct(),
    )
    joined_df = df.join(sector_ids_df, col("sector_id") == col("_known"), "left")
    return joined_df.withColumn(
        "unknown_sector", isnotnull("sector_id") & isnull("_known")
    ).drop("_known")


def validate_rows(charges_df: DataFrame, sectors_df: DataFrame) -> DataFrame:
    """Add rejection ``reasons`` for the constraints that do not depend on other rows: all except id uniqueness."""
    violations = row_violation_conditions() | {"unknown_sector": col("unknown_sector")}
    return (
        mark_unknown_sectors(charges_df, sectors_df)
        .withColumn("reasons", all_matching_labels(violations))
        .drop("unknown_sector")
    )


def validate_and_mark_duplicates(
    charges_df: DataFrame, sectors_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Run :func:`validate_rows`, then accept only the first valid row per id, unless the id is in ``existing_df``.

    An invalid row never causes a later valid row to be rejected as a duplicate.
    """
    existing_ids_df = (
        None
        if existing_df is None
        else prefilter_by_keys(existing_df, charges_df, "id")
    )
    marked_df = mark_duplicates(
        validate_rows(charges_df, sectors_df),
        "id",
        is_accepted(),
        POSITION.names,
        _TIE_BREAKERS,
        existing_ids_df,
    )
    key_violation = first_matching_label(
        {
            "repeated_id": col("standing") == REPEAT,
            "already_stored": col("standing") == TAKEN,
        }
    )
    return marked_df.withColumn("reasons", coalesce("reasons", key_violation)).drop(
        "standing"
    )


def get_first_per_id(valid_df: DataFrame) -> DataFrame:
    """Return the first row per id, for jobs that do not need the rejected rows.

    These are the rows that :func:`validate_and_mark_duplicates` accepts for an empty table.
    """
    first_row = min_by(
        struct(*valid_df.drop("id").columns), struct(*POSITION.names, *_TIE_BREAKERS)
    )
    return valid_df.groupBy("id").agg(first_row.alias("first")).select("id", "first.*")


def get_latest_per_id(
    valid_df: DataFrame, within: Sequence[str] = (), then_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row from the latest line for each combination of id and the ``within`` columns.

    Ties are broken by the highest ``then_by`` values, then by the lowest rate and charge.
    """
    sort_key = struct(*POSITION.names, *then_by, *map(negative, _TIE_BREAKERS))
    latest_row = max_by(struct(*valid_df.drop("id", *within).columns), sort_key)
    return (
        valid_df.groupBy("id", *within)
        .agg(latest_row.alias("latest"))
        .select("id", *within, "latest.*")
    )
