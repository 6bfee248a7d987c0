"""Shared column expressions for words, documents and vector validation, and helpers for adding result columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    forall,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    struct,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Replaces null ids so that those rows sort last.
NULL_ID_SENTINEL = 2**63 - 1


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key(id_column: str, content_hash: Column) -> Column:
    """Build a key that sorts by id, nulls last, and disambiguates duplicate ids with a 64-bit ``content_hash``."""
    return struct(
        coalesce(col(id_column).cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        content_hash.alias("tag"),
    )


def document_key() -> Column:
    return row_key("doc_id", xxhash64("text"))


def id_from_key(key: Column) -> Column:
    """Extract the original id from a :func:`row_key`."""
    return when(key["id"] != NULL_ID_SENTINEL, key["id"])


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is not null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to ``name`` until it is unused in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of ``struct_column`` as a top-level column."""
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_column)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns by left-joining ``join_key`` to the ``key`` column of ``lookup_df``, which must be unique.

    ``build_columns`` receives the matching row as a struct (null if unmatched) and returns the columns to add.
    """
    temp_name = unique_column_name(df, "found")
    joined_df = df.join(
        lookup_df.select(struct("*").alias(temp_name)),
        join_key == col(temp_name)["key"],
        "left",
    )
    return joined_df.withColumns(build_columns(col(temp_name))).drop(temp_name)


def replicate_rows(df: DataFrame, join_key: Column, counts_df: DataFrame) -> DataFrame:
    """Replicate rows so that each ``key`` in ``counts_df`` has ``copies`` rows in total. Unmatched rows are dropped.

    The ``rows`` column of ``counts_df`` gives the number of input rows per key, and the copies are distributed evenly
    across them. The input is shuffled once.
    """
    key_columns = {unique_column_name(df, field): field for field in ("id", "tag")}
    temp_name = unique_column_name(df, "found")
    lookup_df = counts_df.select(struct("rows", "copies"), "key.id", "key.tag").toDF(
        temp_name, *key_columns
    )
    row_index = row_number().over(Window.partitionBy(*key_columns).orderBy(lit(0))) - 1
    repeat_count = floor(
        (col(temp_name)["copies"] + row_index) / col(temp_name)["rows"]
    ).cast("int")
    return (
        df.withColumns({name: join_key[field] for name, field in key_columns.items()})
        .join(lookup_df, list(key_columns))
        .withColumn(temp_name, repeat_count)
        .withColumn(temp_name, explode(array_repeat(lit(0), col(temp_name))))
        .drop(temp_name, *key_columns)
    )
