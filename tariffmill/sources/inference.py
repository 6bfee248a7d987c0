"""Infer the column types of delivered files from a full scan to detect a sender's schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)

from tariffmill.functions.delimited import unquote_or_null, split_fields, unquote
from tariffmill.functions.numbers import to_integer, to_number
from tariffmill.operators.hot_keys import skew_join
from tariffmill.schemas import RECORD
from tariffmill.sources.headers import HEADER_NAMES, get_file_headers, with_content
from tariffmill.storage.scratch import materialise

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_TYPES = ["int", "bigint", "double", "string"]


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and report schema compatibility in ``fits``.

    Any well-formed header is accepted. Inference uses the well-formed lines with the same field count as the header.
    """
    header_fields = split_fields(col("header"))
    headers = materialise(
        get_file_headers(lines).withColumn("width", array_size(header_fields))
    )

    is_data_row = (col("content") != col("header")) & (
        array_size("fields") == col("width")
    )
    column_stats = (
        skew_join(with_content(lines), headers, ["file_no"], salt=["line_no"])
        .withColumn("fields", split_fields(col("content")))
        .select(
            "file_no",
            posexplode_outer(when(is_data_row, col("fields"))).alias("at", "field"),
        )
        .withColumn("value", unquote_or_null(col("field")))
        .groupBy("file_no", "at")
        .agg(
            count("value").alias("filled"),
            F.max(_infer_type_index(col("value"))).alias("type_no"),
        )
    )
    return (
        headers.select("file_no", posexplode(header_fields).alias("at", "heading"))
        .withColumn("column_name", unquote(col("heading")))
        .join(column_stats, ["file_no", "at"], "left")
        .select(
            "file_no",
            (col("at") + 1).alias("column_no"),
            "column_name",
            zeroifnull("filled").alias("filled"),
            coalesce(get(lit(_TYPES), "type_no"), lit("string")).alias("inferred_type"),
            (
                zeroifnull("type_no") <= _get_declared_type_index(lower("column_name"))
            ).alias("fits"),
        )
    )


def _infer_type_index(value: Column) -> Column:
    return (
        when(value.isNull(), None)
        .when(to_number(value).isNull(), _TYPES.index("string"))
        .when(to_integer(value).isNotNull(), _TYPES.index("int"))
        .when(to_integer(value, "bigint").isNotNull(), _TYPES.index("bigint"))
        .otherwise(_TYPES.index("double"))
    )


def _get_declared_type_index(header_name: Column) -> Column:
    """Return the index in ``_TYPES`` of the type declared for ``header_name``, or -1 for an unknown column."""
    type_indices = (
        when(
            header_name == HEADER_NAMES[c.name], _TYPES.index(c.dataType.simpleString())
        )
        for c in RECORD
    )
    return coalesce(*type_indices, lit(-1))
