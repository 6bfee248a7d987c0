"""Detect file headers. The header is the first non-blank line and lists the five columns in any order and case.

Each line carries two numeric header fields: ``header_hash`` to detect repeated headers, and ``layout`` for column order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    left,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from tariffmill.functions.delimited import split_fields, unquote
from tariffmill.operators.hot_keys import skew_join
from tariffmill.operators.lookups import materialize_lookup
from tariffmill.storage.scratch import materialise

# Maps each record column to its name in the header.
HEADER_NAMES = {
    "id": "id",
    "anio": "año",
    "destino": "destino",
    "estrato": "estrato",
    "consumo": "consumo",
}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Upper bound: every name is quoted and followed by a separator.
_MAX_HEADER_BYTES = sum(len(name.encode()) + 3 for name in HEADER_NAMES.values())
_BITS_PER_COLUMN_INDEX = 3


def strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def with_content(lines: DataFrame) -> DataFrame:
    """Add ``content``: the line without a leading byte-order mark or trailing carriage return, or null if blank."""
    text = col("line_text")
    content = col("content")
    return (
        lines.withColumn(
            "content",
            when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
                text
            ),
        )
        .withColumn("content", strip_carriage_return(content))
        .withColumn("content", when(trim(content) != "", content))
    )


def aggregate_lines(
    lines: DataFrame, keys: Sequence[str], order_by: str, *aggregations: Column
) -> DataFrame:
    """Aggregate ``lines`` to a few rows per ``keys`` group. The row with the lowest ``opening`` describes the header.

    Its ``heading`` holds the header text if that could be a valid header. Text is used only as a grouping key, since
    aggregating it would make Spark sort all lines.
    """
    content = col("content")
    is_header_candidate = (octet_length(content) <= _MAX_HEADER_BYTES) & content.ilike(
        "%consumo%"
    )
    non_blank_position = when(content.isNotNull(), col(order_by))
    return (
        with_content(lines)
        .groupBy(*keys, when(is_header_candidate, content).alias("heading"))
        .agg(
            F.min(non_blank_position).alias("opening"),
            min_by(xxhash64(content), non_blank_position).alias("header_hash"),
            *aggregations
        )
    )


def encode_header_layout(header: Column, separator: str = ",") -> Column:
    """Bit-pack the column indices of ``header`` into an integer; null unless it has exactly the expected columns."""
    names = transform(
        split_fields(header, separator), lambda name: lower(unquote(name))
    )

    def pack_indices(names: Column) -> Column:
        indices = (
            array_position(names, name).cast("int") - 1
            for name in HEADER_NAMES.values()
        )
        layout = sum(
            shiftleft(index, _BITS_PER_COLUMN_INDEX * slot)
            for slot, index in enumerate(indices)
        )
        return when(sort_array(names) == lit(sorted(HEADER_NAMES.values())), layout)

    # Binding the names to a lambda argument splits the header once instead of once per column.
    return transform(array(names), pack_indices)[0]


def get_column_index(column: str) -> Column:
    """Decode the 0-based field index of ``column`` from the file's ``layout``."""
    return (
        shiftright("layout", _BITS_PER_COLUMN_INDEX * list(HEADER_NAMES).index(column))
        % 2**_BITS_PER_COLUMN_INDEX
    )


def get_file_layouts(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Return the ``header_hash`` and ``layout`` for each ``file_no``."""
    header = min_by(struct("heading", "header_hash"), "opening").alias("header")
    file_headers = (
        aggregate_lines(lines, ["file_no"], "line_no").groupBy("file_no").agg(header)
    )
    return file_headers.select(
        "file_no",
        "header.header_hash",
        encode_header_layout(col("header.heading"), separator).alias("layout"),
    )


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return the unvalidated ``header`` text for each ``file_no`` that has one."""
    non_blank_lines = with_content(lines).filter(col("content").isNotNull())
    header_positions = materialize_lookup(
        non_blank_lines.groupBy("file_no").agg(F.min("line_no").alias("line_no"))
    )
    return non_blank_lines.join(header_positions, header_positions.columns).select(
        "file_no", col("content").alias("header")
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Join each file's header metadata onto a DataFrame of ``file_no``, ``line_no`` and ``line_text``."""
    return skew_join(
        lines, materialise(get_file_layouts(lines)), ["file_no"], salt=["line_no"]
    )
