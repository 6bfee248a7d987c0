"""Parse delivery lines into typed records and report parse errors.

Every line is classified as exactly one of: skipped (blank, or equal to its file's header), a valid record, or
malformed with a reason.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    struct,
    when,
    xxhash64,
)

from tariffmill.functions.delimited import unquote_or_null, split_fields
from tariffmill.functions.numbers import to_integer, to_number, to_spanish_number
from tariffmill.functions.text import first_matching_label
from tariffmill.operators.hot_keys import skew_join
from tariffmill.schemas import LINE, POSITION, QUARANTINE, RECORD
from tariffmill.sources.headers import (
    HEADER_NAMES,
    get_file_layouts,
    get_column_index,
    with_content,
)
from tariffmill.storage.scratch import materialise


@dataclass(frozen=True)
class ParsedLines:
    """The result of :func:`parse_lines`, with one row per line, and the views derived from it."""

    lines: DataFrame

    def records(self) -> DataFrame:
        """Return the valid lines as typed records with their file and line numbers."""
        return self.lines.filter(~col("skipped") & col("reason").isNull()).select(
            *POSITION.names, *RECORD.names
        )

    def malformed(self) -> DataFrame:
        """Return the raw malformed lines, each with the first ``reason`` that applies."""
        return self.lines.filter(col("reason").isNotNull()).select(*QUARANTINE.names)

    def recovered(self) -> DataFrame:
        """Recover records from malformed lines whose only error is an amount in Spanish number format."""
        reparsed = self.lines.withColumn(
            "consumo", to_spanish_number(col("bad_amount"))
        )
        return reparsed.filter(col("consumo").isNotNull()).select(
            *POSITION.names, *RECORD.names
        )

    def receipts(self) -> DataFrame:
        """Return per-file line counts by parse result, for reporting to the sender."""
        return self.lines.groupBy("file_no").agg(
            count("*").alias("lines"),
            count_if("skipped").alias("skipped_lines"),
            count_if(~col("skipped") & col("reason").isNull()).alias("records"),
            count("reason").alias("malformed_lines"),
            count(to_spanish_number(col("bad_amount"))).alias("recoverable_lines"),
        )


def parse_lines(
    lines: DataFrame,
    separator: str = ",",
    parse_amount: Callable[[Column], Column] = to_number,
) -> ParsedLines:
    """Parse lines that include their file's layout, as returned by ``read_deliveries`` and ``with_headers``.

    Empty fields become null and text is not trimmed.
    """
    content = col("content")
    raw_fields = {column: col(f"{column}_text") for column in HEADER_NAMES}
    numeric_fields = {
        "anio": to_integer(raw_fields["anio"]),
        "estrato": to_integer(raw_fields["estrato"]),
        "consumo": parse_amount(raw_fields["consumo"]),
    }
    parse_failed = {
        column: raw_fields[column].isNotNull() & col(column).isNull()
        for column in numeric_fields
    }
    error_reason = first_matching_label(
        {
            "bad_header": col("layout").isNull(),
            "bad_fields": ~array_size("fields").eqNullSafe(len(HEADER_NAMES)),
            "bad_year": parse_failed["anio"],
            "bad_stratum": parse_failed["estrato"],
            "bad_amount": parse_failed["consumo"],
        }
    )
    parse_result = struct(
        *RECORD.names,
        "skipped",
        "reason",
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
        when(col("reason") == "bad_amount", raw_fields["consumo"]).alias("bad_amount"),
    )
    return ParsedLines(
        with_content(lines)
        .withColumn(
            "skipped", content.isNull() | (xxhash64(content) == col("header_hash"))
        )
        .withColumn("fields", split_fields(content, separator))
        .withColumns(
            {
                f"{column}_text": get("fields", get_column_index(column))
                for column in raw_fields
            }
        )
        .withColumns(
            {
                f"{column}_text": unquote_or_null(text)
                for column, text in raw_fields.items()
            }
        )
        .withColumns(raw_fields | numeric_fields)
        .withColumn("reason", when(~col("skipped"), error_reason))
        # The generator blocks predicate pushdown, which would otherwise re-split each line for every field.
        .select(*POSITION.names, inline(array(parse_result)))
    )


def parse_spreadsheet_exports(lines: DataFrame) -> ParsedLines:
    """Parse only the files with a semicolon-delimited header, as exported by Spanish-locale spreadsheets.

    Amounts are parsed in Spanish format first (``1.234`` is 1234), falling back to decimal point notation.
    """
    export_layouts = materialise(get_file_layouts(lines, ";").dropna(subset="layout"))
    export_lines = skew_join(lines, export_layouts, ["file_no"], salt=["line_no"])
    return parse_lines(
        export_lines,
        ";",
        lambda text: coalesce(to_spanish_number(text), to_number(text)),
    )


def find_recoverable_records(lines: DataFrame) -> DataFrame:
    """Return the records :func:`parse_lines` quarantines only for Spanish-format amounts or semicolon delimiters."""
    return (
        parse_lines(lines)
        .recovered()
        .union(parse_spreadsheet_exports(lines.select(*LINE.names)).records())
    )
