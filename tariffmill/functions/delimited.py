"""Parse a line of text as a strict RFC 4180 record.

Spark's CSV parser silently repairs stray and unclosed quotes, but these errors must be reported to the sender.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split ``line`` into raw fields, keeping quotes. Return null if a quote is stray or unclosed."""
    escaped_sep = re.escape(separator)
    # All quantifiers are possessive, so matching takes linear time and stack use does not grow with line length.
    field_pattern = rf'(?>"[^"]*+(?:""[^"]*+)*+"|[^"{escaped_sep}]*+)'
    is_well_formed = line.rlike(
        rf"^{field_pattern}(?:{escaped_sep}{field_pattern})*+\z"
    )
    quoted_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field_pattern}){escaped_sep}"), 1
    )
    return when(~line.contains('"'), split(line, escaped_sep)).when(
        is_well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def unquote_or_null(field: Column) -> Column:
    """Like :func:`unquote`, but return null for an empty field, quoted or not."""
    return when(~field.isin("", '""'), unquote(field))
