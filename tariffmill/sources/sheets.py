"""Read and write the three manually maintained rule sheets as UTF-8 CSV files with headers."""

import unicodedata
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tariffmill.concurrency import run_concurrently
from tariffmill.schemas import CAP_SHEET, FLOOR_SHEET, TARIFF_SHEET

SHEET_FILES = {
    "tariffs": "tariff_rates.csv",
    "caps": "charge_caps.csv",
    "floors": "charge_floors.csv",
}

_SHEET_SCHEMAS = {"tariffs": TARIFF_SHEET, "caps": CAP_SHEET, "floors": FLOOR_SHEET}
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


class RuleSheets(NamedTuple):
    """Tariffs by category and stratum, caps by year and category, and floors by year, all as unparsed strings."""

    tariffs: DataFrame
    caps: DataFrame
    floors: DataFrame


def read_sheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one sheet, matching each column of ``schema`` on the first word of its header.

    Matching ignores case and accents, so ``Máximo`` and ``Tarifa sobre consumo`` are recognized.
    Both LF and CRLF line endings are supported, and the trailing newline is optional.
    """
    # Use a null marker that no sheet contains, so empty cells are null but quoted empty cells stay empty strings.
    sheet = spark.read.csv(path, multiLine=True, nullValue="\0", **_CSV_OPTIONS)
    sheet = sheet.toDF(*map(_normalize_column_name, sheet.columns))
    invalid_columns = [name for name in schema.names if sheet.columns.count(name) != 1]
    if invalid_columns:
        raise ValueError(
            f"{path} needs exactly one column for each of: {', '.join(invalid_columns)}"
        )
    return sheet.select(*schema.names).to(schema)


def read_sheets(spark: SparkSession, folder: str, **paths: str) -> RuleSheets:
    """Read the sheets in ``folder``. Pass ``tariffs=``, ``caps=`` or ``floors=`` to override a sheet's path."""
    paths = {sheet: f"{folder}/{name}" for sheet, name in SHEET_FILES.items()} | paths
    readers = (
        partial(read_sheet, spark, paths[sheet], _SHEET_SCHEMAS[sheet])
        for sheet in RuleSheets._fields
    )
    return RuleSheets(*run_concurrently(spark, *readers))


def write_sheets(sheets: RuleSheets, folder: str) -> None:
    """Write ``sheets`` with spreadsheet-style CRLF line endings. Values round-trip through :func:`read_sheets`."""
    options = {
        **_CSV_OPTIONS,
        "lineSep": "\r\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writers = (
        partial(rows.write.csv, f"{folder}/{SHEET_FILES[sheet]}", **options)
        for sheet, rows in sheets._asdict().items()
    )
    run_concurrently(sheets.tariffs.sparkSession, *writers)


def _normalize_column_name(heading: str) -> str:
    first_word = (
        unicodedata.normalize("NFC", heading)
        .strip()
        .partition(" ")[0]
        .lower()
        .replace("ñ", "ni")
    )
    return unicodedata.normalize("NFD", first_word).encode("ascii", "ignore").decode()
