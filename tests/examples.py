"""Synthetic rule sheets and consumption records, small enough to verify the charges by hand."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tariffmill import schemas
from tariffmill.charging.rules import Rules
from tariffmill.sources.sheets import SHEET_FILES, RuleSheets
from tests.support import frame

HEADER = "id,año,destino,estrato,consumo"

TARIFFS = [
    ("Comercial", None, "1,7%"),
    ("Oficial", None, "1%"),
    ("Residencial", "1", "0%"),
    ("Residencial", "6", "2%"),
]
CAPS = [("2024", "Comercial", "1.500.000,00"), ("2025", "Comercial", "1.000,00")]
FLOORS = [("2023", "20,60"), ("2024", "25,25")]


def rules(spark: SparkSession, tariffs=TARIFFS, caps=CAPS, floors=FLOORS) -> Rules:
    return Rules.parse(
        RuleSheets(
            frame(spark, tariffs, schemas.TARIFF_SHEET),
            frame(spark, caps, schemas.CAP_SHEET),
            frame(spark, floors, schemas.FLOOR_SHEET),
        )
    )


def make_record(
    file_no: int,
    line_no: int,
    id: str | None,
    charge: float = 100,
    year: int | None = 2024,
) -> tuple:
    """Build a record in the 1% tariff category whose consumption yields the given ``charge``."""
    return (
        id,
        year,
        "Oficial",
        None,
        charge * 100.0,
        file_no,
        line_no,
        datetime(2025, 1, 1 + file_no % 28),
    )


def records(spark: SparkSession, *rows: tuple) -> DataFrame:
    return frame(spark, rows, schemas.CONSUMPTION)


def charged(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build the charging output for :func:`make_record` rows, for testing downstream steps."""
    charges = [
        (file, line, id, year, 3, None, usage, 1.0, usage / 100)
        for id, year, _, _, usage, file, line, _ in rows
    ]
    return frame(spark, charges, schemas.CHARGE)


def write_inbox(inbox: Path, deliveries: dict[int, list[str]]) -> str:
    """Write ``deliveries`` and the rule sheets to ``inbox``.

    The sheets mimic a spreadsheet export: CRLF line endings and no trailing newline.
    """
    inbox.mkdir(exist_ok=True)
    sheets = {
        "tariffs": ("Destino,Estrato,Tarifa sobre consumo", TARIFFS),
        "caps": ("Año,Destino,Máximo", CAPS),
        "floors": ("Año,Mínimo", FLOORS),
    }
    for sheet, (header, rows) in sheets.items():
        lines = [
            ",".join([*(key or "" for key in keys), f'"{amount}"'])
            for *keys, amount in rows
        ]
        (inbox / SHEET_FILES[sheet]).write_bytes("\r\n".join([header, *lines]).encode())
    for file_no, lines in deliveries.items():
        (inbox / f"readings-{file_no}.txt").write_bytes(
            "\n".join([HEADER, *lines, ""]).encode()
        )
    return str(inbox)
