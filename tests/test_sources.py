"""Tests for reading deliveries and rule sheets from disk. All contents, including malformed lines, are synthetic."""

import bz2
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, xxhash64

from tariffmill import schemas
from tariffmill.sources import deliveries
from tariffmill.sources.dataset import Dataset
from tariffmill.sources.deliveries import read_deliveries
from tariffmill.sources.headers import (
    encode_header_layout,
    aggregate_lines,
    with_headers,
)
from tariffmill.sources.inbox import (
    group_into_deliveries,
    assign_file_numbers_from_names,
    assign_missing_file_numbers,
)
from tariffmill.sources.records import parse_lines
from tariffmill.sources.replay import with_stored_line_numbers, write_deliveries
from tariffmill.sources.sheets import read_sheet, read_sheets, write_sheets
from tariffmill.storage.folder import Folder
from tests import examples
from tests.examples import HEADER
from tests.support import frame, in_order, get_physical_plan, rows_of


def test_reads_sheets_in_spreadsheet_export_format(spark, tmp_path):
    sheets = read_sheets(spark, examples.write_inbox(tmp_path, {}))
    assert list(map(rows_of, sheets)) == list(
        map(in_order, [examples.TARIFFS, examples.CAPS, examples.FLOORS])
    )


def test_sheet_columns_are_resolved_by_header_name(spark, tmp_path):
    sheet_path = tmp_path / "floors.csv"
    sheet_path.write_text(
        '\N{BYTE ORDER MARK}MÍNIMO en pesos,Nota,Año\n"1.000,5","a, ""b""",2024\n',
        encoding="utf-8",
    )
    assert rows_of(read_sheet(spark, str(sheet_path), schemas.FLOOR_SHEET)) == [
        ("2024", "1.000,5")
    ]
    with pytest.raises(ValueError, match="destino, maximo"):
        read_sheet(spark, str(sheet_path), schemas.CAP_SHEET)


def test_sheets_round_trip_unchanged(spark, awkward_data, tmp_path):
    floors = [
        (None, None),
        ("", " "),
        ("#1", '"'),
        ("a\\", "two\nlines"),
        ("\t", "null"),
    ]
    sheets = (
        Dataset(spark, awkward_data)
        .sheets()
        ._replace(floors=frame(spark, floors, schemas.FLOOR_SHEET))
    )
    write_sheets(sheets, str(tmp_path))
    assert list(map(rows_of, read_sheets(spark, str(tmp_path)))) == list(
        map(rows_of, sheets)
    )


def test_line_numbers_are_preserved_across_file_splits(large_scale, tmp_path):
    raw_lines = [
        "",
        HEADER,
        *(f"line {number} {'ñ' * (number % 90)}" for number in range(4000)),
    ]
    (tmp_path / "bulk export 007.txt").write_text(
        "\n".join(raw_lines), encoding="utf-8"
    )
    (tmp_path / "late" / "readings-12").mkdir(parents=True)
    for part, text in enumerate(["\n", f"{HEADER}\na\n", "b\n"]):
        (tmp_path / "late" / "readings-12" / f"part-0000{part}.txt").write_text(
            text, encoding="utf-8"
        )
    (tmp_path / "notes-3.md").write_text("not a delivery")

    lines_df = read_deliveries(large_scale, str(tmp_path))
    files = {7: raw_lines, 12: ["", HEADER, "a", "b"]}
    expected = [
        (file, *line, True)
        for file, raw_lines in files.items()
        for line in enumerate(raw_lines, start=1)
    ]
    header_matches = (lines_df.header_hash == xxhash64(lit(HEADER))) & (
        lines_df.layout == encode_header_layout(lit(HEADER))
    )
    assert (
        rows_of(lines_df, "file_no", "line_no", "line_text", header_matches) == expected
    )


@pytest.mark.parametrize("names", [["readings.txt"], ["north-1.txt", "south-01.txt"]])
def test_delivery_requires_unique_file_number(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).write_text(HEADER, encoding="utf-8")
    with pytest.raises(Exception, match="a number of its own"):
        read_deliveries(spark, str(tmp_path))


def test_every_line_is_skipped_parsed_or_quarantined(spark, tmp_path):
    header = 'Consumo,"ID",AÑO,estrato,destino'
    valid_lines = {
        ' 1.5e3 ,"a,""b""",+2024,, Oficial \r': (
            'a,"b"',
            2024,
            " Oficial ",
            None,
            1500.0,
        ),
        ',"",,,': (None, None, None, None, None),
    }
    malformed_lines = {
        "1,a,2024,1": "bad_fields",
        '1,a"b,2024,1,c': "bad_fields",
        '1,"a,2024,1,c\r': "bad_fields",
        "x,a,2024.0,x,c": "bad_year",
        "x,a,2024,III,c": "bad_stratum",
        "NaN,a,2024,1,c": "bad_amount",
        '"1.234,5",a,2024,1,c': "bad_amount",
    }
    raw_lines = [
        "\N{BYTE ORDER MARK}" + header + "\r",
        *valid_lines,
        *malformed_lines,
        "  ",
        header,
    ]
    (tmp_path / "readings-4.txt.bz2").write_bytes(
        bz2.compress("\n".join(raw_lines).encode())
    )
    (tmp_path / "readings-5.txt").write_text("id,year\na,2024")

    parsed = parse_lines(read_deliveries(spark, str(tmp_path), "*.txt*"))
    assert rows_of(parsed.records()) == [
        (4, raw_lines.index(text) + 1, *record) for text, record in valid_lines.items()
    ]
    quarantined = [
        (4, raw_lines.index(text) + 1, text, reason)
        for text, reason in malformed_lines.items()
    ]
    assert rows_of(parsed.malformed()) == [*quarantined, (5, 2, "a,2024", "bad_header")]
    assert rows_of(parsed.recovered()) == [(4, 10, "a", 2024, "c", 1, 1234.5)]
    assert rows_of(parsed.receipts()) == [(4, 12, 3, 2, 7, 1), (5, 2, 1, 0, 1, 0)]


def test_replay_splits_large_file_and_preserves_stored_line_numbers(
    large_scale, tmp_path
):
    stored_rows = [(3, 2 * index - 9, f"text {index}") for index in range(30_000)] + [
        (-1, 5, "")
    ]
    lines_df = frame(large_scale, stored_rows[::-1], schemas.LINE)
    write_deliveries(lines_df, Folder(large_scale, str(tmp_path / "inbox")))
    assert len(list(tmp_path.glob("inbox/file_no=3/*.txt"))) > 1
    replayed_df = read_deliveries(large_scale, str(tmp_path / "inbox")).select(
        *schemas.LINE.names
    )
    assert rows_of(with_stored_line_numbers(replayed_df, lines_df)) == sorted(
        stored_rows
    )


def test_bom_is_stripped_consistently_from_files_and_stored_lines(spark, tmp_path):
    bom = "\N{BYTE ORDER MARK}"
    line = "a,2024,Oficial,,1"
    files = {
        1: [bom + HEADER, bom + line],
        2: [2 * bom + HEADER, line, 2 * bom + HEADER],
        3: [2 * bom, HEADER],
    }
    for file_no, raw_lines in files.items():
        (tmp_path / f"d-{file_no}.txt").write_text(
            "\n".join(raw_lines), encoding="utf-8"
        )
    stored_df = frame(
        spark,
        [(file, *row) for file in files for row in enumerate(files[file], start=1)],
        schemas.LINE,
    )

    for lines_df in (read_deliveries(spark, str(tmp_path)), with_headers(stored_df)):
        assert rows_of(parse_lines(lines_df).records(), "file_no", "id") == [(1, "a")]
        assert rows_of(parse_lines(lines_df).malformed()) == [
            (2, 2, line, "bad_header"),
            (3, 2, HEADER, "bad_header"),
        ]


def test_lines_are_materialised_once_without_sort_or_shuffle(spark, tmp_path):
    inbox = examples.write_inbox(tmp_path, {1: ["a,2024,Oficial,,1"]})
    with patch.object(
        deliveries, "materialise", wraps=deliveries.materialise
    ) as materialise_spy:
        lines_df = read_deliveries(spark, inbox)
    assert materialise_spy.call_count == 1
    plan = get_physical_plan(parse_lines(lines_df).records())
    assert (
        "line_text:string" in plan and ") Exchange" not in plan and "Sort" not in plan
    )
    assert "Sort" not in get_physical_plan(
        aggregate_lines(lines_df, ["file_no"], "line_no")
    )


def test_file_numbers_are_parsed_from_names_with_sequential_fallback():
    names = [
        "enero.txt",
        "b-7.txt.bz2",
        "a%207.txt",
        "x.lz4",
        "f=-3/part-100000.txt",
        "f=-3/part-99999.txt",
        "9" * 20,
    ]
    numbered = assign_file_numbers_from_names(
        group_into_deliveries(f"file:///in/{name}" for name in names)
    )
    assert [
        (delivery.file_name, delivery.file_no, delivery.refusal)
        for delivery in numbered
    ] == [
        ("9" * 20, None, "unnumbered_file"),
        ("a 7.txt", 7, None),
        ("b-7.txt.bz2", None, "number_taken"),
        ("enero.txt", None, "unnumbered_file"),
        ("f=-3", -3, None),
        ("x.lz4", None, "unnumbered_file"),
    ]
    assert numbered[4].parts == (
        "file:/in/f=-3/part-99999.txt",
        "file:/in/f=-3/part-100000.txt",
    )
    assert [delivery.file_no for delivery in assign_missing_file_numbers(numbered)] == [
        8,
        7,
        9,
        10,
        -3,
        11,
    ]
