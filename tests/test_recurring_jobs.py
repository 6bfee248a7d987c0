"""Tests for incremental file loads, sector onboarding and the monthly close. All input data is synthetic."""

from datetime import date, datetime
from pathlib import Path

from tariffmill.charging.charges import charge
from tariffmill.loading.closing import close_months
from tariffmill.loading.new_files import load_new_files
from tariffmill.loading.onboarding import onboard_sectors
from tariffmill.loading.refresh import replace_facts
from tests import examples
from tests.examples import HEADER, charged, make_record, records
from tests.support import rows_of, stopped_at


def test_new_files_are_ingested_exactly_once_regardless_of_name(
    spark, warehouse, tmp_path
):
    def write_delivery(name: str, *lines: str) -> None:
        Path(inbox, name).write_text("\n".join([HEADER, *lines]), encoding="utf-8")

    inbox = examples.write_inbox(tmp_path / "inbox", {})
    warehouse.facts.replace(charged(spark, make_record(0, 1, "old", 30)))
    write_delivery("lote-1-b.txt", "a,2024,Oficial,,20000", "broken")
    write_delivery("lote-1-a.txt", "a,2024,Oficial,,10000", "old,2024,Oficial,,90000")
    load_new_files(inbox, warehouse)

    write_delivery("lote-1-a.txt", "changed,2024,Oficial,,10000")
    write_delivery("enero [ñ] 5%+.csv", "b,2024,Oficial,,5000")
    Path(inbox, "empty").touch()
    with stopped_at(warehouse.deliveries):
        load_new_files(inbox, warehouse)
    expected_deliveries = [
        ("empty", 2, 3, 0, 0, 0, 0, 0.0),
        ("enero [ñ] 5%+.csv", 2, 4, 1, 0, 1, 0, 50.0),
        ("lote-1-a.txt", 1, 1, 2, 0, 1, 1, 100.0),
        ("lote-1-b.txt", 1, 2, 1, 1, 0, 1, 0.0),
    ]
    for _ in range(2):
        assert (
            rows_of(load_new_files(inbox, warehouse).drop("path"))
            == expected_deliveries
        )

    assert rows_of(warehouse.facts.read(), "id", "calculated_rate") == [
        ("a", 100.0),
        ("b", 50.0),
        ("old", 30.0),
    ]
    rejects = rows_of(
        warehouse.rejects.read(with_lineage=True), "file_name", "line_no", "reasons"
    )
    assert rejects == [
        ("lote-1-a.txt", 3, "already_stored"),
        ("lote-1-b.txt", 2, "repeated_id"),
    ]
    quarantine = rows_of(
        warehouse.quarantine.read(with_lineage=True), "file_name", "line_no", "reason"
    )
    assert quarantine == [("lote-1-b.txt", 3, "bad_fields")]


def test_onboarding_adds_only_priced_categories_and_resumes_after_failure(
    spark, warehouse
):
    tariffs = [
        (name, None, "1%") for name in ("Oficial", "oficial", "Rural", "Agro", "Unused")
    ] + [("Mar", None, "?")]
    id_category_pairs = [
        ("a", "Rural"),
        ("a", "Rural"),
        ("b", "Agro"),
        ("b", "Otros"),
        (None, " Rural"),
    ]
    id_category_pairs += [("c", "oficial"), ("d", "Mar")]
    rules = examples.rules(spark, [*tariffs, ("Otros", None, "2%")])
    records_df = records(
        spark,
        *(
            (id, 2024, name, None, 1e4, 1, line)
            for line, (id, name) in enumerate(id_category_pairs)
        ),
    )
    replace_facts(charge(records_df, rules, warehouse.sectors.read()), warehouse)

    with stopped_at(warehouse.rejects):
        onboard_sectors(records_df, rules, warehouse)
    for _ in range(2):
        assert onboard_sectors(records_df, rules, warehouse).isEmpty()
    assert rows_of(warehouse.sectors.read().filter("sector_id > 6")) == [
        (7, "Agro"),
        (8, "Rural"),
    ]
    assert rows_of(warehouse.facts.read(), "id", "sector_id", "calculated_rate") == [
        ("a", 8, 100.0),
        ("b", 5, 200.0),
    ]
    assert rows_of(warehouse.rejects.read(), "line_no", "sector_id", "reasons") == [
        (1, 8, "repeated_id"),
        (2, 7, "already_stored"),
        (4, 8, "null_id"),
        (5, None, "null_sector"),
        (5, None, "null_sector"),
        (6, None, "null_sector,null_rate"),
    ]


def test_monthly_close_posts_only_facts_current_at_month_end(spark, rules, warehouse):
    def make_received_record(month: int, *args, **kwargs) -> tuple:
        return *make_record(*args, **kwargs)[:-1], datetime(2025, month, 28, 23, 59)

    records_df = records(
        spark,
        make_received_record(1, 1, 1, "a", 30),
        make_received_record(1, 2, 1, "a", 1e18),
        make_received_record(1, 2, 2, "b", 40.25),
        # This record is already superseded on arrival, and the next is invalid. Neither opens an accounting period.
        make_received_record(2, 1, 2, "b", 99),
        make_received_record(2, 3, 1, None),
        make_received_record(4, 4, 1, "a", 50, year=None),
    )
    balances_df = close_months(
        charge(records_df, rules, warehouse.sectors.read(), keep=["received_at"]),
        warehouse,
    )
    january = date(2025, 1, 1)
    april = date(2025, 4, 1)
    assert rows_of(balances_df) == [
        (january, 2024, 2, 1e18, 0, 0.0, 2, 1e18),
        (april, None, 1, 50.0, 0, 0.0, 1, 50.0),
        (april, 2024, 0, 0.0, 1, 1e18, 1, 40.25),
    ]
    assert rows_of(
        warehouse.journal.read(), "close_month", "entry", "id", "file_no", "line_no"
    ) == [
        (january, "posting", "a", 2, 1),
        (january, "posting", "b", 2, 2),
        (april, "posting", "a", 4, 1),
        (april, "reversal", "a", 2, 1),
    ]
