"""Test the CLI end to end using synthetic deliveries."""

import pytest

from tariffmill.cli import build_parser, main
from tariffmill.commands import STREAMING_TABLES
from tariffmill.plans.catalogue import get_all_plans
from tests import examples
from tests.examples import make_record
from tests.support import rows_of

DELIVERIES = {
    1: ["a,2024,Oficial,,10000", "b,2023,Oficial,,20000"],
    2: ["a,2024,Oficial,,30000", "c,2024,oficial,,40000"],
}


@pytest.fixture
def inbox(tmp_path):
    return examples.write_inbox(tmp_path / "inbox", DELIVERIES)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its full output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_parser_accepts_all_plan_names():
    parser = build_parser()
    assert [
        parser.parse_args(["plan", name, "tables"]).name for name in get_all_plans()
    ] == list(get_all_plans())


def test_missing_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no warehouse"):
        main(["report", str(tmp_path)])


@pytest.mark.parametrize(
    ("commands", "expected"),
    [
        ([["append"]], {"a": 100, "b": 200}),
        ([["admit"], ["withdraw", "1"]], {"a": 300}),
        ([["merge", "--pricing", "normalised"]], {"a": 300, "b": 200, "c": 400}),
        ([["reload-year", "2023"], ["rerate"]], {"b": 200}),
        ([["load-batches", "--batch-size", "1"], ["replay"]], {"a": 100, "b": 200}),
        ([["resume", "--waves", "1"]], {"a": 100, "b": 200}),
    ],
)
def test_load_commands_write_expected_facts(run, inbox, warehouse, commands, expected):
    for name, *options in commands:
        run(name, inbox, warehouse.folder.path, *options)
    assert dict(rows_of(warehouse.facts.read(), "id", "calculated_rate")) == expected


def test_recover_loads_quarantined_lines_into_fact_table(run, warehouse, tmp_path):
    inbox = examples.write_inbox(
        tmp_path / "inbox",
        {1: ['a,2024,Oficial,,"10.000,00"', "b,2024,Oficial,,mucho"]},
    )
    export_text = "id;año;destino;estrato;consumo\nc;2024;Oficial;;20.000\n"
    (tmp_path / "inbox" / "export-2.txt").write_text(export_text, encoding="utf-8")
    run("recover", inbox, warehouse.folder.path)
    assert rows_of(warehouse.facts.read(), "id", "calculated_rate") == [
        ("a", 100.0),
        ("c", 200.0),
    ]


def test_warehouse_refresh_report_publish_and_truncate(run, inbox, tmp_path, capsys):
    warehouse_dir = tmp_path / "new"
    script_path = tmp_path / "rejects.sql"
    assert rows_of(
        run("refresh", inbox, warehouse_dir),
        "records_read",
        "rows_rejected",
        "charge_sum",
    ) == [(4, 2, 300.0)]
    assert rows_of(run("report", warehouse_dir)) == [(2, 150.0, 300.0, 100.0, 200.0)]
    script_path.write_text("SELECT id FROM {rejects} EXCEPT SELECT id FROM {facts}")
    assert rows_of(run("report", warehouse_dir, "--script", script_path)) == [("c",)]
    published_df = run("publish", warehouse_dir, tmp_path / "out")
    assert rows_of(published_df, "charge_year", "charge_sum") == [
        (2023, 200),
        (2024, 100),
    ]

    main(["show", str(warehouse_dir), "rejects"])
    assert "repeated_id" in capsys.readouterr().out
    for command in ("compact", "prepare", "unused"):
        main([command, str(warehouse_dir)])
    (unused_facts_path,) = (warehouse_dir / "fact_consumptions" / "data").iterdir()
    assert str(unused_facts_path) in capsys.readouterr().out.splitlines()


def test_plans_run_on_inbox_snapshot(run, inbox, warehouse, tmp_path):
    proposals_path = tmp_path / "proposals.csv"
    proposals_path.write_text("proposal,destino,estrato,tarifa\ndouble,Oficial,,2%\n")
    main(
        [
            "snapshot",
            inbox,
            warehouse.folder.path,
            str(tmp_path / "tables"),
            "--proposals",
            str(proposals_path),
        ]
    )
    assert rows_of(run("plan", "duplicate_ids", tmp_path / "tables")) == [
        ("a", 2, 2, 2, 1, 2)
    ]
    impact_df = run("plan", "tariff_proposal_impact", tmp_path / "tables")
    assert rows_of(impact_df, "sector_id", "current_sum", "proposed_sum") == [
        (None, 400, 800),
        (3, 600, 1200),
    ]


def test_every_streaming_table_ingests_from_landing_zone(
    spark, run, inbox, warehouse, tmp_path
):
    problems_df = run("publish-rules", inbox, warehouse.folder.path, "first")
    assert rows_of(problems_df, "charge_year", "problem") == [
        (2025, "cap_without_floor")
    ]
    examples.records(spark, make_record(1, 1, "a")).write.parquet(
        str(tmp_path / "landing")
    )
    for table in STREAMING_TABLES:
        assert (
            run("follow", tmp_path / "landing", warehouse.folder.path, table).count()
            == 1
        )
