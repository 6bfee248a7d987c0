"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from tariffmill.loading.ledger import compute_file_totals
from tariffmill.plans.catalogue import get_all_plans
from tariffmill.plans.sandbox import Sandbox
from tests.support import get_physical_plan, settings


@pytest.fixture
def planned(spark, sample_data):
    """Yield a function mapping a plan name to its physical plan, with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_physical_plan(get_all_plans()[name](spark, sample_data))


def find_scan_node(plan: str, table: str) -> str:
    return next(node for node in plan.split("\n\n") if f"/{table}.parquet" in node)


@pytest.mark.parametrize(
    "name", [name for name in get_all_plans() if name.startswith("charge_records")]
)
def test_charging_avoids_record_shuffles_and_python_udfs(planned, name):
    plan = planned(name)
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.MULTILINE)) == 4
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python", plan)
    assert not re.search(r"\) Exchange\nInput .*line_no", plan)


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("charge_report", "fact_consumptions", "calculated_rate:double"),
        (
            "cap_floor_effects",
            "consumptions",
            "anio:int,destino:string,estrato:int,consumo:double",
        ),
        ("rule_fanout", "consumptions", "anio:int,destino:string,estrato:int"),
    ],
)
def test_reports_prune_unused_columns(planned, name, table, columns):
    assert f"ReadSchema: struct<{columns}>" in find_scan_node(planned(name), table)


def test_charge_filter_is_pushed_down_to_source_scan(spark, sample_data):
    single_year_df = get_all_plans()["charge_records"](spark, sample_data).filter(
        "charge_year <=> 2024"
    )
    assert "EqualNullSafe(anio,2024)" in find_scan_node(
        get_physical_plan(single_year_df), "consumptions"
    )


def test_file_ledger_scans_records_once(spark, sample_data):
    sandbox = Sandbox(spark, sample_data)
    assert (
        get_physical_plan(
            compute_file_totals(sandbox.consumptions(), sandbox.rules)
        ).count("/consumptions.parquet")
        == 1
    )


def test_line_parsing_does_not_shuffle(planned):
    assert ") Exchange" not in planned("recover_locale_amounts")


@pytest.mark.parametrize(
    "name", ["recover_semicolon_files", "charge_breakdown", "tariff_proposal_impact"]
)
def test_generated_methods_stay_below_jit_size_limit(spark, sample_data, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_physical_plan(get_all_plans()[name](spark, sample_data), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_top_charges_applies_partial_limit_before_shuffle(planned):
    assert "row_number(), 20, Partial" in planned("top_charges")


def test_approx_distinct_count_does_not_shuffle_ids(planned):
    assert not re.search(r"\) Exchange\nInput .*\bid#", planned("approx_distinct_ids"))
