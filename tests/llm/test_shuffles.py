"""Test the query plan properties needed at scale: shuffle counts, join strategies and skew handling."""

import re

import pytest

from tariffmill.llm import line_dedup, mixing, plans, simhash, substring_dedup
from tariffmill.llm.groups import aggregate_salted_groups, member_salt
from tests.support import frame, largest_task_share, get_physical_plan, rows_of

OPERATORS = {
    "mix": lambda documents: mixing.mix_sources(documents, plans.MIX_CONFIG),
    "lines": line_dedup.drop_common_blocks,
    "substrings": substring_dedup.remove_repeats,
    "simhash": simhash.drop_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_shuffles_text_once_and_avoids_cross_joins(large_scale, sample_data, name):
    plan = get_physical_plan(
        OPERATORS[name](plans.read_table(large_scale, sample_data, "documents"))
    )
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1
    assert not re.search("NestedLoop|Cartesian|BatchEvalPython", plan)


def test_salting_spreads_hot_key_across_tasks(large_scale):
    df = frame(
        large_scale,
        [("hot", member) for member in range(5, 405)],
        "group string, member long",
    )
    df = df.withColumn("lane", member_salt(df, "member"))
    joined_df = df.join(
        aggregate_salted_groups(df, "group", "member"), ["group", "lane"]
    )
    assert set(rows_of(joined_df, "members", "leader")) == {(400, 5)}
    assert largest_task_share(joined_df) < 0.8
