"""Test every operator and stage on empty input and on column names that collide with its internal columns."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.operators import SCHEMA, OPERATORS, PASSTHROUGH_OPERATORS
from tests.support import frame

ROWS = [
    (id, text, "en", "web", id, [1.0], [1], id, "u", text)
    for id, text in enumerate(["one text", "and another"])
]
CONFLICTING_COLUMN_NAMES = "key KEY_ lane found result cut copy keeper score size node root content target a.b a`b _slice".split()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases concurrently and yield their futures."""
    edge_case_df = frame(spark, [*ROWS, (None,)], SCHEMA).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    # Deliberately corrupt one text by appending an invalid UTF-8 byte.
    edge_case_df = edge_case_df.withColumn(
        "text", expr("if(doc_id = 1, concat(text, string(x'ff')), text)")
    )
    inputs = {"odd": edge_case_df, "empty": frame(spark, [], edge_case_df.schema)}
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, scenario): pool.submit(
                lambda operator, df: operator(df).toArrow(), OPERATORS[name], input_df
            )
            for name in OPERATORS
            for scenario, input_df in inputs.items()
            if name in selected_names
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_conflicting_columns_and_keeps_schema_on_empty_input(results, name):
    edge_case_result = results[name, "odd"].result()
    empty_result = results[name, "empty"].result()
    assert edge_case_result.num_rows >= len(ROWS) and empty_result.num_rows == 0
    assert (empty_result.column_names, empty_result.schema.types) == (
        edge_case_result.column_names,
        edge_case_result.schema.types,
    )
    if name in PASSTHROUGH_OPERATORS:
        preserved_columns = [
            column
            for column in CONFLICTING_COLUMN_NAMES
            if (name, column) != ("languages", "score")
        ]
        assert all(
            set(edge_case_result[column].to_pylist()) == {column}
            for column in preserved_columns
        )
