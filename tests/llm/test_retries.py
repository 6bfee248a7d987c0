"""Test that operator results are independent of partitioning and task retries."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tariffmill.storage.scratch import materialise
from tests.llm.corpus import SYLLABLES, generate_text
from tests.llm.operators import SCHEMA, OPERATORS
from tests.support import frame


def generate_rows() -> list[tuple]:
    """Generate rows with a shared text passage, parallel vectors, and exact duplicate texts and vectors."""
    rng, contents = Random(21), []
    passage = "\n".join(generate_text(rng, 20) for _ in range(3))
    for i, language in enumerate([*SYLLABLES] * 6):
        text = "\n".join(
            [
                generate_text(rng, 150, language),
                *[passage] * (i % 2),
                f"user{i}@example.org",
            ]
        )
        weights = [i % 3, rng.randint(-3, 3), 1]
        contents.append((text, language, f"source {i % 4}", weights))
    return [
        (
            id,
            text,
            language,
            source,
            id,
            [float(weight) for weight in weights],
            weights,
            id,
            f"page-{id}",
            text,
        )
        for id, (text, language, source, weights) in enumerate(contents + contents[:5])
    ]


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task's first attempt fails after emitting all of its rows."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture(scope="module")
def results(request, spark, large_scale):
    """Run the selected test cases concurrently and yield their futures."""
    rows = generate_rows()
    inputs = {
        "calm": materialise(frame(spark, rows, SCHEMA).coalesce(1)),
        "troubled": fail_first_attempt(
            materialise(frame(large_scale, rows[::-1], SCHEMA).repartition(3))
        ),
    }
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, scenario): pool.submit(
                lambda operator, df: operator(df).collect(), OPERATORS[name], input_df
            )
            for name in sorted(selected_names)
            for scenario, input_df in inputs.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_by_task_retries_and_repartitioning(results, name):
    baseline, retried = (
        sorted(map(repr, results[name, scenario].result()))
        for scenario in ("calm", "troubled")
    )
    assert baseline and retried == baseline
