"""Helpers for building small synthetic test corpora."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
PAGE_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "aa": "ka lo mi na pu ta".split(),
    "bb": "sch ung ber ei zü ach".split(),
    "cc": "да ло ни ст ко ве".split(),
}


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, DOCUMENT_SCHEMA)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
