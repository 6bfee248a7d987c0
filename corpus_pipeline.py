"""Build a tokenised training mix from raw documents in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last keep
the columns of ``docs``. See each stage's operator for how it handles nulls, duplicate rows and other edge cases.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tariffmill.llm import language_id, line_dedup, mixing, plans, simhash
from tariffmill.session import build_session
from tariffmill.storage.scratch import (
    create_scratch_folder,
    release_shuffles,
    scratch_scope,
)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the documents' labels and drop documents that match no known language."""
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that also appear in an earlier document, and drop documents left empty."""
    return line_dedup.drop_common_blocks(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its target share of the mix. Upsampled documents appear as duplicate rows."""
    return mixing.mix_sources(docs, plans.MIX_CONFIG)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``; ``round_trips`` flags whether they decode to the original text."""
    encoded = plans.with_token_digests(docs)
    round_trips = col("decoded") == coalesce("text", lit(""))
    return encoded.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_copied_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is written as Parquet to the shared checkpoint folder (the last to ``output_path``, if given) and read
    back, so losing an executor recomputes at most part of one stage. A stage's scratch files are deleted as soon as its
    result is written.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    checkpoint_dir = create_scratch_folder(spark)
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = (
            output_path
            if output_path and stage_number == len(STAGES)
            else (checkpoint_dir / name).path
        )
        with scratch_scope(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
        release_shuffles(spark)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the tokenised mix")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)


if __name__ == "__main__":
    main()
