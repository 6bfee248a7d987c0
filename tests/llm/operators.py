"""Every operator and pipeline stage wrapped as a single-DataFrame function, for use in shared tests."""

from functools import partial

from pyspark.sql import DataFrame

import corpus_pipeline
from tariffmill.llm import (
    bpe,
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    plans,
    simhash,
    substring_dedup,
    top_k,
    warc,
)
from tariffmill.llm.pii import detection
from tariffmill.llm.pii.tagger import TrainingConfig
from tariffmill.storage.scratch import create_scratch_folder

SCHEMA = (
    "doc_id long, text string, lang string, source string, vec_id long, embedding array<float>, weights array<long>, "
    "page_id long, url string, html string"
)


def archived(pages: DataFrame) -> DataFrame:
    archive = warc.WarcArchive(
        pages.sparkSession, create_scratch_folder(pages.sparkSession).path
    )
    archive.write(pages)
    return archive.pages()


def as_stage(stage, docs: DataFrame) -> DataFrame:
    return stage(docs.sparkSession, docs, "unused")


# Passthrough operators return their input rows; the remaining OPERATORS produce new rows.
PASSTHROUGH_OPERATORS = {
    "lines": line_dedup.remove_common_blocks,
    "substrings": substring_dedup.remove_repeats,
    "personal data": lambda df: detection.find_personal_data(
        df, detection.train_on_patterns(df, training=TrainingConfig(steps=1))
    ),
    "tokens": lambda df: bpe.encode_documents(
        df, bpe.tokenizer_path(plans.TOKENIZER_FILE), leaf_chars=9
    ),
    "languages": lambda df: language_id.identify_languages(
        df, language_id.train_language_model(df)
    ),
    **{
        f"stage {name}": partial(as_stage, stage)
        for name, stage in corpus_pipeline.STAGES
    },
}
OPERATORS = PASSTHROUGH_OPERATORS | {
    "mix": lambda df: mixing.plan_mix(df, plans.MIX_CONFIG),
    "simhash": simhash.near_duplicate_groups,
    "embeddings": embedding_dedup.embedding_groups,
    "search": lambda df: top_k.search(df, df, k=3),
    "archive": archived,
}
