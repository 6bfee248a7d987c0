"""Run each operator with production settings on a directory's ``documents``, ``embeddings`` and ``pages`` tables.

Texts and token lists are reported as digests, which makes the results small and easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
)

from tariffmill.llm import (
    bpe,
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    simhash,
    substring_dedup,
    top_k,
    warc,
)
from tariffmill.llm.columns import sanitised_text, split_words
from tariffmill.llm.pii import detection, patterns
from tariffmill.storage.scratch import materialise, create_scratch_folder

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
MIN_REPEAT_WORDS = 35
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_COSINE = 0.93
TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_REVISIT_BYTES = 1000
WEIGHT_SCALE, NEIGHBOURS, QUERY_EVERY = 64, 20, 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the size of the corpus."""
    mix_plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def common_line_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also occur in an earlier document."""
    deduplicated = line_dedup.remove_common_blocks(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a repeated 35-word window, and hash the remaining words."""
    deduplicated = substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    text_digest = sha2(array_join(split_words(sanitised_text()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of personal data in each document, and count and digest those in a standard spelling."""
    documents = read_table(spark, data_dir, "documents")
    detections = detection.find_personal_data(
        documents, detection.train_on_patterns(documents)
    )
    base_spans = F.filter("spans", lambda span: span.is_base)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_base_spans, patterns.PII_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and flag the one to keep per group."""
    return embedding_dedup.embedding_groups(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded text."""
    encoded = with_token_digests(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_token_digests(documents: DataFrame) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``, plus SHA-256 digests of the ids and the decoded text."""
    encoded = bpe.encode_documents(
        documents, bpe.tokenizer_path(TOKENIZER_FILE), round_trip=True
    )
    return encoded.withColumns(
        {"ids_sha256": sha2("token_ids", 256), "decoded_sha256": sha2("decoded", 256)}
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a scratch WARC archive, read them back, and report each payload's size and digest."""
    archive = warc.WarcArchive(spark, create_scratch_folder(spark).path)
    archive.write(read_table(spark, data_dir, "pages"), MIN_REVISIT_BYTES)
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = materialise(
        archive.records().withColumns(payload_stats).drop("payload", "url")
    )
    return warc.resolve_revisits(records, list(payload_stats)).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def best_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-20 search over all embeddings, using those whose id is divisible by 20 as queries."""
    weights = top_k.quantise(col("embedding"), WEIGHT_SCALE).alias("weights")
    vectors = materialise(
        read_table(spark, data_dir, "embeddings").select("vec_id", weights)
    )
    return top_k.search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a third of the documents out of training for evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language_id.train_language_model(documents.filter(~col("held_out")))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
