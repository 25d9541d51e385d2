"""Queries that run the corpus operators on a directory's ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedloom.llm import (
    languages,
    mixing,
    near_duplicates,
    pseudonyms,
    quality_rules,
    sharding,
    tokenizer,
    top_k,
    toxicity,
    weak_labels,
)
from feedloom.llm.frames import word_count
from feedloom.session import repartition_small_scan
from feedloom.workspace import stage

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Hold out a fifth of the documents from training so that they can be used to measure accuracy.
HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, true)"

_EXAMPLE_KEY = "an example key that protects nothing"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(path: str | None = None) -> tokenizer.PieceModel:
    """Load the SentencePiece model from ``path``, defaulting to :data:`PIECE_MODEL_FILE` in ``$TOKENIZER_DIR``."""
    return tokenizer.PieceModel(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def get_pseudonym_key() -> str:
    """Return the secret in ``FEEDLOOM_PSEUDONYM_KEY``, or a publicly known key suitable only for testing if unset."""
    return os.environ.get("FEEDLOOM_PSEUDONYM_KEY", _EXAMPLE_KEY)


def stage_word_counts(documents: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, source, size)``, with the size in words, so that the texts are scanned only once."""
    return stage(
        documents.select("doc_id", "source", word_count(col("text")).alias("size")),
        "sizes",
    )


def plan_standard_mix(sizes: DataFrame) -> DataFrame:
    """Allocate the total word count across sources by :data:`SOURCE_WEIGHTS`, capped at :data:`MAX_EPOCHS`."""
    return mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a classifier trained only on heuristic labels."""
    documents = read_table(spark, data_dir, "documents")
    classifier = weak_labels.train_classifier(documents)
    return weak_labels.score_quality(documents, classifier).select(
        "doc_id", "score", "kept"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its results for the base check and the rules learned from ``labels``."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(documents, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.apply_rules(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    encoded = tokenizer.encode_and_decode(documents, load_piece_model(model_path))
    digest_cols = (
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", "n_tokens", *digest_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at 0.5 and at the per-language threshold."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    )
    prediction_cols = (
        "score",
        "int(score >= 0.5) AS predicted",
        "threshold",
        "flagged",
    )
    return toxicity.score_toxicity(documents, model).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", *prediction_cols
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold_percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group, based on five-word shingles, and whether deduplication keeps it."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.find_duplicate_groups(
        documents, near_duplicates.SimilarityConfig(threshold_percent)
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each ``vec_id`` divisible by ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding")).alias("vector")
    )
    return top_k.top_k(vectors.filter(col("vec_id") % query_step == 0), vectors, k)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and its contribution to the standard mix."""
    sizes = stage_word_counts(read_table(spark, data_dir, "documents"))
    copy_counts = mixing.with_copy_counts(sizes, plan_standard_mix(sizes))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def pseudonymized_texts(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of the PII values replaced."""
    pseudonymized = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), key or get_pseudonym_key()
    )
    return pseudonymized.select("doc_id", "text", "n_pseudonyms", "pii_kinds")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans, using a model trained without the holdout set."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).withColumn("held_out", expr(HELD_OUT))
    predictions = languages.identify_languages(
        documents, languages.train_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def shard_assignments(
    spark: SparkSession, data_dir: str, n_shards: int = 8
) -> DataFrame:
    """Return each document's shard, slot, size (text bytes plus a separator) and text checksum.

    ``law`` is always ``rows``: shard row counts differ by at most one. Changing the shard count reassigns all
    rows, so ``grown_shard`` is null. Size and checksum are computed from the texts after the shuffle.
    """
    text_bytes = "binary(coalesce(text, ''))"
    digest_cols = {
        "size": expr(f"octet_length({text_bytes}) + 1L"),
        "text_crc32": expr(f"crc32({text_bytes})"),
    }
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sharded = sharding.assign_shards(
        documents, n_shards, order=["doc_id", *digest_cols.values()]
    )
    assignment_cols = (
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )
    return sharded.withColumns(digest_cols).selectExpr(
        "doc_id", *digest_cols, *assignment_cols
    )
