"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is staged as
Parquet and becomes the next stage's ``docs``. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import mixing, near_duplicates, pseudonyms, quality_rules, tokenizer
from feedloom.llm.queries import (
    load_piece_model,
    get_pseudonym_key,
    read_table,
    plan_standard_mix,
    stage_word_counts,
)
from feedloom.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality check or the rules learned from the ``labels`` table."""
    rules = quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.drop_rejected(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the first of each group."""
    return near_duplicates.drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with format-preserving pseudonyms."""
    return docs.withColumn(
        "text", pseudonyms.pseudonymize_text(docs["text"], get_pseudonym_key())["text"]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated documents keep their ``doc_id``."""
    return mixing.apply_mix(docs, plan_standard_mix(stage_word_counts(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs."""
    encoded_df = tokenizer.encode(docs, load_piece_model())
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymize),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :data:`STAGES` on the ``documents`` table, staging each output in the cluster's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
