"""Queries that apply each corpus operator to a full table, given a Spark session and the tables' location.

Queries expressible in SQL have a DuckDB equivalent in a ``.sql`` file of the same name next to this module.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.embedding_dedup import embedding_duplicates
from forecourt.llm.lm_scoring import score_language_model
from forecourt.llm.minhash_dedup import near_duplicates
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.quality import QualityModel, fit_quality, score_quality
from forecourt.llm.suffix_dedup import remove_repeats
from forecourt.llm.tables import in_fold, read_table
from forecourt.llm.token_attribution import attribute_tokens, split_sentences
from forecourt.llm.toxicity import fit_toxicity, score_toxicity

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3

# (held-out fold, number of folds) for each model.
_TOXICITY_FOLD = (2, 4)
_LANGUAGE_FOLD = (2, 7)
_QUALITY_FOLD = (0, 5)


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's tokens, in total and per sentence."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return attribute_tokens(docs, split_sentences("text")).drop("text")


def sentencepiece_ids(spark: SparkSession, location: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    return encode_pieces(
        read_table(spark, location, "documents").select("doc_id", "text")
    ).drop("text")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, including a count and hash of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each vector's near-duplicate links and resulting cluster, at a cosine similarity threshold of 0.9."""
    return embedding_duplicates(read_table(spark, location, "embeddings"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity, with supporting evidence. A quarter of the labels is held out."""
    docs = read_table(spark, location, "documents")
    held_out = in_fold(*_TOXICITY_FOLD)
    model = fit_toxicity(docs, read_table(spark, location, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out), "terms", "evidence"
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Measure each document's passages of 50+ bytes that duplicate earlier documents, and hash the remaining text."""
    return remove_repeats(
        read_table(spark, location, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def minhash_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicates(read_table(spark, location, "documents"))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document under context-tree and word-count language models. A seventh of the corpus is held out."""
    return score_language_model(
        read_table(spark, location, "documents"), in_fold(*_LANGUAGE_FOLD)
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality. A fifth of the labels is held out."""
    scored_df = score_quality(
        read_table(spark, location, "documents"), quality_model(spark, location)
    )
    return scored_df.select(*_prediction_columns(in_fold(*_QUALITY_FOLD)))


def get_query_sql(name: str) -> str:
    """Return the SQL equivalent of the query ``name``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def quality_model(spark: SparkSession, location: str) -> QualityModel:
    train_labels = read_table(spark, location, "labels").filter(
        ~in_fold(*_QUALITY_FOLD)
    )
    return fit_quality(read_table(spark, location, "documents"), train_labels)


def _prediction_columns(held_out: Column) -> list[Column]:
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
