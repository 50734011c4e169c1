"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the output of the previous stage, and the path to the corpus tables.
All stages except the last preserve the input columns. See the underlying operators for how nulls,
empty texts and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.decontamination import decontaminate
from forecourt.llm.minhash_dedup import drop_near_duplicates
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.quality import drop_low_quality
from forecourt.llm.queries import THRESHOLD, quality_model
from forecourt.llm.secret_scan import redact_secrets
from forecourt.llm.tables import read_table
from forecourt.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Texts with no words never match each other."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids. Null or empty texts produce no ids."""
    return encode_pieces(docs).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="where documents, labels and benchmark lie")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)
