"""Synthetic texts, and the edge cases that every operator must handle."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.queries import get_query_sql
from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "a",
    "\x00",
    "Élan İK ſ 😀 日本語 x",
    "!!! ???",
    "ab" * 3000,
]
INSULTS = ["Grobnik", "snarf", "zeebwit", "plonkhead", "wazzle"]

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sé", "ta", "vo", "an", "er", "pu", "di"]
_COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]
_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(seed: object, count: int = 60) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def labelled_corpus(count: int) -> tuple[list[str], list[tuple]]:
    """Generate texts and their labels. About a quarter are corrupted, and about a fifth contain synthetic insults."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(count):
        tokens, variant, is_toxic = (
            words(doc_id, rng.randrange(20, 200)),
            rng.randrange(12),
            rng.random() < 0.2,
        )
        corrupted = {
            0: [f"{word}$$" for word in tokens],
            1: [f"{word.upper()}!" for word in tokens],
            2: tokens[:1] * 90,
        }
        texts.append(
            " ".join(
                corrupted.get(variant, tokens) + rng.choices(INSULTS, k=3 * is_toxic)
            )
        )
        labels.append((doc_id, int(variant > 2), int(is_toxic)))
    return texts, labels


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: F.lit("extra") for name in ("row", "a.b", *names)})


def collect_sorted_by_id(df: DataFrame) -> list:
    return df.orderBy(df.columns[0]).collect()


def write_tables(folder: Path, **tables: list) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, _SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def sample_texts(location: Path) -> list[str]:
    """Read the texts of the sample documents in id order. Ids are sequential from 0."""
    return (
        pq.read_table(location / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def run_reference_sql(location: Path, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(location / f"{table}.parquet")).create_view(
                table
            )
        return connection.sql(get_query_sql(query_name)).to_arrow_table()
