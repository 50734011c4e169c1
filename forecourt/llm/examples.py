"""Training data for the classifiers: a bounded sample of labelled texts and corpus-wide term statistics."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    row_indices_to_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from forecourt.llm.frames import (
    BroadcastModel,
    as_bytes,
    bounded_sample,
    with_arrow_columns,
)
from forecourt.llm.texts import WHITESPACE, Texts, iter_block_slices
from forecourt.session import materialize

_EXAMPLES_PER_FILE = 1024


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix, with each row's terms in ascending order."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, terms: np.ndarray, row_count: int
    ) -> "SparseRows":
        """Count the occurrences of each term in each row, ignoring negative term ids."""
        packed_keys, counts = np.unique(
            (rows << 32 | terms)[terms >= 0], return_counts=True
        )
        return cls(
            row_indices_to_offsets(packed_keys >> 32, row_count),
            packed_keys & 0xFFFFFFFF,
            counts,
        )

    @property
    def row_count(self) -> int:
        return len(self.offsets) - 1

    def with_unit_length(self, weights: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern whose values are ``weights``, L2-normalised per row."""
        rows = offsets_to_row_indices(self.offsets)
        return self._replace(
            values=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )


TermCounter = Callable[[pa.Array], SparseRows]


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled documents by hash, returning their ``doc_id``, ``text`` and ``label``.

    Null ids and labels are dropped, and multiple labels for a document are averaged. Examples are
    deduplicated by minimum shingle hash and label, so that near-duplicates do not dominate training.
    """
    mean_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
    )
    sampled_labels = bounded_sample(
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), limit
    )
    texts = docs.select("doc_id", as_bytes("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    unique_docs = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    hashed = with_arrow_columns(
        unique_docs, _min_shingle_hash, "family long", F.col("text")
    )
    deduplicated = hashed.groupBy("family", "label").agg(
        F.min(F.struct("text", "doc_id")).alias("first")
    )
    examples = deduplicated.select("family", "label", "first.text", "first.doc_id")
    return materialize(examples.coalesce(1 + limit // _EXAMPLES_PER_FILE))


def _min_shingle_hash(column: pa.Array) -> dict:
    hashes, offsets = Texts.of(column).words(WHITESPACE).shingles(5)
    return {
        "family": [
            doc_hashes.min(initial=2**63 - 1)
            for doc_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
    }


def collect_term_counts(
    examples: DataFrame, count_terms: TermCounter
) -> tuple[SparseRows, np.ndarray, pa.Array]:
    """Collect the examples' term counts, labels and ids, sorted by shingle hash and label for determinism."""

    def count_block(column: pa.Array) -> dict:
        counts = count_terms(column)
        return {
            "terms": to_list_array(counts.offsets, counts.terms),
            "counts": to_list_array(counts.offsets, counts.values),
        }

    term_counts = with_arrow_columns(
        examples, count_block, "terms array<int>, counts array<int>", F.col("text")
    ).drop("text")
    table = term_counts.toArrow().sort_by(
        [("family", "ascending"), ("label", "ascending")]
    )
    terms = table["terms"].combine_chunks()
    counts = table["counts"].combine_chunks()
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    matrix = SparseRows(
        offsets, terms.flatten().to_numpy(), counts.flatten().to_numpy()
    )
    return (
        matrix,
        table["label"].to_numpy(),
        table["doc_id"].combine_chunks().cast(pa.string()),
    )


def inverse_document_frequencies(
    docs: DataFrame, count_terms: TermCounter, vocab_size: int
) -> np.ndarray:
    """Compute smoothed IDF weights over all of ``docs``. Each task pre-aggregates to one row per term."""
    broadcast_counter = BroadcastModel(docs.sparkSession, count_terms)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_counter = broadcast_counter.load()
        doc_count = 0
        frequencies = np.zeros(vocab_size, np.int64)
        for batch in batches:
            doc_count += len(batch)
            for block in iter_block_slices(batch["text"]):
                frequencies += np.bincount(
                    term_counter(batch["text"][block]).terms, minlength=vocab_size
                )
        yield pa.record_batch(
            {
                "term": np.arange(vocab_size + 1),
                "documents": np.append(frequencies, doc_count),
            }
        )

    partial_counts = docs.select(as_bytes("text")).mapInArrow(
        count_partition, "term long, documents long"
    )
    totals = np.zeros(vocab_size + 1)
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        totals[term] = doc_count
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))
