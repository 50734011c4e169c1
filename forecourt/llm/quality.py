"""Document quality classifier using k-nearest neighbours over latent semantic analysis (LSA) embeddings.

Features are frequent words, word shapes and repetitions, since style is a better signal of low quality
than topic. The embeddings of the labelled examples are broadcast, and each task computes the exact
cosine similarity between its documents and every example, one block at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    is_run_start,
    window_hashes,
)
from forecourt.llm.examples import (
    SparseRows,
    collect_term_counts,
    inverse_document_frequencies,
    sample_labelled_examples,
)
from forecourt.llm.frames import as_bytes, with_arrow_columns
from forecourt.llm.texts import WHITESPACE, Texts

_LOWERCASE_BYTES = ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LOWERCASE_BYTES + ascii_uppercase.encode() + digits.encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)
# Words never contain spaces, so a leading space keeps these terms and word shapes from colliding with words.
_REPETITION_TERMS = [b" repeated word", b" repeated phrase"]
_BLOCK_ROWS = 128
# Cosine similarities within this tolerance count as tied, so rounding errors do not affect neighbour selection.
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Fitted model returned by ``fit_quality``, whose parameters bound its size."""

    vocabulary: "_Vocabulary"
    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: SparseRows) -> np.ndarray:
        return _embed(counts, self.idf, self.basis)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity to the power 4."""
        scores = np.full(len(vectors), self.labels.mean() if len(self.labels) else 0.5)
        rank = max(len(self.labels) - neighbours, 0)
        for start in range(0, len(vectors), _BLOCK_ROWS) if len(self.labels) else ():
            cosines = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(cosines, rank, axis=1)[:, [rank]] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            row, example = np.divmod(
                np.flatnonzero(cosines >= cutoff), len(self.labels)
            )
            weights = cosines[row, example] ** 4
            votes, total_weight = (
                np.bincount(row, w, len(cosines))
                for w in (weights * self.labels[example], weights)
            )
            np.divide(
                votes,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 16_384,
    max_terms: int = 1024,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id`` and the 0/1 column named by ``label``).

    The vocabulary, LSA basis and example embeddings come from at most ``max_examples`` labelled documents,
    selected by ``sample_labelled_examples``. Document frequencies are computed over all of ``docs``.
    """
    examples = sample_labelled_examples(docs, labels, label, max_examples)
    terms = with_arrow_columns(
        examples, _distinct_terms, "terms array<binary>", F.col("text")
    )
    ranked_terms = (
        terms.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .orderBy(F.desc("count"), "term")
    )
    vocabulary = _Vocabulary([bytes(row.term) for row in ranked_terms.take(max_terms)])
    idf = inverse_document_frequencies(docs, vocabulary.count, len(vocabulary))
    counts, example_labels, _ = collect_term_counts(examples, vocabulary.count)

    gram = sum(
        (block.T @ block for block in _tf_idf_blocks(counts, idf)),
        np.zeros((len(idf), len(idf))),
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    basis = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    return QualityModel(
        vocabulary, idf, basis, _embed(counts, idf, basis), example_labels
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", neighbours: int = 9
) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the text, overwriting any existing column of that name.

    Examples tied with the last of the ``neighbours`` are also included. A text with no similar examples,
    such as a null or empty one, gets the mean label; if the model has no examples, every score is 0.5. Long
    texts are not truncated, duplicate rows get identical scores, and empty input gives an empty result.
    """

    def score(column: pa.Array) -> dict:
        return {
            "score": model.vote(model.embed(model.vocabulary.count(column)), neighbours)
        }

    return with_arrow_columns(docs, score, "score double", as_bytes(text))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Keep documents that ``score_quality`` scores at or above ``threshold``, leaving their columns unchanged."""
    scored = score_quality(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), model
    )
    return scored.filter(F.col("score") >= threshold).select("row.*")


def _terms(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct terms, plus the row index and term index of each occurrence."""
    words = Texts.of(column).words(WHITESPACE)
    word_texts = Texts.of(pa.array(words.distinct, pa.binary()))
    char_classes = np.frombuffer(
        word_texts.data.tobytes().translate(_WORD_SHAPE_TABLE), np.uint8
    )
    # A word shape collapses each run of lowercase letters, uppercase letters, digits or one symbol to one character.
    keep_mask = is_run_start(char_classes)
    keep_mask[word_texts.offsets[:-1]] = True
    offsets = np.searchsorted(np.flatnonzero(keep_mask), word_texts.offsets)
    shapes = Texts(
        np.insert(char_classes[keep_mask], offsets[:-1], ord(" ")),
        offsets + np.arange(len(offsets)),
    )
    terms = pa.concat_arrays(
        [pa.array(_REPETITION_TERMS), word_texts.to_arrow(), shapes.to_arrow()]
    ).dictionary_encode()
    word_terms, shape_terms = terms.indices.to_numpy()[
        len(_REPETITION_TERMS) :
    ].reshape(2, -1)

    rows = offsets_to_row_indices(words.offsets)
    repeated_word_rows = rows[~is_run_start(rows, words.codes)]
    repeated_phrase_rows = _find_repeated_phrases(rows, words.codes)
    repetition_terms = np.repeat(
        [0, 1], [len(repeated_word_rows), len(repeated_phrase_rows)]
    )
    return (
        terms.dictionary,
        np.concatenate([rows, rows, repeated_word_rows, repeated_phrase_rows]),
        np.concatenate(
            [word_terms[words.codes], shape_terms[words.codes], repetition_terms]
        ),
    )


def _find_repeated_phrases(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the row index of each word 4-gram repeated within a text, excluding its first occurrence."""
    starts = np.flatnonzero(rows[3:] == rows[:-3])
    phrase_keys = np.sort(
        rows[starts] << 40 | (window_hashes(codes, starts, 4) >> 24).astype(np.int64)
    )
    return phrase_keys[~is_run_start(phrase_keys)] >> 40


def _distinct_terms(column: pa.Array) -> dict:
    terms, rows, codes = _terms(column)
    counts = SparseRows.counting(rows, codes, len(column))
    return {"terms": to_list_array(counts.offsets, terms.take(counts.terms))}


class _Vocabulary:
    def __init__(self, terms: list[bytes]):
        self._terms = pa.array(terms, pa.binary())

    def __len__(self) -> int:
        return len(self._terms)

    def count(self, column: pa.Array) -> SparseRows:
        block_terms, rows, terms = _terms(column)
        return SparseRows.counting(
            rows,
            pc.index_in(block_terms, self._terms).fill_null(-1).to_numpy()[terms],
            len(column),
        )


def _tf_idf_blocks(counts: SparseRows, idf: np.ndarray) -> Iterator[np.ndarray]:
    """Yield dense blocks of L2-normalised TF-IDF vectors.

    Term counts use square-root scaling, so a text's length does not change the direction of its vector.
    """
    offsets, terms, values = counts.with_unit_length(
        np.sqrt(counts.values) * idf[counts.terms]
    )
    for start in range(0, counts.row_count, _BLOCK_ROWS):
        bounds = offsets[start : start + _BLOCK_ROWS + 1]
        block = np.zeros((len(bounds) - 1, len(idf)))
        block[offsets_to_row_indices(bounds), terms[bounds[0] : bounds[-1]]] = values[
            bounds[0] : bounds[-1]
        ]
        yield block


def _embed(counts: SparseRows, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    embeddings = np.concatenate(
        [basis[:0], *(block @ basis for block in _tf_idf_blocks(counts, idf))]
    )
    return embeddings / np.maximum(
        np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-9
    )
