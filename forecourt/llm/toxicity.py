"""Score toxicity with k-nearest neighbours, returning the nearest labelled examples as evidence.

Toxicity depends on a few words, whereas similarity over the full vocabulary mostly reflects language
or topic. TF-IDF vectors therefore use only terms that are predictive of the label. The nearest examples
by exact cosine similarity cast a similarity-weighted vote, which is calibrated on leave-one-out
predictions for the examples. The index is broadcast, and documents are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_struct_array,
)
from forecourt.llm.block_max import BlockMaxIndex
from forecourt.llm.examples import (
    SparseRows,
    collect_term_counts,
    inverse_document_frequencies,
    sample_labelled_examples,
)
from forecourt.llm.frames import as_bytes, with_arrow_columns
from forecourt.llm.texts import PUNCTUATION, Texts

_RESULT_SCHEMA = "score double, terms array<string>, evidence array<struct<example: string, cosine: double, label: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by ``fit_toxicity``, whose parameters bound its size."""

    vocabulary: "_Vocabulary"
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    labels: np.ndarray
    neighbours: int
    calibration: tuple[np.ndarray, np.ndarray]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 32_768,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, and 0 or 1 in ``label``).

    The vocabulary and neighbour index are built from at most ``max_examples`` labelled documents,
    selected by ``sample_labelled_examples``. Document frequencies are computed over all of ``docs``.
    """
    examples = sample_labelled_examples(docs, labels, label, max_examples)
    vocabulary = _Vocabulary(_select_toxic_terms(examples, max_terms))
    idf = inverse_document_frequencies(docs, vocabulary.count, len(vocabulary.terms))
    counts, example_labels, example_ids = collect_term_counts(
        examples, vocabulary.count
    )
    vectors = _tf_idf(counts, idf)
    index = BlockMaxIndex(vectors, len(idf))

    knn_indices, cosines = index.nearest(vectors, neighbours + 1)
    non_self_positions = np.argsort(
        knn_indices == np.arange(len(knn_indices))[:, None], axis=1, kind="stable"
    )[:, :neighbours]
    knn_indices, cosines = (
        np.take_along_axis(values, non_self_positions, axis=1)
        for values in (knn_indices, cosines)
    )
    calibration = _fit_isotonic_regression(
        _weighted_knn_vote(counts, knn_indices, cosines, example_labels), example_labels
    )
    return ToxicityModel(
        vocabulary, idf, index, example_ids, example_labels, neighbours, calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add toxicity columns, replacing any with the same names. Their values depend only on the text.

    - ``score``: the calibrated probability, i.e. the toxic fraction of examples with a similar vote;
    - ``terms``: the vocabulary terms found in the text;
    - ``evidence``: the id, cosine similarity and label of the nearest examples. Ties are broken deterministically.

    A text with no vocabulary terms, including a null or empty one, gets no evidence and the minimum
    score, which is 0 if the model has no examples. Long texts are not truncated, duplicate rows get
    identical results, and empty input returns an empty DataFrame.
    """

    def score_batch(column: pa.Array) -> dict:
        counts = model.vocabulary.count(column)
        knn_indices, cosines = model.index.nearest(
            _tf_idf(counts, model.idf), model.neighbours
        )
        is_match = knn_indices >= 0
        match_indices = knn_indices[is_match]
        evidence = to_struct_array(
            example=model.example_ids.take(match_indices),
            cosine=cosines[is_match],
            label=model.labels[match_indices],
        )
        return {
            "score": np.interp(
                _weighted_knn_vote(counts, knn_indices, cosines, model.labels),
                *model.calibration,
            ),
            "terms": to_list_array(
                counts.offsets, model.vocabulary.terms.take(counts.terms)
            ),
            "evidence": to_list_array(
                lengths_to_offsets(is_match.sum(axis=1)), evidence
            ),
        }

    return with_arrow_columns(docs, score_batch, _RESULT_SCHEMA, as_bytes(text))


class _Vocabulary:
    def __init__(self, terms: list[bytes]):
        self.terms = pa.array(
            [term.decode(errors="replace") for term in terms], pa.string()
        )
        self._numbers = {term: term_id for term_id, term in enumerate(terms)}

    def count(self, column: pa.Array) -> SparseRows:
        words = Texts.of(column).lowered().words(PUNCTUATION)
        term_ids = words.mapped(lambda word: self._numbers.get(word, -1))
        return SparseRows.counting(
            offsets_to_row_indices(words.offsets), term_ids, len(column)
        )


def _distinct_words(column: pa.Array) -> dict:
    words = Texts.of(column).lowered().words(PUNCTUATION)
    counts = SparseRows.counting(
        offsets_to_row_indices(words.offsets), words.codes, len(column)
    )
    return {
        "words": to_list_array(
            counts.offsets, pa.array(words.distinct, pa.binary()).take(counts.terms)
        )
    }


def _select_toxic_terms(examples: DataFrame, limit: int) -> list[bytes]:
    """Select words significantly overrepresented in toxic examples, by descending log-likelihood ratio.

    The non-toxic rate among examples containing a word must be at most half the overall rate. To correct
    for multiple comparisons, its likelihood ratio must also be at least the number of examples, since
    more examples mean more candidate words.
    """
    num_examples, base_rate = examples.agg(F.count("*"), F.avg("label")).first()
    if not num_examples or base_rate in (0, 1):
        return []

    def kl_divergence_term(observed: Column, expected: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    words = with_arrow_columns(
        examples, _distinct_words, "words array<binary>", F.col("text")
    )
    toxic_rate = F.avg("label")
    log_ratio = F.count("*") * (
        kl_divergence_term(toxic_rate, base_rate)
        + kl_divergence_term(1 - toxic_rate, 1 - base_rate)
    )
    grouped_by_word = words.select(F.explode("words").alias("word"), "label").groupBy(
        "word"
    )
    toxic_terms = grouped_by_word.agg(
        toxic_rate.alias("rate"), F.round(log_ratio, 9).alias("log_ratio")
    ).filter(
        (1 - F.col("rate") <= (1 - base_rate) / 2)
        & (F.col("log_ratio") >= np.log(num_examples))
    )
    return [
        bytes(row.word)
        for row in toxic_terms.orderBy(F.desc("log_ratio"), "word").take(limit)
    ]


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts.with_unit_length((1 + np.log(counts.values)) * idf[counts.terms])


def _weighted_knn_vote(
    counts: SparseRows, knn_indices: np.ndarray, cosines: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the similarity-weighted fraction of toxic neighbours, smoothed towards non-toxic.

    Cosine similarity ignores the amount of evidence, so a single incidental term can match perfectly.
    To compensate, add a non-toxic prior whose weight decays with the text's total term count.
    """
    total_counts = np.bincount(
        offsets_to_row_indices(counts.offsets), counts.values, counts.row_count
    )
    weights = cosines**2
    prior_weight = knn_indices.shape[1] / np.maximum(total_counts, 1) ** 2
    return (weights * np.append(labels, 0)[knn_indices]).sum(axis=1) / (
        weights.sum(axis=1) + prior_weight
    )


def _fit_isotonic_regression(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing curve from vote to mean label with pool adjacent violators (PAVA). Return its points."""
    unique_votes, inverse_indices = np.unique(votes, return_inverse=True)
    counts = np.bincount(inverse_indices)
    pools = []
    for pool in np.stack(
        [unique_votes * counts, np.bincount(inverse_indices, labels), counts], axis=1
    ):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    vote_sums, label_sums, counts = np.transpose(pools or [(0.0, 0.0, 1.0)])
    return vote_sums / counts, label_sums / counts
