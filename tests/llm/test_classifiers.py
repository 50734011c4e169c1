import zlib

import numpy as np
import pandas as pd
import pytest

from forecourt.llm import queries
from forecourt.llm.block_max import BlockMaxIndex
from forecourt.llm.examples import SparseRows, sample_labelled_examples
from forecourt.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from forecourt.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    INSULTS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    labelled_corpus,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import make_df, values

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
CLASSIFIERS = {
    "quality": (fit_quality, score_quality),
    "toxic": (fit_toxicity, score_toxicity),
}
QUERIES = {
    "quality": (queries.quality_scores, 0, 5),
    "toxic": (queries.toxicity_scores, 2, 4),
}


def to_sparse(dense: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(dense)
    return SparseRows.counting(rows, terms, len(dense))._replace(
        values=dense[rows, terms]
    )


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    examples, query_vectors = (
        rng.integers(1, 5, (n, 60)) / 8 * (rng.random((n, 60)) < 0.04)
        for n in (3000, 400)
    )
    index = BlockMaxIndex(to_sparse(examples), 60, block_size=16)
    blocks_read = []
    rank_blocks = index._rank_blocks
    monkeypatch.setattr(
        index,
        "_rank_blocks",
        lambda *args: blocks_read.append(len(args[1])) or rank_blocks(*args),
    )
    nearest, dot_products = index.nearest(to_sparse(query_vectors), 7)

    order = np.argsort(-(query_vectors @ examples.T), axis=1, kind="stable")[:, :7]
    expected = np.take_along_axis(query_vectors @ examples.T, order, axis=1)
    np.testing.assert_array_equal(dot_products, expected)
    np.testing.assert_array_equal(nearest, np.where(expected > 0, order, -1))
    assert sum(blocks_read) < 0.25 * len(query_vectors) * len(examples) / 16


def test_knn_vote_is_similarity_weighted_and_includes_ties():
    vectors = np.array([[1, 0], [0.8, 0.6], [0.8, -0.6], [0.6, 0.8]])
    model = QualityModel(None, None, None, vectors, labels=np.array([1.0, 0, 0, 1]))
    scores = model.vote(np.array([[1, 0], [0, 0], [-1, 0]]), neighbours=2)
    assert scores == pytest.approx([1 / (1 + 2 * 0.8**4), 0.5, 0.5])


@pytest.mark.parametrize("label", QUERIES)
def test_predicts_held_out_labels_without_leakage(spark, tmp_path, label):
    (query, fold, num_folds), (texts, labels) = QUERIES[label], labelled_corpus(500)
    held_out = [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold
        for doc_id in range(len(texts))
    ]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    rows = collect_sorted_by_id(
        query(spark, write_tables(tmp_path, documents=docs, labels=labels))
    )
    assert [row.held_out for row in rows] == held_out
    true_labels = [label_row[1 if label == "quality" else 2] for label_row in labels]
    assert (
        np.mean(
            [row.predicted == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )

    flipped = [
        (doc_id, *(value ^ held_out[doc_id] for value in doc_labels))
        for doc_id, *doc_labels in labels
    ]
    (flipped_dir := tmp_path / "flipped").mkdir()
    assert (
        collect_sorted_by_id(
            query(spark, write_tables(flipped_dir, documents=docs, labels=flipped))
        )
        == rows
    )


def test_toxicity_evidence_lists_terms_and_nearest_examples(spark):
    texts, labels = labelled_corpus(300)
    model = fit_toxicity(
        make_documents(spark, texts), make_df(spark, labels, LABEL_SCHEMA)
    )
    toxic, non_toxic = collect_sorted_by_id(
        score_toxicity(
            make_documents(spark, ["You SNARF, you wazzle, you snarf!", "Good day."]),
            model,
        )
    )
    assert sorted(toxic.terms) == ["snarf", "wazzle"]
    assert [match.cosine for match in toxic.evidence] == sorted(
        (match.cosine for match in toxic.evidence), reverse=True
    )
    assert set(texts[int(toxic.evidence[0].example)].split()) & set(INSULTS) == {
        "snarf",
        "wazzle",
    }
    assert non_toxic.evidence == []
    assert non_toxic.score < 0.05 < 0.9 < toxic.score


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_handles_edge_case_inputs(spark, label):
    (fit, score), (texts, labels) = CLASSIFIERS[label], labelled_corpus(200)
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, prose(1, 300_000) + " snarf wazzle"]),
        (None, texts[0]),
        (0, texts[0]),
    ]
    labels += [
        (None, 1, 1),
        (1, None, None),
        (2, 0, 1),
        (2, 1, 0),
        (200, 0, 0),
        (201, 0, 0),
        (999, 1, 1),
        labels[3],
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "score", "label", "family", "terms"
    )
    model = fit(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA), "text", "label"),
    )
    scores = [value for _, value in values(score(docs, model), "doc_id", "score")]
    assert len(scores) == len(rows)
    assert all(0 <= value <= 1 for value in scores)
    assert scores[:3] == pytest.approx(scores[:1] * 3)
    assert scores[-1] > 0.5
    assert score(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("label", "unlabelled"), [("quality", 0.5), ("toxic", 0.0)])
def test_handles_empty_or_single_class_labels(spark, label, unlabelled):
    (fit, score), docs = CLASSIFIERS[label], make_documents(spark, ["a b", None])
    assert (
        values(
            score(docs, fit(docs.limit(0), make_df(spark, [], LABEL_SCHEMA))), "score"
        )
        == [(unlabelled,)] * 2
    )
    assert (
        values(
            score(docs, fit(docs, make_df(spark, [(0, 1, 1)], LABEL_SCHEMA))), "score"
        )
        == [(1.0,)] * 2
    )


def test_drop_low_quality_preserves_input_columns(spark):
    texts, labels = labelled_corpus(200)
    model = fit_quality(
        make_documents(spark, texts), make_df(spark, labels, LABEL_SCHEMA)
    )
    docs = with_conflicting_columns(
        make_documents(spark, [prose("new"), "spam " * 50]), "score"
    )
    assert values(drop_low_quality(docs, model, 0.3)) == [
        (0, prose("new"), "extra", "extra", "extra")
    ]


def test_sampled_examples_are_capped_and_deduplicated(spark):
    docs = make_documents(spark, [prose(doc_id % 150) for doc_id in range(300)])
    labels = make_df(spark, [(doc_id, 1, 0) for doc_id in range(300)], LABEL_SCHEMA)
    assert sample_labelled_examples(docs, labels, "quality", 1000).count() == 150
    assert 25 <= sample_labelled_examples(docs, labels, "quality", 50).count() <= 50


@pytest.mark.sample
@pytest.mark.parametrize("label", QUERIES)
def test_per_class_recall_on_sample_tables(spark, data_dir, label):
    scored = (
        QUERIES[label][0](spark, str(data_dir / "sf0.1"))
        .select("doc_id", "held_out", "predicted")
        .toPandas()
    )
    test_set = scored[scored.held_out].merge(
        pd.read_parquet(data_dir / "sf0.1" / "labels.parquet")
    )
    recall_by_class = (
        (test_set.predicted == test_set[label]).groupby(test_set[label]).mean()
    )
    assert recall_by_class[0] > 0.98
    # The toxicity threshold is lower because 5% of the texts labelled toxic contain no abusive words.
    assert recall_by_class[1] > (0.92 if label == "toxic" else 0.98)
