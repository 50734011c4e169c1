import random
from itertools import combinations

import numpy as np
import pytest

from forecourt.llm import frames, minhash_dedup, queries
from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from forecourt.llm.odd_sketches import Sketcher
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    run_reference_sql,
    make_documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, values


def brute_force(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in tokenized
    ]
    components = list(range(len(texts)))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        if (
            first
            and components[a] != components[b]
            and 4 * len(first & second) >= 3 * len(first | second)
        ):
            min_root, max_root = sorted((components[a], components[b]))
            components = [
                min_root if component == max_root else component
                for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(components)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Build clusters that straddle the Jaccard threshold, a transitive chain, and pairs at and just below 0.75."""
    texts = [
        replace_random_words(prose(cluster, 150), (cluster, variant), variant % 7)
        for cluster in range(2)
        for variant in range(70)
    ]
    texts += [
        " ".join(words("chain", 400)[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        prose("at", 34),
        prose("at", 44),
        prose("below", 33),
        prose("below", 44),
        prose("at", 44).upper(),
    ]
    texts += [
        "a b",
        "A\tB",
        "a b c",
        "b a",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
        *map(prose, range(10, 50)),
    ]
    random.Random(1).shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    assert collect_sorted_by_id(
        near_duplicates(make_documents(spark, make_near_duplicate_texts()))
    ) == brute_force(make_near_duplicate_texts())


def test_splitting_groups_into_blocks_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "_BLOCK_SKETCHES", 4)
    monkeypatch.setattr(minhash_dedup, "_BLOCK_SHINGLES", 600)
    monkeypatch.setattr(frames, "_HOT_KEY_ROWS", 8)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert collect_sorted_by_id(
            near_duplicates(make_documents(spark, make_near_duplicate_texts()))
        ) == brute_force(make_near_duplicate_texts())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(("common", "deviation"), [(150, 0.04), (190, 0.02)])
def test_sketches_estimate_jaccard_and_lsh_bands_find_similar_pairs(common, deviation):
    sketcher = Sketcher()
    num_pairs = 3000
    set_size = 100 + common // 2
    unions = np.random.default_rng(1).integers(
        2**64, size=(num_pairs, 200), dtype=np.uint64
    )
    offsets = lengths_to_offsets([set_size] * num_pairs)
    first, second = (
        sketcher.sample(sets.ravel(), offsets)
        for sets in (unions[:, :set_size], unions[:, -set_size:])
    )
    estimates = sketcher.similarity(sketcher.fold(first), sketcher.fold(second))
    assert estimates.mean() == pytest.approx(common / 200, abs=0.005)
    assert estimates.std() < deviation
    assert estimates.min() > sketcher.least_estimate(0.75)
    assert (sketcher.band_keys(first) == sketcher.band_keys(second)).any(axis=1).all()


def test_handles_edge_case_tables(spark):
    a = prose(1)
    b = prose(2)
    long_text = prose(3, 250_000)
    rows = [
        (None, a),
        (None, None),
        (1, a),
        (1, a),
        (2, a),
        (2, b),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, f"x {long_text}"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "id", "node", "kept", "turn", "origin"
    )
    assert values(near_duplicates(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 1, False),
        *[(1, 1, True)] * 2,
        (2, 1, False),
        *((doc_id, doc_id, True) for doc_id in (2, 3, 4, 5)),
        (6, 5, False),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, None),
        (1, a),
        (2, b),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    assert near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.sample
def test_matches_reference_sql_on_sample_data(spark, data_dir):
    actual_df = queries.minhash_near_duplicates(spark, str(data_dir / "sf0.01"))
    assert_same_rows(
        actual_df, run_reference_sql(data_dir / "sf0.01", "minhash_near_duplicates")
    )
