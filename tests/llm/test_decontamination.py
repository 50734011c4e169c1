import random
import re

import numpy as np
import pytest

from forecourt.llm import decontamination, queries
from forecourt.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    run_reference_sql,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, values

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (item_id, prose(item_id, length))
    for item_id, length in enumerate([30, 10, 9, 3, 11, 40], 8)
]
BENCHMARK_ITEMS += [
    (9, prose(9, 10)),
    (20, prose(8, 14)),
    (21, "Élan"),
    (None, prose(30, 12)),
    (22, None),
    (23, ""),
    (24, "?!"),
]


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None) -> tuple:
    tokens = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, split(item)) for item_id, item in BENCHMARK_ITEMS if split(item)
    ):
        ngram_size = min(len(item_tokens), 10)
        ngrams = [
            item_tokens[start : start + ngram_size]
            for start in range(len(item_tokens) - ngram_size + 1)
        ]
        for start in (
            start
            for start in range(len(tokens))
            if tokens[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return len(tokens), len(hit_positions), sorted(map(str, item_ids - {None}))


def make_contaminated_texts() -> list[str | None]:
    rng = random.Random(1)

    def make_excerpt() -> str:
        start = rng.choice([0, 0, 1, 5])
        length = rng.choice([2, 3, 9, 10, 11, 25])
        tokens = words(rng.choice([8, 9, 10, 11, 12, 13, 30, 31]), 40)[
            start : start + length
        ]
        return rng.choice([" ", "_", ",\n"]).join(tokens).replace("k", "K")

    return (
        [" ".join(make_excerpt() for _ in range(rng.randrange(4))) for _ in range(300)]
        + EDGE_CASE_TEXTS
        + ["élan"]
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 300])
def test_hits_match_brute_force_regardless_of_broadcast_size(spark, broadcast_bytes):
    docs = make_documents(spark, make_contaminated_texts())
    benchmark = make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark, broadcast_bytes=broadcast_bytes)
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(
        map(brute_force, make_contaminated_texts())
    )


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda _, starts, __: np.zeros(len(starts), np.uint64),
    )
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, make_contaminated_texts()),
            make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(
        map(brute_force, make_contaminated_texts())
    )


def test_removes_contaminated_spans_or_documents(spark):
    long_text = prose(1, 300_000)
    rows = [
        (1, "Né (Red, GREEN; blue) x red green blue"),
        (2, "red green"),
        (3, f"{long_text} red green blue!"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (None, None), (None, None)], DOCUMENT_SCHEMA),
        "contaminated",
        "rest",
        "n_hit",
    )
    benchmark = make_df(spark, [(1, "red green blue")], BENCHMARK_SCHEMA)
    redacted_docs = decontaminate(docs, benchmark, "spans")
    filtered_docs = decontaminate(docs, benchmark)
    assert redacted_docs.dtypes == filtered_docs.dtypes == docs.dtypes
    assert [row.text for row in collect_sorted_by_id(redacted_docs)] == [
        None,
        None,
        "Né () x ",
        "red green",
        f"{long_text} !",
    ]
    assert values(filtered_docs, "doc_id", "contaminated") == [
        (None, "extra"),
        (None, "extra"),
        (2, "extra"),
    ]
    assert [
        row.n_hit for row in collect_sorted_by_id(find_contamination(docs, benchmark))
    ] == [0, 0, 6, 0, 3]


def test_handles_empty_tables(spark):
    actual = find_contamination(
        make_documents(spark, ["a b"]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert values(actual, "n_words", "n_hit") == [(2, 0)]
    assert (
        decontaminate(
            make_documents(spark, []), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.sample
def test_matches_reference_sql_on_sample_tables(spark, data_dir):
    actual = queries.benchmark_contamination(spark, str(data_dir / "sf0.01"))
    assert_same_rows(
        actual, run_reference_sql(data_dir / "sf0.01", "benchmark_contamination")
    )
