import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.lm_scoring import score_language_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import make_df


def bits_with_context(text: str | None, depth: int):
    """Yield (earlier bits of the byte, preceding bytes in reverse, bit) for each bit of a text and its end marker."""
    padded = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        yield from (
            (bits[:bit_index], padded[pos - depth : pos][::-1], int(bits[bit_index]))
            for bit_index in range(8)
        )


class ReferenceContextTree:
    """Reference context tree weighting: P(bit) is the ratio of the tree's weighted probability with and without it."""

    def __init__(self, texts: list[str | None], depth: int):
        self.depth = depth
        self.counts = Counter()
        self.children = defaultdict(set)
        for prefix, context, bit in (
            event for text in texts for event in bits_with_context(text, depth)
        ):
            for length in range(depth + 1):
                self.counts[prefix, context[:length], bit] += 1
                self.children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def weighted(
        self, prefix: str, node: bytes, observed: tuple[bytes, int] | None
    ) -> float:
        zeros, ones = (
            self.counts[prefix, node, bit]
            + (observed is not None and observed[1] == bit)
            for bit in (0, 1)
        )
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        kt_log_prob -= math.log(math.pi)
        if len(node) == self.depth:
            return kt_log_prob
        on_path = {observed[0][: len(node) + 1]} if observed else set()
        children = self.children[prefix, node] | on_path
        split_log_prob = sum(
            self.weighted(prefix, child, observed if child in on_path else None)
            for child in children
        )
        return max(kt_log_prob, split_log_prob) + math.log(
            (1 + math.exp(-abs(kt_log_prob - split_log_prob))) / 2
        )

    def score(self, text: str | None) -> float:
        events = bits_with_context(text, self.depth)
        log_probs = (
            self.weighted(prefix, b"", (*observed,)) - self.weighted(prefix, b"", None)
            for prefix, *observed in events
        )
        return sum(log_probs) / math.log(10)


def assert_unigram_scores(rows: list, texts: list[str | None]) -> None:
    token_lists = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for row, tokens in zip(rows, token_lists, strict=True)
        if not row.held_out
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    for row, tokens in zip(rows, token_lists, strict=True):
        assert row[2:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        )


@pytest.mark.parametrize(
    ("depth", "broadcast_entries"), [(2, 0), (3, 100), (4, 1_000_000)]
)
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, broadcast_entries
):
    texts = [*(prose(seed, 25).title() for seed in range(30)), *EDGE_CASE_TEXTS * 2]
    rows = collect_sorted_by_id(
        score_language_model(
            make_documents(spark, texts),
            F.col("doc_id") % 3 == 0,
            depth,
            broadcast_entries,
        )
    )
    tree = ReferenceContextTree(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], depth
    )
    assert [row.score for row in rows] == pytest.approx(list(map(tree.score, texts)))
    assert_unigram_scores(rows, texts)


def test_held_out_prose_has_lower_bits_per_byte_than_shuffled_text(spark):
    held_out_text = prose(2, 300)
    texts = [
        prose(1, 300_000),
        held_out_text,
        "".join(random.Random(1).sample(held_out_text, len(held_out_text))),
    ]
    training, fluent, shuffled = collect_sorted_by_id(
        score_language_model(make_documents(spark, texts), F.col("doc_id") > 0)
    )
    assert training.n_tokens == 300_001
    assert fluent.bits_per_byte < 2 < 6 < shuffled.bits_per_byte


def test_handles_edge_case_inputs(spark):
    texts = [(None, "a"), (1, "a b"), (1, "a b"), (2, None)]
    docs = with_conflicting_columns(
        make_df(spark, texts, DOCUMENT_SCHEMA), "key", "score", "held_out"
    )
    rows = collect_sorted_by_id(
        score_language_model(docs, F.col("doc_id") == 2, broadcast_entries=0)
    )
    assert [row.held_out for row in rows] == [False, False, False, True]
    assert rows[1].score == pytest.approx(rows[2].score)
    assert_unigram_scores(rows, ["a", "a b", "a b", None])
    assert [
        row.bits_per_byte for row in score_language_model(docs, F.lit(True)).collect()
    ] == pytest.approx([8] * 4)
    assert score_language_model(make_documents(spark, []), F.lit(False)).collect() == []


@pytest.mark.sample
def test_held_out_split_and_unigram_scores_on_sample_tables(spark, data_dir):
    rows = collect_sorted_by_id(
        queries.language_model_scores(spark, str(data_dir / "sf0.001"))
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert_unigram_scores(rows, sample_texts(data_dir / "sf0.001"))
