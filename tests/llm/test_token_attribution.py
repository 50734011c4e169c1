import base64
import os
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.token_attribution import (
    ATTRIBUTION_RULES,
    SPLIT_PATTERN,
    attribute_tokens,
    split_sentences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import make_df

PARTS = [
    ["The inter", "national", " year"],
    ["i", "nternationa", "l"],
    ["th", "at"],
    ["日", "本😀", "", None, "é"],
    [None, "a", None, "", "b", None],
    [None],
    [],
    None,
    [prose(1)[start : start + 3] for start in range(0, 300, 3)],
    *([text, text] for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def tokenizer():
    """Load the same vocabulary with Hugging Face Tokenizers, an independent reference that reports character offsets."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return tokenizer


def brute_force(tokenizer, parts, separator, rule):
    text, spans, started = "", [], False
    for part in parts or []:
        text += separator if started and part is not None else ""
        started |= part is not None
        spans.append((len(text), len(text := text + (part or ""))))
    sections = [[*span, 0, 0] for span in spans]
    n_crossing = 0
    n_unattributed = 0
    token_offsets = tokenizer.encode(text, add_special_tokens=False).offsets
    for start, end in token_offsets:
        overlaps = {
            index: min(end, span_end) - max(start, span_start)
            for index, (span_start, span_end) in enumerate(spans)
        }
        candidates = [index for index, size in overlaps.items() if size > 0]
        n_crossing = n_crossing + (len(candidates) > 1)
        n_unattributed = n_unattributed + (not candidates)
        if candidates:
            section_index = {
                "first": candidates[0],
                "last": candidates[-1],
                "largest": max(candidates, key=overlaps.get),
            }[rule]
            sections[section_index][2] += 1
            sections[section_index][3] += len(candidates) > 1
    return len(token_offsets), n_crossing, n_unattributed, list(map(tuple, sections))


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
@pytest.mark.parametrize("separator", ["", "\n\n"])
def test_attribution_matches_brute_force(spark, tokenizer, rule, separator):
    docs = make_df(
        spark, list(enumerate(PARTS)), "doc_id long, parts array<string>"
    ).coalesce(1)
    rows = collect_sorted_by_id(attribute_tokens(docs, F.col("parts"), separator, rule))
    assert [tuple(row[2:]) for row in rows] == [
        brute_force(tokenizer, parts, separator, rule) for parts in PARTS
    ]


def test_word_after_full_stop_is_attributed_to_its_own_sentence(spark):
    (row,) = attribute_tokens(
        make_documents(spark, ["It rains. We stay\nin.\n"]), split_sentences("text")
    ).collect()
    assert row.sections == [(0, 10, 3, 0), (10, 18, 3, 1), (18, 22, 3, 0)]


def test_encodes_long_texts_without_truncation(spark):
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    long_text = prose(1, 300_000)
    rows = collect_sorted_by_id(
        attribute_tokens(
            make_documents(spark, [long_text, " " * 1_100_000 + "x"]),
            split_sentences("text"),
        ).drop("text")
    )
    assert [row.n_tokens for row in rows] == [
        len(encoding.encode_ordinary(long_text)),
        1_100_000,
    ]


def test_handles_edge_case_tables(spark):
    docs = with_conflicting_columns(
        make_df(
            spark, [(None, "a b"), (1, None), (1, None)], "doc_id long, text string"
        ),
        "n_tokens",
    )
    attributed_df = attribute_tokens(docs, split_sentences("text"))
    assert [
        (row.row, row["a.b"], row.n_tokens)
        for row in collect_sorted_by_id(attributed_df)
    ] == [("extra", "extra", n) for n in (2, 0, 0)]
    assert (
        attribute_tokens(make_documents(spark, []), split_sentences("text")).collect()
        == []
    )
    with pytest.raises(ValueError, match="rule"):
        attribute_tokens(docs, split_sentences("text"), rule="nearest")


@pytest.mark.sample
def test_section_token_counts_sum_to_total_on_sample_data(spark, data_dir, tokenizer):
    rows = collect_sorted_by_id(queries.token_counts(spark, str(data_dir / "sf0.001")))
    expected = tokenizer.encode_batch(
        sample_texts(data_dir / "sf0.001"), add_special_tokens=False
    )
    assert [sum(section.n_tokens for section in row.sections) for row in rows] == list(
        map(len, expected)
    )
