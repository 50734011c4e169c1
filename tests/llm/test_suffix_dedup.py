import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries, suffix_dedup, suffix_shards
from forecourt.llm.suffix_arrays import (
    ANCHOR_BYTES,
    TieredSuffixArray,
    RecordLayout,
    build_entry_table,
    get_record_matrix,
    build_suffix_array,
)
from forecourt.llm.suffix_dedup import SuffixIndex, remove_repeats
from forecourt.llm.suffix_shards import Sharding
from forecourt.llm.texts import Texts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import make_df, values


def brute_force(
    texts: list[str | None], match_length: int = 50
) -> list[tuple[bytes, list]]:
    """Return the remaining bytes and the removed spans for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        windows = [
            data[start : start + match_length]
            for start in range(len(data) - match_length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start in (start for start, window in enumerate(windows) if window in seen):
            duplicate_mask[start : start + match_length] = b"x" * match_length
        seen.update(windows)
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (remaining, [run.span() for run in re.finditer(b"x+", duplicate_mask)])
        )
    return results


def make_overlapping_texts(count: int) -> list[str]:
    """Build texts by concatenating substrings, sized around the match length, of a few sources (some periodic)."""
    rng = random.Random(1)
    sources = [
        prose(1, 200),
        prose(2, 30),
        "a" * 200,
        "abc" * 70,
        "\x00" * 200,
        "".join(rng.choices("01", k=200)),
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([5, 20, 45, 48, 49, 50, 51, 90])]

    return [
        "".join(sample_substring() for _ in range(rng.randrange(8)))
        for _ in range(count)
    ] + EDGE_CASE_TEXTS * 2


def make_suffix_entries(texts: list[str], layout: RecordLayout) -> pa.Table:
    records, row_indices, positions = map(
        np.concatenate, zip(*layout.sample(Texts.of(pa.array(texts))), strict=True)
    )
    return build_entry_table(records, row_indices, 0 * row_indices, 1, positions)


@pytest.mark.parametrize("match", [16, 50])
def test_removal_matches_brute_force(spark, match):
    texts = make_overlapping_texts(400)
    rows = collect_sorted_by_id(remove_repeats(make_documents(spark, texts), match))
    assert [(row.remaining, row.removed) for row in rows] == brute_force(texts, match)


def test_matches_brute_force_with_multi_hop_shuffle_hot_anchors_and_many_levels(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_INSPECTED_ONE_IN", 1)
    monkeypatch.setattr(suffix_shards, "_BATCH_ENTRIES", 50)
    monkeypatch.setattr(suffix_shards, "_RUN_ENTRIES", 1000)
    texts = make_overlapping_texts(600)
    rows = collect_sorted_by_id(
        remove_repeats(make_documents(spark, texts), shard_bytes=4000, fan_out=3)
    )
    assert [(row.remaining, row.removed) for row in rows] == brute_force(texts)


def test_hot_anchors_are_spread_across_shards():
    layout = RecordLayout(50)
    boilerplate = "All rights are reserved by the author."
    entries = make_suffix_entries(
        [
            f"{prose(seed, 3)[-12:]}{boilerplate}{prose(-seed, 3)[:12]}"
            for seed in range(3000)
        ],
        layout,
    )
    anchors, counts = np.unique(
        get_record_matrix(entries)[:, :ANCHOR_BYTES], axis=0, return_counts=True
    )

    def largest_shard_share(hot_anchors: np.ndarray) -> float:
        blocks = pa.Table.from_batches(
            Sharding(layout, 64, 256, hot_anchors).send([entries])
        ).to_pylist()
        sizes = [len(block["content"]) for block in blocks if not block["holds_spans"]]
        return max(sizes) / sum(sizes)

    assert (
        largest_shard_share(anchors[counts > 100])
        < 0.03
        < 0.1
        < largest_shard_share(anchors[:0])
    )


def test_retried_task_forwards_same_blocks_regardless_of_input_order():
    layout = RecordLayout(50)
    sharding = Sharding(layout, 64, 4, np.empty((0, ANCHOR_BYTES), np.uint8))
    runs = [
        make_suffix_entries([prose(seed), *make_overlapping_texts(30)[:30]], layout)
        for seed in range(3)
    ]
    batches = [batch for run in runs for batch in sharding.send([run])]
    first, second = (
        sharding.forward(pa.Table.from_batches(ordering), 4)
        for ordering in (batches, batches[::-1])
    )
    assert first == second


def test_merges_levels_of_equal_size():
    layout = RecordLayout(50)
    tiered_array = TieredSuffixArray(layout)
    for seed in range(11):
        tiered_array.insert(
            build_suffix_array(make_suffix_entries([prose(seed)], layout), layout)[0]
        )
    assert sorted(tiered_array.levels) == [1, 2, 8]
    assert all(
        list(map(bytes, level)) == sorted(map(bytes, level))
        for level in tiered_array.levels.values()
    )


def test_persisted_index_deduplicates_incrementally_and_idempotently(spark, tmp_path):
    texts = make_overlapping_texts(182)
    index = SuffixIndex(spark, str(tmp_path))
    expected = brute_force(texts)
    for batch_id in (0, 1, 1, 2, 3):
        batch_slice = slice(50 * batch_id, 50 * batch_id + 50)
        rows = collect_sorted_by_id(
            index.add(make_documents(spark, texts[batch_slice]), batch_id)
        )
        assert [(row.remaining, row.removed) for row in rows] == expected[batch_slice]
    assert index.levels(7) == [range(0, 4), range(4, 6), range(6, 7)]
    with pytest.raises(FileNotFoundError):
        index.add(make_documents(spark, texts), 6)


def test_indexes_long_texts_without_truncation(spark):
    long_text = prose(1, 250_000)
    rows = collect_sorted_by_id(
        remove_repeats(
            make_documents(
                spark, [long_text, f"<{long_text}>", "z" * 300_000, "z" * 300_001]
            )
        ).drop("text")
    )
    assert [row.n_bytes - row.n_removed for row in rows] == [
        len(long_text.encode()),
        2,
        300_000,
        0,
    ]


def test_handles_edge_case_tables(spark):
    a, b = "a" * 60, "b" * 70
    rows = [
        (None, a),
        (1, a),
        (1, a),
        (2, a + "!"),
        (2, b),
        (2, b + a),
        (3, b),
        (4, None),
    ]
    deduplicated_df = remove_repeats(
        with_conflicting_columns(
            make_df(spark, rows, DOCUMENT_SCHEMA),
            "doc",
            "spans",
            "variant",
            "n_removed",
        )
    )
    assert values(deduplicated_df, "doc_id", "n_bytes", "n_removed") == [
        (None, 60, 0),
        *[(1, 60, 0)] * 2,
        (2, 61, 60),
        (2, 70, 0),
        (2, 130, 60),
        (3, 70, 70),
        (4, 0, 0),
    ]
    assert set(values(deduplicated_df, "row", "`a.b`", "doc", "spans", "variant")) == {
        ("extra",) * 5
    }
    assert remove_repeats(make_documents(spark, [])).collect() == []


@pytest.mark.sample
def test_matches_brute_force_on_sample_data(spark, data_dir):
    texts = sample_texts(data_dir / "sf0.001")
    rows = collect_sorted_by_id(
        queries.repeated_passages(spark, str(data_dir / "sf0.001"))
    )
    assert [
        (row.n_bytes - row.n_removed, row.n_spans, row.kept_sha256) for row in rows
    ] == [
        (len(remaining), len(spans), hashlib.sha256(remaining).hexdigest())
        for remaining, spans in brute_force(texts)
    ]
