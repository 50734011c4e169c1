"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are indexed in a broadcast hash set. Each task hashes the
windows of its documents and verifies every hit word by word, so hash collisions cannot cause false
positives. Documents are never shuffled.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    merge_spans,
    row_indices_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    slice_by_size,
    to_struct_array,
    window_hashes,
)
from forecourt.llm.frames import as_bytes, with_arrow_columns
from forecourt.llm.texts import PUNCTUATION, Texts, Words, replace_spans
from forecourt.session import rolling_materializer

_BUCKETS = 1 << 16
_FILTER_BITS = 22
_UNKNOWN = -1
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_words {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in ``docs`` that are covered by a matching window from a ``benchmark`` item.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window`` consecutive words of
    an item, or the whole item if it is shorter. A benchmark larger than ``broadcast_bytes`` is broadcast
    in chunks of that size, with one scan per chunk; chunking does not affect the result.

    Adds or replaces these columns: ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (distinct,
    as sorted strings) and ``hit_words`` (maximal spans of matched word indices).

    Null or empty texts have no words, and long texts are not truncated. Duplicate documents get identical
    results and duplicate items count once. An item with a null id still flags words but is omitted from
    ``item_ids``. An empty benchmark flags nothing, and empty ``docs`` produce an empty result.
    """

    def scan_chunk(df: DataFrame, items: pa.Table, *previous_hits: Column) -> DataFrame:
        return with_arrow_columns(
            df,
            _WindowSet(items, window).scan,
            _RESULT_SCHEMA,
            as_bytes(text),
            *previous_hits,
        )

    chunks = _collect_benchmark_chunks(benchmark, broadcast_bytes)
    materialize_latest = rolling_materializer()
    scanned = scan_chunk(
        docs, next(chunks), F.array().cast("array<string>"), F.array().cast(_SPANS_TYPE)
    )
    for items in chunks:
        scanned = scan_chunk(
            materialize_latest(scanned), items, F.col("item_ids"), F.col("hit_words")
        )
    return scanned.withColumn("contaminated", F.col("n_hit") > 0)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 10,
    text: str = "text",
) -> DataFrame:
    """Remove the contaminated ``documents``, or only their contaminated ``spans``.

    A span extends from the first to the last character of a run of words flagged by
    ``find_contamination``. The set of columns and all uncontaminated rows are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    flagged = find_contamination(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text")),
        benchmark,
        window,
    )
    if remove == "documents":
        return flagged.filter(~F.col("contaminated")).select("row.*")
    cleaned = with_arrow_columns(
        flagged,
        _remove_contaminated_spans,
        "rest binary",
        as_bytes(F.when(flagged.contaminated, flagged.text)),
        flagged.hit_words,
    )
    clean_text = F.when(cleaned.contaminated, cleaned.rest.cast("string")).otherwise(
        cleaned.text
    )
    return cleaned.select(
        cleaned.row.withField(f"`{text}`", clean_text).alias("row")
    ).select("row.*")


def _collect_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Collect the distinct benchmark items in one or more chunks, measuring their sizes before collecting."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), as_bytes("text"))
        .filter(F.length("text") > 0)
        .distinct()
    )
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(_BUCKETS))
    bucket_sizes = np.zeros(_BUCKETS, np.int64)
    for bucket_id, size in items.groupBy(bucket).agg(F.sum(F.length("text"))).collect():
        bucket_sizes[bucket_id] = size
    chunks = [
        chunk
        for chunk in slice_by_size(bucket_sizes, chunk_bytes)
        if bucket_sizes[chunk].any()
    ] or [slice(0, _BUCKETS)]
    return (
        items.filter(bucket.between(chunk.start, chunk.stop - 1)).toArrow()
        for chunk in chunks
    )


def _tokenize_words(column: pa.Array) -> Words:
    return Texts.of(column).lowered().words(PUNCTUATION)


class _WindowSet:
    """Index of the distinct windows in a chunk of benchmark items, grouped by window length."""

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize_words(items["text"])
        self._item_ids = items["item_id"].to_pylist()
        self._codes = {word: code for code, word in enumerate(words.distinct)}
        lengths = np.minimum(words.counts, window)
        self._tables = [
            _WindowTable(words, np.flatnonzero(lengths == n), n)
            for n in np.unique(lengths[lengths > 0])
        ]

    def scan(
        self, column: pa.Array, previous_ids: pa.ListArray, previous_spans: pa.ListArray
    ) -> dict:
        """Match documents against this set and merge the hits with those from previous benchmark chunks."""
        words = _tokenize_words(column)
        # Append an unknown-word sentinel to each document so windows and spans cannot cross into the next one.
        codes = np.insert(
            words.mapped(lambda word: self._codes.get(word, _UNKNOWN)),
            words.offsets[1:],
            _UNKNOWN,
        )
        doc_offsets = words.offsets + np.arange(len(words.offsets))
        unknown_positions = np.flatnonzero(codes == _UNKNOWN)
        run_lengths = np.diff(unknown_positions, prepend=-1) - 1

        item_ids = [set(ids) for ids in previous_ids.to_pylist()]
        base_offsets = np.repeat(
            doc_offsets[:-1], previous_spans.value_lengths().to_numpy()
        )
        starts, ends = (
            [base_offsets + bound.to_numpy()]
            for bound in previous_spans.flatten().flatten()
        )
        for table in self._tables:
            hits, window_ids = table.find(
                codes,
                concat_ranges(
                    unknown_positions - run_lengths,
                    np.maximum(run_lengths - table.length + 1, 0),
                ),
            )
            starts.append(hits)
            ends.append(hits + table.length)
            for row, item in table.items(
                np.searchsorted(doc_offsets, hits, "right") - 1, window_ids
            ):
                item_ids[row].add(self._item_ids[item])

        starts, ends = merge_spans(np.concatenate(starts), np.concatenate(ends))
        rows = np.searchsorted(doc_offsets, starts, "right") - 1
        spans = to_struct_array(
            start=starts - doc_offsets[rows], end=ends - doc_offsets[rows]
        )
        return {
            "n_words": words.counts,
            "n_hit": np.bincount(rows, ends - starts, len(column)).astype(np.int64),
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
            "hit_words": to_list_array(
                row_indices_to_offsets(rows, len(column)), spans
            ),
        }


class _WindowTable:
    """Lookup table for windows of one length: sorted hashes, word codes and the items containing each window."""

    def __init__(self, words: Words, items: np.ndarray, length: int):
        self.length = int(length)
        self._codes = words.codes
        window_counts = words.counts[items] - length + 1
        starts = concat_ranges(words.offsets[items], window_counts)
        window_keys = (
            self._spelled(words.codes, starts)
            .view(f"S{words.codes.itemsize * length}")
            .ravel()
        )
        _, first_indices, window_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        self._starts = starts[first_indices]
        self._items = np.repeat(items, window_counts)[np.argsort(window_ids)]
        self._item_offsets = row_indices_to_offsets(window_ids, len(first_indices))
        hashes = window_hashes(words.codes, self._starts, self.length)
        self._windows = np.argsort(hashes)
        self._hashes = hashes[self._windows]
        self._occupied = np.zeros(1 << _FILTER_BITS, bool)
        self._occupied[hashes >> (64 - _FILTER_BITS)] = True

    def _spelled(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return codes[starts[:, None] + np.arange(self.length)]

    def find(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` at which ``codes`` matches an indexed window, and the matching window ids."""
        hashes = window_hashes(codes, starts, self.length)
        is_candidate = self._occupied[hashes >> (64 - _FILTER_BITS)]
        low, high = (
            np.searchsorted(self._hashes, hashes[is_candidate], side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts[is_candidate], high - low)
        window_ids = self._windows[concat_ranges(low, high - low)]
        is_match = (
            self._spelled(codes, starts)
            == self._spelled(self._codes, self._starts[window_ids])
        ).all(axis=1)
        return starts[is_match], window_ids[is_match]

    def items(self, rows: np.ndarray, window_ids: np.ndarray) -> set[tuple[int, int]]:
        """Map (row, window) pairs to distinct (row, item) pairs."""
        rows, window_ids = np.divmod(
            np.unique(rows * len(self._starts) + window_ids), len(self._starts)
        )
        low = self._item_offsets[window_ids]
        high = self._item_offsets[window_ids + 1]
        rows = np.repeat(rows, high - low)
        items = self._items[concat_ranges(low, high - low)]
        return set(zip(rows.tolist(), items.tolist(), strict=True))


def _remove_contaminated_spans(column: pa.Array, hit_words: pa.ListArray) -> dict:
    texts = Texts.of(column)
    words = _tokenize_words(column)
    offsets = row_indices_to_offsets(
        rows := offsets_to_row_indices(hit_words.offsets.to_numpy()), len(texts)
    )
    start_words, end_words = (
        words.offsets[rows] + bound.to_numpy()
        for bound in hit_words.flatten().flatten()
    )
    starts = words.starts[start_words] - texts.offsets[rows]
    ends = words.ends[end_words - 1] - texts.offsets[rows]
    row_slices = map(slice, offsets[:-1], offsets[1:])
    return {
        "rest": [
            replace_spans(texts[row], starts[spans], ends[spans])
            for row, spans in enumerate(row_slices)
        ]
    }
