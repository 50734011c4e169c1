"""Sparse suffix arrays, and a tiered index built from them for finding long duplicate substrings.

Each window of the minimum match length has an anchor (minimizer): its 16-byte substring with the smallest
hash. Only suffixes that start at an anchor are indexed (Grabowski and Raniszewski, 2015). Identical windows
select identical anchors, so no match is missed. Each suffix is stored as a self-contained record:

    suffix bytes | preceding bytes | min and max shift of the windows that selected the anchor

A window starts ``shift`` bytes before its anchor, and bytes outside all of a record's windows are zeroed.
Records therefore sort in suffix order. An entry table holds each ``record`` with its ``doc``, the
``variant`` of that document, and the ``positions`` of the anchor in it.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.arrays import (
    sliding_uint64,
    to_list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from forecourt.llm.texts import Texts

ANCHOR_BYTES = 16
SPAN_SCHEMA = "doc long, variant long, start int, end int"

# Sized so that a position within a chunk and its anchor hash pack into 32 bits.
_CHUNK_BYTES = 1 << 16
_ANCHOR_MULTIPLIERS = mix64(np.array([1, 2], np.uint64)) | 1


class RecordLayout:
    """Byte layout of suffix records for a given minimum match length."""

    def __init__(self, match_bytes: int):
        if not ANCHOR_BYTES <= match_bytes < ANCHOR_BYTES + 256:
            raise ValueError(
                f"A match must have {ANCHOR_BYTES} to {ANCHOR_BYTES + 255} bytes, not {match_bytes}."
            )
        self.match = match_bytes
        self.reach = match_bytes - ANCHOR_BYTES
        self.before = slice(self.match, self.match + self.reach)
        self.width = -(-(self.before.stop + 2) // 8) * 8
        # On average, an anchor is selected by half of the windows that contain it.
        self.bytes_per_suffix = 1 + self.reach // 2

    @cached_property
    def _window_masks(self) -> np.ndarray:
        shift, byte_idx = np.ogrid[: self.reach + 1, : self.width]
        in_window = (byte_idx < self.match - shift) | (
            byte_idx >= self.before.stop - shift
        ) & (byte_idx < self.before.stop)
        return np.where(in_window, 0xFF, 0).astype(np.uint8)

    def _limited(
        self, records: np.ndarray, min_shift: np.ndarray, max_shift: np.ndarray
    ) -> np.ndarray:
        records &= self._window_masks[min_shift] | self._window_masks[max_shift]
        records[:, -2], records[:, -1] = min_shift, max_shift
        return records

    def sample(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (records, row indices, anchor positions within each row) for each chunk of ``texts``."""
        for chunk_start in range(
            0, len(texts.data) - self.match + 1, _CHUNK_BYTES - self.match + 1
        ):
            chunk = texts.data[chunk_start : chunk_start + _CHUNK_BYTES]
            anchors = self._anchors(chunk)
            boundaries = (
                texts.offsets[
                    slice(
                        *np.searchsorted(
                            texts.offsets, [chunk_start + 1, chunk_start + len(chunk)]
                        )
                    )
                ]
                - chunk_start
            )
            cross_doc_windows = (boundaries[:, None] - np.arange(1, self.match)).ravel()
            anchors[
                cross_doc_windows[
                    (cross_doc_windows >= 0) & (cross_doc_windows < len(anchors))
                ]
            ] = -1
            first = np.flatnonzero(is_run_start(anchors))
            first, last = np.stack([first, np.append(first[1:], len(anchors)) - 1])[
                :, anchors[first] >= 0
            ]
            positions = anchors[first]
            context = sliding_window_view(
                np.pad(chunk, (self.reach, self.width)), self.width
            )[positions]
            records = np.hstack(
                [
                    context[:, self.reach : self.before.stop],
                    context[:, : self.width - self.match],
                ]
            )
            rows = np.searchsorted(texts.offsets, chunk_start + positions, "right") - 1
            yield self._limited(
                records, positions - last, positions - first
            ), rows, chunk_start + positions - texts.offsets[rows]

    def _anchors(self, chunk: np.ndarray) -> np.ndarray:
        """Return the anchor position of each window, breaking hash ties by leftmost position."""
        words, (a, b) = sliding_uint64(chunk)[: len(chunk) - 7], _ANCHOR_MULTIPLIERS
        hashes = ((words[:-8] * a + words[8:] * b) >> 48).astype(np.uint32)
        rolling_min = hashes << 16 | np.arange(len(hashes), dtype=np.uint32)
        window_size = 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        return (rolling_min & 0xFFFF).astype(np.int32)

    def squeeze(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the records' shift pairs and their window bytes in text order, with padding removed."""
        text_bytes = np.hstack([records[:, self.before], records[:, : self.match]])
        return records[:, -2:].copy(), text_bytes[self._filled(records[:, -2:])]

    def unsqueeze(self, shift_pairs: np.ndarray, content: np.ndarray) -> np.ndarray:
        text_bytes = np.zeros((len(shift_pairs), self.width), np.uint8)
        text_bytes[:, : self.before.stop][self._filled(shift_pairs)] = content
        suffix = text_bytes[:, self.reach : self.before.stop]
        preceding = text_bytes[:, : self.reach]
        return np.hstack(
            [suffix, preceding, text_bytes[:, self.before.stop : -2], shift_pairs]
        )

    def _filled(self, shift_pairs: np.ndarray) -> np.ndarray:
        masks = (
            np.hstack(
                [
                    self._window_masks[:, self.before],
                    self._window_masks[:, : self.match],
                ]
            )
            > 0
        )
        return masks[shift_pairs[:, 0]] | masks[shift_pairs[:, 1]]

    def by_window(self, entries: pa.Table) -> pa.Table:
        """Explode entries into one entry per window, so that identical windows have identical records."""
        min_shift, max_shift = get_shifts(get_record_matrix(entries))
        entries = entries.take(
            np.repeat(np.arange(len(entries)), max_shift - min_shift + 1)
        )
        shift = concat_ranges(min_shift, max_shift - min_shift + 1)
        return entries.set_column(
            0,
            "record",
            to_record_column(
                self._limited(get_record_matrix(entries).copy(), shift, shift)
            ),
        )


def build_entry_table(
    records: np.ndarray,
    doc_ids,
    variants,
    counts: np.ndarray | int,
    positions: np.ndarray,
) -> pa.Table:
    """Build an entry table, splitting the flat ``positions`` array into per-entry lists of length ``counts``."""
    position_lists = to_list_array(
        lengths_to_offsets(np.broadcast_to(counts, len(records))),
        positions.astype(np.int32),
    )
    return pa.table(
        {
            "record": to_record_column(records),
            "doc": doc_ids,
            "variant": variants,
            "positions": position_lists,
        }
    )


def to_record_column(records: np.ndarray) -> pa.FixedSizeBinaryArray:
    return pa.Array.from_buffers(
        pa.binary(records.shape[1]), len(records), [None, pa.py_buffer(records.ravel())]
    )


def get_record_matrix(entries: pa.Table) -> np.ndarray:
    column = entries.select(["record"]).combine_chunks()["record"]
    width = column.type.byte_width
    if not len(column):
        return np.empty((0, width), np.uint8)
    (chunk,) = column.chunks
    return np.frombuffer(
        chunk.buffers()[1], np.uint8, len(chunk) * width, chunk.offset * width
    ).reshape(-1, width)


def get_shifts(records: np.ndarray) -> np.ndarray:
    return records[:, -2:].T.astype(np.int64)


def _to_sort_keys(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def build_suffix_array(
    entries: pa.Table, layout: RecordLayout
) -> tuple[pa.Table, pa.Table]:
    """Sort and deduplicate entries, keeping each record only for its lowest document id.

    Return the suffix array and the spans of the duplicates in later documents.
    """
    order = np.argsort(_to_sort_keys(get_record_matrix(entries)), kind="stable")
    is_new_record = is_run_start(_to_sort_keys(get_record_matrix(entries))[order])
    record_ids = np.cumsum(is_new_record) - 1
    doc_ids = entries["doc"].to_numpy()[order]
    variants = entries["variant"].to_numpy()[order]
    is_first_doc = (
        doc_ids
        == np.minimum.reduceat(doc_ids, np.flatnonzero(is_new_record))[record_ids]
    )
    duplicates = entries.take(order[~is_first_doc])
    order = order[is_first_doc]

    group_starts = np.flatnonzero(
        is_run_start(record_ids[is_first_doc], variants[is_first_doc])
    )
    positions = entries["positions"].take(order).combine_chunks()
    offsets = lengths_to_offsets(positions.value_lengths().to_numpy())[
        np.append(group_starts, len(order))
    ]
    suffix_array = (
        entries.drop("positions")
        .take(order[group_starts])
        .append_column("positions", to_list_array(offsets, positions.flatten()))
    )
    return suffix_array, _compute_covered_spans(
        duplicates, layout, *get_shifts(get_record_matrix(duplicates))
    )


def _compute_covered_spans(
    entries: pa.Table,
    layout: RecordLayout,
    min_shift: np.ndarray,
    max_shift: np.ndarray,
) -> pa.Table:
    """Return the merged byte spans covered by each entry's windows from ``min_shift`` to ``max_shift``.

    These windows overlap, so each anchor position contributes a single span.
    """
    positions = entries["positions"].combine_chunks()
    entry_idx = positions.value_parent_indices().to_numpy()
    anchors = positions.flatten().to_numpy()
    doc_ids = entries["doc"].to_numpy()
    variants = entries["variant"].to_numpy()
    order = np.lexsort((variants, doc_ids))
    is_new_text = is_run_start(doc_ids[order], variants[order])
    anchors = anchors + (
        (np.cumsum(is_new_text) - 1)[np.argsort(order)][entry_idx] << 32
    )
    starts, ends = merge_spans(
        anchors - max_shift[entry_idx], anchors + layout.match - min_shift[entry_idx]
    )
    source_rows = order[is_new_text][starts >> 32]
    bounds = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.table(
        {"doc": doc_ids[source_rows], "variant": variants[source_rows], **bounds}
    )


class TieredSuffixArray:
    """Suffix arrays in levels of 1, 2, 4, ... batches, with at most one level per size (Bentley and Saxe, 1980).

    With n batches, each batch is scanned against O(log n) levels and each suffix is merged O(log n) times.
    """

    def __init__(self, layout: RecordLayout):
        self._layout = layout
        self.levels: dict[int, np.ndarray] = {}

    def scan(self, batch: pa.Table) -> pa.Table:
        """Return the spans of the suffix array ``batch`` that also occur in a level or in a lower-id document of the batch."""
        records = get_record_matrix(batch)
        anchors = _to_sort_keys(records[:, :ANCHOR_BYTES])
        run_starts = np.flatnonzero(is_run_start(anchors))
        run_lengths = np.diff(run_starts, append=len(records))
        has_match = run_lengths > 1
        indexed_matches = [records[:0]]
        for level in self.levels.values():
            starts, counts = _merge_scan(
                _to_sort_keys(level[:, :ANCHOR_BYTES]), anchors[run_starts]
            )
            has_match |= counts > 0
            indexed_matches.append(level[concat_ranges(starts, counts)])

        candidates = np.flatnonzero(np.repeat(has_match, run_lengths))
        combined_records = np.concatenate([records[candidates], *indexed_matches])
        doc_ranks = np.full(len(combined_records), -1)
        doc_ranks[: len(candidates)] = np.unique(
            batch["doc"].to_numpy()[candidates], return_inverse=True
        )[1]
        min_shift, max_shift = self._repeated_shifts(combined_records, doc_ranks)[
            :, : len(candidates)
        ]
        is_duplicate = min_shift <= max_shift
        return _compute_covered_spans(
            batch.take(candidates[is_duplicate]),
            self._layout,
            min_shift[is_duplicate],
            max_shift[is_duplicate],
        )

    def insert(self, batch: pa.Table) -> None:
        merged, size = get_record_matrix(batch), 1
        while size in self.levels:
            # A stable sort of two sorted runs takes a single merge pass.
            combined = np.concatenate([self.levels.pop(size), merged])
            merged = combined[np.argsort(_to_sort_keys(combined), kind="stable")]
            size = 2 * size
        self.levels[size] = merged

    def _repeated_shifts(
        self, records: np.ndarray, doc_ranks: np.ndarray
    ) -> np.ndarray:
        """Return each record's min and max shift at which its window also occurs in a lower-ranked document.

        Two windows are equal if their records share enough bytes both after and before the anchor.
        """
        layout, (min_shift, max_shift) = self._layout, get_shifts(records)
        backward_keys = np.hstack(
            [records[:, :ANCHOR_BYTES], records[:, layout.before][:, ::-1]]
        )
        forward_ranks, forward_lcp = _compute_ranks_and_lcp(records[:, : layout.match])
        backward_ranks, backward_lcp = _compute_ranks_and_lcp(backward_keys)
        shift_bounds = np.repeat([[layout.reach + 1], [-1]], len(records), axis=1)
        for shift in range(layout.reach + 1):
            rows = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
            forward_groups = np.cumsum(forward_lcp < layout.match - shift)[
                forward_ranks[rows]
            ]
            backward_groups = np.cumsum(backward_lcp < ANCHOR_BYTES + shift)[
                backward_ranks[rows]
            ]
            window_ids = np.unique(
                forward_groups << 32 | backward_groups, return_inverse=True
            )[1]
            min_rank = np.full(len(rows), len(records))
            np.minimum.at(min_rank, window_ids, doc_ranks[rows])
            rows = rows[doc_ranks[rows] > min_rank[window_ids]]
            shift_bounds[0, rows], shift_bounds[1, rows] = (
                np.minimum(shift_bounds[0, rows], shift),
                shift,
            )
        return shift_bounds


def _merge_scan(
    level: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge-join two sorted arrays, returning the start and length of each query key's run in ``level``."""
    combined = np.concatenate([query_keys, level])
    order = np.argsort(combined, kind="stable")
    positions = np.flatnonzero(order < len(query_keys))
    run_offsets = np.append(
        np.flatnonzero(is_run_start(combined[order])), len(combined)
    )
    return (
        positions - np.arange(len(query_keys)),
        run_offsets[np.searchsorted(run_offsets, positions, "right")] - positions - 1,
    )


def _compute_ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the longest common prefix (LCP) array of the sorted rows."""
    order = np.argsort(_to_sort_keys(rows), kind="stable")
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[order[1:]] != rows[order[:-1]]
    return np.argsort(order), mismatches.argmax(axis=1)
