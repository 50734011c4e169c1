"""Partition suffixes into shards of bounded size, each with its own tiered suffix array.

Suffixes are partitioned by anchor, so all occurrences of a window are co-located and shards can be processed
independently. To avoid skew, suffixes of an anchor too frequent for one shard are partitioned by full window.

Suffixes are shuffled as sorted, compressed runs. Each task's fan-out is capped to keep the runs long, so a
large corpus takes several shuffle stages to reach its shards. Records are deduplicated at every stage.

A task's output depends on its input order. That order is deterministic, so a retried task produces the same
shuffle blocks as the original attempt.
"""

import math
import pickle
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from forecourt.llm.arrays import hash_rows, is_run_start
from forecourt.llm.suffix_arrays import (
    ANCHOR_BYTES,
    TieredSuffixArray,
    RecordLayout,
    build_entry_table,
    get_record_matrix,
    build_suffix_array,
)

# Sentinel document id for suffixes from a stored index. It sorts before all other ids.
INDEXED = np.iinfo(np.int64).min
SHUFFLE_BLOCK_SCHEMA = "task long, holds_spans boolean, content binary"

_RUN_ENTRIES = 250_000
_BATCH_ENTRIES = 32_768


class Sharding:
    def __init__(
        self,
        layout: RecordLayout,
        min_shards: int,
        fan_out: int,
        hot_anchors: np.ndarray,
    ):
        self._layout = layout
        self._hot = np.sort(hash_rows(hot_anchors))
        n_stages = max(1, math.ceil(math.log(min_shards, fan_out)))
        stage_fan_out = math.ceil(min_shards ** (1 / n_stages))
        self.shards = stage_fan_out**n_stages
        # Group size per shuffle stage: a suffix is routed to one task in the group containing its target shard.
        self.spreads = [
            stage_fan_out**remaining for remaining in reversed(range(n_stages))
        ]

    def send(self, tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
        """Partition a stream of entry tables into blocks for the first shuffle stage."""
        buffer = []
        for entries in tables:
            is_hot = self._is_hot(get_record_matrix(entries))
            buffer += (
                [
                    entries.filter(~is_hot),
                    self._layout.by_window(entries.filter(is_hot)),
                ]
                if is_hot.any()
                else [entries]
            )
            if sum(map(len, buffer)) >= _RUN_ENTRIES:
                yield from self._deal(buffer, [], self.spreads[0]).to_batches()
                buffer = []
        yield from self._deal(buffer, [], self.spreads[0]).to_batches()

    def forward(self, blocks: pa.Table, group_size: int) -> pa.Table:
        return self._deal(*self._open(blocks.sort_by("content")), group_size)

    def search(self, blocks: pa.Table) -> pa.Table:
        """Find a shard's duplicate spans, indexing its documents in batches in ascending id order."""
        runs, spans = self._open(blocks)
        if runs:
            entries = pa.concat_tables(runs).combine_chunks()
            tiered_index = TieredSuffixArray(self._layout)
            runs.clear()
            order = np.argsort(entries["doc"].to_numpy())
            doc_ids = entries["doc"].to_numpy()[order]
            split_points = np.append(
                np.searchsorted(doc_ids, doc_ids[::_BATCH_ENTRIES]),
                np.searchsorted(doc_ids, INDEXED, "right"),
            )
            for indices in filter(len, np.split(order, np.unique(split_points))):
                batch, duplicate_spans = build_suffix_array(
                    entries.take(np.sort(indices)), self._layout
                )
                spans.append(duplicate_spans)
                if batch["doc"][0].as_py() != INDEXED:
                    spans.append(tiered_index.scan(batch))
                tiered_index.insert(batch)
        return pa.concat_tables(spans)

    def _is_hot(self, records: np.ndarray) -> np.ndarray:
        anchor_hashes = hash_rows(records[:, :ANCHOR_BYTES])
        return np.searchsorted(self._hot, anchor_hashes, "left") < np.searchsorted(
            self._hot, anchor_hashes, "right"
        )

    def _deal(
        self, runs: list[pa.Table], spans: list[pa.Table], group_size: int
    ) -> pa.Table:
        """Merge runs into one suffix array and partition it into one shuffle block per group of ``group_size`` shards."""
        blocks = []
        if runs:
            entries, duplicate_spans = build_suffix_array(
                pa.concat_tables(runs).combine_chunks(), self._layout
            )
            spans, records = [*spans, duplicate_spans], get_record_matrix(entries)
            partition_keys = hash_rows(records[:, :ANCHOR_BYTES])
            is_hot = self._is_hot(records)
            partition_keys[is_hot] = hash_rows(records[is_hot])
            groups = partition_keys % self.shards // group_size
            order = np.argsort(groups, kind="stable")
            for indices in np.split(order, np.flatnonzero(is_run_start(groups[order])))[
                1:
            ]:
                content = self._pack_run(entries.take(indices))
                blocks.append(
                    (
                        int(groups[indices[0]]) * group_size
                        + zlib.crc32(content) % group_size,
                        False,
                        content,
                    )
                )
        if any(map(len, spans)):
            content = _pack(
                [column.to_numpy() for column in pa.concat_tables(spans).columns]
            )
            blocks.append((zlib.crc32(content) % self.shards, True, content))
        block_type = pa.struct(
            {"task": pa.int64(), "holds_spans": pa.bool_(), "content": pa.binary()}
        )
        return pa.Table.from_struct_array(pa.array(blocks, block_type))

    def _pack_run(self, entries: pa.Table) -> bytes:
        positions = entries["positions"].combine_chunks()
        numeric_columns = (
            entries["doc"],
            entries["variant"],
            positions.value_lengths(),
            positions.flatten(),
        )
        return _pack(
            [
                *self._layout.squeeze(get_record_matrix(entries)),
                *(column.to_numpy() for column in numeric_columns),
            ]
        )

    def _open(self, blocks: pa.Table) -> tuple[list[pa.Table], list[pa.Table]]:
        """Deserialise shuffle blocks into sorted runs and span tables."""
        runs, spans = [], []
        for holds_spans, content in zip(
            blocks["holds_spans"].to_pylist(), blocks["content"], strict=True
        ):
            arrays = _deserialise_arrays(content.as_py())
            if holds_spans:
                spans.append(pa.table(arrays, ["doc", "variant", "start", "end"]))
            else:
                *packed_records, doc_ids, variants, counts, positions = arrays
                runs.append(
                    build_entry_table(
                        self._layout.unsqueeze(*packed_records),
                        doc_ids,
                        variants,
                        counts,
                        positions,
                    )
                )
        return runs, spans


def _pack(arrays: list[np.ndarray]) -> bytes:
    """Serialise arrays, compressing each separately because text and numeric data compress differently."""
    return pickle.dumps(
        [
            (zstandard.compress(array.tobytes()), array.dtype.str, array.shape)
            for array in arrays
        ]
    )


def _deserialise_arrays(content: bytes) -> list[np.ndarray]:
    return [
        np.ndarray(shape, dtype, zstandard.decompress(data))
        for data, dtype, shape in pickle.loads(content)
    ]
