"""Exact substring deduplication: remove long passages seen in earlier documents, using tiered suffix arrays.

``remove_repeats`` deduplicates a full corpus at once. ``SuffixIndex`` persists the index levels to support
incremental batches. See ``suffix_arrays`` for the index structure and ``suffix_shards`` for how it is
partitioned across the cluster.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    merge_spans,
    row_indices_to_offsets,
    hash_rows,
    to_struct_array,
)
from forecourt.llm.frames import (
    BroadcastModel,
    as_bytes,
    releasing_shuffles,
    with_arrow_columns,
)
from forecourt.llm.hash_filter import prefilter_by_key_hash
from forecourt.llm.suffix_arrays import (
    ANCHOR_BYTES,
    SPAN_SCHEMA,
    RecordLayout,
    build_entry_table,
    to_record_column,
)
from forecourt.llm.suffix_shards import INDEXED, SHUFFLE_BLOCK_SCHEMA, Sharding
from forecourt.llm.texts import Texts, replace_spans
from forecourt.operators.keyed import get_shuffle_partitions
from forecourt.session import materialize
from forecourt.sources.table import Table

# Sample one in this many documents to detect hot anchors. They affect partitioning only, never the result.
_INSPECTED_ONE_IN = 32
_MAX_HOT_ANCHORS = 1 << 20


def remove_repeats(
    docs: DataFrame,
    match_bytes: int = 50,
    index_df: DataFrame | None = None,
    shard_bytes: int = 4 << 20,
    fan_out: int = 256,
) -> DataFrame:
    """Remove from ``text`` every substring of ``match_bytes`` bytes that also occurs under a lower integer ``doc_id``.

    Matches are found in the original input and never cross document boundaries. Records in ``index_df`` come from
    a ``SuffixIndex`` and count as earlier than all documents. Each shard holds the suffixes of about ``shard_bytes``
    of text, and each task shuffles to at most ``fan_out`` others; neither setting affects the result.

    Adds or overwrites these columns: ``remaining`` (UTF-8 bytes, possibly truncated mid-character),
    ``removed`` (maximal byte spans), ``n_bytes`` and ``n_removed``.

    Null text is treated as empty, and long text is indexed in full. Duplicates within a document, or between
    rows with the same id, are kept. Rows with a null id are left unchanged and excluded from matching.
    Empty input produces empty output.
    """
    layout = RecordLayout(match_bytes)
    stats_df = docs.groupBy("doc_id").agg(
        F.count("doc_id").alias("rows"), F.sum(F.octet_length("text")).alias("size")
    )
    max_rows_per_id, total_bytes = stats_df.agg(
        F.zeroifnull(F.max("rows")), F.zeroifnull(F.sum("size"))
    ).first()
    # Suffixes only need a text hash to identify their row when ids are not unique.
    variant = F.xxhash64("text") if max_rows_per_id > 1 else F.lit(0).cast("long")
    join_keys = (F.col("doc_id").cast("long").alias("doc"), variant.alias("variant"))
    texts_df = docs.select(*join_keys, as_bytes("text")).filter("doc IS NOT NULL")

    total_bytes += 0 if index_df is None else index_df.count() * layout.bytes_per_suffix
    min_shards = max(get_shuffle_partitions(docs), -(-total_bytes // shard_bytes))
    hot_anchors = _find_hot_anchors(
        texts_df, index_df, layout, shard_bytes / layout.bytes_per_suffix / 8
    )
    spans_df = _find_repeated_spans(
        texts_df, index_df, layout, Sharding(layout, min_shards, fan_out, hot_anchors)
    )
    grouped_spans_df = spans_df.groupBy("doc", "variant").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    with releasing_shuffles(docs.sparkSession):
        spans_df = materialize(grouped_spans_df)

    joined_df = docs.select(*join_keys, F.struct("*").alias("row")).join(
        spans_df, ["doc", "variant"], "left"
    )
    text = F.coalesce(as_bytes("row.text"), F.lit(b""))
    schema = "rest binary, removed array<struct<start: int, end: int>>"
    deduped_df = with_arrow_columns(
        joined_df,
        _remove_repeated_spans,
        schema,
        F.when(joined_df.spans.isNotNull(), text),
        joined_df.spans,
    )
    remaining = F.when(deduped_df.spans.isNotNull(), deduped_df.rest).otherwise(text)
    new_columns = {
        "remaining": remaining,
        "removed": deduped_df.removed,
        "n_bytes": F.length(text).cast("long"),
        "n_removed": (F.length(text) - F.length(remaining)).cast("long"),
    }
    passthrough_columns = (
        deduped_df.row[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    )
    return deduped_df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )


class SuffixIndex:
    """Incremental suffix index, stored under ``path`` as sorted levels of 1, 2, 4, ... batches.

    The active levels correspond to the set bits of the batch count. Levels are immutable and written
    atomically, so a failed batch is safe to retry.

    Each batch scans the levels once and shuffles only the suffixes that may share an anchor with it. These are
    prefiltered with a broadcast bitmap of at most ``filter_bytes``. The filter works best when it is at least a
    quarter of the batch size, and never affects the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        match_bytes: int = 50,
        filter_bytes: int = 64 << 20,
    ):
        self._spark = spark
        self._path = f"{path}/match-{match_bytes}"
        self._layout = RecordLayout(match_bytes)
        self._filter_bytes = filter_bytes

    def add(self, docs: DataFrame, batch: int) -> DataFrame:
        """Index ``docs`` as batch number ``batch`` (0, 1, 2, ...) and return them deduplicated.

        The output is that of ``remove_repeats``, with all previous batches counted as earlier documents.
        """
        levels = {
            batches: self._level(batches).read() for batches in self.levels(batch)
        }
        new_records_df = _sample_records(
            docs.filter(F.col("doc_id").isNotNull()).select(as_bytes("text")),
            self._layout,
        )
        candidates_df = (
            self._rivals(reduce(DataFrame.union, levels.values()), new_records_df, docs)
            if levels
            else None
        )
        deduped_df = remove_repeats(docs, self._layout.match, candidates_df)
        target_level = self.levels(batch + 1)[-1]
        if not self._level(target_level).exists():
            merged_df = reduce(
                DataFrame.union,
                (
                    levels[batches]
                    for batches in levels
                    if batches.start in target_level
                ),
                new_records_df,
            )
            self._level(target_level).replace(merged_df.distinct().orderBy("record"))
        return deduped_df

    @staticmethod
    def levels(n_batches: int) -> list[range]:
        """Return the batch range of each active level, largest first. Other levels' directories are safe to delete."""
        sizes = [
            1 << bit
            for bit in reversed(range(n_batches.bit_length()))
            if n_batches >> bit & 1
        ]
        return [
            range(sum(sizes[:index]), sum(sizes[: index + 1]))
            for index in range(len(sizes))
        ]

    def _level(self, batches: range) -> Table:
        return Table(self._spark, f"{self._path}/batches-{batches[0]}-to-{batches[-1]}")

    def _rivals(
        self, index_df: DataFrame, new_records_df: DataFrame, docs: DataFrame
    ) -> DataFrame:
        """Prefilter ``index_df`` to the records that may share an anchor with ``new_records_df``."""
        (total_bytes,) = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
        estimated_anchors = total_bytes // self._layout.bytes_per_suffix
        return materialize(
            prefilter_by_key_hash(
                index_df,
                new_records_df,
                _hash_anchors,
                estimated_anchors,
                self._filter_bytes,
            )
        )


def _hash_anchors(records: pa.RecordBatch) -> np.ndarray:
    record_bytes = Texts.of(records["record"])
    return hash_rows(
        record_bytes.data[record_bytes.offsets[:-1, None] + np.arange(ANCHOR_BYTES)]
    )


def _sample_records(texts_df: DataFrame, layout: RecordLayout) -> DataFrame:
    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for records, _, _ in layout.sample(Texts.of(batch["text"])):
                yield pa.record_batch(
                    {"record": to_record_column(records).cast(pa.binary())}
                )

    return texts_df.select("text").mapInArrow(extract_records, "record binary")


def _find_hot_anchors(
    texts_df: DataFrame,
    index_df: DataFrame | None,
    layout: RecordLayout,
    max_records: float,
) -> np.ndarray:
    """Return the anchors estimated to have more than ``max_records`` distinct records.

    Identical records are counted once because they are deduplicated during the shuffle.
    """
    records_df = _sample_records(
        texts_df.filter(F.xxhash64("doc", "variant") % _INSPECTED_ONE_IN == 0), layout
    )
    if index_df is not None:
        records_df = records_df.union(
            index_df.filter(F.xxhash64("record") % _INSPECTED_ONE_IN == 0)
        )
    anchors_df = records_df.select(
        F.substring("record", 1, ANCHOR_BYTES).alias("anchor"), F.hash("record")
    )
    counts_df = anchors_df.distinct().groupBy("anchor").count()
    hot_anchors_df = counts_df.filter(
        F.col("count") * _INSPECTED_ONE_IN > max_records
    ).orderBy(F.desc("count"), "anchor")
    return Texts.of(
        hot_anchors_df.limit(_MAX_HOT_ANCHORS).toArrow()["anchor"]
    ).data.reshape(-1, ANCHOR_BYTES)


def _find_repeated_spans(
    texts_df: DataFrame,
    index_df: DataFrame | None,
    layout: RecordLayout,
    sharding: Sharding,
) -> DataFrame:
    sharding_bc = BroadcastModel(texts_df.sparkSession, sharding)

    def build_text_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for records, rows, positions in layout.sample(Texts.of(batch["text"])):
                yield build_entry_table(
                    records,
                    batch["doc"].take(rows),
                    batch["variant"].take(rows),
                    1,
                    positions,
                )

    def build_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            records = Texts.of(batch["record"]).data.reshape(-1, layout.width)
            sentinel_ids = np.full(len(batch), INDEXED)
            yield build_entry_table(records, sentinel_ids, sentinel_ids, 0, np.empty(0))

    def group_by_task(blocks_df: DataFrame) -> GroupedData:
        return blocks_df.repartition(sharding.shards, "task").groupBy("task")

    def add_shuffle_stage(blocks_df: DataFrame, group_size: int) -> DataFrame:
        return group_by_task(blocks_df).applyInArrow(
            lambda blocks: sharding_bc.load().forward(blocks, group_size),
            SHUFFLE_BLOCK_SCHEMA,
        )

    sorted_df = texts_df.sortWithinPartitions("doc", "variant")
    blocks_df = sorted_df.mapInArrow(
        lambda batches: sharding_bc.load().send(build_text_entries(batches)),
        SHUFFLE_BLOCK_SCHEMA,
    )
    if index_df is not None:
        blocks_df = blocks_df.union(
            index_df.mapInArrow(
                lambda batches: sharding_bc.load().send(build_index_entries(batches)),
                SHUFFLE_BLOCK_SCHEMA,
            )
        )
    routed_df = reduce(add_shuffle_stage, sharding.spreads[1:], blocks_df)
    return group_by_task(routed_df).applyInArrow(
        lambda blocks: sharding_bc.load().search(blocks), SPAN_SCHEMA
    )


def _remove_repeated_spans(column: pa.Array, spans: pa.ListArray) -> dict:
    texts = Texts.of(column)
    row_bases = np.repeat(
        np.arange(len(texts)) << 32, spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_spans(
        *(row_bases + bound.to_numpy() for bound in spans.flatten().flatten())
    )
    offsets, starts, ends = (
        row_indices_to_offsets(starts >> 32, len(texts)),
        starts.astype(np.int32),
        ends.astype(np.int32),
    )
    row_slices = map(slice, offsets[:-1], offsets[1:])
    return {
        "rest": [
            replace_spans(texts[row], starts[spans], ends[spans])
            for row, spans in enumerate(row_slices)
        ],
        "removed": to_list_array(offsets, to_struct_array(start=starts, end=ends)),
    }
