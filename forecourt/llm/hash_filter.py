"""A single-hash Bloom filter of bounded size, used to rule out keys that are absent from a table."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import BroadcastModel

_BITS_PER_KEY = 32
_WORD_BITS = 64

# Maps a record batch to the unsigned 64-bit hash of each row's key.
Hasher = Callable[[pa.RecordBatch], np.ndarray]


def prefilter_by_key_hash(
    df: DataFrame, lookup_df: DataFrame, hasher: Hasher, keys: int, max_bytes: int
) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``lookup_df``, with a false positive rate of about 1/32.

    ``keys`` is the estimated number of lookup keys. The filter is capped at ``max_bytes``; if the keys
    need more, the false positive rate rises. ``df`` is not shuffled.
    """
    word_count = max(1, min(keys * _BITS_PER_KEY, 8 * max_bytes) // _WORD_BITS)

    def locate_bits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        word_idx, bit_idx = np.divmod(
            (hasher(batch) % (word_count * _WORD_BITS)).astype(np.int64), _WORD_BITS
        )
        return word_idx, 1 << bit_idx

    def build_partition_bitmap(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_bitmap = np.zeros(word_count, np.int64)
        for batch in batches:
            np.bitwise_or.at(local_bitmap, *locate_bits(batch))
        yield pa.record_batch(
            {
                "word": np.flatnonzero(local_bitmap),
                "bits": local_bitmap[local_bitmap != 0],
            }
        )

    merged_words = (
        lookup_df.mapInArrow(build_partition_bitmap, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bitmap = np.zeros(word_count, np.int64)
    np.put(bitmap, *(column.to_numpy() for column in merged_words.columns))
    broadcast_bitmap = BroadcastModel(df.sparkSession, bitmap)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_bitmap = broadcast_bitmap.load()
        for batch in batches:
            word_idx, bit_mask = locate_bits(batch)
            yield batch.filter(local_bitmap[word_idx] & bit_mask != 0)

    return df.mapInArrow(filter_partition, df.schema)
