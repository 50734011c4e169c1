"""Store a block of texts in a contiguous byte array and tokenise it into words."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    window_hashes,
)

# Small enough to keep a block's intermediate arrays CPU cache-friendly.
BLOCK_BYTES = 1 << 20

# Word separators: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = re.sub(rb"[0-9A-Za-z]", b"", bytes(range(128)))


def iter_block_slices(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Slice a text or list column into blocks. Values are never split; an oversized one gets its own block."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return slice_by_size(lengths.fill_null(0).to_numpy(), block_bytes)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts with row offsets. Nulls are treated as empty strings."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(self, separators: bytes) -> "Words":
        """Split each text into words: maximal runs of bytes not in ``separators``."""
        raw = self.data.tobytes()
        is_word_byte = np.frombuffer(
            raw.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        packed = Texts(
            np.frombuffer(raw.translate(None, separators), np.uint8),
            lengths_to_offsets(ends - starts),
        )
        encoded = packed.to_arrow().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return Words(
            distinct,
            encoded.indices.to_numpy(),
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class Words:
    """A block's dictionary-encoded words (``distinct[codes]``), with byte spans from ``starts`` to ``ends``."""

    distinct: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def mapped(self, function: Callable[[bytes], int], dtype=np.int64) -> np.ndarray:
        """Map ``function`` over all words, calling it once per distinct word."""
        return np.fromiter(map(function, self.distinct), dtype, len(self.distinct))[
            self.codes
        ]

    def hashes(self) -> np.ndarray:
        return self.mapped(xxhash.xxh3_64_intdigest, np.uint64)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``length``-word shingle hashes and row offsets. A shorter, non-empty text yields one shingle."""
        word_hashes = self.hashes()
        word_counts = self.counts
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - length + 1, 1), 0
        )
        offsets = lengths_to_offsets(shingle_counts)
        hashes = window_hashes(
            np.pad(word_hashes, (0, length)),
            concat_ranges(self.offsets[:-1], shingle_counts),
            length,
        )
        for short_length in range(1, length):
            short_rows = np.flatnonzero(word_counts == short_length)
            hashes[offsets[short_rows]] = window_hashes(
                word_hashes, self.offsets[short_rows], short_length
            )
        return hashes, offsets


def replace_spans(text: AnyStr, starts, ends, replacement: AnyStr = b"") -> AnyStr:
    """Replace each span in ``text`` with ``replacement``. Spans must be sorted and non-overlapping."""
    return replacement.join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )
