"""Count tokens per field or section by encoding the whole document once.

Tokens can cross boundaries, so encoding each part separately gives different tokens from those a
model will see. Instead, each token of the full text is mapped to its character span and range-joined
to the section spans. An attribution rule assigns tokens that overlap multiple sections.
"""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_struct_array,
)
from forecourt.llm.frames import as_bytes, unused_column_name, with_arrow_columns
from forecourt.llm.texts import Texts

# Pre-tokenisation pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
ATTRIBUTION_RULES = ("largest", "first", "last")

_RESULT_SCHEMA = (
    "n_tokens long, n_crossing long, n_unattributed long, "
    "sections array<struct<start: int, end: int, n_tokens: int, n_crossing: int>>"
)


def split_sentences(text: str | Column) -> Column:
    """Split text after each line break and each space that follows ``.``, ``!`` or ``?``."""
    return F.split(text, r"(?<=\n|[.!?] )(?!\z)")


def attribute_tokens(
    docs: DataFrame,
    parts: Column,
    separator: str = "",
    rule: str = "largest",
    vocabulary: str | Path | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count the tokens of each document, and attribute each token to one of its ``parts``.

    ``parts`` is an array of strings, such as ``F.array("title", "body")`` or ``split_sentences("text")``;
    the document is the parts joined by ``separator``. A token that overlaps multiple parts is assigned to
    the one containing most of its characters (``largest``; ties go to the earlier part), or to the ``first``
    or ``last`` of them. A token covering only some bytes of a character counts as spanning that character.
    ``vocabulary`` is a file of BPE ranks, by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.

    Adds these columns, replacing any with the same names:

    - ``n_tokens``, of which ``n_crossing`` overlap multiple parts and ``n_unattributed`` overlap none
      because they fall entirely within separators;
    - ``sections``: each part's span in code points, its ``n_tokens``, and how many of those cross a
      boundary and were assigned by the rule (``n_crossing``).

    A null part is treated as empty and gets no separator. A null or empty array has no tokens or sections.
    Rows are processed independently regardless of length, and empty input returns an empty DataFrame.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    encoder = _Encoder(
        Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")),
        pattern,
    )

    def attribute_batch(documents: pa.Array, part_lengths: pa.ListArray) -> dict:
        starts, ends, token_offsets = encoder.spans(Texts.of(documents))
        layout = _SectionLayout(part_lengths, len(separator))
        section_indices, overlap_counts = _assign_tokens_to_sections(
            starts, ends, layout.starts, layout.ends, rule
        )
        document_starts = layout.document_starts[offsets_to_row_indices(layout.offsets)]
        sections = to_struct_array(
            start=layout.starts - document_starts,
            end=layout.ends - document_starts,
            n_tokens=np.bincount(
                section_indices[overlap_counts > 0], minlength=len(document_starts)
            ),
            n_crossing=np.bincount(
                section_indices[overlap_counts > 1], minlength=len(document_starts)
            ),
        )
        return {
            "n_tokens": np.diff(token_offsets),
            "n_crossing": np.diff(
                np.searchsorted(np.flatnonzero(overlap_counts > 1), token_offsets)
            ),
            "n_unattributed": np.diff(
                np.searchsorted(np.flatnonzero(overlap_counts == 0), token_offsets)
            ),
            "sections": to_list_array(layout.offsets, sections),
        }

    # Use a temporary column so that the parts expression is evaluated once for both inputs.
    parts_col = unused_column_name(docs)
    docs_with_parts = docs.withColumn(parts_col, F.transform(parts, F.make_valid_utf8))
    inputs = (
        as_bytes(F.concat_ws(separator, parts_col)),
        F.transform(parts_col, F.length),
    )
    return with_arrow_columns(
        docs_with_parts, attribute_batch, _RESULT_SCHEMA, *inputs
    ).drop(parts_col)


class _Encoder:
    def __init__(self, ranks_file: Path, pattern: str):
        lines = map(bytes.split, ranks_file.read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        self._characters = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._resumes_character = np.zeros(len(self._characters), bool)
        for token, rank in self._ranks.items():
            is_continuation_byte = [byte & 0xC0 == 0x80 for byte in token]
            self._characters[rank] = is_continuation_byte.count(False)
            self._resumes_character[rank] = any(is_continuation_byte[:1])

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "split",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _merges_only(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "whole", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's built-in splitter overflows its stack on a million consecutive spaces.
            words = regex.findall(self._pattern, text)
            return np.concatenate(
                [
                    self._merges_only.encode_to_numpy(word, disallowed_special=())
                    for word in words
                ]
            )

    def spans(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end character positions in the block, and per-text token offsets."""
        encoded = [self._encode(texts[row].decode()) for row in range(len(texts))]
        tokens = np.concatenate(encoded).astype(np.intp)
        char_counts = self._characters[tokens]
        ends = np.cumsum(char_counts)
        return (
            ends - char_counts - self._resumes_character[tokens],
            ends,
            lengths_to_offsets(list(map(len, encoded))),
        )


class _SectionLayout:
    """Character spans of each document's parts, relative to the start of the block."""

    def __init__(self, part_lengths: pa.ListArray, separator_length: int):
        self.offsets = lengths_to_offsets(
            part_lengths.value_lengths().fill_null(0).to_numpy()
        )
        flat_lengths = part_lengths.flatten()
        is_valid = flat_lengths.is_valid().to_numpy(zero_copy_only=False)
        lengths = flat_lengths.fill_null(0).to_numpy()
        valid_cumsum = lengths_to_offsets(is_valid)
        needs_separator = is_valid & (
            valid_cumsum[:-1]
            > valid_cumsum[self.offsets[offsets_to_row_indices(self.offsets)]]
        )
        char_offsets = lengths_to_offsets(lengths + separator_length * needs_separator)
        self.starts, self.ends, self.document_starts = (
            char_offsets[1:] - lengths,
            char_offsets[1:],
            char_offsets[self.offsets],
        )


def _assign_tokens_to_sections(
    starts: np.ndarray,
    ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Range-join sorted token spans to sorted sections. Return each token's section index and overlap count."""
    nonempty = np.flatnonzero(section_ends > section_starts)
    nonempty_starts = section_starts[nonempty]
    nonempty_ends = section_ends[nonempty]
    first_section = np.searchsorted(nonempty_ends, starts, "right")
    overlap_counts = np.searchsorted(nonempty_starts, ends, "left") - first_section
    assigned = (
        first_section + np.maximum(overlap_counts - 1, 0)
        if rule == "last"
        else first_section
    )
    if rule == "largest":
        crossing = np.flatnonzero(overlap_counts > 1)
        token_indices = np.repeat(crossing, overlap_counts[crossing])
        candidates = concat_ranges(first_section[crossing], overlap_counts[crossing])
        overlap_lengths = np.minimum(
            ends[token_indices], nonempty_ends[candidates]
        ) - np.maximum(starts[token_indices], nonempty_starts[candidates])
        assigned[crossing] = candidates[np.lexsort((-overlap_lengths, token_indices))][
            lengths_to_offsets(overlap_counts[crossing])[:-1]
        ]
    return np.append(nonempty, 0)[assigned], overlap_counts
