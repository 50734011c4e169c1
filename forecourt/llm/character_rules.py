"""Apply a SentencePiece model's character normalisation rules, such as NFKC, as a transducer.

The model stores the rules precompiled: the trie size in bytes, a double-array trie of 32-bit units
(Aoe, 1989), and the null-terminated replacement strings that its leaves point to.
"""

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges
from forecourt.llm.texts import Texts

# Bit fields of a double-array trie unit.
_LABEL = 0x800000FF
_VALUE = 0x7FFFFFFF
_HAS_LEAF = 0x100
_FAR_BASE = 0x200
_BASE_SHIFT = 10


class CharacterRules:
    """Text normaliser that uses leftmost-longest rule matching. Unmatched characters are left unchanged."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        base_offsets = (
            self._units >> _BASE_SHIFT << np.where(self._units & _FAR_BASE, 8, 0)
        )
        self._bases = np.arange(len(base_offsets)) ^ base_offsets
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: Texts) -> Texts:
        starts, ends, replacement_starts = _drop_overlapping_matches(
            self._longest_matches(texts)
        )
        lengths = (
            self._replacement_ends[
                np.searchsorted(self._replacement_ends, replacement_starts)
            ]
            - replacement_starts
        )
        removed = lengths_to_offsets(ends - starts)
        added = lengths_to_offsets(lengths)
        unmatched = np.delete(texts.data, concat_ranges(starts, ends - starts))
        data = np.insert(
            unmatched,
            np.repeat(starts - removed[:-1], lengths),
            self._replacements[concat_ranges(replacement_starts, lengths)],
        )
        return Texts(
            data,
            texts.offsets + (added - removed)[np.searchsorted(starts, texts.offsets)],
        )

    def _longest_matches(self, texts: Texts) -> np.ndarray:
        """Return the start, end and replacement offset of the longest match at each position.

        The trie traversal is vectorised over all positions.
        """
        ends, replacement_starts = np.zeros((2, len(texts.data)), np.int64)
        text_ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
        positions = np.arange(len(ends))
        state = np.zeros_like(ends)
        length = 0
        while len(positions):
            byte = texts.data[positions + length]
            state = self._bases[state] ^ byte
            has_transition = self._units[state] & _LABEL == byte
            positions = positions[has_transition]
            state = state[has_transition]
            length = length + 1
            is_match = self._units[state] & _HAS_LEAF > 0
            ends[positions[is_match]] = positions[is_match] + length
            replacement_starts[positions[is_match]] = (
                self._units[self._bases[state[is_match]]] & _VALUE
            )
            has_next_byte = positions + length < text_ends[positions]
            positions = positions[has_next_byte]
            state = state[has_next_byte]
        starts = np.flatnonzero(ends)
        return np.stack([starts, ends[starts], replacement_starts[starts]])


def _drop_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Drop matches that start inside an earlier selected match. Overlaps are rare, so the loop is short."""
    starts, ends, _ = matches
    next_disjoint = np.searchsorted(starts, ends)
    is_selected = np.ones(len(starts), bool)
    for match_index in np.flatnonzero(next_disjoint > np.arange(len(starts)) + 1):
        if is_selected[match_index]:
            is_selected[match_index + 1 : next_disjoint[match_index]] = False
    return matches[:, is_selected]
