"""A SentencePiece model compiled to weighted finite-state transducers over the tropical semiring.

    text ∘ character rules ∘ normaliser ∘ lexicon ∘ grammar ∘ byte fallback

The lexicon generates every segmentation of a text into pieces, the grammar weights each piece given the
previous one, and the shortest path is the encoding. Each transducer is stored as a few arrays and is
vectorised over all inputs in a block.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    is_run_start,
)
from forecourt.llm.character_rules import CharacterRules
from forecourt.llm.piece_model import SPACE, PieceType, PieceModel
from forecourt.llm.texts import Texts

_CODE_POINTS = 0x110000
_DEAD, _ROOT = 0, 1
_CACHE_SLOTS = 2_097_143


class _Arcs(NamedTuple):
    """Arcs of a lattice whose states are the positions between characters."""

    source: np.ndarray
    target: np.ndarray
    label: np.ndarray


class _Normaliser:
    """Deterministic, unweighted transducer that inserts word-start markers.

    Its states are start of text, between words and inside a word. Each arc reads a space or a non-space
    character and emits zero or more markers, followed by the character if it is not a space.
    """

    _START, _GAP, _WORD = range(3)

    def __init__(self, model: PieceModel):
        prefix = int(model.dummy_prefix)
        self._trims = model.squeeze_spaces
        # Per state: (next state after a space, markers emitted for a space, markers emitted before a non-space).
        if model.squeeze_spaces:
            arcs = [(self._START, 0, prefix), (self._GAP, 0, 1), (self._GAP, 0, 0)]
        else:
            arcs = [
                (self._GAP, prefix + 1, prefix),
                (self._GAP, 1, 0),
                (self._GAP, 1, 0),
            ]
        self._after_space, self._marks_for_space, self._marks_before_other = np.array(
            arcs, np.uint8
        ).T
        self._rules = (
            CharacterRules(model.character_rules) if model.character_rules else None
        )
        # Unless spaces are trimmed, a text keeps its dummy prefix even if the rules delete every character.
        self._marks_erased = model.dummy_prefix and not model.squeeze_spaces

    def apply(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalise the texts and return their code points and offsets."""
        if self._rules is None:
            return self._mark(column)
        texts = Texts.of(column)
        code_points, offsets = self._mark(self._rules.apply(texts).to_arrow())
        emptied_rows = np.flatnonzero(
            self._marks_erased & (np.diff(texts.offsets) > 0) & (np.diff(offsets) == 0)
        )
        shifts = np.searchsorted(emptied_rows, np.arange(len(offsets)))
        return (
            np.insert(code_points, offsets[emptied_rows], ord(SPACE)),
            offsets + shifts,
        )

    def _mark(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        column = column.cast(pa.string()).fill_null("")
        column = pc.utf8_rtrim(column, " " + SPACE) if self._trims else column
        code_points = np.frombuffer(
            Texts.of(column).data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        offsets = lengths_to_offsets(pc.utf8_length(column).to_numpy())
        spaces = np.flatnonzero(code_points == ord(" "))
        states = self._states(spaces, offsets)

        # Most arcs map one input symbol to one output symbol. The few others insert or drop markers.
        length_delta = self._marks_before_other.take(states).view(np.int8)
        length_delta[spaces] = self._marks_for_space[states[spaces]].view(np.int8) - 1
        output = code_points.copy()
        output[spaces] = ord(SPACE)
        added = np.flatnonzero(length_delta > 0)
        dropped = np.flatnonzero(length_delta < 0)
        output = np.insert(
            np.delete(output, dropped),
            added - np.searchsorted(dropped, added),
            ord(SPACE),
        )
        return output, offsets + np.searchsorted(added, offsets) - np.searchsorted(
            dropped, offsets
        )

    def _states(self, spaces: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state before each character.

        A non-space always transitions to the word state, and only the first space in a run can change the state.
        """
        states = np.full(offsets[-1] + 1, self._WORD, np.uint8)
        states[offsets] = self._START
        is_first_space = (np.diff(spaces, prepend=-2) > 1) | (
            states[spaces] == self._START
        )
        states[spaces + 1] = self._after_space[states[spaces[is_first_space]]][
            np.cumsum(is_first_space) - 1
        ]
        states[offsets] = self._START
        return states[:-1]


class _Lexicon:
    """Kleene closure of a trie that maps character sequences to pieces.

    Out-of-vocabulary characters get the label ``fallback``. The transition table uses row displacement
    compression: all states share one array, and each row is shifted until it fits into unused slots.
    """

    def __init__(self, pieces: dict[str, int], fallback: int):
        self.fallback = fallback
        # Number the characters of multi-character pieces first to keep the rows and the adjacency matrix narrow.
        joinable_chars = sorted(
            {character for piece in pieces if len(piece) > 1 for character in piece}
        )
        alphabet = dict.fromkeys(
            [*joinable_chars, *(piece for piece in pieces if len(piece) == 1)]
        )
        symbols = {character: symbol for symbol, character in enumerate(alphabet, 1)}
        self._symbols = np.zeros(_CODE_POINTS, np.int32)
        self._symbols[list(map(ord, symbols))] = list(symbols.values())
        self._adjacent = np.zeros((len(joinable_chars) + 2,) * 2, bool)

        states, transitions = {"": _ROOT}, {}
        for piece in pieces:
            for end, character in enumerate(piece, 1):
                if piece[:end] not in states:
                    states[piece[:end]] = len(states) + 1
                    transitions.setdefault(states[piece[: end - 1]], {})[
                        symbols[character]
                    ] = len(states)
                    if end > 1:
                        self._adjacent[symbols[piece[end - 2]], symbols[character]] = (
                            True
                        )
        self._labels = np.full(len(states) + 1, fallback, np.int32)
        self._labels[[states[piece] for piece in pieces]] = list(pieces.values())
        self._pack(transitions, len(symbols))

    def _pack(self, transitions: dict[int, dict[int, int]], symbol_count: int) -> None:
        self._bases = np.zeros(len(self._labels), np.int32)
        slots, base = {}, 0
        for state, row in transitions.items():
            while any(base + symbol in slots for symbol in row):
                base += 1
            self._bases[state] = base
            slots |= {base + symbol: (state, target) for symbol, target in row.items()}
        self._owners, self._targets = np.full(
            (2, base + symbol_count + 1), _DEAD, np.int32
        )
        self._owners[list(slots)], self._targets[list(slots)] = zip(
            *slots.values(), strict=True
        )

    def forced_states(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of positions every path must visit because no piece contains the character pair there."""
        width = len(self._adjacent)
        symbols = np.minimum(self._symbols.take(code_points), width - 1)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.take(symbols[:-1] * width + symbols[1:])
        return is_boundary

    def compose(self, code_points: np.ndarray, offsets: np.ndarray) -> _Arcs:
        """Build the lattice of all pieces that occur in the inputs."""
        symbols = self._symbols.take(code_points)
        limits = offsets[1:][offsets_to_row_indices(offsets)]
        source = np.arange(len(code_points))
        state = np.full(len(code_points), _ROOT)
        arcs, length = [], 0
        while length == 0 or len(source):
            slot = self._bases.take(state) + symbols[source + length]
            state = np.where(
                self._owners.take(slot) == state, self._targets.take(slot), _DEAD
            )
            length += 1
            label = self._labels.take(state)
            matches = np.flatnonzero((label != self.fallback) | (length == 1))
            arcs.append((source[matches], source[matches] + length, label[matches]))
            active = np.flatnonzero(
                (state != _DEAD) & (source + length < limits[source])
            )
            source, state = source[active], state[active]
        return _Arcs(*map(np.concatenate, zip(*arcs, strict=True)))


class _UnigramGrammar:
    """Single-state grammar. A piece's weight is its negative log probability; a fallback costs more than any piece."""

    def __init__(self, model: PieceModel, pieces: dict[str, int]):
        self._weights = -np.append(
            model.scores,
            min(model.scores[piece_id] for piece_id in pieces.values()) - 10,
        )

    def weights(self, _previous: np.ndarray, label: np.ndarray) -> np.ndarray:
        return self._weights[label]


class _MergeGrammar:
    """BPE grammar with one state per piece. A transition has weight 1 if BPE can output the pair, else infinity.

    BPE scores only rank the merges, so their sum is meaningless. However, a sequence of pieces is a
    valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023). Every
    text therefore has exactly one finite-weight path, which is its encoding.

    There are too many pairs to store, so each is checked on demand by replaying the merges that
    build the two pieces until a merge across their boundary takes priority.
    """

    def __init__(self, model: PieceModel, pieces: dict[str, int]):
        self._size = len(model.pieces) + 1
        ranks = {piece: -model.scores[piece_id] for piece, piece_id in pieces.items()}
        if not all(character in pieces for piece in pieces for character in piece):
            raise ValueError("Every character of a BPE piece must be a piece itself.")
        self._steps = max(map(len, pieces))
        # Per piece and merge step: the rank of the next merge, and the leftmost and rightmost sub-pieces.
        self._next_rank = np.full((self._size, self._steps), np.inf, np.float32)
        self._left_end, self._right_end = np.full(
            (2, self._size, self._steps), self._size - 1, np.int32
        )
        self._formed = np.arange(self._size) == self._size - 1
        pair_ranks = {self._size**2: np.inf}
        for piece, piece_id in pieces.items():
            self._record_merges(piece, pieces, ranks)
            pairs = (
                (pieces.get(piece[:split]), pieces.get(piece[split:]))
                for split in range(1, len(piece))
            )
            pair_ranks |= {
                a * self._size + b: -model.scores[piece_id]
                for a, b in pairs
                if None not in (a, b)
            }
        self._join_keys = np.array(sorted(pair_ranks))
        self._join_ranks = np.array(
            [pair_ranks[key] for key in sorted(pair_ranks)], np.float32
        )
        self._cache = None

    def _record_merges(
        self, piece: str, pieces: dict[str, int], ranks: dict[str, float]
    ) -> None:
        piece_id, parts = pieces[piece], list(piece)
        for step in range(len(piece)):
            self._left_end[piece_id, step], self._right_end[piece_id, step] = (
                pieces[parts[0]],
                pieces[parts[-1]],
            )
            candidates = (
                (ranks.get(parts[pos] + parts[pos + 1], np.inf), pos)
                for pos in range(len(parts) - 1)
            )
            rank, pos = min(candidates, default=(np.inf, 0))
            if rank == np.inf:
                break
            self._next_rank[piece_id, step] = rank
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        self._formed[piece_id] = len(parts) == 1

    def weights(self, previous: np.ndarray, label: np.ndarray) -> np.ndarray:
        if self._cache is None:
            self._cache = np.full(_CACHE_SLOTS, -1)
        pair_key = previous.astype(np.int64) * self._size + label
        slot = pair_key % _CACHE_SLOTS
        entries = self._cache[slot]
        misses = np.flatnonzero(entries >> 1 != pair_key)
        if len(misses):
            entries[misses] = pair_key[misses] << 1 | self._stay_apart(
                previous[misses], label[misses]
            )
            self._cache[slot[misses]] = entries[misses]
        return np.where(entries & 1, 1.0, np.inf)

    def _stay_apart(self, previous: np.ndarray, label: np.ndarray) -> np.ndarray:
        is_valid_pair = self._formed[previous] & self._formed[label]
        pending = np.flatnonzero(is_valid_pair)
        left = previous[pending] * self._steps
        right = label[pending] * self._steps
        while len(pending):
            pair_key = self._right_end.take(left).astype(
                np.int64
            ) * self._size + self._left_end.take(right)
            key_index = np.searchsorted(self._join_keys, pair_key)
            boundary_rank = np.where(
                self._join_keys[key_index] == pair_key,
                self._join_ranks[key_index],
                np.inf,
            )
            left_rank = self._next_rank.take(left)
            right_rank = self._next_rank.take(right)
            # Break rank ties in favour of the leftmost merge.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid_pair[pending[is_merged]] = False
            active = ~is_merged & (np.minimum(left_rank, right_rank) < np.inf)
            left = (left + (left_rank <= right_rank))[active]
            right = (right + (left_rank > right_rank))[active]
            pending = pending[active]
        return is_valid_pair


class _ByteFallback:
    """Encodes out-of-vocabulary characters as UTF-8 byte pieces, leaving other pieces unchanged."""

    def __init__(self, model: PieceModel, fallback: int):
        self._byte_ids = np.array(model.byte_ids(), np.int32)
        self._fallback = fallback

    def apply(
        self, path: _Arcs, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids along ``path`` and the offsets of each input's ids."""
        is_fallback = path.label == self._fallback
        unknown_chars = code_points[path.source[is_fallback]]
        widths = np.ones(len(is_fallback), np.int64)
        widths[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(path.label, widths)
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_fallback, widths)] = self._byte_ids[utf8_bytes]
        return ids, lengths_to_offsets(widths)[np.searchsorted(path.source, offsets)]

    def fuse(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input unchanged, since byte pieces are never collapsed."""
        return ids, offsets


class _UnknownFallback:
    """Encodes each run of out-of-vocabulary characters as one unknown piece, for models without byte fallback."""

    def __init__(self, model: PieceModel, fallback: int):
        (self._unknown,), self._fallback = (
            model.ids_of(PieceType.UNKNOWN).values(),
            fallback,
        )

    def apply(
        self, path: _Arcs, _code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.where(
            path.label == self._fallback, self._unknown, path.label
        ), np.searchsorted(path.source, offsets)

    def fuse(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids. Operates on whole texts because runs can span segments."""
        repeats = np.flatnonzero(
            (ids == self._unknown) & ~is_run_start(ids, offsets_to_row_indices(offsets))
        )
        return np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)


class PieceTransducer:
    """Encodes texts as piece ids."""

    def __init__(self, model: PieceModel):
        pieces = model.ids_of(PieceType.NORMAL)
        self._normaliser = _Normaliser(model)
        self._lexicon = _Lexicon(pieces, fallback=len(model.pieces))
        self._grammar = (_MergeGrammar if model.merges else _UnigramGrammar)(
            model, pieces
        )
        self._fallback = (_ByteFallback if model.byte_fallback else _UnknownFallback)(
            model, self._lexicon.fallback
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block of texts and return the piece ids and offsets.

        The lattice is split into segments, usually words, at the states that every path visits. Each
        distinct segment is encoded only once.
        """
        code_points, offsets = self._normaliser.apply(column)
        is_boundary = self._lexicon.forced_states(code_points)
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        segments = (
            Texts(code_points.view(np.uint8), splits * code_points.itemsize)
            .to_arrow()
            .dictionary_encode()
        )
        distinct = Texts.of(segments.dictionary)
        segment_indices = segments.indices.to_numpy().astype(np.intp)
        inputs = distinct.data.view(code_points.dtype)
        input_offsets = distinct.offsets // code_points.itemsize
        paths = self._shortest_paths(
            self._lexicon.compose(inputs, input_offsets), input_offsets
        )
        ids, id_offsets = self._fallback.apply(paths, inputs, input_offsets)
        counts = np.diff(id_offsets)[segment_indices]
        text_offsets = lengths_to_offsets(counts)[np.searchsorted(splits, offsets)]
        return self._fallback.fuse(
            ids[concat_ranges(id_offsets[segment_indices], counts)], text_offsets
        )

    def _shortest_paths(self, arcs: _Arcs, offsets: np.ndarray) -> _Arcs:
        """Run the Viterbi algorithm on all inputs, batching arcs that end at the same depth.

        One survivor path per position is enough: the unigram grammar has a single state, and the merge
        grammar reaches each position in only one state.
        """
        input_starts = offsets[:-1][offsets_to_row_indices(offsets)][arcs.source]
        depth = arcs.target - input_starts
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        source, target, label = (column[order] for column in arcs)
        # No arc targets position 0, so it serves as the initial state of every input.
        state = np.where(source == input_starts[order], 0, source)
        distance = np.append(0.0, np.full(offsets[-1], np.inf))
        last_label = np.full(len(distance), self._lexicon.fallback, np.int32)
        best_arc = np.zeros(len(distance), np.int64)
        layer_offsets = np.cumsum(np.bincount(depth)).tolist()
        for layer in map(slice, layer_offsets[:-1], layer_offsets[1:]):
            path_cost = distance[state[layer]] + self._grammar.weights(
                last_label[state[layer]], label[layer]
            )
            np.minimum.at(distance, target[layer], path_cost)
            best = layer.start + np.flatnonzero(path_cost == distance[target[layer]])
            best_arc[target[best]], last_label[target[best]] = best, label[best]

        visited = np.zeros(len(distance), bool)
        position = offsets[1:]
        while len(position := position[position > 0]):
            visited[position] = True
            position = state[best_arc[position]]
        path_arcs = best_arc[visited]
        return _Arcs(source[path_arcs], target[path_arcs], label[path_arcs])


class InverseTransducer:
    """Decodes piece ids to texts. Each id has exactly one output, so there is only one path."""

    def __init__(self, model: PieceModel):
        outputs = [b""] * len(model.pieces)
        for piece, piece_id in model.ids_of(PieceType.NORMAL).items():
            outputs[piece_id] = piece.replace(SPACE, " ").encode()
        self._strips_prefix = np.array(
            [model.dummy_prefix and output[:1] == b" " for output in outputs]
        )
        for byte, piece_id in enumerate(
            model.byte_ids() if model.byte_fallback else []
        ):
            outputs[piece_id] = bytes([byte])
        (self._unknown,) = model.ids_of(PieceType.UNKNOWN).values()
        outputs[self._unknown] = " ⁇ ".encode()
        self._outputs = pa.array(
            outputs + [output[1:] for output in outputs], pa.large_binary()
        )
        self._silent = np.array([not output for output in outputs])

    def decode(self, column: pa.ListArray) -> pa.BinaryArray:
        ids = column.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._silent)), ids, self._unknown)
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        empty_positions = np.flatnonzero(self._silent.take(ids))
        ids = np.delete(ids, empty_positions)
        offsets = offsets - np.searchsorted(empty_positions, offsets)
        row_starts = offsets[:-1][np.diff(offsets) > 0]
        ids[row_starts] += len(self._silent) * self._strips_prefix[ids[row_starts]]
        decoded = Texts.of(self._outputs.take(ids))
        return Texts(decoded.data, decoded.offsets[offsets]).to_arrow()
