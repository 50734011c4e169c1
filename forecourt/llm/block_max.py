"""Exact top-k search over a block-max inverted index (Ding and Suel, 2011).

Examples are split into blocks, and each posting list stores its maximum weight per block. This gives an
upper bound on the score of any example in a block. A query scans blocks in descending order of bound and
terminates early once no remaining block can enter its top k. Each step is vectorised over a batch of queries.
"""

import numpy as np

from forecourt.llm.arrays import (
    row_indices_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    slice_by_size,
)
from forecourt.llm.examples import SparseRows

# Fixed-point scale for ranking dot products, so that floating-point error does not reorder ties.
_RESOLUTION = 1 << 36
_BOUND_CELLS = 1 << 22


class BlockMaxIndex:
    """Block-max inverted index over sparse rows with positive weights."""

    def __init__(self, examples: SparseRows, term_count: int, block_size: int = 64):
        self._size = examples.row_count
        self._block_size = block_size
        rows = offsets_to_row_indices(examples.offsets)
        # Cluster examples by their highest-weight term to tighten the upper bounds.
        nonempty_rows = np.flatnonzero(np.diff(examples.offsets))
        top_entries = np.lexsort((-examples.values, rows))[
            examples.offsets[nonempty_rows]
        ]
        order = nonempty_rows[
            np.lexsort((examples.values[top_entries], examples.terms[top_entries]))
        ]
        self._examples = np.pad(order, (0, -len(order) % block_size)).reshape(
            -1, block_size
        )
        position = np.zeros(self._size, np.int64)
        position[order] = np.arange(len(order))

        block, slot = np.divmod(position[rows], block_size)
        cells = examples.terms.astype(np.int64) * len(self._examples) + block
        cell_order = np.argsort(cells)
        self._slots = slot[cell_order]
        self._weights = examples.values[cell_order]
        self._postings = row_indices_to_offsets(cells, term_count * len(self._examples))
        self._maxima = np.zeros((term_count, len(self._examples)))
        np.maximum.at(self._maxima.reshape(-1), cells, examples.values)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of each query's top ``k`` examples, highest score first.

        Ties go to the lower index. If fewer than ``k`` examples share a term with the query, the result
        is padded with index -1 and score 0.
        """
        top_keys = np.zeros((queries.row_count, k), np.int64)
        for batch in slice_by_size(
            np.diff(queries.offsets), _BOUND_CELLS // max(self._examples.shape)
        ):
            rows = batch.start + np.flatnonzero(
                np.diff(queries.offsets[batch.start : batch.stop + 1])
            )
            top_keys[rows] = self._search(queries, rows, k)
        scores, reverse_indices = np.divmod(top_keys, max(self._size, 1))
        return (
            np.where(scores > 0, self._size - 1 - reverse_indices, -1),
            scores / _RESOLUTION,
        )

    def _search(self, queries: SparseRows, rows: np.ndarray, k: int) -> np.ndarray:
        """Return the sort keys of the top ``k`` examples for the queries in ``rows``, which must be non-empty."""
        lengths = np.diff(queries.offsets)[rows]
        entries = concat_ranges(queries.offsets[rows], lengths)
        contributions = (
            self._maxima[queries.terms[entries]] * queries.values[entries, None]
        )
        upper_bounds = np.ceil(
            np.add.reduceat(contributions, np.cumsum(lengths) - lengths) * _RESOLUTION
        )
        top_keys = np.zeros((len(rows), k), np.int64)
        active = np.arange(len(rows))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            active = active[
                upper_bounds[active, blocks[active]]
                >= np.maximum(top_keys[active, 0] // self._size, 1)
            ]
            if not len(active):
                break
            block_keys = self._rank_blocks(queries, rows[active], blocks[active])
            top_keys[active] = np.sort(np.hstack([top_keys[active], block_keys]))[
                :, -k:
            ]
        return top_keys[:, ::-1]

    def _rank_blocks(
        self, queries: SparseRows, rows: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Score one block per query. Return sort keys that order by dot product and break ties by example index."""
        lengths = queries.offsets[rows + 1] - queries.offsets[rows]
        entries = concat_ranges(queries.offsets[rows], lengths)
        query_indices = np.repeat(np.arange(len(rows)), lengths)
        cells = (
            queries.terms[entries].astype(np.int64) * len(self._examples)
            + blocks[query_indices]
        )
        counts = self._postings[cells + 1] - self._postings[cells]
        postings = concat_ranges(self._postings[cells], counts)
        scores = np.bincount(
            np.repeat(query_indices, counts) * self._block_size + self._slots[postings],
            np.repeat(queries.values[entries], counts) * self._weights[postings],
            len(rows) * self._block_size,
        )
        quantised_scores = (
            np.rint(scores * _RESOLUTION).astype(np.int64).reshape(len(rows), -1)
        )
        return quantised_scores * self._size + self._size - 1 - self._examples[blocks]
