"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, computed from counts.

Each byte is decomposed into eight binary decisions, each with its own context tree whose levels are the
preceding bytes. A node mixes its Krichevsky-Trofimov (KT) estimate with its children's prediction, weighted by
their likelihoods on the training data. The weights depend on counts, not order, so the tree can be built in parallel.

An n-gram is packed into an integer: the context, most recent byte highest, then the next byte in the low eight bits.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import sliding_uint64, lengths_to_offsets, concat_ranges
from forecourt.llm.frames import BroadcastModel, apply_to_groups
from forecourt.llm.texts import Texts
from forecourt.operators.keyed import get_shuffle_partitions

# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text marker.
BOUNDARY = 0xFF
DEPTHS = range(2, 5)

_BITS = 8
_SUBTREE_DEPTH = 2
_GRAMS_PER_SHARD = 100_000
_SHARE_COLUMNS = [f"share_{bit}" for bit in range(_BITS)]


def grams(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for every byte and end-of-text marker, along with per-text offsets."""
    padded = np.insert(texts.data, np.repeat(texts.offsets, depth), BOUNDARY)
    lengths = np.diff(texts.offsets) + 1
    windows = sliding_uint64(padded).view(np.int64)[
        concat_ranges(texts.offsets[:-1] + depth * np.arange(len(texts)), lengths)
    ]
    return (
        windows & (1 << 8 * depth) - 1
    ) << 8 | windows >> 8 * depth & 0xFF, lengths_to_offsets(lengths)


def compute_log_probabilities(counts_df: DataFrame, depth: int) -> DataFrame:
    """Compute the base-10 ``log_probability`` of each n-gram ``key`` from ``trained`` counts, preserving ``seen``.

    The subtree under each two-byte context is weighted in a single task; the alphabet bounds its size.
    The top two levels have at most 65,536 n-grams. Their weights are computed on the driver from the
    subtree summaries, then broadcast back to the tasks.
    """
    spark = counts_df.sparkSession
    num_shards = max(
        get_shuffle_partitions(counts_df), counts_df.count() // _GRAMS_PER_SHARD
    )
    subtree_key = F.shiftright("key", 8 * (depth - _SUBTREE_DEPTH + 1))
    sharded_df = counts_df.withColumn(
        "shard", F.pmod(F.xxhash64(subtree_key), F.lit(num_shards))
    )

    def compute_subtree_weights(shard: pa.Table) -> tuple[np.ndarray, _WeightedLevels]:
        keys = shard["key"].to_numpy()
        subtree_weights = _compute_level_weights(
            keys, shard["trained"].to_numpy(), levels=depth - _SUBTREE_DEPTH + 1
        )
        return keys >> 8 * depth << 8 | keys & 0xFF, subtree_weights

    def summarise_shard(shard: pa.Table) -> pa.Table:
        top_keys, subtree_weights = compute_subtree_weights(shard)
        keys, key_indices = np.unique(top_keys, return_inverse=True)
        sums = [
            np.bincount(key_indices, values)
            for values in (shard["trained"].to_numpy(), *subtree_weights.share)
        ]
        return pa.table([keys, *sums], ["key", "trained", *_SHARE_COLUMNS])

    summary_schema = ", ".join(
        ["key long", *(f"{name} double" for name in ("trained", *_SHARE_COLUMNS))]
    )
    summary_df = (
        apply_to_groups(sharded_df, ["shard"], summarise_shard, summary_schema)
        .groupBy("key")
        .sum("trained", *_SHARE_COLUMNS)
    )
    top_keys, train_counts, *log_prob_shares = (
        column.to_numpy() for column in summary_df.toArrow().sort_by("key").columns
    )
    top_broadcast = BroadcastModel(
        spark,
        (
            top_keys,
            _compute_level_weights(
                top_keys,
                train_counts,
                levels=_SUBTREE_DEPTH,
                below=np.array(log_prob_shares),
            ),
        ),
    )

    def predict(shard: pa.Table) -> pa.Table:
        all_top_keys, top_weights = top_broadcast.load()
        shard_top_keys, subtree_weights = compute_subtree_weights(shard)
        parent_indices = np.searchsorted(all_top_keys, shard_top_keys)
        bit_probs = (
            top_weights.own[:, parent_indices]
            + top_weights.passed[:, parent_indices] * subtree_weights.own
        )
        return shard.select(["key", "seen"]).append_column(
            "log_probability", pa.array(np.log10(bit_probs).sum(axis=0))
        )

    return apply_to_groups(
        sharded_df, ["shard"], predict, "key long, seen long, log_probability double"
    )


class _WeightedLevels(NamedTuple):
    """Mixture terms for a range of tree levels, with one row per bit and one column per n-gram.

    A bit's probability is ``own + passed * p``, where ``p`` is the prediction of the deeper levels. Summing
    ``share`` over the n-grams of a node at the highest level gives the log of that node's weighted probability.
    """

    own: np.ndarray
    passed: np.ndarray
    share: np.ndarray


def _compute_level_weights(
    keys: np.ndarray, counts: np.ndarray, levels: int, below: np.ndarray | None = None
) -> _WeightedLevels:
    """Compute mixture terms for ``levels`` tree levels, bottom-up from the n-grams' full context.

    ``below`` holds the log-probability shares of the deeper levels. If omitted, the first level is the leaf level.
    """
    partial_prob = np.zeros((_BITS, len(keys)))
    residual_weight = np.ones((_BITS, len(keys)))
    log_prob_shares = np.zeros_like(partial_prob) if below is None else below.copy()
    for level in range(levels):
        for bit in range(_BITS):
            bit_prefix = (keys & 0xFF) >> _BITS - bit
            bit_value = keys >> _BITS - 1 - bit & 1
            _, node, node_sizes = np.unique(
                keys >> 8 * level + 8 << 8 | bit_prefix,
                return_inverse=True,
                return_counts=True,
            )
            bit_counts = np.bincount(
                2 * node + bit_value, counts, 2 * len(node_sizes)
            ).reshape(-1, 2)
            total = bit_counts.sum(axis=1)
            kt_log_prob = (
                _log_gamma(bit_counts + 0.5).sum(axis=1)
                - _log_gamma(total + 1)
                - math.log(math.pi)
            )
            if level == 0 and below is None:
                weighted_log_prob, weight = kt_log_prob, 1.0
            else:
                weighted_log_prob = np.logaddexp(
                    kt_log_prob, np.bincount(node, log_prob_shares[bit])
                ) - math.log(2)
                weight = np.minimum(np.exp(kt_log_prob - weighted_log_prob) / 2, 1)[
                    node
                ]
            partial_prob[bit] = (
                weight * (bit_counts[node, bit_value] + 0.5) / (total[node] + 1)
                + (1 - weight) * partial_prob[bit]
            )
            residual_weight[bit] *= 1 - weight
            log_prob_shares[bit] = (weighted_log_prob / node_sizes)[node]
    return _WeightedLevels(partial_prob, residual_weight, log_prob_shares)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse].reshape(
        values.shape
    )
