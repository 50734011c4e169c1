"""Score documents by their code length in bits under a context-tree language model trained on the corpus.

N-grams and words are counted over all documents without pruning, so the model grows with the corpus.
For scoring, the most frequent entries are broadcast, up to a fixed limit, and the rest are joined.
This keeps hot keys out of the join and avoids skew. Texts are not shuffled.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import context_tree
from forecourt.llm.arrays import to_list_array, is_run_start
from forecourt.llm.frames import as_bytes, with_arrow_columns
from forecourt.llm.texts import WHITESPACE, Texts, iter_block_slices
from forecourt.session import materialize

# Maps texts to one integer key per unit (n-gram or token), plus offsets. Every text has at least one unit.
_UnitExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

_END_TOKEN = 0
_KEYS_PER_FLUSH = 2_000_000


def score_language_model(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    broadcast_entries: int = 1_000_000,
) -> DataFrame:
    """Score all ``docs`` (``doc_id``, ``text``) using models trained on the rows that are not ``held_out``.

    A to Z are lowercased. ``depth`` is the maximum context length in bytes. The model does not adapt
    within a document. Other input columns are ignored. Returns one row per input row, with:

    - ``doc_id`` and ``held_out``, where null is treated as false;
    - ``score``: the log10 probability of the text's bytes and end marker, and ``bits_per_byte``, their
      average code length;
    - ``base_score``: the log10 probability of the text's ``n_tokens`` tokens under a unigram model with
      add-one smoothing. Tokens are words split on ASCII whitespace and identified by hash, plus one end
      token. ``n_known`` of them occur in the training data, which has ``train_tokens`` tokens in total.

    A null text is treated as empty and scored on its end marker alone. Long texts are not truncated.
    Duplicate rows each count in training and get identical scores. With no training data, every byte
    costs eight bits. An empty input produces an empty result.
    """
    if depth not in context_tree.DEPTHS:
        raise ValueError(f"depth must be in {context_tree.DEPTHS}, not {depth}")
    texts = docs.select(
        "doc_id", as_bytes("text"), held_out.eqNullSafe(True).alias("held_out")
    )
    extract_grams = partial(context_tree.grams, depth=depth)
    tree = materialize(
        context_tree.compute_log_probabilities(_count_keys(texts, extract_grams), depth)
    )

    token_counts = _count_keys(texts, _extract_token_keys)
    train_tokens, vocab_size = token_counts.agg(
        F.zeroifnull(F.sum("trained")), F.count_if(token_counts.trained > 0)
    ).first()
    unigram = token_counts.select(
        "key",
        "seen",
        F.log10((token_counts.trained + 1) / (train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (token_counts.trained > 0).cast("double").alias("n_known"),
    )
    gram_lookup = _FrequentKeyLookup(tree, broadcast_entries)
    token_lookup = _FrequentKeyLookup(unigram, broadcast_entries)

    def score_block(column: pa.Array) -> dict:
        lowercased = Texts.of(column).lowered()
        (gram_keys, gram_offsets), (token_keys, token_offsets) = extract_grams(
            lowercased
        ), _extract_token_keys(lowercased)
        sizes = {"n_grams": np.diff(gram_offsets), "n_tokens": np.diff(token_offsets)}
        gram_sums = gram_lookup.sums(gram_keys, gram_offsets, "rare_grams")
        return (
            sizes
            | gram_sums
            | token_lookup.sums(token_keys, token_offsets, "rare_tokens")
        )

    schema = (
        "n_grams long, n_tokens long, log_probability double, base_score double, n_known double, "
        "rare_grams array<long>, rare_tokens array<long>"
    )
    scored = with_arrow_columns(texts, score_block, schema, F.col("text")).drop("text")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    joined = scored.join(_sum_rare_values(scored, "rare_grams", tree), "row", "left")
    joined = joined.join(
        _sum_rare_values(scored, "rare_tokens", unigram), "row", "left"
    )

    def add_rare_sum(name: str) -> Column:
        return F.col(name) + F.zeroifnull(f"rare_{name}")

    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        add_rare_sum("n_known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        add_rare_sum("base_score").alias("base_score"),
        add_rare_sum("log_probability").alias("score"),
        (-add_rare_sum("log_probability") * math.log2(10) / F.col("n_grams")).alias(
            "bits_per_byte"
        ),
    )


def _extract_token_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words(WHITESPACE)
    keys = np.insert(words.hashes().view(np.int64) >> 1, words.offsets[1:], _END_TOKEN)
    return keys, words.offsets + np.arange(len(words.offsets))


def _count_keys(texts: DataFrame, extract_keys: _UnitExtractor) -> DataFrame:
    """Count each ``key`` in all texts (``seen``) and in training texts (``trained``), with map-side aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                keys, offsets = extract_keys(Texts.of(batch["text"][block]).lowered())
                held_out = np.repeat(
                    batch["held_out"][block].to_numpy(zero_copy_only=False),
                    np.diff(offsets),
                )
                partial_counts.append(
                    np.unique(keys << 1 | held_out, return_counts=True)
                )
                if sum(len(counts) for _, counts in partial_counts) > _KEYS_PER_FLUSH:
                    yield _merge_counts(partial_counts)
                    partial_counts = []
        if partial_counts:
            yield _merge_counts(partial_counts)

    counts = texts.select("text", "held_out").mapInArrow(
        count_partition, "key long, seen long, trained long"
    )
    return materialize(
        counts.groupBy("key").agg(
            F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
        )
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Sum partial counts by key. The lowest bit of each input key is its held-out flag."""
    packed_keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(packed_keys)
    packed_keys = packed_keys[order]
    counts = counts[order]
    starts = np.flatnonzero(is_run_start(packed_keys >> 1))
    total_counts = np.add.reduceat(counts, starts)
    train_counts = np.add.reduceat(counts * (~packed_keys & 1), starts)
    return pa.record_batch(
        {"key": packed_keys[starts] >> 1, "seen": total_counts, "trained": train_counts}
    )


def _value_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name not in ("key", "seen")]


class _FrequentKeyLookup:
    """In-memory lookup by ``key`` for at most ``limit`` of a table's most frequent entries, ranked by ``seen``."""

    def __init__(self, table: DataFrame, limit: int):
        frequency_bucket = F.floor(4 * F.log2("seen"))
        histogram = np.array(
            sorted(table.groupBy(frequency_bucket).count().collect(), reverse=True)
        ).reshape(-1, 2)
        top_buckets = histogram[np.cumsum(histogram[:, 1]) <= limit, 0]
        entries = (
            table.where(frequency_bucket.isin(top_buckets.tolist()))
            .drop("seen")
            .toArrow()
        )
        self._keys = entries["key"].to_numpy()
        self._values = {
            name: np.append(entries[name].to_numpy(), 0.0)
            for name in _value_columns(table)
        }

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._keys)

    def sums(self, keys: np.ndarray, offsets: np.ndarray, missing_col: str) -> dict:
        """Sum each row's values for keys found in the lookup, and return its other keys under ``missing_col``."""
        positions = self._index.get_indexer(keys)
        missing = np.flatnonzero(positions < 0)
        sums = {
            name: np.add.reduceat(values[positions], offsets[:-1])
            for name, values in self._values.items()
        }
        return sums | {
            missing_col: to_list_array(np.searchsorted(missing, offsets), keys[missing])
        }


def _sum_rare_values(scored: DataFrame, keys: str, table: DataFrame) -> DataFrame:
    matched = scored.select("row", F.explode(keys).alias("key")).join(table, "key")
    return matched.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _value_columns(table))
    )
