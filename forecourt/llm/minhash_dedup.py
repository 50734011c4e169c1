"""Near-duplicate document detection using the Jaccard similarity of word shingles.

1. Compute each document's LSH band keys and odd sketch in one scan. Identical shingle sets collapse into one node.
2. Compare the sketches of nodes that share a band. Connected components of candidate pairs form clusters.
3. Co-locate the texts of each cluster and verify its candidate pairs on their full shingle sets.

Only sketches, not texts, are shuffled with the band keys, and no step materializes all pairs in a group.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from forecourt.llm.components import find_component_roots, with_component_id
from forecourt.llm.frames import as_bytes, skew_join_groups, with_arrow_columns
from forecourt.llm.linking import find_spanning_edges
from forecourt.llm.odd_sketches import Sketcher
from forecourt.llm.texts import WHITESPACE, Texts
from forecourt.session import materialize

_BLOCK_SKETCHES = 2048
_BLOCK_SHINGLES = 400_000


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    sketcher: Sketcher = Sketcher(),
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near-duplicates.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each text becomes a set of 64-bit hashes of its
    ``shingle_words``-word shingles; a shorter text forms a single shingle. Two sets match if their Jaccard
    similarity is at least ``threshold``. For thresholds well below 0.75, use a ``sketcher`` with fewer rows per band.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the
    component) and ``kept`` (whether the row has that id). Other input columns are ignored.

    Texts that are null or have no words match nothing, and long texts are not truncated. Duplicate rows get
    identical results. ``component_id`` is null only if every id in the component is null. Empty input gives
    an empty result.
    """
    return _group_near_duplicates(docs, threshold, shingle_words, sketcher).drop(
        "origin"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    sketcher: Sketcher = Sketcher(),
) -> DataFrame:
    """Return the full rows that ``near_duplicates`` marks as kept, deduplicated on id and text."""
    kept_keys = (
        _group_near_duplicates(docs, threshold, shingle_words, sketcher)
        .filter("kept")
        .select("origin")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("origin").orderBy("origin"))
    deduped = (
        docs.select(_row_fingerprint(), F.struct("*").alias("row"))
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return deduped.join(kept_keys, "origin", "left_semi").select("row.*")


def _row_fingerprint() -> Column:
    """Build a join key that identifies a row's text even if its id is null or duplicated."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("origin")


def _group_near_duplicates(
    docs: DataFrame, threshold: float, shingle_words: int, sketcher: Sketcher
) -> DataFrame:
    documents = docs.select(
        F.col("doc_id").alias("id"), as_bytes("text"), _row_fingerprint()
    )
    schema = "n_shingles long, digest binary, bands array<long>, sketch binary"
    signatures = materialize(
        with_arrow_columns(
            documents,
            partial(_compute_signatures, sketcher, shingle_words),
            schema,
            F.col("text"),
        )
        .drop("text")
        .withColumn("node", F.monotonically_increasing_id())
    )
    non_empty = signatures.filter("n_shingles > 0")
    distinct_sets = materialize(
        non_empty.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
        )
    )

    candidates = _find_lsh_candidates(
        non_empty.join(distinct_sets, "node", "left_semi")
    )
    bucket_members = candidates.select(
        F.explode("buckets").alias("group"), "node", "centrality", "sketch"
    )
    candidate_edges = find_spanning_edges(
        bucket_members.withColumn("weight", F.lit(1)),
        partial(_make_sketch_matcher, sketcher, threshold),
        _BLOCK_SKETCHES,
    )
    verified_edges = find_spanning_edges(
        _join_candidate_texts(candidates, candidate_edges, documents),
        partial(_make_exact_matcher, sketcher, threshold, shingle_words),
        _BLOCK_SHINGLES,
    )

    components = materialize(
        with_component_id(distinct_sets, verified_edges).select(
            "digest", "copies", "component_id"
        )
    )
    doc_columns = ["id", "origin", "n_shingles"]
    grouped = skew_join_groups(non_empty, components, "digest", "copies").select(
        *doc_columns, "component_id"
    )
    empty_docs = signatures.filter("n_shingles = 0").select(*doc_columns, "id")
    result = grouped.union(empty_docs).withColumnRenamed("id", "doc_id")
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share LSH ``buckets`` with others, with the total size of those buckets as ``centrality``."""
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    memberships = (
        skew_join_groups(entries, shared_buckets, "bucket", "size")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"), F.sum("size").alias("centrality")
        )
    )
    return materialize(
        nodes.select("node", "origin", "n_shingles", "sketch").join(memberships, "node")
    )


def _join_candidate_texts(
    candidates: DataFrame, candidate_edges: DataFrame, documents: DataFrame
) -> DataFrame:
    """Join each node that has a candidate edge to its text, with its cluster id as ``group``."""
    texts = candidates.join(find_component_roots(candidate_edges), "node").join(
        documents, "origin"
    )
    columns = (
        F.col("root").alias("group"),
        F.col("n_shingles").alias("weight"),
        "centrality",
        "sketch",
        "text",
    )
    return materialize(
        texts.dropDuplicates(["origin", "node"]).select("node", *columns)
    )


def _shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, offsets = (
        Texts.of(column).lowered().words(WHITESPACE).shingles(shingle_words)
    )
    return [
        np.unique(doc_hashes, return_counts=True)[0]
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]


def _compute_signatures(
    sketcher: Sketcher, shingle_words: int, column: pa.Array
) -> dict:
    sets = _shingle_sets(column, shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    samples = sketcher.sample(
        np.concatenate(sets), lengths_to_offsets(sizes[sizes > 0])
    )
    return {
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "bands": to_list_array(
            lengths_to_offsets(sizes > 0) * sketcher.bands,
            sketcher.band_keys(samples).ravel(),
        ),
        "sketch": Texts(
            sketcher.fold(samples).ravel(),
            lengths_to_offsets(sizes > 0) * sketcher.bits // 8,
        ).to_arrow(),
    }


def _make_sketch_matcher(
    sketcher: Sketcher, threshold: float, tile: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = np.frombuffer(b"".join(tile["sketch"].to_numpy()), np.uint64).reshape(
        len(tile), -1
    )
    min_estimate = sketcher.least_estimate(threshold)
    return (
        lambda row, others: sketcher.similarity(sketches[row], sketches[others])
        >= min_estimate
    )


def _make_exact_matcher(
    sketcher: Sketcher, threshold: float, shingle_words: int, tile: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    match_sketches = _make_sketch_matcher(sketcher, threshold, tile)
    cutoff = Fraction(threshold).limit_denominator()
    sets = _shingle_sets(tile["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    distinct_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    in_row = np.zeros(len(distinct_shingles), bool)

    def match_shingles(row: int, others: np.ndarray) -> np.ndarray:
        is_match = match_sketches(row, others)
        others = others[is_match]
        row_codes = codes[offsets[row] : offsets[row + 1]]
        in_row[row_codes] = True
        overlap = np.add.reduceat(
            in_row[codes[concat_ranges(offsets[others], sizes[others])]],
            lengths_to_offsets(sizes[others])[:-1],
        )
        in_row[row_codes] = False
        is_match[is_match.copy()] = (
            overlap * cutoff.denominator
            >= (sizes[row] + sizes[others] - overlap) * cutoff.numerator
        )
        return is_match

    return match_shingles
