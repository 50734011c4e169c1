"""Detect near-duplicate embeddings with a self-join on a product-quantised inverted file (IVF-PQ) index.

Identical vectors are collapsed into one node. Each node is assigned to its nearest inverted list and
probes a few more. A tile pairs a block of a list's members with a block of its probes. Within a tile,
distance table lookups on the members' PQ codes select candidates, which are verified by exact cosine
similarity. Each tile returns link counts and a spanning forest instead of every matching pair.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import union_components, to_list_array, to_matrix
from forecourt.llm.components import with_component_id
from forecourt.llm.frames import (
    BroadcastModel,
    apply_to_groups,
    bounded_sample,
    skew_join_groups,
    with_arrow_columns,
)
from forecourt.llm.quantiser import Quantiser, rescale_vectors, l2_normalise
from forecourt.llm.texts import Texts
from forecourt.session import materialize

_BLOCK_MEMBERS = 1024
_BLOCK_PROBES = 8192
_PROBE_BATCH_SIZE = 512
# Tolerance for rounding error in distances, which are summed in single precision.
_SIMILARITY_MARGIN = 5e-3
_MATCH_SCHEMA = "node long, n_links long, root long"


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    sample_rows: int = 65_536,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    The index is trained on at most ``sample_rows`` vectors and stores all n input vectors in about sqrt(n)
    inverted lists; the default sample size supports four million lists. Enough lists are probed to achieve
    the target ``recall`` for pairs right at the threshold; more similar pairs have higher recall. Filtering
    on PQ codes introduces no false negatives.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other vectors linked
    directly), ``component_id`` (the minimum id in the connected component) and ``kept`` (whether the row
    has that id). Other input columns are ignored.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has a
    null id. Vectors of different dimensions are never linked. Duplicate rows count once and get identical
    results, and an empty input produces an empty result.
    """
    df = embeddings.select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    ).eqNullSafe(True)
    hashed = df.filter(is_valid).withColumn(
        "digest", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    )
    nodes = materialize(
        hashed.distinct()
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    width_counts = nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
    matches_by_width = (
        _search(
            nodes.filter(F.size("vector") == width),
            width,
            node_count,
            threshold,
            recall,
            sample_rows,
        )
        for width, node_count in width_counts
    )
    matches = materialize(
        reduce(
            DataFrame.union,
            matches_by_width,
            df.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0),
        )
    )

    forest = matches.select(
        F.col("node").alias("source"), F.col("root").alias("target")
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = materialize(
        with_component_id(nodes.drop("vector").join(degrees, "node", "left"), forest)
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    joined = skew_join_groups(
        hashed.drop("vector"), components.drop("id"), "digest", "copies"
    )
    result = joined.select("id", n_links, "component_id").union(
        df.filter(~is_valid).select("id", F.lit(0), "id")
    )
    return result.withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    ).withColumnRenamed("id", "vec_id")


def _search(
    nodes: DataFrame,
    width: int,
    node_count: int,
    threshold: float,
    recall: float,
    sample_rows: int,
) -> DataFrame:
    """Index ``node_count`` nodes of dimension ``width`` and return the link counts and roots from each tile."""
    sampled_digests = F.broadcast(bounded_sample(nodes.select("digest"), sample_rows))
    vectors = (
        nodes.join(sampled_digests, "digest")
        .select(F.xxhash64("digest").alias("order"), "vector")
        .toArrow()
    )
    sample = l2_normalise(to_matrix(vectors.sort_by("order")["vector"], width))
    quantiser = Quantiser(sample, math.isqrt(node_count))
    encode = partial(
        _encode, quantiser, width, quantiser.probes_needed(sample, threshold, recall)
    )
    schema = "probes array<int>, code binary, error float"
    index = materialize(
        with_arrow_columns(
            nodes.select("node", "copies", "vector"), encode, schema, F.col("vector")
        )
    )

    broadcast_quantiser = BroadcastModel(nodes.sparkSession, quantiser)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(broadcast_quantiser.load(), width, threshold, tile)

    return apply_to_groups(
        _assign_tiles(index),
        ["list", "member_block", "probe_block"],
        search_tile,
        _MATCH_SCHEMA,
    )


def _encode(
    quantiser: Quantiser, width: int, probe_count: int, column: pa.ListArray
) -> dict:
    vectors = l2_normalise(to_matrix(column, width))
    probes = quantiser.probes(vectors, probe_count)
    codes, errors = quantiser.encode(vectors, probes[:, 0])
    row_bounds = np.arange(len(vectors) + 1)
    return {
        "probes": to_list_array(row_bounds * probe_count, probes.ravel()),
        "code": Texts(codes.ravel(), row_bounds * codes.shape[1]).to_arrow(),
        "error": errors,
    }


def _assign_tiles(index: DataFrame) -> DataFrame:
    """Replicate rows so that each (member, probe) pair of a list falls in exactly one tile of bounded size."""
    entries = index.select("*", F.posexplode("probes").alias("rank", "list"))
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    block_counts = entries.groupBy("list").agg(
        F.ceil(F.count_if(F.col("rank") == 0) / _BLOCK_MEMBERS).alias("member_blocks"),
        F.ceil(F.count("*") / _BLOCK_PROBES).alias("probe_blocks"),
    )
    entries = entries.join(
        F.broadcast(block_counts.filter("member_blocks > 0")), "list"
    )

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.withColumn(
            f"{side}_block", F.pmod(F.xxhash64("node"), f"{side}_blocks")
        )
        return df.withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )

    members = assign_blocks(entries.filter("rank = 0"), "member", "probe")
    probes = assign_blocks(
        entries.withColumn("home", F.col("probes")[0]).drop("probes", "code", "error"),
        "probe",
        "member",
    )
    return members.unionByName(probes, allowMissingColumns=True).drop(
        "rank", "member_blocks", "probe_blocks"
    )


def _search_tile(
    quantiser: Quantiser, width: int, threshold: float, tile: pa.Table
) -> pa.Table:
    members = tile.filter(pc.is_null(tile["home"]))
    probes = tile.filter(pc.is_valid(tile["home"]))
    nodes, copies = (
        np.concatenate([members[name], probes[name]]) for name in ("node", "copies")
    )
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for member_idx, probe_idx in (
        _find_similar_pairs(quantiser, width, threshold, members, probes)
        if members and probes
        else ()
    ):
        probe_idx = probe_idx + len(members)
        np.add.at(n_links, member_idx, copies[probe_idx])
        np.add.at(n_links, probe_idx, copies[member_idx])
        roots = union_components(roots, member_idx, probe_idx)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _find_similar_pairs(
    quantiser: Quantiser,
    width: int,
    threshold: float,
    members: pa.Table,
    probes: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member and probe indices of matching pairs, one batch of probes at a time."""
    vectors = rescale_vectors(to_matrix(members["vector"], width))
    codes = Texts.of(members["code"]).data.reshape(len(members), -1)
    # By the triangle inequality, this bounds the distance from a query to any matching member's code.
    max_distance = (
        np.sqrt(2 - 2 * threshold)
        + members["error"].to_numpy()[:, None]
        + _SIMILARITY_MARGIN
    )
    home_lists = np.unique(probes["home"])
    probe_mask = _build_probe_mask(
        to_matrix(members["probes"], len(members["probes"][0])), home_lists
    )

    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = probes[start : start + _PROBE_BATCH_SIZE]
        queries = rescale_vectors(to_matrix(batch["vector"], width))
        is_candidate = (
            quantiser.distances(
                l2_normalise(queries), members["list"][0].as_py(), codes
            )
            <= max_distance
        )
        # Nodes that probe each other's lists are paired twice; keep the pair whose probe has the lower node id.
        is_mutual = probe_mask[:, np.searchsorted(home_lists, batch["home"])]
        is_candidate &= ~is_mutual | (batch["node"].to_numpy() < np.c_[members["node"]])
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        a, b = vectors[rows], queries[columns]
        cosines = a @ b.T / np.sqrt(np.outer((a**2).sum(axis=1), (b**2).sum(axis=1)))
        row, column = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (cosines >= threshold)
        )
        yield rows[row], start + columns[column]


def _build_probe_mask(probes: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which ``list_ids`` appear in each row of ``probes``. ``list_ids`` must be sorted."""
    rows, ranks = np.nonzero(np.isin(probes, list_ids))
    mask = np.zeros((len(probes), len(list_ids)), bool)
    mask[rows, np.searchsorted(list_ids, probes[rows, ranks])] = True
    return mask
