"""Connected components and PageRank over edge lists with the columns ``source`` and ``target``.

Every iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one iteration.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import materialize, rolling_materializer

# Pointer jumping only joins nodes, and saves iterations that would each shuffle all edges.
_POINTER_JUMPS = 2


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's node.

    Edges are undirected, and an isolated node is its own component. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node points to the node with the smallest hash among
    itself and its neighbours, and nodes whose pointers lead to the same node are merged. Each
    iteration shrinks the graph by a constant factor, so even a long path takes a logarithmic
    number of iterations, and no adjacency lists are collected.
    """
    edges = _deduplicate_edges(edges)
    merge_mappings = []
    while not edges.isEmpty():
        mapping = materialize(_build_merge_mapping(edges, seed=len(merge_mappings)))
        merge_mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "source", mapping), "target", mapping)
        )
    df = df.withColumn("component", F.col(node_col))
    for mapping in merge_mappings:
        df = _relabel_nodes(df, "component", mapping)
    return df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalised = edges.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return materialize(normalised.where("source != target").distinct())


def _build_merge_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node (``_old``) to its representative (``_new``) after pointer jumping."""
    hashed_nodes = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("end"))
        for name in edges.columns
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("_old"),
        F.least(*hashed_nodes).alias("offer"),
    )
    pointers = candidates.groupBy("_old").agg(F.min("offer")["end"].alias("_new"))
    mapping = pointers.toDF("start", "node")
    for _ in range(_POINTER_JUMPS):
        mapping = _relabel_nodes(mapping, "node", pointers)
    return mapping.toDF("_old", "_new")


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping, F.col(node_col) == F.col("_old"), "left")
    return joined.withColumn(node_col, F.coalesce("_new", node_col)).drop(
        "_old", "_new"
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    edges_per_block: int = 1_000_000,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` in ``edges``, weighted by ``weight`` and scaled to a mean of 1.

    A dangling node (one with no outgoing edges) distributes its score evenly over all nodes. That
    only rescales the solution of ``score = 1 + damping * received``, which is the system solved here.

    Uses block Jacobi iteration: the graph is partitioned into blocks of bounded size, each task
    solves its blocks to convergence given the inflow from other blocks, and Spark then exchanges
    those contributions. Components that fit in a block are not split, so a graph of small components
    finishes in one pass where power iteration would shuffle a hundred times; a giant component is
    distributed over all blocks. ``edges`` is read several times.
    """
    nodes, block_edges = _partition_graph(edges, edges_per_block)
    intra_block_edges = block_edges.where("block = target_block").select(
        "block", "source", "target", "share"
    )
    cross_block_edges = block_edges.where("block != target_block")
    single_pass = cross_block_edges.isEmpty()

    def solve_block(nodes_pdf: pd.DataFrame, edges_pdf: pd.DataFrame) -> pd.DataFrame:
        index = pd.Index(nodes_pdf["node"])
        source = index.get_indexer(edges_pdf["source"])
        target = index.get_indexer(edges_pdf["target"])
        share = edges_pdf["share"].to_numpy(float)
        inflow = nodes_pdf["inflow"].to_numpy()
        score = inflow
        for _ in range(math.ceil(math.log(np.finfo(float).eps, damping))):
            score = inflow + damping * np.bincount(
                target, share * score[source], len(index)
            )
        return nodes_pdf.assign(change=abs(1 - nodes_pdf["score"] / score), score=score)

    state = nodes.withColumns(
        {"score": F.lit(0.0), "change": F.lit(1.0), "inflow": F.lit(1.0)}
    )
    materialize_state = rolling_materializer()
    # Allow four times the iterations needed by power iteration, whose error shrinks by the damping factor each pass.
    for _ in range(4 * math.ceil(math.log(tolerance, damping))):
        state = materialize_state(
            state.groupBy("block")
            .cogroup(intra_block_edges.groupBy("block"))
            .applyInPandas(solve_block, state.schema)
        )
        if single_pass or state.where(F.col("change") > tolerance).isEmpty():
            return state.select(
                "node",
                (F.col("score") / state.agg(F.avg("score")).scalar()).alias("score"),
            )
        state = _with_inflow(
            _rescale_component_scores(state, damping), cross_block_edges, damping
        )
    raise ArithmeticError("PageRank did not converge")


def _rescale_component_scores(state: DataFrame, damping: float) -> DataFrame:
    """Rescale each component so that the rank mass it loses equals the mass it gains, as at convergence.

    Without this, a component's total score is the slowest quantity to converge.
    """
    lost_mass = F.col("score") * F.when(F.col("passes_on"), 1 - damping).otherwise(1.0)
    factors = state.groupBy("component").agg(
        (F.count("*") / F.sum(lost_mass)).alias("factor")
    )
    return (
        state.join(factors, "component")
        .withColumn("score", F.col("score") * F.col("factor"))
        .drop("factor")
    )


def _with_inflow(
    state: DataFrame, cross_block_edges: DataFrame, damping: float
) -> DataFrame:
    """Set each node's ``inflow`` to 1 plus the damped contributions from other blocks."""
    contributions = (
        cross_block_edges.join(
            state.select(F.col("node").alias("source"), "score"), "source"
        )
        .groupBy(F.col("target").alias("node"))
        .agg(F.sum(F.col("share") * F.col("score")).alias("received"))
    )
    inflow = 1 + damping * F.coalesce("received", F.lit(0.0))
    return (
        state.join(contributions, "node", "left")
        .withColumn("inflow", inflow)
        .drop("received")
    )


def _partition_graph(
    edges: DataFrame, edges_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with their ``block``, and edges with both blocks and their ``share`` of the source's out-weight."""
    num_blocks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / edges_per_block),
    )
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"), F.count("weight").alias("degree")
    )
    nodes = materialize(with_component(nodes, "node", edges.select("source", "target")))
    large_components = (
        nodes.groupBy("component")
        .agg(F.sum("degree").alias("size"))
        .where(F.col("size") > edges_per_block)
    )
    partition_key = F.when(F.col("size").isNull(), F.col("component")).otherwise(
        F.col("node")
    )
    nodes = nodes.join(large_components, "component", "left").withColumn(
        "block", F.pmod(F.xxhash64(partition_key), F.lit(num_blocks))
    )
    block_edges = (
        edges.join(
            nodes.select(F.col("node").alias("source"), "block", "outflow"), "source"
        )
        .join(
            nodes.select(
                F.col("node").alias("target"), F.col("block").alias("target_block")
            ),
            "target",
        )
        .select(
            "block",
            "target_block",
            "source",
            "target",
            (F.col("weight") / F.col("outflow")).alias("share"),
        )
    )
    return nodes.select(
        "node", "component", "block", (F.col("degree") > 0).alias("passes_on")
    ), materialize(block_edges)
