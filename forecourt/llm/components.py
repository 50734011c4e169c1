"""Connected components for deduplication graphs, which consist of many small stars and a few very large ones.

In each iteration, every task contracts its edges to stars centred on their smallest nodes, and each edge is
then redirected to its centre's parent (pointer jumping). Stars and cliques converge in two or three iterations,
and chains in O(log n). Edges are partitioned by their larger endpoint, so high-degree centres do not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import union_components
from forecourt.llm.frames import skew_join_groups
from forecourt.operators.keyed import dealt_out
from forecourt.session import materialize, rolling_materializer

_LINKS_AT_ONCE = 1 << 20
# Safety limit, well above what a chain spanning every row of any table would need.
_MAX_ITERATIONS = 200
_STAR_SCHEMA = "node long, centre long, star long"


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in the connected component of each ``node``."""
    labelled_df = materialize(
        nodes_df.join(find_component_roots(edges_df), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components_df = labelled_df.groupBy("root").agg(
        F.min("id").alias("component_id"), F.count("*").alias("nodes")
    )
    return skew_join_groups(labelled_df, components_df, "root", "nodes").drop(
        "root", "nodes"
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``source``, ``target``) edges to ``root``, the smallest node in its component."""
    materialize_iteration = rolling_materializer()
    # Contract locally before the first shuffle, since a high-degree node may initially be the larger endpoint.
    edges_df = (
        edges_df.select("source", "target")
        .mapInArrow(_contract_each_batch, _STAR_SCHEMA)
        .drop("star")
    )
    for _ in range(_MAX_ITERATIONS):
        partitioned_df = dealt_out(
            edges_df.filter("node > centre"), ["node"]
        ).sortWithinPartitions("node")
        stars_df = materialize_iteration(
            partitioned_df.mapInArrow(_contract_sorted_edges, _STAR_SCHEMA)
        )
        parents_df = stars_df.groupBy("node").agg(
            F.min("centre").alias("root"), F.max("centre").alias("rival")
        )
        # A centre is its own parent within its star, so the result has converged once every node has a single parent.
        if parents_df.filter("root < rival").isEmpty():
            return parents_df.drop("rival")
        # Look up parents for centres only. Other nodes join on their star, whose bounded size limits skew.
        centre_roots_df = (
            stars_df.filter("node = centre")
            .distinct()
            .join(parents_df, "node")
            .select("centre", "star", "root")
        )
        edges_df = stars_df.join(centre_roots_df, ["centre", "star"]).select(
            "node", F.col("root").alias("centre")
        )
    raise ArithmeticError(f"The components did not settle in {_MAX_ITERATIONS} passes")


def _contract_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_contract_to_stars([np.array(batch.columns)]) for batch in batches)


def _contract_sorted_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges to stars in bounded-size chunks. The input must be sorted by node."""
    buffer = []
    for batch in batches:
        if sum(chunk.shape[1] for chunk in buffer) >= _LINKS_AT_ONCE:
            stars = _contract_to_stars(buffer)
            # The last node may have more edges in the next batch, so carry its edge over.
            yield stars[:-1]
            buffer = [np.array(stars[-1:].columns[:2])]
        buffer.append(np.array(batch.columns))
    if buffer:
        yield _contract_to_stars(buffer)


def _contract_to_stars(edge_chunks: list[np.ndarray]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.hstack(edge_chunks), return_inverse=True)
    centres = nodes[union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes, "centre": centres, "star": np.full(len(nodes), nodes[-1])}
    )
