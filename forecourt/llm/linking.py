"""Find spanning edges within groups of match candidates, without enumerating every pair in a group."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import is_run_start
from forecourt.llm.frames import skew_join_groups
from forecourt.operators.keyed import dealt_out
from forecourt.session import materialize

# Takes a tile and returns a function that maps a row index and candidate indices to a boolean match mask.
PairMatcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = ["group", "block", "stray_block"]


def find_spanning_edges(
    members: DataFrame, matcher: PairMatcher, block_weight: int
) -> DataFrame:
    """Return edges (``source``, ``target``) spanning the connected components of matching pairs in each group.

    ``members`` has ``group``, ``node``, ``weight``, ``centrality`` and the columns that ``matcher`` needs,
    and is read several times. No task holds much more than two blocks of ``block_weight``.

    A group exceeding that weight is split into blocks, and its most central member, the pivot, is
    replicated to each. Members that connect to the pivot within their block share a component and need
    not be compared with each other. A second pass compares only the unresolved ("stray") members against
    every other block. A huge group of near-duplicates therefore takes linear work without losing connectivity.
    """
    groups = materialize(
        members.groupBy("group").agg(
            F.count("*").alias("size"),
            F.ceil(F.sum("weight") / block_weight).alias("blocks"),
            F.max(F.struct("centrality", "node"))["node"].alias("pivot"),
        )
    )
    df = skew_join_groups(members, groups, "group", "size").withColumn(
        "block", _hash_bucket("blocks")
    )
    is_pivot = F.col("node") == F.col("pivot")
    replicated = df.withColumn(
        "block",
        F.explode(F.when(is_pivot, _all_buckets("blocks")).otherwise(F.array("block"))),
    )
    first_pass = materialize(
        _find_tile_components(
            replicated.withColumns({"stray_block": F.lit(0), "visits": ~is_pivot}),
            matcher,
        )
    )

    unresolved = first_pass.filter("blocks > 1 AND root != pivot")
    if unresolved.isEmpty():
        return _roots_to_edges(first_pass)
    unresolved_groups = unresolved.groupBy("group").agg(
        F.max("size").alias("crowd"),
        F.ceil(F.sum("weight") / block_weight).alias("stray_blocks"),
    )
    df = skew_join_groups(df, unresolved_groups, "group", "crowd").join(
        first_pass.select("group", "node", "root"), ["group", "node"]
    )
    df = materialize(df)
    candidates = df.withColumn(
        "stray_block", F.explode(_all_buckets("stray_blocks"))
    ).withColumn("visits", F.lit(False))
    probes = (
        df.filter("root != pivot")
        .withColumns(
            {"stray_block": _hash_bucket("stray_blocks"), "visits": F.lit(True)}
        )
        .withColumn(
            "block", F.explode(F.array_remove(_all_buckets("blocks"), F.col("block")))
        )
    )
    return _roots_to_edges(
        first_pass.union(
            materialize(_find_tile_components(candidates.unionByName(probes), matcher))
        )
    )


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(count_col)), count_col)


def _all_buckets(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _roots_to_edges(components: DataFrame) -> DataFrame:
    return components.filter("node != root").select(
        F.col("node").alias("source"), F.col("root").alias("target")
    )


def _find_tile_components(df: DataFrame, matcher: PairMatcher) -> DataFrame:
    """Assign each row its component ``root`` within its tile, comparing only pairs with a probe row (``visits``)."""
    output_cols = ["group", "node", "weight", "size", "blocks", "pivot"]

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, bounds in _rebatch_by_tile(batches):
            initial_roots = tiles[
                "root" if "root" in tiles.column_names else "node"
            ].to_numpy()
            is_probe = tiles["visits"].to_numpy()
            spans = map(slice, bounds[:-1], bounds[1:])
            roots = [
                _find_local_roots(
                    initial_roots[span], is_probe[span], matcher(tiles[span])
                )
                for span in spans
            ]
            yield from tiles.select(output_cols).append_column(
                "root", pa.array(np.concatenate(roots))
            ).to_batches()

    tiles = dealt_out(df, _TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "visits", "node"
    )
    return tiles.mapInArrow(
        assign_roots,
        df.select(*output_cols, F.col("node").alias("root")).schema.toNullable(),
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted rows into tables of complete tiles, yielding each table with its tile boundaries."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
        starts = np.flatnonzero(
            is_run_start(*(table[key].to_numpy() for key in _TILE_KEYS))
        )
        if len(starts) > 1:
            yield table[: starts[-1]], starts
        pending_batches = table[starts[-1] :].to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, len(table)])


def _find_local_roots(
    initial_roots: np.ndarray,
    is_probe: np.ndarray,
    is_match: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compare each probe with earlier rows in other components and merge on a match. The first row keeps its root."""
    roots = initial_roots.copy()
    for row in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(roots[:row] != roots[row])
        if len(candidates) and len(matches := candidates[is_match(row, candidates)]):
            root = roots[matches[0]]
            for old_root in {roots[row], *np.unique(roots[matches])} - {root}:
                roots[roots == old_root] = root
    return roots
