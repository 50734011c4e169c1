"""Spatial joins by geographic distance. Every input has a ``position`` column (see ``functions.geo``).

Only rows in the same or adjacent grid cells are compared. A dense cell can still hold a third of all rows, so:

* ``pairs_within``, which must return every pair, splits a dense cell into blocks;
* ``summarise_within`` and ``nearest`` recursively subdivide it into boxes, and accept or prune a
  whole box whenever its bounds allow, which avoids an all-pairs comparison. The query points of a
  dense box are salted across several tasks.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import geo
from forecourt.functions.clock import HOUR, period_number
from forecourt.operators.keyed import dealt_out, salted_join, union_all
from forecourt.operators.sieves import prefilter_by_keys
from forecourt.session import materialize

_SMALLEST_BOX_KM = 1e-6
_WHOLE_GLOBE_KM = 16384.0
# Exceeds any floating-point error in a computed distance.
_ROUNDING_TOLERANCE_KM = 1e-9
# Distances that agree to this many decimal places of a kilometre are a tie.
_TIE_DECIMAL_PLACES = 6


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    before: tuple[str, str] | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return every pair of left and right rows at most ``radius_km`` apart, with its ``distance_km``.

    The sides must share no column name except ``position``. If ``before`` names a left and a right
    timestamp column, the left timestamp must also be earlier than the right. Blocks are then
    bucketed by hour, so that those that are too early can be pruned entirely.
    """
    hour = period_number(before[1], HOUR) if before else F.lit(0)
    right_cells = right.withColumns(
        {"_cell": geo.cell(F.col("position"), 2 * radius_km), "_hour": hour}
    )
    cell_stats = right_cells.groupBy("_cell", "_hour").agg(
        F.ceil(F.count("*") / block_size).alias("_blocks"),
        *([F.max(before[1]).alias("_latest")] if before else [])
    )
    right_blocks = (
        right_cells.join(cell_stats, ["_cell", "_hour"])
        .withColumn("_block", F.pmod(F.xxhash64(*right.columns), "_blocks"))
        .withColumnRenamed("position", "_there")
    )
    left_exploded = left.withColumn(
        "_cell", F.explode(geo.cells_around(F.col("position"), 2 * radius_km))
    ).join(cell_stats, "_cell")
    if before:
        left_exploded = left_exploded.filter(F.col(before[0]) < F.col("_latest"))
    left_exploded = left_exploded.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )

    join_keys = ["_cell", "_hour", "_block"]
    pairs = dealt_out(left_exploded, join_keys).join(right_blocks, join_keys)
    left_position = F.col("position")
    right_position = F.col("_there")
    predicate = geo.chord(left_position, right_position) <= geo.chord_spanning(
        radius_km
    )
    if before:
        predicate &= F.col(before[0]) < F.col(before[1])
    output_cols = [name for name in left.columns + right.columns if name != "position"]
    return pairs.filter(predicate).select(
        *output_cols,
        geo.distance_km(left_position, right_position).alias("distance_km")
    )


def summarise_within(
    query_points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    min_expr: Column,
    by: Sequence[str] = (),
    box_size: int = 512,
) -> DataFrame:
    """Aggregate the sites within ``radius_km`` of each query point that share its ``by`` values.

    The matching sites are partitioned into disjoint groups, and the query point's columns are returned
    once per group. ``site_count`` is the group's size and ``least`` is its minimum of ``min_expr``.
    The sites in a group are also all within ``radius_km`` of each other.
    """
    max_chord = geo.chord_spanning(radius_km)
    points = materialize(
        sites.groupBy(*by, "position").agg(
            F.count("*").alias("site_count"), F.min(min_expr).alias("least")
        )
    )
    agg_exprs = [F.sum("site_count").alias("site_count"), F.min("least").alias("least")]
    # Cells of typical density are compared point by point. In a dense cell, every box on the boundary
    # of the search radius has to be expanded, so leaf boxes are made much smaller than ``box_size``.
    cell_sizes = _choose_grid_cell_sizes(
        points,
        by,
        2 * radius_km,
        cuts=4,
        top_size=box_size,
        leaf_size=max(box_size // 32, 1),
    )
    *box_layers, point_layer = _build_grid_layers(points, by, cell_sizes, agg_exprs)

    position = F.col("position")
    centre_distance = geo.chord(position, F.col("_centre"))
    box_radius = F.col("_radius")
    accept_box = centre_distance <= F.when(
        2 * box_radius <= max_chord, max_chord - box_radius
    ).otherwise(-1.0)
    frontier = query_points.withColumn(
        "_parent", F.explode(geo.cells_around(position, 2 * radius_km))
    )
    groups, join_keys = [], [*by, "_parent"]
    # Prefilter, because most of the cells around a query point are empty.
    frontier = prefilter_by_keys(
        frontier,
        points.withColumn("_parent", geo.cell(position, cell_sizes[0])),
        join_keys,
    )
    for layer in box_layers:
        overlapping = salted_join(frontier, layer, join_keys).filter(
            centre_distance <= max_chord + box_radius
        )
        boxes = materialize(
            overlapping.select(
                *query_points.columns,
                "site_count",
                "least",
                "_box",
                accept_box.alias("_settled")
            )
        )
        groups.append(boxes.filter("_settled"))
        frontier = boxes.filter("NOT _settled").select(
            *query_points.columns, F.col("_box").alias("_parent")
        )
    groups.append(
        salted_join(frontier, point_layer, join_keys).filter(
            centre_distance <= max_chord
        )
    )
    return union_all(
        group.select(*query_points.columns, "site_count", "least") for group in groups
    )


def nearest(
    query_points: DataFrame,
    sites: DataFrame,
    by: Sequence[str] = (),
    box_size: int = 64,
) -> DataFrame:
    """Find each query point's nearest site with the same ``by`` values and a different label, at any distance.

    Both sides must have a non-null ``id`` and ``label``. Returns ``by``, the query point's ``id``,
    ``site_id``, ``site_label`` and ``distance_km``; query points without a match are omitted. Ties
    are broken by the smallest ``site_id``.

    The search is branch and bound, starting from the whole globe. Every box stores two sites with
    different labels if it has them, so one of them is a valid candidate; boxes that lie entirely
    beyond the best candidate so far are pruned.
    """
    # Only two sites per position can be nearest: the lowest id, and the lowest id with a different label.
    position_window = Window.partitionBy(*by, "position").orderBy("id")
    site = F.struct("label", "id", "position")
    points = materialize(
        sites.groupBy(*by, "position", "label")
        .agg(F.min("id").alias("id"))
        .withColumn("_rank", F.row_number().over(position_window))
        .filter("_rank <= 2")
        .select(*by, "position", site.alias("_first"), site.alias("_last"))
    )
    agg_exprs = [F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    cell_sizes = _choose_grid_cell_sizes(
        points, by, _WHOLE_GLOBE_KM, cuts=8, top_size=box_size, leaf_size=box_size
    )
    *box_layers, point_layer = _build_grid_layers(points, by, cell_sizes, agg_exprs)

    position = F.col("position")
    query_cols = [*by, "id", "label", "position"]
    candidate = F.coalesce(
        *(
            F.when(box_site["label"] != F.col("label"), box_site)
            for box_site in map(F.col, ("_first", "_last"))
        )
    )
    lower_bound = geo.chord(position, F.col("_centre")) - F.col("_radius")
    upper_bound = F.min(geo.chord(position, candidate["position"])).over(
        Window.partitionBy("id", *by)
    )
    frontier = query_points.select(
        *query_cols, geo.cell(position, _WHOLE_GLOBE_KM).alias("_parent")
    )
    for layer in box_layers:
        frontier = materialize(
            salted_join(frontier, layer, [*by, "_parent"])
            .filter(candidate.isNotNull())
            .select(
                *query_cols,
                "_box",
                lower_bound.alias("_at_least"),
                upper_bound.alias("_at_most")
            )
            .filter(
                F.col("_at_least") <= F.col("_at_most") + 2 * 10.0**-_TIE_DECIMAL_PLACES
            )
            .select(*query_cols, F.col("_box").alias("_parent"))
        )
    distance = geo.distance_km(position, F.col("_centre"))
    sort_key = F.struct(
        F.floor(distance * 10**_TIE_DECIMAL_PLACES + 0.5).alias("rounded"),
        F.col("_first.id").alias("site_id"),
        F.col("_first.label").alias("site_label"),
        distance.alias("distance_km"),
    )
    return (
        salted_join(frontier, point_layer, [*by, "_parent"])
        .filter(candidate.isNotNull())
        .groupBy(*by, "id")
        .agg(F.min(sort_key).alias("best"))
        .select(*by, "id", "best.site_id", "best.site_label", "best.distance_km")
    )


def _choose_grid_cell_sizes(
    points: DataFrame,
    by: Sequence[str],
    top_cell_km: float,
    cuts: int,
    top_size: int,
    leaf_size: int,
) -> list[float]:
    """Return each grid level's cell size, from ``top_cell_km`` down until cells hold at most ``leaf_size`` points.

    The top grid is not subdivided if none of its cells holds more than ``top_size`` points. ``cuts``,
    the subdivision factor per axis, must be a power of two so that the grids nest exactly.
    """
    cell_sizes = [float(top_cell_km)]
    while cell_sizes[-1] > _SMALLEST_BOX_KM:
        cell_sizes.append(cell_sizes[-1] / cuts)

    def find_min_dense_cell_size(
        candidate_sizes: list[float], max_points: int
    ) -> float | None:
        exploded = points.select(
            *by, "position", F.explode(F.lit(candidate_sizes)).alias("side")
        )
        cell_counts = exploded.groupBy(
            *by, "side", geo.cell(F.col("position"), F.col("side"))
        ).count()
        return (
            cell_counts.filter(F.col("count") > max_points)
            .agg(F.min("side"))
            .first()[0]
        )

    if (
        top_size > leaf_size
        and find_min_dense_cell_size(cell_sizes[:1], top_size) is None
    ):
        return cell_sizes[:1]
    min_dense_size = find_min_dense_cell_size(cell_sizes[:-1], leaf_size)
    return cell_sizes[
        : 1 if min_dense_size is None else cell_sizes.index(min_dense_size) + 2
    ]


def _build_grid_layers(
    points: DataFrame,
    by: Sequence[str],
    cell_sizes: Sequence[float],
    agg_exprs: Sequence[Column],
) -> list[DataFrame]:
    """Build one layer per grid level, mapping each cell (``_parent``) to its children.

    The children are the boxes of the next finer grid, each with its ``agg_exprs`` and the ``_centre`` and
    ``_radius`` of a bounding sphere around its points. In the last layer they are the points themselves.
    """
    position = F.col("position")
    min_corner, max_corner = (
        F.struct(*(agg_fn(position[axis]).alias(axis) for axis in geo.AXES))
        for agg_fn in (F.min, F.max)
    )
    centre = F.struct(
        *(((min_corner[axis] + max_corner[axis]) / 2).alias(axis) for axis in geo.AXES)
    )
    bounding_sphere = [
        centre.alias("_centre"),
        (geo.chord(min_corner, max_corner) / 2 + _ROUNDING_TOLERANCE_KM).alias(
            "_radius"
        ),
    ]
    box_layers = []
    for parent_size, child_size in pairwise(cell_sizes):
        parent = geo.cell(position, parent_size).alias("_parent")
        box = geo.cell(position, child_size).alias("_box")
        box_layers.append(
            points.groupBy(*by, parent, box).agg(*bounding_sphere, *agg_exprs)
        )
    return [
        *box_layers,
        points.withColumn(
            "_parent", geo.cell(position, cell_sizes[-1])
        ).withColumnRenamed("position", "_centre"),
    ]
