"""Price hike propagation and price leadership among neighbouring stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.domain import NEIGHBOUR_KM, STATION_FUEL_KEYS
from forecourt.functions.clock import DAY, period_number
from forecourt.operators.graph import page_rank, with_component
from forecourt.operators.keyed import salted_join
from forecourt.operators.spatial import summarise_within
from forecourt.plans.geography import (
    neighbour_grid_cell,
    with_valid_position,
    neighbours,
)
from forecourt.session import materialize

# Maximum delay for a hike to count as a response to a neighbour's hike.
RESPONSE_SECONDS = DAY


def hike_followers(hikes: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the number of followed hikes and the mean response delay per leader, follower and fuel type.

    To avoid a pairwise join of hikes, each hike is replicated to the timeline of every neighbour that
    ever hikes the same fuel, and a single window pass finds that neighbour's next hike.
    """
    hikes = materialize(
        hikes.select(*STATION_FUEL_KEYS, F.unix_seconds("hiked_at").alias("second"))
    )
    hike_counts = hikes.groupBy(STATION_FUEL_KEYS).agg(
        F.count("*").alias("leader_hikes")
    )
    neighbour_pairs = (
        neighbours(stations.join(hike_counts, "stationcode", "left_semi"))
        .join(hike_counts, "stationcode")
        .join(
            hike_counts.select(
                F.col("stationcode").alias("neighbour_code"), "fueltype"
            ),
            ["neighbour_code", "fueltype"],
        )
    )
    period = F.floor(F.col("second") / RESPONSE_SECONDS)
    leader_events = salted_join(hikes, neighbour_pairs, STATION_FUEL_KEYS).select(
        F.col("stationcode").alias("leader_code"),
        F.col("neighbour_code").alias("follower_code"),
        "fueltype",
        "leader_hikes",
        "second",
        period.alias("period"),
    )
    # Timelines are partitioned by period. A hike can respond to leader hikes in the same or the previous period.
    follower_events = hikes.select(
        F.col("stationcode").alias("follower_code"),
        "fueltype",
        "second",
        F.col("second").alias("answer"),
        F.explode(F.array(period, period - 1)).alias("period"),
    )
    lookahead_window = (
        Window.partitionBy("follower_code", "fueltype", "period")
        .orderBy(F.desc("second"), F.asc_nulls_first("answer"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        leader_events.unionByName(follower_events, allowMissingColumns=True)
        .withColumn("delay", F.min("answer").over(lookahead_window) - F.col("second"))
        .filter(F.col("leader_code").isNotNull() & (F.col("delay") <= RESPONSE_SECONDS))
        .groupBy("leader_code", "follower_code", "fueltype", "leader_hikes")
        .agg(
            F.count("*").alias("followed_hikes"),
            F.avg("delay").alias("mean_delay_seconds"),
        )
    )


def hike_waves(
    hikes: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Group each fuel's hikes into connected components, linking hikes within ``radius_km`` and the response time.

    Hikes in the same grid cell and period are all linked, so they collapse into one node. A hike is
    linked to every hike within the radius in its own period, and to a group in the next period if it
    is linked to that group's earliest hike.
    """
    period = period_number("hiked_at", RESPONSE_SECONDS).alias("period")
    node = F.struct(
        "fueltype", period, neighbour_grid_cell(radius_km).alias("huddle")
    ).alias("node")
    hikes = materialize(hikes.select(*STATION_FUEL_KEYS, "hiked_at"))
    sites = with_valid_position(stations)
    located_hikes = salted_join(
        hikes, sites.select("stationcode", "brand", "position"), ["stationcode"]
    )
    located_hikes = materialize(located_hikes.select("*", period, node))
    # Keep only the latest hike per node and position, since it finds every edge that the earlier ones would.
    query_points = (
        located_hikes.groupBy("node", "position")
        .agg(F.max("hiked_at").alias("hiked_at"))
        .select(
            "*",
            "node.fueltype",
            F.explode(F.array("node.period", F.col("node.period") + 1)).alias("period"),
        )
    )
    edges = (
        summarise_within(
            query_points,
            located_hikes,
            radius_km,
            F.struct("hiked_at", "node"),
            by=["fueltype", "period"],
        )
        .filter(
            F.unix_seconds("least.hiked_at") - F.unix_seconds("hiked_at")
            <= RESPONSE_SECONDS
        )
        .select(F.col("node").alias("source"), F.col("least.node").alias("target"))
    )
    return (
        with_component(located_hikes, "node", edges)
        .groupBy("fueltype", "component")
        .agg(
            F.min(F.struct("hiked_at", "stationcode", "brand")).alias("first"),
            F.max("hiked_at").alias("ended_at"),
            F.count("*").alias("hike_count"),
            F.count_distinct("stationcode").alias("station_count"),
        )
        .select(
            "fueltype",
            F.col("first.stationcode").alias("first_stationcode"),
            F.col("first.hiked_at").alias("started_at"),
            "ended_at",
            F.col("first.brand").alias("first_brand"),
            "hike_count",
            "station_count",
        )
    )


def leader_rank(followers: DataFrame) -> DataFrame:
    """Run PageRank on the follower-to-leader graph: a station scores high if its followers are also followed."""
    edges = materialize(
        followers.groupBy(
            F.col("follower_code").alias("source"), F.col("leader_code").alias("target")
        ).agg(F.sum("followed_hikes").alias("weight"))
    )
    follower_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("follower_count")
    )
    ranked = (
        page_rank(edges)
        .join(follower_counts, "node", "left")
        .fillna(0, "follower_count")
    )
    return ranked.withColumnRenamed("node", "stationcode")
