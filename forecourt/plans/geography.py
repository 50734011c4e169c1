"""Spatial analysis of stations and prices: neighbours, competitors, local markets and map cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import NEIGHBOUR_KM, PRICE, STATION_FUEL_KEYS
from forecourt.functions import geo
from forecourt.functions.prices import difference, is_plausible, is_sold_by_litre
from forecourt.operators.graph import with_component
from forecourt.operators.spatial import nearest, pairs_within, summarise_within
from forecourt.session import materialize

DETOUR_KM = 5.0
MAP_ZOOMS = (1, 8, 64)


def with_valid_position(df: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and add ``position``."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    position = F.when(
        geo.is_located(latitude, longitude), F.array(geo.position(latitude, longitude))
    )
    # Use a generator so the optimizer doesn't inline the parsing into the filters of joins on position.
    return df.withColumn("position", F.explode(position))


def neighbour_grid_cell(radius_km: float) -> Column:
    """Return the grid cell of ``position``. Its diagonal is under ``radius_km``, so all points in it are neighbours."""
    return geo.cell(F.col("position"), radius_km / 1.75)


def neighbours(stations: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Return every ordered pair of distinct stations at most ``radius_km`` apart."""
    sites = with_valid_position(stations).select("stationcode", "brand", "position")
    candidates = sites.toDF("neighbour_code", "neighbour_brand", "position")
    same_brand = F.coalesce(F.col("brand") == F.col("neighbour_brand"), F.lit(False))
    return (
        pairs_within(sites, candidates, radius_km)
        .filter(F.col("stationcode") != F.col("neighbour_code"))
        .select(
            "stationcode",
            "neighbour_code",
            "distance_km",
            same_brand.alias("same_brand"),
        )
    )


def cheapest_nearby(
    latest_prices: DataFrame, radius_km: float = DETOUR_KM
) -> DataFrame:
    """For each plausible current price, find the cheapest within ``radius_km``. Ties go to the station itself."""
    is_usable = F.col(PRICE).isNotNull() & (is_plausible(PRICE) | ~is_sold_by_litre())
    offers = materialize(
        with_valid_position(latest_prices.filter(is_usable)).select(
            *STATION_FUEL_KEYS, PRICE, "position"
        )
    )
    offer = F.struct(PRICE, "stationcode", "position")
    cheapest = F.when(F.col("least")[PRICE] < F.col(PRICE), F.col("least")).otherwise(
        offer
    )
    return (
        summarise_within(offers, offers, radius_km, offer, by=["fueltype"])
        .groupBy(offers.columns)
        .agg(
            F.sum("site_count").alias("candidate_count"), F.min("least").alias("least")
        )
        .withColumn("cheapest", cheapest)
        .select(
            *STATION_FUEL_KEYS,
            PRICE,
            "candidate_count",
            F.col("cheapest.stationcode").alias("cheapest_code"),
            F.col("cheapest")[PRICE].alias("cheapest_price"),
            geo.distance_km(F.col("position"), F.col("cheapest.position")).alias(
                "distance_km"
            ),
            difference(PRICE, F.col("cheapest")[PRICE]).alias("saving_cents"),
        )
    )


def nearest_rival(stations: DataFrame) -> DataFrame:
    """Find each branded station's nearest station of another brand, at any distance; null if there is none."""
    sites = with_valid_position(stations.dropna(subset="brand")).select(
        F.col("stationcode").alias("id"), F.col("brand").alias("label"), "position"
    )
    return sites.join(nearest(sites, sites), "id", "left").select(
        F.col("id").alias("stationcode"),
        F.col("label").alias("brand"),
        F.col("site_id").alias("rival_code"),
        F.col("site_label").alias("rival_brand"),
        "distance_km",
    )


def local_markets(stations: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Group neighbouring stations into connected components, each identified by its lowest station code.

    The graph's nodes are grid cells rather than stations, so its size depends on the area covered
    and not on station density.
    """
    sites = materialize(
        with_valid_position(stations).select(
            "stationcode",
            "brand",
            "position",
            neighbour_grid_cell(radius_km).alias("huddle"),
        )
    )
    cell_links = summarise_within(
        sites.select("huddle", "position").distinct(), sites, radius_km, F.col("huddle")
    )
    edges = cell_links.select(
        F.col("huddle").alias("source"), F.col("least").alias("target")
    )
    members = materialize(
        with_component(sites, "huddle", edges).select(
            "stationcode", "brand", "component"
        )
    )
    markets = members.groupBy("component").agg(
        F.min("stationcode").alias("market_id"),
        F.count("*").alias("market_size"),
        F.count_distinct("brand").alias("market_brands"),
    )
    return members.join(markets, "component").select(
        "stationcode", "market_id", "market_size", "market_brands"
    )


def map_grid(latest_prices: DataFrame, zooms: Sequence[int] = MAP_ZOOMS) -> DataFrame:
    """Aggregate current prices by fuel and map cell at each zoom level, given in cells per degree."""
    zoom = F.col("cells_per_degree")
    return (
        latest_prices.filter(
            F.col(PRICE).isNotNull()
            & geo.is_located(F.col("latitude"), F.col("longitude"))
        )
        .withColumn("cells_per_degree", F.explode(F.lit(list(zooms))))
        .groupBy(
            zoom,
            F.floor(F.col("latitude") * zoom).cast("int").alias("cell_y"),
            F.floor(F.col("longitude") * zoom).cast("int").alias("cell_x"),
            "fueltype",
        )
        .agg(
            F.count("*").alias("station_count"),
            F.avg(F.col(PRICE).cast("double")).alias("mean_price"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
            F.min(F.struct(PRICE, "stationcode"))["stationcode"].alias("cheapest_code"),
        )
    )
