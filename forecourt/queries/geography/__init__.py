"""Geospatial queries on competition between nearby stations, regardless of suburb boundaries."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.market import Market
from forecourt.plans import competition, geography


def station_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Return all pairs of stations within 2 km of each other, in both directions."""
    return geography.neighbours(Market(spark, location).stations)


def cheapest_nearby(spark: SparkSession, location: str) -> DataFrame:
    """Find the lowest current price within 5 km, and the resulting saving, for each station and fuel type."""
    return geography.cheapest_nearby(Market(spark, location).latest)


def nearest_rival(spark: SparkSession, location: str) -> DataFrame:
    """Find each station's nearest competitor of another brand, at any distance, to identify local monopolies."""
    return geography.nearest_rival(Market(spark, location).stations)


def map_grid_prices(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate current prices into grid cells at three zoom levels, for maps with too many stations to render."""
    return geography.map_grid(Market(spark, location).latest)


def local_markets(spark: SparkSession, location: str) -> DataFrame:
    """Group neighbouring stations into connected components, giving regions that don't rely on address parsing."""
    return geography.local_markets(Market(spark, location).stations)
