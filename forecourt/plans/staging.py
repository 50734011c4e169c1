"""Parse raw tables into typed columns without deduplicating. Invalid values become nulls for the checks to report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import PRICE, STATION_FUEL_KEYS, UPDATED_AT
from forecourt.functions import address
from forecourt.functions.parsing import (
    evaluate_once,
    parse_feed_time,
    parse_finite_double,
    parse_json_object,
    parse_price,
)

STAGED_STATIONS = "stage_stations"
STAGED_PRICES = "stage_prices"


def has_required_fields() -> Column:
    """Check that a raw price row has a station code, fuel type and timestamp, parseable or not. Never null."""
    fuel_type = F.col("fueltype")
    last_updated = F.col("lastupdated")
    return (
        F.col("stationcode").isNotNull()
        & fuel_type.isNotNull()
        & (fuel_type != "")
        & last_updated.isNotNull()
        & (last_updated != "")
    )


def station_key(code_col: str = "stationcode") -> Column:
    """Cast a raw station code to the string join key used by all typed tables."""
    return F.col(code_col).cast("string").alias("stationcode")


def with_typed_values(raw_prices: DataFrame, feed_timezone: str = "UTC") -> DataFrame:
    """Add parsed price and timestamp columns, keeping all raw rows and columns."""
    typed_cols = {
        PRICE: parse_price(F.col("price")),
        UPDATED_AT: parse_feed_time(F.col("lastupdated"), feed_timezone),
    }
    return raw_prices.select("*", evaluate_once(**typed_cols))


def stage_prices(raw_prices: DataFrame, feed_timezone: str = "UTC") -> DataFrame:
    """Build the typed price history, one row per report with the required fields. Supports streaming input.

    The feed's timestamps have no time zone and are interpreted in ``feed_timezone``.
    """
    typed_prices = with_typed_values(
        raw_prices.filter(has_required_fields()), feed_timezone
    )
    return typed_prices.select(station_key(), "fueltype", PRICE, UPDATED_AT)


def report_times(raw_prices: DataFrame) -> DataFrame:
    """Return the staged rows with a valid timestamp, without reading or parsing their prices."""
    updated_at = evaluate_once(**{UPDATED_AT: parse_feed_time(F.col("lastupdated"))})
    return (
        raw_prices.filter(has_required_fields())
        .select(station_key(), "fueltype", updated_at)
        .filter(F.col(UPDATED_AT).isNotNull())
    )


def usable_reports(prices: DataFrame) -> DataFrame:
    """Return the staged rows that have both a timestamp and a price."""
    is_usable = F.col(UPDATED_AT).isNotNull() & F.col(PRICE).isNotNull()
    return prices.filter(is_usable).select(*STATION_FUEL_KEYS, PRICE, UPDATED_AT)


def stage_stations(raw_stations: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build typed stations with suburb, postcode and coordinates, followed by any raw ``passthrough_cols``."""
    point = parse_json_object(F.col("location"), "latitude: string, longitude: string")
    stations_with_code = raw_stations.filter(F.col("code").isNotNull())
    return stations_with_code.withColumn("point", point).select(
        station_key("code"),
        "brand",
        F.col("name").alias("station_name"),
        "address",
        "state",
        address.suburb(F.col("address")).alias("suburb"),
        address.extract_postcode(F.col("address")).alias("postcode"),
        parse_finite_double(F.col("point.latitude")).alias("latitude"),
        parse_finite_double(F.col("point.longitude")).alias("longitude"),
        *passthrough_cols,
    )
