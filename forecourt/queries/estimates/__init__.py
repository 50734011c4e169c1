"""Estimation queries: market-wide approximate aggregates, forecasts and other ML models."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.market import Market
from forecourt.models import forecasts, pricing_styles, silent_prices, suburbs, troughs
from forecourt.plans import sketches


def approx_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the market-wide 5th, 50th and 95th percentiles of closing prices per day and fuel type."""
    market = Market(spark, location)
    return sketches.price_quantiles(market.closes, market.stations)


def approx_active_stations(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct stations that reported each fuel type in the trailing 7 and 14 days."""
    return sketches.active_stations(Market(spark, location).prices)


def approx_heavy_reporters(spark: SparkSession, location: str) -> DataFrame:
    """Find each day's heavy-hitter stations, with approximate report counts."""
    return sketches.heavy_reporters(Market(spark, location).raw_prices)


def forecast_suburb_price(spark: SparkSession, location: str) -> DataFrame:
    """Forecast each suburb's next daily average from its history, using the last four weeks as the test set."""
    return forecasts.forecast_suburb_price(Market(spark, location).daily)


def predict_price_hike(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that a station's next close rises by 10 cents or more, for the last four weeks."""
    market = Market(spark, location)
    return forecasts.predict_price_hike(market.closes, market.stations)


def estimate_unreported_prices(spark: SparkSession, location: str) -> DataFrame:
    """Impute prices for stations that haven't reported for days, using their history and nearby stations."""
    market = Market(spark, location)
    return silent_prices.estimate_unreported_prices(market.closes, market.stations)


def cluster_station_pricing(spark: SparkSession, location: str) -> DataFrame:
    """Cluster stations into four pricing styles by price level, volatility and activity."""
    market = Market(spark, location)
    return pricing_styles.cluster_station_pricing(market.closes, market.stations)


def infer_missing_suburb(spark: SparkSession, location: str) -> DataFrame:
    """Infer the suburb from coordinates and postcode for stations whose address failed to parse."""
    return suburbs.infer_missing_suburb(Market(spark, location).stations)


def forecast_next_trough(spark: SparkSession, location: str) -> DataFrame:
    """Forecast the date and price of the next cycle trough for each suburb and fuel type."""
    return troughs.forecast_next_trough(Market(spark, location).daily)
