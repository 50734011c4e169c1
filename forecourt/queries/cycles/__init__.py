"""Price cycle queries: turning points, cycle length and each suburb's current position."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.market import Market
from forecourt.plans import cycles, marts


def price_cycle_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Compute price cycle metrics over calendar days, so that reporting gaps don't widen the windows."""
    return marts.price_cycle_calendar(Market(spark, location).daily)


def daily_by_region_filled(spark: SparkSession, location: str) -> DataFrame:
    """Return daily suburb prices, forward-filling each station's closing price on days with no reports."""
    market = Market(spark, location)
    return cycles.daily_by_region_filled(market.closes, market.stations)


def cycle_turning_points(spark: SparkSession, location: str) -> DataFrame:
    """Find the troughs and peaks of each suburb's price cycle."""
    return cycles.turning_points(Market(spark, location).daily)


def cycle_spans(spark: SparkSession, location: str) -> DataFrame:
    """Compute the length, amplitude and rate of increase of each completed cycle."""
    return cycles.cycle_spans(Market(spark, location).daily)


def troughs_vs_holidays(spark: SparkSession, location: str) -> DataFrame:
    """Match each trough to the nearest public holiday, to show whether prices bottom out just before holidays."""
    market = Market(spark, location)
    return cycles.troughs_vs_holidays(market.daily, market.holidays)


def cycle_position_now(spark: SparkSession, location: str) -> DataFrame:
    """Return each suburb's current position in its price cycle, indicating whether to fill up or wait."""
    return cycles.current_cycle_position(Market(spark, location).daily)


def cycle_period(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the period in days and the strength of each suburb's price cycle."""
    return cycles.cycle_period(Market(spark, location).daily)


def suburb_lead_lag(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of days by which each suburb leads or lags the overall market."""
    return cycles.lead_lag(Market(spark, location).daily)


def weekday_price_profile(spark: SparkSession, location: str) -> DataFrame:
    """Rank the days of the week from cheapest to most expensive for each suburb and fuel type."""
    return cycles.weekday_profile(Market(spark, location).daily)
