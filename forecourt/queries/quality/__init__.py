"""Data quality queries: checks, failing rows and coverage gaps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from forecourt.market import Market
from forecourt.plans import coverage, marts
from forecourt.plans.marts import CYCLE, DAILY, LATEST
from forecourt.plans.staging import STAGED_PRICES, STAGED_STATIONS
from forecourt.session import run_concurrently, materialize, scratch_folder
from forecourt.sources import raw


def row_count_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile row counts from the raw prices to the daily table, so that data loss shows as a discrepancy."""
    market = Market(spark, location)
    return coverage.row_count_reconciliation(market.raw_prices, market.stations)


def orphan_prices(spark: SparkSession, location: str) -> DataFrame:
    """Find prices that are dropped from the derived tables because they have no matching station."""
    market = Market(spark, location)
    return coverage.unmatched_prices(market.prices, market.stations)


def stale_prices(spark: SparkSession, location: str) -> DataFrame:
    """Find current prices over 30 days old, distinguishing discontinued fuels from inactive stations."""
    market = Market(spark, location)
    return coverage.stale_prices(market.latest, market.raw_prices)


def reporting_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of stations that reported per state and day, to detect outages."""
    market = Market(spark, location)
    return coverage.reporting_coverage(market.prices, market.stations)


def _tables_to_validate(market: Market, *table_names: str) -> dict[str, DataFrame]:
    """Build the named tables (default: all five) in one scan of the log. Staged prices are returned as a digest."""
    stations = market.stations
    digest = materialize(marts.digest(market.prices))
    latest = marts.latest_by_station(marts.reports_from_digest(digest), stations)
    daily = marts.daily_by_region(marts.closes_from_digest(digest), stations)
    if not table_names:
        # Materialize both tables because several checks read each of them.
        latest, daily = run_concurrently(
            market.spark, partial(materialize, latest), partial(materialize, daily)
        )
    tables = {
        STAGED_STATIONS: stations,
        STAGED_PRICES: digest,
        LATEST: latest,
        DAILY: daily,
    }
    tables[CYCLE] = marts.price_cycle(daily)
    return {name: tables[name] for name in table_names or tables}
