"""Queries on station history and address quality."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.market import Market
from forecourt.plans import addresses, marts, staging, stations
from forecourt.session import scratch_folder
from forecourt.sources import responses
from forecourt.sources.table import Table


def station_history(spark: SparkSession, location: str) -> DataFrame:
    """Store and return the version history of each station's name, brand, address and coordinates."""
    station_records = responses.STATIONS.elements(
        Market(spark, location).station_responses
    )
    history = Table(spark, scratch_folder(spark))
    history.replace(stations.version_history(stations.detail_changes(station_records)))
    return history.read()


def delisted_stations(spark: SparkSession, location: str) -> DataFrame:
    """Find delisted stations that remain on the map only because a sync never deletes rows."""
    market = Market(spark, location)
    return stations.delisted(
        market.raw_stations,
        market.station_responses,
        staging.report_times(market.raw_prices),
    )


def relisted_stations(spark: SparkSession, location: str) -> DataFrame:
    """Find sites that closed and reopened under a new station code, so that their histories can be linked."""
    market = Market(spark, location)
    return stations.relisted(market.stations, staging.report_times(market.raw_prices))


def address_parse_report(spark: SparkSession, location: str) -> DataFrame:
    """Count the addresses in each state that parse to a suburb, with failure reasons for the rest."""
    return addresses.parse_report(Market(spark, location).stations)


def repair_suburbs(spark: SparkSession, location: str) -> DataFrame:
    """Assign one consistent suburb to each station, correcting for known address errors."""
    return addresses.repair_suburbs(Market(spark, location).stations)
