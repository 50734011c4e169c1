"""Access to the raw tables at a storage location and the derived DataFrames that most analyses use."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import marts, staging
from forecourt.sources import raw, responses
from forecourt.sources.landing import read_payloads


@dataclass
class Market:
    """Raw, staging and mart tables as lazy DataFrames. Nothing is read or persisted until it is used."""

    spark: SparkSession
    location: str

    @cached_property
    def raw_stations(self) -> DataFrame:
        return raw.read_table(self.spark, self.location, raw.STATIONS)

    @cached_property
    def raw_prices(self) -> DataFrame:
        return raw.read_table(self.spark, self.location, raw.PRICES)

    @cached_property
    def holidays(self) -> DataFrame:
        return raw.read_table(self.spark, self.location, raw.HOLIDAYS)

    @cached_property
    def station_responses(self) -> DataFrame:
        return responses.STATIONS.open(
            read_payloads(self.spark, self.location, raw.REFERENCE_PAYLOADS)
        )

    @cached_property
    def price_responses(self) -> DataFrame:
        return responses.PRICES.open(
            read_payloads(self.spark, self.location, raw.PRICE_PAYLOADS)
        )

    @cached_property
    def stations(self) -> DataFrame:
        return staging.stage_stations(self.raw_stations)

    @cached_property
    def prices(self) -> DataFrame:
        return staging.stage_prices(self.raw_prices)

    @cached_property
    def latest(self) -> DataFrame:
        return marts.latest_by_station(self.prices, self.stations)

    @cached_property
    def closes(self) -> DataFrame:
        return marts.daily_close(self.prices)

    @cached_property
    def daily(self) -> DataFrame:
        return marts.daily_by_region(self.closes, self.stations)
