"""Typed price history, partitioned by UTC month so each month can be read or overwritten independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import PRICE, UPDATED_AT
from forecourt.sources import periods
from forecourt.sources.table import Table


class PriceArchive:
    """Price history with monthly partitions such as '2026-05'. Rows without a valid timestamp go to 'unknown'."""

    def __init__(self, spark: SparkSession, path: str):
        self._month = periods.utc_month(UPDATED_AT)
        self._table = Table(spark, path, self._month)

    def store(self, prices_df: DataFrame, months: Sequence[str] | None = None) -> None:
        """Overwrite the whole archive, or only the given month partitions, with staged prices."""
        self._table.replace(prices_df, months)

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        return self._table.read(months)

    def manifest(self) -> DataFrame:
        """Return the row counts, station count and timestamp range of each archived month."""
        return (
            self.read()
            .groupBy(self._month.alias("event_month"))
            .agg(
                F.count("*").alias("row_count"),
                F.count(PRICE).alias("priced_rows"),
                F.count_distinct("stationcode").alias("station_count"),
                F.min(UPDATED_AT).alias("first_at"),
                F.max(UPDATED_AT).alias("last_at"),
            )
        )
