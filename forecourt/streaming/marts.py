"""Keep the current-price and daily tables up to date from a stream of raw price rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.domain import STATION_FUEL_KEYS, SUBURB_DAY_KEYS
from forecourt.plans import deltas, marts
from forecourt.plans.staging import stage_prices
from forecourt.session import materialize
from forecourt.sources import periods
from forecourt.sources.table import Table
from forecourt.streaming.runner import start


def maintain_latest(
    raw_prices: DataFrame,
    stations: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``latest_by_station`` table at ``path``. Streaming state holds one report per series."""
    latest = Table(raw_prices.sparkSession, path, periods.station_bucket())

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        updates = materialize(batch)
        latest.merge(
            marts.with_station_details(updates, stations),
            STATION_FUEL_KEYS,
            replacing=updates,
        )

    return start(
        marts.latest_reports(stage_prices(raw_prices)), process_batch, checkpoint, every
    )


def maintain_daily(
    raw_prices: DataFrame,
    stations: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``daily_by_region`` table at ``path``, recomputing any day that a report affects.

    A later closing price can raise a day's minimum, so days are recomputed from their closing prices.
    No day is ever final, so these are stored in an auxiliary table partitioned by day rather than in
    streaming state. Appending a batch twice is safe, since only a station's latest close is used.
    """
    spark = raw_prices.sparkSession
    daily = Table(spark, path, periods.report_month())
    closes = Table(spark, f"{path}_closes", periods.day("report_date"))

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        prev_version = closes.version().number
        new_closes = closes.append(marts.daily_close(batch))
        affected = deltas.daily_keys(new_closes, stations)
        if prev_version:
            recomputed = deltas.daily_rows(
                closes.read(closes.periods_of(new_closes)), stations, affected
            )
        else:
            recomputed = marts.daily_by_region(new_closes, stations)
        daily.merge(recomputed, SUBURB_DAY_KEYS, replacing=affected)

    return start(stage_prices(raw_prices), process_batch, checkpoint, every)
