"""Windowed metrics over a stream of raw price rows.

Both monitors need each report's station. Joining the stream directly to the stations would send all
reports for a hot station key to one task, and adaptive query execution does not handle that skew in a
stateful query. Each batch is therefore pre-aggregated per station, and the windows are kept in the stored table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.domain import PRICE, STATION_FUEL_KEYS, UPDATED_AT
from forecourt.functions.clock import DAY, HOUR, period_start, seconds_between
from forecourt.functions.prices import is_plausible, is_sold_by_litre
from forecourt.plans.marts import join_stations
from forecourt.plans.staging import (
    has_required_fields,
    stage_prices,
    station_key,
    usable_reports,
    with_typed_values,
)
from forecourt.sources import periods
from forecourt.sources.table import Table
from forecourt.streaming.runner import accumulate_into, start

LATE_AFTER_SECONDS = DAY
WINDOW_HOURS, SLIDE_HOURS = 24, 6

_HEALTH_COUNTS = (
    "row_count",
    "dropped_rows",
    "null_prices",
    "null_times",
    "unknown_stations",
    "out_of_range",
    "late_rows",
    "future_rows",
)
_WINDOW_KEY = ["window_start", "state", "fueltype"]


def feed_health(raw_prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Count total rows, dropped rows and data quality issues in the accepted rows, per UTC hour of arrival."""
    delay = seconds_between(UPDATED_AT, "synced_at")
    quality_issues = {
        "null_prices": F.col(PRICE).isNull(),
        "null_times": F.col(UPDATED_AT).isNull(),
        "out_of_range": is_sold_by_litre() & ~is_plausible(PRICE),
        "late_rows": delay > LATE_AFTER_SECONDS,
        "future_rows": delay < 0,
    }
    accepted_count = F.col("row_count") - F.col("dropped_rows")
    return _hourly_totals(
        with_typed_values(raw_prices)
        .groupBy(station_key(), period_start("synced_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~has_required_fields()).alias("dropped_rows"),
            *(
                F.count_if(has_required_fields() & condition).alias(name)
                for name, condition in quality_issues.items()
            ),
        )
        .join(
            stations.select("stationcode", F.lit(True).alias("known")),
            "stationcode",
            "left",
        )
        .withColumn(
            "unknown_stations", F.when(F.col("known"), 0).otherwise(accepted_count)
        )
    )


def _hourly_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNTS)
    )


def sliding_prices(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate reported prices per state and fuel type over sliding windows built from shared panes."""
    station_panes = (
        usable_reports(prices)
        .groupBy(
            *STATION_FUEL_KEYS,
            period_start(UPDATED_AT, SLIDE_HOURS * HOUR).alias("pane"),
        )
        .agg(
            F.count("*").alias("report_count"),
            F.avg(F.col(PRICE).cast("double")).alias("mean_price"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
        )
    )
    panes = _merge_summaries(
        join_stations(station_panes, stations, "state"), ["pane", "state", "fueltype"]
    )
    window = F.window("pane", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    return _merge_summaries(
        panes, [window["start"].alias("window_start"), "state", "fueltype"]
    )


def _merge_summaries(summaries: DataFrame, keys: list[Column | str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("report_count").alias("report_count"),
        (
            F.sum(F.col("mean_price") * F.col("report_count")) / F.sum("report_count")
        ).alias("mean_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def maintain_feed_health(
    raw_prices: DataFrame,
    stations: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``feed_health`` table at ``path``."""
    table = Table(raw_prices.sparkSession, path, periods.utc_month("hour_start"))
    sink = accumulate_into(
        table, ["hour_start"], partial(feed_health, stations=stations), _hourly_totals
    )
    return start(raw_prices, sink, checkpoint, every)


def maintain_sliding_prices(
    raw_prices: DataFrame,
    stations: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``sliding_prices`` table at ``path``."""
    table = Table(raw_prices.sparkSession, path, periods.utc_month("window_start"))
    aggregate_batch = partial(sliding_prices, stations=stations)
    sink = accumulate_into(
        table, _WINDOW_KEY, aggregate_batch, partial(_merge_summaries, keys=_WINDOW_KEY)
    )
    return start(stage_prices(raw_prices), sink, checkpoint, every)
