"""Gap-based reporting sessions per station, which late-arriving reports can extend or merge.

Spark's session windows emit a session only when a watermark closes it. Here no session is ever
closed, so sessions are stored and merged with each batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.domain import UPDATED_AT
from forecourt.functions.clock import HOUR, period_number, seconds_between
from forecourt.plans.staging import report_times
from forecourt.sources import periods
from forecourt.sources.table import Table
from forecourt.streaming.runner import accumulate_into, start

MAX_GAP_SECONDS = 72 * HOUR


def stretches(reports: DataFrame) -> DataFrame:
    """Pre-aggregate reports into one partial session per station and tumbling window of ``MAX_GAP_SECONDS``."""
    return (
        reports.groupBy(
            "stationcode", period_number(UPDATED_AT, MAX_GAP_SECONDS).alias("period")
        )
        .agg(
            F.min(UPDATED_AT).alias("session_start"),
            F.max(UPDATED_AT).alias("session_end"),
            F.count("*").alias("report_count"),
        )
        .drop("period")
    )


def fused(sessions: DataFrame) -> DataFrame:
    """Merge a station's sessions that overlap or are at most ``MAX_GAP_SECONDS`` apart."""
    station_window = Window.partitionBy("stationcode").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "lapse", seconds_between(max_prev_end, "session_start") > MAX_GAP_SECONDS
        )
        .withColumn("session", F.count_if("lapse").over(station_window))
        .groupBy("stationcode", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("report_count").alias("report_count"),
        )
        .drop("session")
    )


def maintain_sessions(
    raw_prices: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the sessions table at ``path``."""
    table = Table(raw_prices.sparkSession, path, periods.station_bucket())
    sink = accumulate_into(table, ["stationcode"], stretches, fused)
    return start(report_times(raw_prices), sink, checkpoint, every)
