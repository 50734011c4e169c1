"""Price hike alerts, which late-arriving reports can add, update or retract.

An alert depends on the previous report, however old it is. Two auxiliary tables make that lookup
cheap: the reports themselves, partitioned by month, and each series' first and last report of every
month. All three tables are bucketed by station. A batch reads in full only the affected months of
its stations' buckets; for all other months it needs only the boundary reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.domain import PRICE, STATION_FUEL_KEYS, UPDATED_AT
from forecourt.functions.clock import utc_date
from forecourt.functions.prices import is_sold_by_litre
from forecourt.operators.keyed import get_changed_rows
from forecourt.operators.sieves import prefilter_by_keys
from forecourt.plans.spells import price_hikes
from forecourt.plans.staging import stage_prices, usable_reports
from forecourt.session import materialize
from forecourt.sources import periods
from forecourt.sources.table import Table
from forecourt.streaming.runner import start

_SERIES_MONTH = [*STATION_FUEL_KEYS, "month"]
_ALERT_KEY = [*STATION_FUEL_KEYS, "hiked_at"]


def _month(timestamp_col: str) -> Column:
    return F.trunc(utc_date(timestamp_col), "month")


def _month_boundary_reports(reports: DataFrame) -> DataFrame:
    """Return each series' first and last report per month, breaking timestamp ties by highest price."""
    report = F.struct(UPDATED_AT, PRICE)
    first_report = F.max_by(report, F.struct(-F.unix_seconds(UPDATED_AT), PRICE))
    boundaries = reports.groupBy(_SERIES_MONTH).agg(
        F.array(first_report, F.max(report)).alias("ends")
    )
    return boundaries.select(*_SERIES_MONTH, F.inline("ends"))


def _alerts_to_recompute(hikes: DataFrame, affected: DataFrame) -> DataFrame:
    """Return the alerts of affected series that fall in an affected month or cross a month boundary."""
    months = affected.groupBy(STATION_FUEL_KEYS).agg(
        F.collect_set("month").alias("months")
    )
    needs_recompute = F.array_contains("months", _month("hiked_at")) | (
        _month("hiked_at") != _month("previous_at")
    )
    return hikes.join(months, STATION_FUEL_KEYS).filter(needs_recompute).drop("months")


def maintain_hike_alerts(
    raw_prices: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``price_hikes`` table at ``path``. Duplicate reports do not affect the alerts."""
    spark = raw_prices.sparkSession
    alerts, boundaries = (
        Table(spark, name, periods.station_bucket())
        for name in (path, f"{path}_month_ends")
    )
    reports = Table(
        spark,
        f"{path}_reports",
        F.concat_ws("-", periods.month("month"), periods.station_bucket()),
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        prev_version = reports.version().number
        month_reports = reports.append(batch)
        affected = materialize(month_reports.select(_SERIES_MONTH).distinct())
        if prev_version:
            existing = prefilter_by_keys(
                reports.read(reports.periods_of(affected), prev_version),
                affected,
                _SERIES_MONTH,
            )
            month_reports = month_reports.unionByName(
                existing.join(affected, _SERIES_MONTH, "left_semi")
            )
        boundaries.merge(
            _month_boundary_reports(month_reports), _SERIES_MONTH, replacing=affected
        )
        buckets = boundaries.periods_of(affected)
        other_boundaries = (
            boundaries.read(buckets)
            .join(affected, STATION_FUEL_KEYS, "left_semi")
            .join(affected, _SERIES_MONTH, "anti")
        )
        recomputed = _alerts_to_recompute(
            price_hikes(month_reports.unionByName(other_boundaries)), affected
        )
        if alerts.exists():
            changes = get_changed_rows(
                _alerts_to_recompute(alerts.read(buckets), affected),
                recomputed,
                _ALERT_KEY,
            )
            alerts.apply_changes(materialize(changes), _ALERT_KEY)
        else:
            alerts.replace(recomputed)

    valid_reports = usable_reports(stage_prices(raw_prices)).filter(is_sold_by_litre())
    return start(
        valid_reports.withColumn("month", _month(UPDATED_AT)),
        process_batch,
        checkpoint,
        every,
    )
