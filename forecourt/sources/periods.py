"""Partition expressions for stored tables, so that small updates read and rewrite only a few partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.clock import utc_date

UNKNOWN = "unknown"
# Changing this requires rebuilding all tables partitioned by station bucket.
STATION_BUCKETS = 16


def day(date: Column | str) -> Column:
    """Return the daily partition value, e.g. '2026-05-04', or 'unknown' for null."""
    return F.coalesce(F.to_date(date).cast("string"), F.lit(UNKNOWN))


def month(date: Column | str) -> Column:
    """Return the monthly partition value, e.g. '2026-05', or 'unknown' for null."""
    return F.substring(day(date), 1, 7)


def utc_day(timestamp: Column | str) -> Column:
    return day(utc_date(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    return month(utc_date(timestamp))


def report_month() -> Column:
    return month("report_date")


def station_bucket() -> Column:
    return F.concat(
        F.lit("bucket-"),
        F.pmod(F.xxhash64("stationcode"), F.lit(STATION_BUCKETS)).cast("string"),
    )
