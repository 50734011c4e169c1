"""Extract dates, months and hours from timestamps in an explicit time zone.

Spark's casts between timestamps and dates use the session time zone. These helpers use epoch
seconds instead, so results do not depend on that setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.domain import MARKET_TIMEZONE

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing ``instant``."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def period_start(instant: Column | str, period_seconds: int) -> Column:
    return F.timestamp_seconds(period_number(instant, period_seconds) * period_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, unaffected by daylight saving transitions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def local_date(instant: Column | str, zone: str = MARKET_TIMEZONE) -> Column:
    return utc_date(F.from_utc_timestamp(instant, zone))


def local_month(instant: Column | str, zone: str = MARKET_TIMEZONE) -> Column:
    """Return the first day of the local month."""
    return F.trunc(local_date(instant, zone), "month")


def local_hour(instant: Column | str, zone: str = MARKET_TIMEZONE) -> Column:
    return F.pmod(
        period_number(F.from_utc_timestamp(instant, zone), HOUR), F.lit(24)
    ).cast("int")


def local_midnight(date: Column | str, zone: str = MARKET_TIMEZONE) -> Column:
    """Return the timestamp at the start of ``date`` in ``zone``."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY), zone
    )


def format_utc_timestamp(instant: Column) -> Column:
    """Format a timestamp as a UTC string, e.g. '2026-05-04 03:00:00+00:00'."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(instant)
    utc_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.concat(utc_ntz.cast("string"), F.lit("+00:00"))
