"""The three dashboard marts: current prices, daily suburb prices and the price cycle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.domain import (
    AVG_PRICE,
    MARKET_TIMEZONE,
    MAX_PRICE,
    MIN_PRICE,
    PRICE,
    STATION_FUEL_KEYS,
    SUBURB_DAY_KEYS,
    SUBURB_FUEL_KEYS,
    UPDATED_AT,
)
from forecourt.functions.clock import local_date
from forecourt.functions.prices import difference, exact_mean, relative_change
from forecourt.operators.keyed import (
    ROW_MULTIPLICITY,
    repartition_for_aggregation,
    greatest_per_key,
)
from forecourt.operators.sieves import prefilter_by_keys
from forecourt.plans.staging import usable_reports

LATEST = "latest_by_station"
DAILY = "daily_by_region"
CYCLE = "price_cycle"

ROLLING_DAYS = (7, 14)
_STATION_DETAILS = [
    "station_name",
    "brand",
    "address",
    "suburb",
    "postcode",
    "state",
    "latitude",
    "longitude",
]


def latest_reports(
    prices: DataFrame, keys: Sequence[str] = STATION_FUEL_KEYS
) -> DataFrame:
    """Return the latest report per key, even if its price is null. Ties go to the highest price."""
    return greatest_per_key(
        prices.filter(F.col(UPDATED_AT).isNotNull()), keys, [UPDATED_AT, PRICE]
    )


def latest_report_candidates(prices: DataFrame, gather: bool = False) -> DataFrame:
    """Prefilter reports to a small superset of those with the latest timestamp per station and fuel.

    ``prices`` is read twice, so it should be materialized. Finding the latest timestamps needs no sort or price column.
    ``gather`` repartitions first, so the scan holds no aggregation state, but each station's timestamps all go to one task.
    """
    agg_input = repartition_for_aggregation(prices, "stationcode") if gather else prices
    latest_timestamps = agg_input.groupBy(STATION_FUEL_KEYS).agg(
        F.max(UPDATED_AT).alias(UPDATED_AT)
    )
    return prefilter_by_keys(
        prices, latest_timestamps, [*STATION_FUEL_KEYS, UPDATED_AT]
    )


def join_stations(df: DataFrame, stations: DataFrame, *station_cols: str) -> DataFrame:
    """Inner join to ``stations`` on station code, adding ``station_cols``."""
    return df.join(stations.select("stationcode", *station_cols), "stationcode")


def with_station_details(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Enrich reports with station details for the map. Reports from unknown stations are dropped."""
    return join_stations(reports, stations, *_STATION_DETAILS)


def latest_by_station(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each known station's latest price per fuel, regardless of age, with the station's details."""
    return with_station_details(latest_reports(prices), stations)


def daily_close(prices: DataFrame, timezone: str = MARKET_TIMEZONE) -> DataFrame:
    """Return each station's last usable price per fuel and local day. Days without reports have no row."""
    keys = [*STATION_FUEL_KEYS, "report_date"]
    partitioned = repartition_for_aggregation(
        usable_reports(prices),
        "stationcode",
        report_date=local_date(UPDATED_AT, timezone),
    )
    reports = partitioned.select(*keys, PRICE, UPDATED_AT)
    if reports.isStreaming:
        return latest_reports(reports, keys)
    # Each day's few reports are already co-located, so ranking is cheaper than a two-phase aggregation.
    latest_first_window = Window.partitionBy(*keys).orderBy(
        F.desc(UPDATED_AT), F.desc(PRICE)
    )
    return (
        reports.withColumn("place", F.row_number().over(latest_first_window))
        .filter("place = 1")
        .drop("place")
    )


def digest(prices: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate the staged prices in one pass for the quality checks and the three marts.

    Keeps each daily close and each report missing a price or timestamp, with the number of reports it
    represents in ``ROW_MULTIPLICITY``. Rows that differ in ``extra_keys`` are aggregated separately.
    """
    keys = [
        *STATION_FUEL_KEYS,
        *extra_keys,
        "report_date",
        "untimed_price",
        "unpriced_at",
    ]
    untimed_price = F.when(F.col(UPDATED_AT).isNull(), F.col(PRICE))
    partitioned = repartition_for_aggregation(
        prices,
        "stationcode",
        *extra_keys,
        report_date=local_date(UPDATED_AT),
        untimed_price=untimed_price,
    )
    keyed = partitioned.withColumn(
        "unpriced_at", F.when(F.col(PRICE).isNull(), F.col(UPDATED_AT))
    )
    return greatest_per_key(
        keyed, keys, [UPDATED_AT, PRICE], **{ROW_MULTIPLICITY: F.count("*")}
    ).drop(*keys[-2:])


def reports_from_digest(price_digest: DataFrame) -> DataFrame:
    """Return candidates for each series' latest report. High-volume stations are already aggregated by day."""
    return latest_report_candidates(
        price_digest.select(*STATION_FUEL_KEYS, PRICE, UPDATED_AT), gather=True
    )


def closes_from_digest(price_digest: DataFrame) -> DataFrame:
    return price_digest.dropna(subset=[PRICE, UPDATED_AT]).select(
        *STATION_FUEL_KEYS, "report_date", PRICE, UPDATED_AT
    )


def suburb_statistics(
    closes: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean, min, max and count of closes per day, suburb and fuel, including null suburbs.

    ``within`` names period columns (in whole days) that the closes are already partitioned by, to avoid a shuffle.
    """
    statistics = closes.groupBy(*SUBURB_DAY_KEYS, *within).agg(
        exact_mean(PRICE).alias(AVG_PRICE),
        F.min(PRICE).alias(MIN_PRICE),
        F.max(PRICE).alias(MAX_PRICE),
        F.count("*").alias("station_count"),
        *extra_aggs,
    )
    return statistics.drop(*within)


def daily_by_region(closes: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute daily suburb prices. Using closes weights stations equally regardless of report frequency.

    Closes are repartitioned by series and month. This reduces skew from large suburbs while keeping enough
    days of a series co-located for downstream partial aggregation to reduce the rows shuffled.
    """
    suburb_closes = join_stations(closes, stations, "suburb")
    return suburb_statistics(
        repartition_for_aggregation(
            suburb_closes, *SUBURB_FUEL_KEYS, month=F.trunc("report_date", "month")
        ),
        within=["month"],
    )


def suburb_series_window() -> WindowSpec:
    """Return a date-ordered window per suburb and fuel. Partitions are small, with at most one row per day."""
    return Window.partitionBy(*SUBURB_FUEL_KEYS).orderBy(F.unix_date("report_date"))


def price_cycle(daily: DataFrame, sizes: Sequence[int] = ROLLING_DAYS) -> DataFrame:
    """Add the change since the previous row and the rolling min and max of the daily average.

    The window frames are row-based, so they span more days when the series has gaps;
    ``price_cycle_calendar`` uses calendar days.
    """
    series_window = suburb_series_window()
    previous_price = F.lag(AVG_PRICE).over(series_window)
    return _with_cycle_measures(
        daily,
        previous_price,
        sizes,
        lambda size: series_window.rowsBetween(1 - size, 0),
    )


def price_cycle_calendar(
    daily: DataFrame, sizes: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Add the ``price_cycle`` measures over calendar days, plus the row count of each window."""
    series_window = suburb_series_window()

    def build_frame(size: int) -> WindowSpec:
        return series_window.rangeBetween(1 - size, 0)

    has_previous_day = (
        F.datediff("report_date", F.lag("report_date").over(series_window)) == 1
    )
    previous_day_price = F.when(has_previous_day, F.lag(AVG_PRICE).over(series_window))
    coverage = {
        f"days_in_{size}": F.count("*").over(build_frame(size)) for size in sizes
    }
    return _with_cycle_measures(
        daily, previous_day_price, sizes, build_frame, **coverage
    )


def _with_cycle_measures(
    daily: DataFrame,
    previous: Column,
    sizes: Sequence[int],
    build_frame: Callable[[int], WindowSpec],
    **extra_cols: Column,
) -> DataFrame:
    rolling_cols = {
        f"rolling_{size}day_{name}_{PRICE}": agg_func(AVG_PRICE).over(build_frame(size))
        for size in sizes
        for name, agg_func in (("min", F.min), ("max", F.max))
    }
    return daily.withColumns(
        {"previous": previous, **rolling_cols, **extra_cols}
    ).select(
        *daily.columns,
        difference(AVG_PRICE, "previous").alias("day_over_day_change_cents_per_litre"),
        relative_change(AVG_PRICE, "previous").alias("day_over_day_pct_change"),
        *rolling_cols,
        *extra_cols,
    )
