"""The shape and timing of each suburb's price cycle, from the daily table.

A series is one suburb and fuel type. It has at most one row per day regardless of station count,
so window partition size is bounded by the date range. Consecutive steps use the same partitioning
and therefore share one shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.domain import (
    AVG_PRICE,
    MAX_PRICE,
    MIN_PRICE,
    PRICE,
    STATION_FUEL_KEYS,
    SUBURB_DAY_KEYS,
    SUBURB_FUEL_KEYS,
)
from forecourt.functions.prices import (
    difference,
    exact_mean,
    is_plausible,
    is_sold_by_litre,
)
from forecourt.operators.keyed import get_shuffle_partitions
from forecourt.operators.series import explode_date_range
from forecourt.plans.marts import join_stations, suburb_series_window, suburb_statistics
from forecourt.session import materialize

TROUGH, PEAK = "trough", "peak"
# A turning point is the minimum or maximum within this many days on either side.
TURNING_POINT_WINDOW_DAYS = 7
SHORTEST_PERIOD_DAYS, LONGEST_PERIOD_DAYS = 7, 45
MAX_LAG_DAYS = 7
# Correlations over fewer pairs of days than this are discarded as unreliable.
MIN_CORRELATION_PAIRS = 30
_FILLED_DAYS_PER_TASK = 500_000


def is_plausible_day() -> Column:
    """Check that a daily row is for a fuel sold by the litre and has plausible min and max prices."""
    return is_sold_by_litre() & is_plausible(MIN_PRICE) & is_plausible(MAX_PRICE)


def daily_by_region_filled(closes: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute daily suburb prices, forward-filling each station's close over days without a report.

    A few closes can expand into many rows, so the partition count is based on the number of filled days.
    Closes are repartitioned by suburb, fuel and fortnight first, so the exploded rows are never shuffled.
    """
    suburb_closes = materialize(
        join_stations(closes, stations, "suburb").select(
            *STATION_FUEL_KEYS, "suburb", "report_date", PRICE
        )
    )
    epoch_day = F.unix_date("report_date")
    series_bounds = suburb_closes.groupBy(STATION_FUEL_KEYS).agg(
        F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
    )
    last_day, filled_day_count = series_bounds.agg(
        F.max("last"), F.count("*") * (F.max("last") + 1) - F.sum("first")
    ).first()
    num_partitions = max(
        get_shuffle_partitions(suburb_closes),
        (filled_day_count or 0) // _FILLED_DAYS_PER_TASK,
    )

    next_close_day = F.lead("closed_on").over(
        Window.partitionBy(*STATION_FUEL_KEYS).orderBy("closed_on")
    )
    fortnights = F.sequence(
        *(F.floor(F.col(bound) / 14).cast("int") for bound in ("closed_on", "through"))
    )
    price_intervals = (
        suburb_closes.withColumn("closed_on", epoch_day)
        .withColumn("through", F.coalesce(next_close_day - 1, F.lit(last_day)))
        .select(
            *SUBURB_FUEL_KEYS,
            PRICE,
            "closed_on",
            "through",
            F.explode(fortnights).alias("fortnight"),
        )
        .repartition(num_partitions, *SUBURB_FUEL_KEYS, "fortnight")
    )
    fortnight_start = F.col("fortnight") * 14
    bounds = F.greatest("closed_on", fortnight_start), F.least(
        "through", fortnight_start + 13
    )
    filled = explode_date_range(
        price_intervals, "report_date", *map(F.date_from_unix_date, bounds)
    )
    reported_count = F.count_if(epoch_day == F.col("closed_on")).alias("reported_count")
    return suburb_statistics(filled, reported_count, within=["fortnight"])


def with_turning_points(
    daily: DataFrame, days: int = TURNING_POINT_WINDOW_DAYS
) -> DataFrame:
    """Add ``kind``: 'trough', 'peak' or null. A flat trough or peak is labelled on its first day."""
    preceding_window = suburb_series_window().rangeBetween(-days, -1)
    following_window = suburb_series_window().rangeBetween(1, days)
    price = F.col(AVG_PRICE)
    is_trough = (price < F.min(price).over(preceding_window)) & (
        price <= F.min(price).over(following_window)
    )
    is_peak = (price > F.max(price).over(preceding_window)) & (
        price >= F.max(price).over(following_window)
    )
    return daily.withColumn("kind", F.when(is_trough, TROUGH).when(is_peak, PEAK))


def turning_points(daily: DataFrame) -> DataFrame:
    return (
        with_turning_points(daily)
        .filter(F.col("kind").isNotNull())
        .select(*SUBURB_DAY_KEYS, "kind", AVG_PRICE)
    )


def with_troughs(daily: DataFrame) -> DataFrame:
    """Add ``trough_date``, set on troughs, and ``cycle_days``, the days since the previous trough."""
    preceding_window = suburb_series_window().rowsBetween(Window.unboundedPreceding, -1)
    labelled = with_turning_points(daily).withColumn(
        "trough_date", F.when(F.col("kind") == TROUGH, F.col("report_date"))
    )
    return labelled.withColumn(
        "cycle_days",
        F.datediff("trough_date", F.max("trough_date").over(preceding_window)),
    )


def cycle_spans(daily: DataFrame) -> DataFrame:
    """Return one row per completed trough-to-trough cycle, with its peak."""
    cumulative_window = suburb_series_window().rowsBetween(Window.unboundedPreceding, 0)
    days_since_start = F.datediff("report_date", "start_date")
    cycles = (
        with_troughs(daily)
        .withColumn("start_date", F.max("trough_date").over(cumulative_window))
        .filter(F.col("start_date").isNotNull())
        .groupBy(*SUBURB_FUEL_KEYS, "start_date")
        .agg(
            F.min_by(AVG_PRICE, "report_date").alias("trough_price"),
            F.max(
                F.struct(
                    F.col(AVG_PRICE).alias("price"),
                    (-days_since_start).alias("earliness"),
                )
            ).alias("peak"),
        )
        .withColumn(
            "end_date",
            F.lead("start_date").over(
                Window.partitionBy(*SUBURB_FUEL_KEYS).orderBy("start_date")
            ),
        )
    )
    rise_days = -F.col("peak.earliness")
    return cycles.filter(F.col("end_date").isNotNull()).select(
        *SUBURB_FUEL_KEYS,
        "start_date",
        "end_date",
        F.datediff("end_date", "start_date").alias("length_days"),
        "trough_price",
        F.date_add("start_date", rise_days).alias("peak_date"),
        F.col("peak.price").alias("peak_price"),
        difference("peak.price", "trough_price").alias("amplitude"),
        rise_days.alias("rise_days"),
    )


def troughs_vs_holidays(
    daily: DataFrame, holidays: DataFrame, state: str = "NSW"
) -> DataFrame:
    """Match each trough to the nearest holiday in ``state``. Ties go to the later holiday."""
    # Deduplicate by date so the collected array stays small regardless of the holiday table's size.
    calendar = (
        holidays.filter((F.col("state") == state) & F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(F.min("holiday_name").alias("holiday_name"))
        .agg(F.collect_list(F.struct("holiday_date", "holiday_name")))
    )

    def build_sort_key(holiday: Column) -> Column:
        days_past = F.datediff("report_date", holiday["holiday_date"])
        return F.struct(
            F.abs(days_past).alias("days_apart"),
            days_past.alias("days_past"),
            holiday.alias("holiday"),
        )

    return (
        turning_points(daily)
        .filter(F.col("kind") == TROUGH)
        .withColumn("calendar", calendar.scalar())
        .select(
            *SUBURB_DAY_KEYS,
            AVG_PRICE,
            F.array_min(F.transform("calendar", build_sort_key))["holiday"].alias(
                "nearest"
            ),
        )
        .select(*SUBURB_DAY_KEYS, AVG_PRICE, "nearest.*")
        .withColumn("days_to_holiday", F.datediff("holiday_date", "report_date"))
    )


def current_cycle_position(daily: DataFrame, lookback_rows: int = 14) -> DataFrame:
    """Return the position of each series' latest price within its recent price range and its cycle."""
    is_recent = (
        F.lead("report_date", lookback_rows).over(suburb_series_window()).isNull()
    )
    series_stats = (
        with_troughs(daily)
        .withColumn("recent_price", F.when(is_recent, F.col(AVG_PRICE)))
        .groupBy(SUBURB_FUEL_KEYS)
        .agg(
            F.max("report_date").alias("report_date"),
            F.max_by(AVG_PRICE, "report_date").alias(AVG_PRICE),
            F.min("recent_price").alias("low"),
            F.max("recent_price").alias("high"),
            F.max("trough_date").alias("last_trough_date"),
            F.median("cycle_days").alias("usual_cycle_days"),
        )
    )
    above_low, price_range = (
        difference(price_col, "low").cast("double") for price_col in (AVG_PRICE, "high")
    )
    return series_stats.select(
        *SUBURB_FUEL_KEYS,
        "report_date",
        AVG_PRICE,
        F.try_divide(above_low, price_range).alias("range_position"),
        "last_trough_date",
        F.datediff("report_date", "last_trough_date").alias("days_since_trough"),
        "usual_cycle_days",
    )


def cycle_period(daily: DataFrame) -> DataFrame:
    """Estimate each series' cycle period as the lag in days with the highest autocorrelation."""
    observation = F.struct(
        F.unix_date("report_date").alias("day"),
        F.col(AVG_PRICE).cast("double").alias("price"),
    )
    series = (
        daily.filter(is_plausible_day())
        .groupBy(SUBURB_FUEL_KEYS)
        .agg(F.sort_array(F.collect_list(observation)).alias("rows"))
        .select(
            *SUBURB_FUEL_KEYS,
            F.col("rows.day").alias("days"),
            F.col("rows.price").alias("prices"),
        )
    )
    # With at most one row per day, row offsets up to LONGEST_PERIOD_DAYS cover every candidate lag.
    other_index = F.col("row") + F.col("rows_on")
    pairs = (
        series.select("*", F.posexplode("prices").alias("row", "price"))
        .withColumn(
            "rows_on", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_PERIOD_DAYS)))
        )
        .select(
            *SUBURB_FUEL_KEYS,
            (F.get("days", other_index) - F.get("days", "row")).alias("lag"),
            "price",
            F.get("prices", other_index).alias("other_price"),
        )
        .filter(F.col("lag").between(SHORTEST_PERIOD_DAYS, LONGEST_PERIOD_DAYS))
    )
    return _best_lag(pairs).withColumnRenamed("lag", "period_days")


def lead_lag(daily: DataFrame) -> DataFrame:
    """Estimate how many days each series lags the market average; negative if it leads."""
    plausible_days = materialize(
        daily.filter(is_plausible_day()).select(
            *SUBURB_DAY_KEYS, AVG_PRICE, "station_count"
        )
    )
    # Use decimal arithmetic so that a flat market average stays exactly constant.
    weighted_sum = F.sum(
        F.col(AVG_PRICE).cast("decimal(12,9)") * F.col("station_count")
    ).cast("decimal(24,9)")
    lagged_market = (
        plausible_days.groupBy("fueltype", "report_date")
        .agg(
            (weighted_sum / F.sum("station_count")).cast("double").alias("other_price")
        )
        .withColumn(
            "lag", F.explode(F.sequence(F.lit(-MAX_LAG_DAYS), F.lit(MAX_LAG_DAYS)))
        )
        .groupBy("fueltype", F.date_add("report_date", "lag").alias("report_date"))
        .agg(F.collect_list(F.struct("lag", "other_price")).alias("market"))
    )
    pairs = (
        plausible_days.repartition(*SUBURB_FUEL_KEYS)
        .join(lagged_market, ["fueltype", "report_date"])
        .select(
            *SUBURB_FUEL_KEYS, F.col(AVG_PRICE).cast("double").alias("price"), "market"
        )
        .select(*SUBURB_FUEL_KEYS, "price", F.inline("market"))
    )
    return _best_lag(pairs).withColumnRenamed("lag", "lag_days")


def _best_lag(pairs: DataFrame) -> DataFrame:
    """Return the ``lag`` with the highest correlation of ``price`` and ``other_price`` per series.

    Correlations are compared to six decimal places. Ties go to the smallest absolute lag, then the negative one.
    """
    # Computed manually because ``corr`` raises an error when either column is constant.
    correlation = F.try_divide(
        F.covar_pop("price", "other_price"),
        F.stddev_pop("price") * F.stddev_pop("other_price"),
    )
    # Rounding error from merging partial aggregates can give a constant column a nonzero stddev, so compare min and max.
    both_vary = (F.min("price") < F.max("price")) & (
        F.min("other_price") < F.max("other_price")
    )
    correlations = (
        pairs.groupBy(*SUBURB_FUEL_KEYS, "lag")
        .agg(
            F.when(both_vary, correlation).alias("correlation"),
            F.count("*").alias("pair_count"),
        )
        .filter(
            F.col("correlation").isNotNull()
            & (F.col("pair_count") >= MIN_CORRELATION_PAIRS)
        )
    )
    sort_key = F.struct(-F.round("correlation", 6), F.abs("lag"), "lag")
    best = F.min_by(F.struct("lag", "correlation", "pair_count"), sort_key)
    return (
        correlations.groupBy(SUBURB_FUEL_KEYS)
        .agg(best.alias("best"))
        .select(*SUBURB_FUEL_KEYS, "best.*")
    )


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Compute each series' mean price per weekday (1 is Monday), ranked cheapest first."""
    return (
        daily.groupBy(
            *SUBURB_FUEL_KEYS, (F.weekday("report_date") + 1).alias("weekday")
        )
        .agg(F.count("*").alias("day_count"), exact_mean(AVG_PRICE).alias("mean_price"))
        .withColumn(
            "price_rank",
            F.rank().over(Window.partitionBy(*SUBURB_FUEL_KEYS).orderBy("mean_price")),
        )
    )
