"""Forecast the date and price of each suburb's next price trough.

A suburb's petrol grades cycle together, so they are pooled into one index, which has fewer gaps and less
noise than any single grade. A cycle is a gradual decline ended by a hike or, in some towns, a gradual rise
ended by a drop. The date of the next such reset is the average of two estimates: one adds whole cycles to
the last reset, and the other uses the price's position within its recent range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.domain import AVG_PRICE, PETROL_GRADES, SUBURB_FUEL_KEYS
from forecourt.operators.keyed import null_safe_join
from forecourt.plans.cycles import is_plausible_day
from forecourt.session import materialize

# Stations hike on different days, so the index moves less than any individual station's price.
_RESET_CENTS = 7
_STEP_DAYS = 3
_DAYS_BETWEEN_RESETS = 6
# Minimum correlation between the index and days since the last reset. Below it, resets are treated as noise.
_MIN_SAWTOOTH_SCORE = 0.5
# A reset overdue by up to this fraction of a cycle is assumed to be pending, even with no reports to confirm it.
_GRACE_FRACTION = 0.25
# Fraction of days trimmed from each tail of a cycle's price range, to exclude outliers from reporting errors.
_TRIM_FRACTION = 0.05


def forecast_next_trough(daily: DataFrame) -> DataFrame:
    """Forecast the next trough per suburb and fuel, on or after ``as_of_date`` (the latest date in ``daily``).

    ``regularity`` is the fraction of the suburb's past cycles within two days of ``cycle_days``, and indicates
    how reliable the predicted date is. Diesel, gas, and suburbs with no detected cycle get null predictions.
    """
    is_valid_petrol = F.col("fueltype").isin(*PETROL_GRADES) & is_plausible_day()
    petrol_price = F.when(is_valid_petrol, F.col(AVG_PRICE).cast("double")).alias(
        "amount"
    )
    daily_prices = materialize(
        daily.select(
            *SUBURB_FUEL_KEYS, F.unix_date("report_date").alias("day"), petrol_price
        )
    )
    price_index = materialize(
        daily_prices.withColumn(
            "swing",
            F.col("amount")
            - F.avg("amount").over(Window.partitionBy(*SUBURB_FUEL_KEYS)),
        )
        .dropna(subset="swing")
        .groupBy("suburb", "day")
        .agg(F.median("swing").alias("index"))
    )
    fuel_offsets = (
        null_safe_join(daily_prices, price_index, ["suburb", "day"], "left")
        .groupBy(SUBURB_FUEL_KEYS)
        .agg(F.avg(F.col("amount") - F.col("index")).alias("above_index"))
        .withColumn("cycling", F.col("above_index").isNotNull())
    )
    as_of_day = F.lit(daily_prices.agg(F.max("day")).first()[0]).cast("int")
    cycle_days = F.col("cycle_days")
    # Where prices rise and then drop, the trough falls on the day after the reset.
    trough_lag = (F.col("direction") < 0).cast("int")
    trough_day = F.round(_next_reset(as_of_day)).cast("int") + trough_lag
    regular_cycles = F.filter(
        "lengths",
        lambda length: F.abs(
            length - _round_to_cycle_count(length, cycle_days) * cycle_days
        )
        <= 2,
    )
    low, high = F.col("range")[0], F.col("range")[1]
    trough_level = low - (high - low) * _TRIM_FRACTION / (1 - 2 * _TRIM_FRACTION)
    cycle_stats = _summarise_cycles(_with_resets(price_index)).withColumn(
        "cycling", F.lit(True)
    )
    return null_safe_join(
        fuel_offsets, cycle_stats, ["suburb", "cycling"], "left"
    ).select(
        *SUBURB_FUEL_KEYS,
        F.date_from_unix_date(as_of_day).alias("as_of_date"),
        F.zeroifnull(F.array_size("lengths") + 1).alias("troughs_seen"),
        F.date_from_unix_date(F.col("last_reset") + trough_lag).alias(
            "last_trough_date"
        ),
        cycle_days,
        (F.array_size(regular_cycles) / F.array_size("lengths")).alias("regularity"),
        F.date_from_unix_date(
            F.when(trough_day.isNotNull(), F.greatest(trough_day, as_of_day))
        ).alias("predicted_date"),
        (F.col("above_index") + trough_level).alias("predicted_price"),
    )


def _with_resets(price_index: DataFrame) -> DataFrame:
    """Add the suburb's reset ``direction``, ``reset`` on the day before each jump, and ``age`` (days since the last)."""
    series_window = Window.partitionBy("suburb").orderBy("day")
    leading_avg = F.avg("index").over(series_window.rangeBetween(1, _STEP_DAYS))
    trailing_avg = F.avg("index").over(series_window.rangeBetween(1 - _STEP_DAYS, 0))
    # Prices drift on most days, so resets go in the opposite direction to the median step.
    direction = F.when(
        F.median("step").over(Window.partitionBy("suburb")) > 0, -1
    ).otherwise(1)
    jump = F.col("direction") * F.col("step")
    frame_bounds = ((-_DAYS_BETWEEN_RESETS, -1), (1, _DAYS_BETWEEN_RESETS))
    max_before, max_after = (
        F.zeroifnull(F.max(jump).over(series_window.rangeBetween(*bounds)))
        for bounds in frame_bounds
    )
    return (
        price_index.withColumn("step", leading_avg - trailing_avg)
        .withColumn("direction", direction)
        .withColumn(
            "reset",
            F.when(
                (jump >= _RESET_CENTS) & (jump > max_before) & (jump >= max_after),
                F.col("day"),
            ),
        )
        .withColumn(
            "age",
            F.col("day")
            - F.max("reset").over(
                series_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )


def _summarise_cycles(df: DataFrame) -> DataFrame:
    """Return one row per cyclical suburb with its cycle lengths and its position in the current cycle."""
    suburb_window = Window.partitionBy("suburb")
    day = F.col("day")
    cycle_length = F.when(F.col("reset").isNotNull(), F.col("age"))
    # A gap of about twice the median length counts as two cycles with an unreported reset.
    cycle_count = F.when(
        cycle_length.isNotNull(), _round_to_cycle_count(cycle_length, F.col("usual"))
    )
    df = (
        df.withColumn(
            "usual", F.percentile_approx(cycle_length, 0.5).over(suburb_window)
        )
        .withColumn(
            "cycle_days",
            F.sum(cycle_length).over(suburb_window)
            / F.sum(cycle_count).over(suburb_window),
        )
        .withColumns(
            {
                "last_reset": F.max("reset").over(suburb_window),
                "last_day": F.max(day).over(suburb_window),
            }
        )
        .withColumn(
            "newest",
            F.lead(day, _STEP_DAYS).over(suburb_window.orderBy(day)).isNull()
            & (day > F.col("last_reset")),
        )
    )
    age, index_level = (
        F.when(F.col("age") <= F.col("cycle_days"), F.col(name))
        for name in ("age", "index")
    )
    is_recent = day > F.col("last_day") - 1.5 * F.col("cycle_days")
    return (
        df.groupBy("suburb", "direction", "cycle_days", "last_reset", "last_day")
        .agg(
            F.collect_list(cycle_length).alias("lengths"),
            F.try_divide(
                F.covar_pop(age, index_level),
                F.stddev_pop(age) * F.stddev_pop(index_level),
            ).alias("correlation"),
            F.percentile(
                F.when(is_recent, F.col("index")), [_TRIM_FRACTION, 1 - _TRIM_FRACTION]
            ).alias("range"),
            *(
                F.avg(F.when(F.col("newest"), F.col(name))).alias(f"present_{name}")
                for name in ("day", "index")
            ),
        )
        .filter(-F.col("direction") * F.col("correlation") > _MIN_SAWTOOTH_SCORE)
    )


def _next_reset(as_of_day: Column) -> Column:
    cycle_days = F.col("cycle_days")
    last_reset = F.col("last_reset")
    low = F.col("range")[0]
    high = F.col("range")[1]
    range_position = F.least(
        F.greatest(F.try_divide(F.col("present_index") - low, high - low), F.lit(0)),
        F.lit(1),
    )
    position_estimate = F.col("present_day") + cycle_days * F.when(
        F.col("direction") > 0, range_position
    ).otherwise(1 - range_position)
    reset_day = (
        position_estimate
        + last_reset
        + _round_to_cycle_count(position_estimate - last_reset, cycle_days) * cycle_days
    ) / 2
    is_missed_reset = (reset_day < as_of_day - _GRACE_FRACTION * cycle_days) & (
        as_of_day - F.col("last_day") > _STEP_DAYS
    )
    return F.when(
        is_missed_reset,
        reset_day + F.ceil((as_of_day - reset_day) / cycle_days) * cycle_days,
    ).otherwise(reset_day)


def _round_to_cycle_count(days: Column, cycle_days: Column) -> Column:
    return F.greatest(F.rint(days / cycle_days), F.lit(1.0))
