"""Forecast the next price in a series and whether it will be a hike.

Prices follow a sawtooth pattern: they decline for weeks and then jump. The features measure how far a
price has declined and how overdue the next hike is, using only earlier rows of the same series.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.domain import (
    AVG_PRICE,
    HIKE_CENTS,
    PRICE,
    STATION_FUEL_KEYS,
    SUBURB_DAY_KEYS,
    SUBURB_FUEL_KEYS,
)
from forecourt.functions.prices import difference
from forecourt.models.fitting import (
    fit_linear_regression,
    fit_logistic_regression,
    in_test_period,
)
from forecourt.plans.comparisons import plausible_closes
from forecourt.plans.cycles import is_plausible_day
from forecourt.plans.marts import join_stations
from forecourt.session import materialize

# Rolling window size, large enough to span the longest cycles.
_RECENT_ROWS = 30
# Bucket boundaries for cycle phase: time since the last hike divided by the mean time between hikes.
_PHASE_BOUNDARIES = (0.0, 0.5, 0.75, 0.9, 1.0, 1.1, 1.3, float("inf"))


def forecast_suburb_price(daily: DataFrame) -> DataFrame:
    """Forecast each suburb's daily average price one step ahead over the test period."""
    train_df, test_df = _examples(
        daily.filter(is_plausible_day()), SUBURB_FUEL_KEYS, AVG_PRICE
    )
    predicted_change = fit_linear_regression(
        train_df, _change_features(), F.col("change")
    )
    return test_df.select(
        *SUBURB_DAY_KEYS,
        F.col(AVG_PRICE).alias("actual_price"),
        "previous_price",
        (F.col("previous_price").cast("double") + predicted_change).alias(
            "predicted_price"
        ),
    )


def predict_price_hike(closes: DataFrame, stations: DataFrame) -> DataFrame:
    """Predict the probability that each station's closing price in the test period is a hike."""
    train_df, test_df = _examples(
        join_stations(plausible_closes(closes), stations), STATION_FUEL_KEYS, PRICE
    )
    probability = fit_logistic_regression(train_df, _timing_features(), F.col("hiked"))
    return test_df.select(
        *STATION_FUEL_KEYS,
        "report_date",
        "previous_price",
        "hiked",
        probability.alias("hike_probability"),
    )


def _examples(
    df: DataFrame, keys: Sequence[str], price_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add history features and split into training and test sets, dropping rows with no previous price."""
    history = materialize(_with_history_features(df, keys, price_col))
    examples = history.dropna(subset="previous_price")
    is_test = in_test_period(history)
    return examples.filter(~is_test), examples.filter(is_test)


def _with_history_features(
    df: DataFrame, keys: Sequence[str], price_col: str
) -> DataFrame:
    """Compute the ``change`` and ``hiked`` labels, and features from the preceding rows of each series."""
    series_window = Window.partitionBy(*keys).orderBy("report_date")
    rolling_window = series_window.rowsBetween(-_RECENT_ROWS, -1)
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    change = difference(price_col, F.lag(price_col).over(series_window))
    previous_price = F.lag("amount").over(series_window)
    price_changes = df.withColumn("amount", F.col(price_col).cast("double")).select(
        *keys,
        "report_date",
        price_col,
        change.cast("double").alias("change"),
        (change >= HIKE_CENTS).alias("hiked"),
        F.lag(price_col).over(series_window).alias("previous_price"),
        F.datediff("report_date", F.lag("report_date").over(series_window)).alias(
            "gap_days"
        ),
        (previous_price - F.min("amount").over(rolling_window)).alias("above_low"),
        (F.max("amount").over(rolling_window) - previous_price).alias("below_high"),
        (F.avg("amount").over(rolling_window) - previous_price).alias("below_mean"),
    )

    hike_date = F.when(F.col("hiked"), F.col("report_date"))
    num_hikes, first_hike, last_hike = (
        agg_func(hike_date).over(history_window) for agg_func in (F.count, F.min, F.max)
    )
    is_drift = ~F.col("hiked") & (F.col("gap_days") <= 5)
    total_drift, drift_days = (
        F.sum(F.when(is_drift, F.col(name))).over(history_window)
        for name in ("change", "gap_days")
    )
    mean_cycle_days = F.try_divide(F.datediff(last_hike, first_hike), num_hikes - 1)
    return price_changes.withColumns(
        {
            "hikes_per_day": (num_hikes + 0.1)
            / (F.coalesce(F.sum("gap_days").over(history_window), F.lit(0)) + 10),
            "slide_per_day": F.coalesce(total_drift / (drift_days + 1), F.lit(0.0)),
            "phase": F.datediff("report_date", last_hike) / mean_cycle_days,
        }
    )


def _phase_indicators() -> list[Column]:
    return [
        ((F.col("phase") >= start) & (F.col("phase") < end)).cast("double")
        for start, end in pairwise(_PHASE_BOUNDARIES)
    ]


def _cyclicity_score() -> Column:
    """Score a series from 0 (never hikes) to 1 (hikes at least monthly)."""
    return F.least(30 * F.col("hikes_per_day"), F.lit(1.0))


def _forecast_horizon(max_days: int) -> Column:
    return F.least("gap_days", F.lit(max_days))


def _timing_features() -> list[Column]:
    price_range = F.col("above_low") + F.col("below_high") + 1
    range_position = F.col("above_low") / price_range
    projected_position = F.greatest(
        range_position + F.col("slide_per_day") * _forecast_horizon(30) / price_range,
        F.lit(-1.0),
    )
    base_features = [F.log(_forecast_horizon(30)), range_position, projected_position]
    return [
        *base_features,
        *(feature * _cyclicity_score() for feature in base_features),
        *_phase_indicators(),
        _cyclicity_score(),
        F.log("hikes_per_day"),
        *(F.least("below_high", F.lit(cents)) for cents in (15, 40)),
    ]


def _change_features() -> list[Column]:
    """Return the timing features plus magnitude features for trend, mean reversion and hikes."""
    below_mean = F.col("below_mean")
    return [
        *_timing_features(),
        F.col("slide_per_day") * _forecast_horizon(7),
        below_mean,
        below_mean * F.log(_forecast_horizon(30)),
        below_mean * _cyclicity_score(),
        *(indicator * F.col("below_high") for indicator in _phase_indicators()),
    ]
