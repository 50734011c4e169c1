"""Estimate a station's price after a reporting gap, since prices can change without being reported."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.domain import PRICE, STATION_FUEL_KEYS
from forecourt.models.fitting import fit_linear_regression, in_test_period
from forecourt.models.surroundings import with_local_swing, with_places
from forecourt.plans.comparisons import plausible_closes
from forecourt.plans.marts import join_stations
from forecourt.session import materialize

MIN_REPORTING_GAP_DAYS = 3
# Standard deviation of closing prices, in cents, at which a series is considered fully cyclical.
_FULL_CYCLE_SPREAD = 6.0


def estimate_unreported_prices(closes: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate each test-period closing price that follows a reporting gap, as if it were unreported.

    Each estimate uses the station's earlier closing prices and those of other stations up to that day.
    """
    series_window = Window.partitionBy(*STATION_FUEL_KEYS).orderBy("report_date")
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    price = F.col(PRICE).cast("double")
    historical_mean = F.avg(price).over(history_window)
    history = materialize(
        join_stations(plausible_closes(closes), stations)
        .select(
            *STATION_FUEL_KEYS,
            "report_date",
            F.datediff("report_date", F.lag("report_date").over(series_window)).alias(
                "gap_days"
            ),
            F.lag(PRICE).over(series_window).alias("previous_price"),
            F.col(PRICE).alias("actual_price"),
            historical_mean.alias("usual"),
            (price - historical_mean).alias("swing"),
            F.stddev_pop(price).over(history_window).alias("spread"),
        )
        .transform(with_places, stations)
    )
    post_gap_closes = materialize(
        with_local_swing(
            history.filter(F.col("gap_days") >= MIN_REPORTING_GAP_DAYS), history
        )
    )
    is_test = in_test_period(history)

    previous_price = F.col("previous_price").cast("double")
    gap_days = F.col("gap_days")
    cyclicity = F.least(F.col("spread") / _FULL_CYCLE_SPREAD, F.lit(1.0))
    deviations = [F.col("usual") - previous_price, F.col("local_swing")]
    features = [
        *deviations,
        *(deviation * cyclicity for deviation in deviations),
        *(deviation / gap_days for deviation in deviations),
        cyclicity / gap_days,
    ]
    predicted_change = fit_linear_regression(
        post_gap_closes.filter(~is_test),
        features,
        F.col("actual_price").cast("double") - previous_price,
    )
    return post_gap_closes.filter(is_test).select(
        *STATION_FUEL_KEYS,
        "report_date",
        "gap_days",
        "previous_price",
        "actual_price",
        (previous_price + predicted_change).alias("estimated_price"),
    )
