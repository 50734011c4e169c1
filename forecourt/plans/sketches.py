"""Market-wide estimates from mergeable sketches, whose size doesn't grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import PRICE, UPDATED_AT
from forecourt.functions.clock import local_date, utc_date
from forecourt.plans.marts import ROLLING_DAYS, join_stations
from forecourt.plans.staging import usable_reports


def price_quantiles(
    closes: DataFrame, stations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of closes per day and fuel, with rank error up to 1/``accuracy``."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        F.col(PRICE).cast("double"), list(quantiles.values()), accuracy
    )
    return (
        join_stations(closes, stations)
        .groupBy("report_date", "fueltype")
        .agg(
            F.count("*").alias("close_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def active_stations(
    prices: DataFrame,
    window_sizes: Sequence[int] = ROLLING_DAYS,
    log2_buckets: int = 14,
) -> DataFrame:
    """Estimate the rolling distinct count of reporting stations per date and fuel, to within about 1%.

    The reports are read once into daily HyperLogLog sketches, which are then merged for each window.
    """
    age = F.col("age")

    def estimate_station_count(window_days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(age < window_days, F.col("stations")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"stations_{window_days}day")

    return (
        usable_reports(prices)
        .groupBy(local_date(UPDATED_AT).alias("date"), "fueltype")
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("stationcode", log2_buckets).alias("stations"),
        )
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("date", age).alias("report_date"), "fueltype")
        .agg(
            F.max(F.when(age == 0, F.col("reports"))).alias("report_count"),
            *map(estimate_station_count, window_sizes),
        )
        .filter(F.col("report_count").isNotNull())
    )


def heavy_reporters(raw_prices: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all stations with at least ``min_share`` of a UTC day's rows, and none below half that.

    A frequent-items sketch with n counters has an error of at most 3.5/n of the rows. It is sized to keep
    the error under a quarter of ``min_share``, and the threshold is three quarters of ``min_share``.
    """
    max_candidates = round(2 / min_share)
    num_counters = round(20 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("stationcode"), F.lit(max_candidates), F.lit(num_counters)
    )
    return (
        raw_prices.dropna(subset="stationcode")
        .groupBy(utc_date("synced_at").alias("sync_date"))
        .agg(F.count("*").alias("day_rows"), top_k.alias("top"))
        .select(
            "sync_date",
            "day_rows",
            F.inline("top").alias("stationcode", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("day_rows"))
        .select(
            "sync_date",
            F.col("stationcode").cast("string"),
            "estimated_rows",
            "day_rows",
        )
    )
