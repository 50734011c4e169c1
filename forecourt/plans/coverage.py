"""Data quality reports for the derived tables: dropped rows, stale prices and station coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.domain import PRICE, STATION_FUEL_KEYS, UPDATED_AT
from forecourt.functions.clock import DAY, local_date, seconds_between
from forecourt.operators.series import explode_date_range
from forecourt.plans.marts import join_stations
from forecourt.plans.staging import (
    has_required_fields,
    station_key,
    usable_reports,
    with_typed_values,
)
from forecourt.session import materialize

STALE_AFTER_DAYS = 30


def row_count_reconciliation(raw_prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Count, per raw fuel code, the raw rows that reach the daily table and those dropped for each reason."""
    drop_reason = (
        F.when(~has_required_fields(), "not_admitted")
        .when(F.col(UPDATED_AT).isNull(), "bad_time")
        .when(F.col(PRICE).isNull(), "bad_price")
    )
    station_days = (
        with_typed_values(raw_prices)
        .groupBy(
            "fueltype", station_key(), local_date(UPDATED_AT), drop_reason.alias("fate")
        )
        .agg(F.count("*").alias("rows"))
        .join(
            stations.select("stationcode", F.lit(True).alias("known")),
            "stationcode",
            "left",
        )
        .withColumn(
            "fate",
            F.coalesce("fate", F.when(F.col("known").isNull(), "unknown_station")),
        )
    )
    row_count = F.col("rows")
    is_valid = F.col("fate").isNull()
    drop_reasons = ("not_admitted", "bad_time", "bad_price", "unknown_station")
    return station_days.groupBy("fueltype").agg(
        F.sum(row_count).alias("raw_rows"),
        *(
            F.sum(F.when(F.col("fate") == reason, row_count).otherwise(0)).alias(reason)
            for reason in drop_reasons
        ),
        F.sum(F.when(is_valid, row_count - 1).otherwise(0)).alias("superseded"),
        F.count_if(is_valid).alias("counted"),
    )


def unmatched_prices(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the number of dropped reports and the latest report per unknown station and fuel type."""
    updated_at = F.col(UPDATED_AT)
    return (
        prices.groupBy(STATION_FUEL_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.min(updated_at).alias("first_updated_at"),
            F.max(F.when(updated_at.isNotNull(), F.struct(UPDATED_AT, PRICE))).alias(
                "newest"
            ),
        )
        .join(stations, "stationcode", "left_anti")
        .select(*STATION_FUEL_KEYS, "row_count", "first_updated_at", "newest.*")
    )


def stale_prices(
    latest_prices: DataFrame,
    raw_prices: DataFrame,
    max_age_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return current prices older than ``max_age_days`` at the last sync, flagging stations with only stale prices."""
    return (
        latest_prices.withColumn(
            "age",
            seconds_between(UPDATED_AT, raw_prices.agg(F.max("synced_at")).scalar()),
        )
        .withColumn("age_days", F.floor(F.col("age") / DAY))
        .withColumn(
            "station_silent",
            F.min("age").over(Window.partitionBy("stationcode")) > max_age_days * DAY,
        )
        .filter(F.col("age") > max_age_days * DAY)
        .select(
            *STATION_FUEL_KEYS,
            PRICE,
            UPDATED_AT,
            "brand",
            "suburb",
            "age_days",
            "station_silent",
        )
    )


def reporting_coverage(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Return daily coverage per state: stations reporting that day as a share of all that have reported to date."""
    dates = F.sort_array(F.collect_set(local_date(UPDATED_AT)))
    station_days = (
        usable_reports(prices).groupBy("stationcode").agg(dates.alias("dates"))
    )
    daily_counts = materialize(
        join_stations(station_days, stations, "state")
        .select("state", F.posexplode("dates").alias("nth", "date"))
        .groupBy("state", "date")
        .agg(
            F.count("*").alias("reporting"),
            F.count_if(F.col("nth") == 0).alias("starting"),
        )
    )
    state_window = Window.partitionBy("state").orderBy("date")
    end_date = F.coalesce(
        F.lead("date").over(state_window) - 1, daily_counts.agg(F.max("date")).scalar()
    )
    date_ranges = daily_counts.withColumns(
        {"started_stations": F.sum("starting").over(state_window), "through": end_date}
    )
    reporting_count = F.when(
        F.col("report_date") == F.col("date"), F.col("reporting")
    ).otherwise(0)
    return explode_date_range(
        date_ranges, "report_date", F.col("date"), F.col("through")
    ).select(
        "state",
        "report_date",
        reporting_count.alias("reporting_stations"),
        "started_stations",
        (reporting_count / F.col("started_stations")).alias("coverage"),
    )
