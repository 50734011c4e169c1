"""Batch and streaming readers for the raw tables, with explicit schemas.

A location holds each table either as plain Parquet, ``<table_name>.parquet`` (a file or a folder), or
as the versioned table ``<table_name>`` that the sync job maintains.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import configure_task_sizes
from forecourt.sources.files import Folder
from forecourt.sources.table import Table

STATIONS = "fuel_stations"
PRICES = "fuel_prices"
PRICE_PAYLOADS = "price_payloads"
REFERENCE_PAYLOADS = "reference_payloads"
HOLIDAYS = "public_holidays"

SCHEMAS = {
    STATIONS: (
        "brandid string, stationid string, brand string, code bigint, name string, address string, "
        "location string, state string"
    ),
    PRICES: "stationcode bigint, state string, fueltype string, price string, lastupdated string, synced_at timestamp",
    PRICE_PAYLOADS: "payload_id bigint, feed_id bigint, fetched_at timestamp, endpoint string, body string",
    REFERENCE_PAYLOADS: "payload_id bigint, feed_id bigint, fetched_at timestamp, body string",
    HOLIDAYS: "holiday_date date, state string, holiday_name string",
}

STATION_KEY = ["code"]
PRICE_KEY = ["stationcode", "fueltype", "lastupdated"]


def columns_of(table_name: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table_name].split(",")]


def configure_for_price_log(spark: SparkSession, location: str) -> None:
    """Configure the session's task sizes based on the size of the price log at ``location``."""
    configure_task_sizes(
        spark, max(map(Folder(spark, location).size_of, (PRICES, f"{PRICES}.parquet")))
    )


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    if table_name == PRICES:
        configure_for_price_log(spark, location)
    table = Table(spark, f"{location}/{table_name}")
    if table.exists():
        return table.read().select(columns_of(table_name))
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{location}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, location: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files of ``<table_name>.parquet`` as they land."""
    if Table(spark, f"{location}/{table_name}").exists():
        raise ValueError(
            f"{location} holds a synced {table_name}, whose rows can be corrected. Use the follow command."
        )
    if not Folder(spark, location).has(f"{table_name}.parquet"):
        raise FileNotFoundError(
            f"{location} holds no {table_name}.parquet to stream from."
        )
    if table_name == PRICES:
        configure_for_price_log(spark, location)
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{location}/{{{table_name}.parquet}}")
    )
