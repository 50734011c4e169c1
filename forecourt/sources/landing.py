"""Read feed responses from the landing zone, one row each with request metadata and ``body``.

The landing zone contains ``price_payloads`` and ``reference_payloads``, each as a Parquet table
``<table_name>.parquet`` or as a folder ``<table_name>`` with one JSON file per response. File names
encode the request metadata::

    <payload id>_<feed id>_<UTC time>[_<endpoint>].json     812_3_20261012T060000Z_delta.json

Any other file is treated as a snapshot of feed 0, fetched at its modification time, or at the epoch if it is empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources import raw
from forecourt.sources.files import Folder, input_files

_FILE_NAME_PATTERN = r"\A(\d+)_(\d+)_(\d{8}T\d{6}Z)(?:_(\w+))?\.json\z"
# The binaryFile source only opens a file when the content column is selected.
_JSON_READ_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length long, content binary",
    "pathGlobFilter": "*.json",
}


def read_payloads(spark: SparkSession, landing_path: str, table_name: str) -> DataFrame:
    """Read all responses that have landed so far for ``table_name``."""
    if not Folder(spark, landing_path).has(table_name):
        return raw.read_table(spark, landing_path, table_name)
    payloads = _to_payloads(
        _file_contents(
            spark.read.load(f"{landing_path}/{table_name}", **_JSON_READ_OPTIONS)
        )
    )
    return with_empty_files(
        payloads.select(raw.columns_of(table_name)), landing_path, table_name
    )


def stream_payloads(
    spark: SparkSession,
    landing_path: str,
    table_name: str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream responses as they land. Pass each micro-batch through ``with_empty_files``."""
    if not Folder(spark, landing_path).has(table_name):
        return raw.stream_table(spark, landing_path, table_name, files_per_batch)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return _to_payloads(
        _file_contents(
            reader.load(f"{landing_path}/{table_name}", **_JSON_READ_OPTIONS)
        )
    ).select(raw.columns_of(table_name))


def with_empty_files(
    payloads: DataFrame, landing_path: str, table_name: str
) -> DataFrame:
    """Add a row with a null body for each zero-byte JSON file. Spark lists these files but skips them in scans."""
    spark = payloads.sparkSession
    if not Folder(spark, landing_path).has(table_name):
        return payloads
    files = spark.read.load(f"{landing_path}/{table_name}", **_JSON_READ_OPTIONS)
    listed_files = input_files(files).select(_file_name(F.col("path")))
    scanned_files = _file_contents(files)
    defaults = {
        "modified_at": F.timestamp_seconds(F.lit(0)),
        "body": F.lit(None).cast("string"),
    }
    empty_files = listed_files.join(
        scanned_files, "file_name", "left_anti"
    ).withColumns(defaults)
    return payloads.unionByName(_to_payloads(empty_files).select(payloads.columns))


def _file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1).alias("file_name")


def _file_contents(files: DataFrame) -> DataFrame:
    return files.select(
        _file_name(F.col("_metadata.file_path")),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )


def _to_payloads(files: DataFrame) -> DataFrame:
    payload_id, feed_id, fetched_at, endpoint = (
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    parsed_fetched_at = F.try_to_timestamp(fetched_at, F.lit("yyyyMMdd'T'HHmmssX"))
    return files.select(
        F.coalesce(payload_id.try_cast("bigint"), F.xxhash64("file_name")).alias(
            "payload_id"
        ),
        F.coalesce(feed_id.try_cast("bigint"), F.lit(0)).alias("feed_id"),
        F.coalesce(parsed_fetched_at, "modified_at").alias("fetched_at"),
        F.coalesce(F.nullif(endpoint, F.lit("")), F.lit("snapshot")).alias("endpoint"),
        "body",
    )
