"""Dashboard pipeline queries: staging, derived tables, table maintenance and exports."""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs.archive import PriceArchive
from forecourt.market import Market
from forecourt.operators.keyed import (
    DELETED,
    INSERTED,
    UNCHANGED,
    UPDATED,
    diff_snapshots,
    union_all,
)
from forecourt.plans import marts
from forecourt.plans.staging import STAGED_PRICES, STAGED_STATIONS
from forecourt.session import scratch_folder


def daily_close(spark: SparkSession, location: str) -> DataFrame:
    """Return the closing price per station, fuel type and local date."""
    return Market(spark, location).closes


def archive_price_history(spark: SparkSession, location: str) -> DataFrame:
    """Write the typed price history partitioned by month, and return a manifest built from the written files."""
    archive = PriceArchive(spark, scratch_folder(spark))
    archive.store(Market(spark, location).prices)
    return archive.manifest()


def _count_changes(
    spark: SparkSession,
    before: DataFrame | None,
    after: DataFrame | None,
    key: list[str],
) -> DataFrame:
    """Count an export's total, inserted, updated and deleted rows. None means the snapshot was never written."""
    if after is None:
        changes = spark.createDataFrame([], "change_type string").limit(0)
    elif before is None or before is after:
        changes = after.select(
            F.lit(INSERTED if before is None else UNCHANGED).alias("change_type")
        )
    else:
        changes = diff_snapshots(before, after, key)
    change_type = F.col("change_type")
    counts = (
        F.count_if(change_type == kind).alias(f"{kind}_rows")
        for kind in (INSERTED, UPDATED, DELETED)
    )
    return changes.agg(F.count_if(change_type != DELETED).alias("row_count"), *counts)
