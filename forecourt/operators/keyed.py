"""Operators on rows identified by key columns. Key comparisons are null-safe."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"
# Column holding the number of rows that a row represents.
ROW_MULTIPLICITY = "stands_for"

_MAX_HOT_KEYS = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def expand_by_multiplicity(rows: DataFrame) -> DataFrame:
    """Repeat each row the number of times given by its ``stands_for`` column."""
    return rows.withColumn(
        ROW_MULTIPLICITY, F.explode(F.sequence(F.lit(1), ROW_MULTIPLICITY))
    ).drop(ROW_MULTIPLICITY)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt_out(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to a fixed partition count before a join whose fan-out AQE cannot predict."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def repartition_for_aggregation(
    rows: DataFrame, *keys: str, **derived_keys: Column
) -> DataFrame:
    """Repartition by some grouping keys of the next aggregation, and add ``derived_keys`` as columns.

    Otherwise partial aggregation buffers everything a scan task reads, and no input split is smaller than a
    Parquet row group. With small groups, that barely reduces the data. Shuffling first avoids buffering in the scan.
    """
    return (
        rows if rows.isStreaming else rows.repartition(*keys, *derived_keys.values())
    ).withColumns(derived_keys)


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], rows_per_salt: int = 512
) -> DataFrame:
    """Inner join on ``keys``, salting the hot keys of ``rows`` and replicating their matches for each salt value.

    Only the list of hot keys is broadcast, and it is capped at 4,096 entries. A key beyond that cap
    cannot account for more than 1/4,096 of the rows. ``rows`` is read twice.
    """
    salted_keys = [*keys, "_lane"]
    num_salts = F.coalesce("_lanes", F.lit(1))
    required_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(get_shuffle_partitions(rows))
    ).alias("_lanes")
    hot_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *keys)
    )
    hot_keys = F.broadcast(hot_keys.limit(_MAX_HOT_KEYS).select(*keys, required_salts))
    left = rows.join(hot_keys, list(keys), "left").withColumn(
        "_lane", F.pmod(F.xxhash64(*rows.columns), num_salts)
    )
    right = other.join(hot_keys, list(keys), "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        dealt_out(left, salted_keys)
        .drop("_lanes")
        .join(right, salted_keys)
        .drop("_lane", "_lanes")
    )


def greatest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key. Nulls sort lowest.

    Uses an aggregation instead of a ranking window, so each task shuffles only one row per key.
    ``extra_aggs`` are additional named aggregates computed over all rows of the key.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_cols)]
    aggregated = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_best"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    return aggregated.select(*keys, "_best.*", *extra_aggs).select(
        *rows.columns, *extra_aggs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe key equality. Key columns appear once."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    return null_safe_join(rows, other.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    return null_safe_join(rows, other.select(*keys), keys, "left_anti")


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two snapshots of a table, returning one row for each key present in either.

    Each row holds the new values (the old values for a deleted row), followed by ``change_type``
    and a ``previous`` struct of the old values.
    """
    value_cols = [name for name in after.columns if name not in keys]
    # The join sorts much faster on a leading numeric hash than on a struct.
    key_hash = F.hash(
        *(F.col(name).try_cast(after.schema[name].dataType) for name in keys)
    )
    join_keys = [key_hash.alias("_digest"), F.struct(*keys).alias("_key")]
    old = before.select(*join_keys, F.struct(*value_cols).alias("previous"))
    new = after.select(*join_keys, F.struct(*value_cols).alias("_current"))
    previous = F.col("previous")
    current = F.col("_current")
    change_type = (
        F.when(previous.isNull(), INSERTED)
        .when(current.isNull(), DELETED)
        .when(previous == current, UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        old.join(new, ["_digest", "_key"], "full")
        .select(
            "_key",
            F.coalesce(current, previous).alias("_shown"),
            change_type.alias("change_type"),
            previous,
        )
        .select("_key.*", "_shown.*", "change_type", "previous")
        .select(*after.columns, "change_type", "previous")
    )


def get_changed_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserted, updated and deleted rows from ``diff_snapshots``, without the ``previous`` struct."""
    return (
        diff_snapshots(before, after, keys)
        .filter(F.col("change_type") != UNCHANGED)
        .drop("previous")
    )
