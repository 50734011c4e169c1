"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forecourt.llm.texts import BLOCK_BYTES, iter_block_slices
from forecourt.operators.keyed import dealt_out

_MAX_HOT_KEYS = 4096
_HOT_KEY_ROWS = 500
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class BroadcastModel:
    """A model of bounded size, broadcast once per executor. Tasks call ``load`` to deserialise their own copy."""

    def __init__(self, spark: SparkSession, model: object):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def load(self):
        return pickle.loads(self._broadcast.value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since each task holds several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def as_bytes(text: str | Column) -> Column:
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))


def with_arrow_columns(
    df: DataFrame,
    kernel: Callable[..., dict],
    schema: str,
    *input_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by running an Arrow kernel, without a shuffle.

    ``kernel`` receives a block of each input column as an Arrow array and returns the new columns by
    name. The value lengths in the first input determine the number of rows per block. The kernel is
    broadcast, along with any model it references.
    """
    use_small_batches(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)
    broadcast_kernel = BroadcastModel(df.sparkSession, kernel)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_kernel = broadcast_kernel.load()
        for batch in batches:
            for block in iter_block_slices(batch.field(0), block_bytes):
                results = local_kernel(*batch[block].flatten())
                columns = [
                    pa.array(results[field.name], field.type) for field in result_type
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(result_type))

    input_struct = F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(input_cols))
    )
    # Marked non-deterministic only to stop a downstream filter on a result from re-evaluating the kernel.
    udf_result = F.arrow_udf(apply_kernel, result_schema).asNondeterministic()(
        input_struct
    )
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, udf_result)
        .withColumns({name: F.col(temp_col)[name] for name in result_schema.names})
        .drop(temp_col)
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by hash, or return all rows if they fit. The rows must be distinct."""
    row_count = df.count()
    if row_count <= limit:
        return df
    rank = F.pmod(F.xxhash64(*df.columns), F.lit(row_count))
    return df.where(rank < limit).orderBy(rank, *df.columns).limit(limit)


def skew_join_groups(
    df: DataFrame, groups: DataFrame, key: str, size: str
) -> DataFrame:
    """Inner-join rows to their groups, handling key skew. ``groups`` has one row per ``key``, with its ``size``.

    Up to 4,096 hot keys use a broadcast join, so their rows are not shuffled. The remaining keys use a
    shuffle join, and none can account for more than 1/4,096 of the rows. Both inputs are read twice.
    """
    hot_groups = (
        groups.where(F.col(size) > _HOT_KEY_ROWS)
        .orderBy(F.desc(size), key)
        .limit(_MAX_HOT_KEYS)
    )
    non_skewed = df.join(F.broadcast(hot_groups.select(key)), key, "left_anti")
    return df.join(F.broadcast(hot_groups), key).unionByName(
        non_skewed.join(groups, key)
    )


def apply_to_groups(
    df: DataFrame, keys: list[str], kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a kernel to each group of bounded size, using one task per shuffle partition.

    By default Spark would coalesce partitions by byte size, which is a poor estimate of a kernel's cost.
    """
    return dealt_out(df, keys).groupBy(*keys).applyInArrow(kernel, schema)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action completes, instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
