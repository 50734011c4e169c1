"""Window operators for ordered series too long for one task.

A window partitioned by the series key puts the whole series in one task, and one skewed series can
hold a third of all rows. The window operators here take ``chunk``, a non-null expression that is
non-decreasing in the sort order, such as the week of a timestamp. Rows are processed per chunk, and
only one or two rows of each chunk are shuffled to a shared partition to resolve chunk boundaries.
Results are identical to those of an unchunked window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.keyed import null_safe_join

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    chunk: Column,
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row, or null on a series' first row.

    ``order_cols`` must be unique within a series. ``where`` filters the result; passing it here drops
    most non-matching rows before the shuffle that resolves chunk boundaries.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    # The first and last rows of all chunks share the null ``_lane`` partition, where each chunk's first
    # row follows the previous chunk's last row. All other rows stay partitioned by chunk.
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order_cols)
    values = F.struct(*columns)
    is_interior = F.col("previous").isNotNull() & F.col("_followed")
    predicate = F.lit(True) if where is None else where
    return (
        df.withColumn("_chunk", chunk)
        .withColumns(
            {
                "previous": F.lag(values).over(chunk_window),
                "_followed": F.lead(F.lit(True)).over(chunk_window),
            }
        )
        .withColumn("_lane", F.when(is_interior, F.col("_chunk")))
        .filter(F.col("_lane").isNull() | predicate)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(values).over(boundary_window))
        )
        .filter(predicate)
        .drop("_chunk", "_followed", "_lane")
    )


def find_runs(
    df: DataFrame, keys: Sequence[str], order_col: str, chunk: Column, value_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``value_col`` (gaps and islands).

    The result has the keys, ``value_col``, ``run_start`` and ``run_length``, plus ``previous_value``,
    ``next_value`` and ``next_start`` from the adjacent runs. ``value_col`` must be non-null, and
    ``order_col`` must be unique within a series.
    """
    null_value = F.lit(None).cast(df.schema[value_col].dataType)
    single_row_runs = df.select(
        *keys,
        chunk.alias("_lane"),
        value_col,
        F.col(order_col).alias("run_start"),
        F.lit(1).alias("run_length"),
        null_value.alias("previous_value"),
        null_value.alias("next_value"),
        F.lit(None).cast(df.schema[order_col].dataType).alias("next_start"),
    )
    partial_runs = _merge_partial_runs(single_row_runs, keys, value_col)
    is_complete = F.col("previous_value").isNotNull() & F.col("next_value").isNotNull()
    return _merge_partial_runs(
        partial_runs.withColumn("_lane", F.when(is_complete, F.col("_lane"))),
        keys,
        value_col,
    ).drop("_lane")


def _merge_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Within each ``_lane`` partition, fill in missing previous/next values and merge adjacent runs of equal value."""
    window = Window.partitionBy(*keys, "_lane").orderBy("run_start")
    with_adjacent = partial_runs.withColumns(
        {
            "previous_value": F.coalesce(
                "previous_value", F.lag(value_col).over(window)
            ),
            "next_value": F.coalesce("next_value", F.lead(value_col).over(window)),
            "next_start": F.coalesce("next_start", F.lead("run_start").over(window)),
            "_rows_so_far": F.sum("run_length").over(
                window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
        }
    )
    is_run_start, is_run_end = (
        ~F.col(value_col).eqNullSafe(F.col(adjacent_col))
        for adjacent_col in ("previous_value", "next_value")
    )

    def get_run_end_value(name: str) -> Column:
        """Read a column from the run's last segment: this row or the next, once interior segments are dropped."""
        return F.when(is_run_end, F.col(name)).otherwise(F.lead(name).over(window))

    merged = with_adjacent.filter(is_run_start | is_run_end).withColumns(
        {
            "run_length": get_run_end_value("_rows_so_far")
            - F.col("_rows_so_far")
            + F.col("run_length"),
            "next_value": get_run_end_value("next_value"),
            "next_start": get_run_end_value("next_start"),
        }
    )
    return merged.filter(is_run_start).drop("_rows_so_far")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    chunk: Column,
    amount: Column,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``amount`` including the current row, and ``series_total``.

    ``df`` is read twice.
    """
    df = df.withColumn("_chunk", chunk)
    series_window = Window.partitionBy(*keys).orderBy("_chunk")
    offsets = (
        df.groupBy(*keys, "_chunk")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *keys,
            "_chunk",
            F.coalesce(
                F.sum("_amount").over(series_window.rowsBetween(*_PRECEDING_FRAME)),
                F.lit(0),
            ).alias("_offset"),
            F.sum("_amount").over(Window.partitionBy(*keys)).alias("series_total"),
        )
    )
    chunk_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order_cols)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    chunk_running_totals = df.withColumn(
        "running_total", F.sum(amount).over(chunk_window)
    )
    return (
        null_safe_join(chunk_running_totals, offsets, [*keys, "_chunk"])
        .withColumn("running_total", F.col("running_total") + F.col("_offset"))
        .drop("_chunk", "_offset")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    chunk: Column,
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` to each left row: the latest right row for its key at or before its time.

    Both sides have the ``keys`` and ``time_col`` columns. The struct holds the right row's time followed
    by its other non-key columns, which also break ties (greatest wins). It is null if there is no match.
    The sides are unioned and sorted by time, which avoids a pairwise join. Both are read twice.
    """
    right_struct = F.struct(
        time_col,
        *(column for column in right.columns if column not in (*keys, time_col)),
    )
    events = (
        left.withColumn("_is_probe", F.lit(True))
        .unionByName(
            right.select(
                *keys,
                time_col,
                right_struct.alias(output_col),
                F.lit(False).alias("_is_probe"),
            ),
            True,
        )
        .withColumn("_chunk", chunk)
    )
    preceding_chunks = (
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(*_PRECEDING_FRAME)
    )
    carried_forward = (
        events.groupBy(*keys, "_chunk")
        .agg(F.max(output_col).alias(output_col))
        .select(
            *keys,
            "_chunk",
            F.last(output_col, ignorenulls=True)
            .over(preceding_chunks)
            .alias(output_col),
        )
        .filter(F.col(output_col).isNotNull())
    )
    # A row carried forward from an earlier chunk has a null time, so it sorts first in its chunk.
    chunk_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(time_col, "_is_probe", output_col)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        events.unionByName(carried_forward, True)
        .withColumn(output_col, F.last(output_col, ignorenulls=True).over(chunk_window))
        .filter("_is_probe")
        .drop("_is_probe", "_chunk")
    )


def explode_date_range(
    df: DataFrame, output_col: str, start_date: Column, end_date: Column
) -> DataFrame:
    """Repeat each row for every date from ``start_date`` to ``end_date`` inclusive, with the date in ``output_col``."""
    # Use epoch days, because a sequence of dates converts every element through the session time zone.
    days = df.withColumn(
        "_day", F.explode(F.sequence(F.unix_date(start_date), F.unix_date(end_date)))
    )
    return days.withColumn(output_col, F.date_from_unix_date("_day")).drop("_day")
