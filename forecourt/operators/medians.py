"""Exact medians of groups too large for one task.

Spark's ``median`` holds all of a group's distinct values in one task's memory. Here values are first
aggregated into a histogram, which shrinks the data before any shuffle, and then ranked in chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.series import with_running_total


def mark_median_rows(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add a ``middle`` column: ``value_col`` as a double on each group's median rows, otherwise null.

    The average of ``middle`` over a group is its median, so it can be computed alongside other
    aggregates. ``histogram`` has one row per group and value, and is read twice.
    """
    rounded_value = F.rint(F.col(value_col).cast("double"))
    cumulative = with_running_total(
        histogram, keys, [value_col], rounded_value, F.col(count_col)
    )
    running_total = F.col("running_total")
    total = F.col("series_total")
    is_median_row = (2 * running_total >= total) & (
        2 * (running_total - F.col(count_col)) <= total
    )
    return cumulative.withColumn(
        "middle", F.when(is_median_row, F.col(value_col).cast("double"))
    ).drop("running_total", "series_total")
