"""Map-side prefilters that let a subsequent exact join shuffle only the rows that may match.

Each prefilter is a broadcast table of hashed keys, capped at about a million rows regardless of key count.
Like a Bloom filter, it has no false negatives, and its false positive rate grows with the number of keys.
Key comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOT_BITS = 20


def split_by_possible_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key is definitely not."""
    digest = _digest(df, keys)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_bits(digest, offset, 6)
        )
        for offset in (32, 40)
    )
    mask = first_bit.bitwiseOR(second_bit)
    joined = _with_bucket_summary(df, lookup, digest, F.bit_or(mask))
    may_match = F.col("_held").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return split_by_possible_match(df, lookup, keys)[0]


def prefilter_by_start_date(
    df: DataFrame, date: Column, start_dates: DataFrame, keys: Sequence[str], start: str
) -> DataFrame:
    """Keep rows whose ``date`` may be on or after a ``start`` value for their key in ``start_dates``."""
    joined = _with_bucket_summary(df, start_dates, _digest(df, keys), F.min(start))
    return joined.filter(date >= F.col("_held")).select(df.columns)


def _digest(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, cast to their types in ``df`` because equal numbers of different types hash differently."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))


def _extract_bits(digest: Column, offset: int, num_bits: int) -> Column:
    return F.shiftright(digest, offset).bitwiseAND((1 << num_bits) - 1).cast("int")


def _with_bucket_summary(
    df: DataFrame, lookup: DataFrame, digest: Column, agg_expr: Column
) -> DataFrame:
    """Add ``_held``: ``agg_expr`` over the ``lookup`` rows in the same hash bucket, or null if there are none."""
    bucket = _extract_bits(digest, 0, _SLOT_BITS)
    bucket_summaries = lookup.groupBy(bucket.alias("_slot")).agg(
        agg_expr.alias("_held")
    )
    return df.join(F.broadcast(bucket_summaries), bucket == F.col("_slot"), "left")
