"""Read the corpus tables and split their rows into training and evaluation folds.

Each table is stored as ``<location>/<name>.parquet`` and has at least these columns:

- ``documents``: ``doc_id``, ``text``
- ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1)
- ``benchmark``: ``item_id``, ``text``
- ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows where the CRC32 of ``doc_id`` modulo ``n_folds`` is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
