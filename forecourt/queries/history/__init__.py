"""Queries on each station's price history as validity intervals."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.market import Market
