"""Price comparisons across brands, fuels, regions and hours."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.market import Market
