"""Streaming queries that maintain tables from the price log. Each processes the available data, then stops."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from forecourt.market import Market
from forecourt.session import scratch_folder
from forecourt.sources import raw
from forecourt.sources.table import Table
from forecourt.streaming import hikes, marts, monitors, sessions
