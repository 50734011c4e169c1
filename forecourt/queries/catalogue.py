"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import (
    comparisons,
    cycles,
    dashboard,
    estimates,
    feed,
    geography,
    history,
    quality,
    stations,
    streams,
)

_TOPICS = (
    feed,
    dashboard,
    quality,
    stations,
    cycles,
    history,
    comparisons,
    geography,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for topic in _TOPICS
    for name, member in vars(topic).items()
    if inspect.isfunction(member)
    and member.__module__ == topic.__name__
    and not name.startswith("_")
}
