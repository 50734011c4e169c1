"""Queries that read feed responses, sync them into the raw tables and audit them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs.audit import audit_payloads
from forecourt.market import Market
from forecourt.operators.keyed import union_all
from forecourt.plans import feed
from forecourt.session import scratch_folder
from forecourt.sources import raw, responses
from forecourt.sources.landing import read_payloads


def read_station_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per station in each valid response. See ``payload_audit`` for failed responses."""
    return responses.STATIONS.elements(Market(spark, location).station_responses)


def read_price_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per price in each valid snapshot or delta. See ``payload_audit`` for failed responses."""
    return feed.with_numeric_price(
        responses.PRICES.elements(Market(spark, location).price_responses)
    )


def read_reference_lists(spark: SparkSession, location: str) -> DataFrame:
    """Return the lookup table of brands and fuel types, with their latest display names."""
    return feed.lookup_lists(read_payloads(spark, location, raw.REFERENCE_PAYLOADS))


def payload_audit(spark: SparkSession, location: str) -> DataFrame:
    """Validate the envelope of every landed response and quarantine the invalid ones."""
    return audit_payloads(spark, location, scratch_folder(spark))


def sync_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Return the records that a sync rejects: failed responses and elements with a missing key."""
    return union_all(
        feed.rejected_records(
            kind, kind.deliveries(kind.open(read_payloads(spark, location, kind.table)))
        )
        for kind in responses.KINDS
    )


def payload_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report the fields and types observed in the feed, to detect new fields, missing fields and type changes."""
    return union_all(
        feed.schema_drift(kind, read_payloads(spark, location, kind.table))
        for kind in responses.KINDS
    )


def feed_call_budget(spark: SparkSession, location: str) -> DataFrame:
    """Compare each feed's monthly API calls with its quota, to warn before calls are rejected."""
    tables = (raw.PRICE_PAYLOADS, raw.REFERENCE_PAYLOADS)
    return feed.call_budget(*(read_payloads(spark, location, name) for name in tables))


def sync_schedule_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check that each feed starts every UTC day with a snapshot, followed only by deltas."""
    return feed.schedule_audit(Market(spark, location).price_responses)


def price_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Find prices that a sync overwrites because the same key was resent with a different price."""
    market = Market(spark, location)
    return feed.price_corrections(
        market.raw_prices, responses.PRICES.elements(market.price_responses)
    )


def missed_by_deltas(spark: SparkSession, location: str) -> DataFrame:
    """Find prices that should have arrived in a delta but only appeared in a later snapshot."""
    market = Market(spark, location)
    return feed.missed_by_deltas(market.raw_prices, market.price_responses)
