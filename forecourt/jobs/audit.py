"""Audit the envelopes of landed responses without merging them into the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.keyed import union_all
from forecourt.plans.feed import response_envelopes
from forecourt.session import materialize
from forecourt.sources import responses
from forecourt.sources.landing import read_payloads
from forecourt.sources.table import Table


def audit_payloads(
    spark: SparkSession, landing_path: str, quarantine_path: str
) -> DataFrame:
    """Return the status of every response and write failed responses, with bodies, to ``quarantine_path``."""
    envelope_dfs = (
        response_envelopes(
            kind.open(read_payloads(spark, landing_path, kind.table)), kind.table
        )
        for kind in responses.KINDS
    )
    audit_df = materialize(union_all(envelope_dfs))
    Table(spark, quarantine_path).replace(
        audit_df.filter(F.col("status") != responses.OK)
    )
    return audit_df.drop("body")
