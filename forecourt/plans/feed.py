"""Feed monitoring based on landed responses: failures, schedule compliance and price corrections.

``parsed_responses`` is the output of ``ResponseKind.open``; ``elements`` is the output of ``ResponseKind.elements``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import UPDATED_AT
from forecourt.functions.clock import HOUR, period_number, utc_date
from forecourt.functions.parsing import evaluate_once, parse_feed_time, parse_price
from forecourt.operators.keyed import greatest_per_key, union_all
from forecourt.operators.series import with_previous, with_running_total
from forecourt.plans.upserts import stored_matches
from forecourt.session import materialize
from forecourt.sources import responses
from forecourt.sources.raw import PRICE_KEY
from forecourt.sources.responses import ARRIVAL_ORDER, OK, ResponseKind

SNAPSHOT, DELTA = "snapshot", "delta"
# The feed's API quota and rate limit per subscription.
CALLS_PER_MONTH, CALLS_PER_MINUTE = 2500, 5
# Maps variant types to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def with_numeric_price(df: DataFrame) -> DataFrame:
    return df.withColumn("price", parse_price(F.col("price")))


def response_envelopes(parsed_responses: DataFrame, source_table: str) -> DataFrame:
    """Return one row per response with its status and item count. Only failed responses retain ``body``."""
    is_ok = F.col("status") == OK
    return parsed_responses.select(
        F.lit(source_table).alias("source_table"),
        "payload_id",
        "feed_id",
        "fetched_at",
        "copies",
        "status",
        F.when(is_ok, F.size("items").cast("bigint")).alias("item_count"),
        "body",
    )


def rejected_records(kind: ResponseKind, deliveries: DataFrame) -> DataFrame:
    """Return the records that a sync rejects, with their API call and rejection ``reason``."""
    reason = (
        F.when(F.col("status") == OK, "no_key")
        .otherwise(F.col("status"))
        .alias("reason")
    )
    call_cols = ["payload_id", "position", "feed_id", "fetched_at"]
    return kind.rejects(deliveries).select(
        F.lit(kind.table).alias("source_table"), *call_cols, reason
    )


def schema_drift(kind: ResponseKind, payloads: DataFrame) -> DataFrame:
    """Profile element fields and JSON types in successful responses, with counts and first/last seen times.

    A documented field absent from an object gets the type 'missing', and a non-object element is
    counted under a null field. Response bodies are pre-aggregated to counts before any shuffle.
    """
    element = F.col("element")
    members = F.col("members")

    def build_observation(field: Column, json_type: Column) -> Column:
        return F.struct(field.alias("field"), json_type.alias("json_type"))

    present_fields = F.transform(
        F.map_entries(members),
        lambda member: build_observation(member["key"], _json_type(member["value"])),
    )
    missing_names = F.array_except(
        F.lit(list(kind.documented_types)), F.map_keys(members)
    )
    object_fields = F.concat(
        present_fields,
        F.transform(
            missing_names, lambda name: build_observation(name, F.lit("missing"))
        ),
    )
    observations = F.coalesce(
        object_fields,
        F.array(build_observation(F.lit(None).cast("string"), _json_type(element))),
    )
    documented_fields = F.array(
        *(
            build_observation(*map(F.lit, pair))
            for pair in kind.documented_types.items()
        )
    )
    call_cols = ["payload_id", "fetched_at"]
    return (
        payloads.select(
            *call_cols,
            F.explode(
                responses.parse_variant_list(F.col("body"), kind.list_path)
            ).alias("element"),
        )
        .select(
            *call_cols,
            element,
            evaluate_once(members=element.try_cast("map<string, variant>")),
        )
        .select(*call_cols, F.inline(observations))
        .groupBy(*call_cols, "field", "json_type")
        .count()
        .join(
            responses.deduplicate_payloads(payloads.select("payload_id")), "payload_id"
        )
        .groupBy(F.lit(kind.table).alias("source_table"), "field", "json_type")
        .agg(
            F.array_contains(documented_fields, F.struct("field", "json_type")).alias(
                "as_documented"
            ),
            F.sum(F.expr("count DIV copies")).alias("element_count"),
            F.count("*").alias("payload_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _json_type(value: Column) -> Column:
    type_names = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    variant_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    return F.coalesce(F.try_element_at(type_names, variant_type), F.lit("number"))


def lookup_lists(payloads: DataFrame) -> DataFrame:
    """Extract the brands and fuel types from successful station responses, with their latest names."""

    def parse_lookup_list(list_name: str) -> Column:
        items = responses.parse_list(
            F.col("body"),
            f"{list_name}.items",
            "code: string, name: string, state: string",
        )
        return F.struct(F.lit(list_name).alias("list_name"), items.alias("items"))

    item_name = F.col("item.name")
    entry_key = F.when(F.col("list_name") == "brands", item_name).otherwise(
        F.col("item.code")
    )
    entries = (
        responses.STATIONS.parse(payloads)
        .filter(F.col("status") == OK)
        .select(
            "fetched_at",
            "payload_id",
            F.inline(
                F.array(parse_lookup_list("brands"), parse_lookup_list("fueltypes"))
            ),
        )
        .select(
            "fetched_at",
            "payload_id",
            "list_name",
            F.posexplode("items").alias("position", "item"),
        )
        .select(
            "list_name",
            "item.state",
            entry_key.alias("entry"),
            item_name.alias("display_name"),
            *ARRIVAL_ORDER,
        )
        .filter(F.col("entry").isNotNull())
    )
    return greatest_per_key(
        entries,
        ["list_name", "state", "entry"],
        ARRIVAL_ORDER,
        first_seen_at=F.min("fetched_at"),
        last_seen_at=F.max("fetched_at"),
    ).drop(*ARRIVAL_ORDER)


def schedule_audit(parsed_responses: DataFrame) -> DataFrame:
    """Audit each feed's calls per UTC day against the schedule: snapshots until one succeeds, then deltas."""
    feed_day_keys = ["feed_id", "sync_date"]
    calls = materialize(
        parsed_responses.select(
            "feed_id",
            utc_date("fetched_at").alias("sync_date"),
            F.struct("fetched_at", "payload_id").alias("call"),
            "endpoint",
            (F.col("status") != OK).alias("failed"),
        )
    )
    first_snapshots = (
        calls.filter((F.col("endpoint") == SNAPSHOT) & ~F.col("failed"))
        .groupBy(feed_day_keys)
        .agg(F.min("call").alias("first"))
    )
    expected_endpoint = F.when(F.col("call") > F.col("first"), DELTA).otherwise(
        SNAPSHOT
    )
    return (
        calls.join(first_snapshots, feed_day_keys, "left")
        .groupBy(feed_day_keys)
        .agg(
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failed_calls"),
            F.count_if(F.col("endpoint") != expected_endpoint).alias(
                "off_schedule_calls"
            ),
            F.min("first.fetched_at").alias("first_snapshot_at"),
        )
    )


def call_budget(*payloads: DataFrame) -> DataFrame:
    """Compare API calls across all endpoints with the quota and rate limit, per feed and UTC month.

    ``projected_calls`` extrapolates the daily rate between the first and last active day to a full month.
    """
    calls = union_all(
        table.select("payload_id", "feed_id", "fetched_at").distinct()
        for table in payloads
    )
    days_active = F.datediff(F.max("date"), F.min("date")) + 1
    return (
        calls.groupBy(
            "feed_id",
            utc_date("fetched_at").alias("date"),
            period_number("fetched_at", 60),
        )
        .count()
        .groupBy("feed_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.sum("count").alias("calls"),
            (F.sum("count") * F.day(F.last_day(F.max("date"))) / days_active).alias(
                "projected_calls"
            ),
            F.max("count").alias("busiest_minute_calls"),
        )
        .withColumn(
            "over_allowance",
            (F.col("projected_calls") > CALLS_PER_MONTH)
            | (F.col("busiest_minute_calls") > CALLS_PER_MINUTE),
        )
    )


def price_corrections(raw_prices: DataFrame, elements: DataFrame) -> DataFrame:
    """Return the elements that changed the price for an existing station, fuel and timestamp."""
    incoming = with_numeric_price(elements.dropna(subset=PRICE_KEY)).select(
        *PRICE_KEY, *ARRIVAL_ORDER, "price"
    )
    is_unchanged = F.col("previous").isNotNull() & F.col("price").eqNullSafe(
        F.col("previous.price")
    )
    versions = materialize(
        with_previous(
            incoming,
            PRICE_KEY,
            ARRIVAL_ORDER,
            period_number("fetched_at", HOUR),
            ["price"],
            where=~is_unchanged,
        )
    )
    stored = stored_matches(raw_prices, versions).select(
        *PRICE_KEY, F.struct("price").alias("stored")
    )
    # Only the first incoming record for each key is compared with the stored row.
    previous_version = F.coalesce(
        "previous",
        F.when(
            F.col("stored").isNotNull(),
            F.struct(parse_price(F.col("stored.price")).alias("price")),
        ),
    )
    return (
        versions.join(stored, PRICE_KEY, "left")
        .withColumn("previous", previous_version)
        .filter(F.col("previous").isNotNull() & ~is_unchanged)
        .select(
            "payload_id",
            "position",
            "fetched_at",
            *PRICE_KEY,
            F.col("previous.price").alias("old_price"),
            F.col("price").alias("new_price"),
        )
    )


def missed_by_deltas(raw_prices: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Find new prices that first arrived in a snapshot despite successful delta calls since their update time."""
    ok_responses = materialize(
        parsed_responses.filter(F.col("status") == OK).drop("body")
    )
    reported_at = parse_feed_time(F.col("lastupdated")).alias(UPDATED_AT)
    first_seen_in_snapshot = materialize(
        responses.PRICES.elements(ok_responses)
        .dropna(subset=PRICE_KEY)
        .groupBy(PRICE_KEY)
        .agg(F.min(F.struct(*ARRIVAL_ORDER, "feed_id", "endpoint")).alias("first"))
        .filter(F.col("first.endpoint") == SNAPSHOT)
        .select(
            *PRICE_KEY,
            reported_at,
            "first.feed_id",
            "first.payload_id",
            "first.fetched_at",
        )
    ).filter(F.col(UPDATED_AT) < F.col("fetched_at"))
    late_prices = materialize(
        first_seen_in_snapshot.join(
            stored_matches(raw_prices, first_seen_in_snapshot), PRICE_KEY, "left_anti"
        )
    )

    # Keep a running count of delta calls per feed and compare it at each price's update and fetch times.
    # On equal timestamps, interval ends sort first and starts sort last, so both bounds are exclusive.
    def to_events(
        df: DataFrame, time_col: str, tiebreaker: int, *columns: Column
    ) -> DataFrame:
        return df.select(
            "feed_id",
            F.col(time_col).alias("at"),
            F.lit(tiebreaker).alias("turn"),
            *columns,
        )

    late_record = F.struct(*late_prices.columns).alias("wait")
    timeline = union_all(
        [
            to_events(late_prices, "fetched_at", -1, late_record),
            to_events(ok_responses.filter(F.col("endpoint") == DELTA), "fetched_at", 0),
            to_events(late_prices, UPDATED_AT, 1, late_record),
        ]
    )
    is_delta = (F.col("turn") == 0).cast("int")
    return (
        with_running_total(
            timeline, ["feed_id"], ["at", "turn"], period_number("at", HOUR), is_delta
        )
        .filter(F.col("wait").isNotNull())
        .groupBy("wait")
        .agg((F.max("running_total") - F.min("running_total")).alias("deltas_passed"))
        .filter("deltas_passed > 0")
        .select("wait.*", "deltas_passed")
    )
