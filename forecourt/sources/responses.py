"""Parse the feed's JSON responses. An invalid envelope fails the response; an invalid value becomes null."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.parsing import (
    evaluate_once,
    parse_json_object,
    parse_station_code,
)
from forecourt.sources import raw

OK = "ok"
# Sort columns that order the versions of a record from oldest to newest.
ARRIVAL_ORDER = ["fetched_at", "payload_id", "position"]


def parse_list(body: Column, path: str, fields: str) -> Column:
    """Parse the array of objects at a dotted path. Return null if the body is invalid or has no such array.

    A single non-object element makes the whole array null under the declared schema. Only then is
    the array reparsed element by element, to preserve the valid elements.
    """
    fallback = F.transform(
        _parse_list_as("string", body, path),
        lambda element: F.from_json(element, f"struct<{fields}>"),
    )
    return F.coalesce(_parse_list_as(f"struct<{fields}>", body, path), fallback)


def parse_variant_list(body: Column, path: str) -> Column:
    """Like ``parse_list``, but parse each element as a variant. Elements with duplicate keys become null."""
    fallback = F.transform(
        _parse_list_as("string", body, path),
        lambda text: F.coalesce(
            F.try_parse_json(text), F.when(~text.startswith("{"), text.cast("variant"))
        ),
    )
    return F.coalesce(_parse_list_as("variant", body, path), fallback)


def _parse_list_as(element_type: str, body: Column, path: str) -> Column:
    *parent_fields, array_field = path.split(".")
    schema = f"{array_field}: array<{element_type}>"
    for parent_field in reversed(parent_fields):
        schema = f"{parent_field}: struct<{schema}>"
    value = parse_json_object(body, schema)
    for field in path.split("."):
        value = value[field]
    return value


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``, counting occurrences in ``copies``. Duplicates are assumed identical."""
    first_values = (
        F.first(name).alias(name) for name in payloads.columns if name != "payload_id"
    )
    return payloads.groupBy("payload_id").agg(
        *first_values, F.count("*").alias("copies")
    )


@dataclass(frozen=True)
class ResponseKind:
    """A type of feed response, defined by its landing table, JSON array path and element schema."""

    table: str
    list_path: str
    element_fields: str
    to_columns: Callable[[Column], list[Column]]
    key: Sequence[str]
    documented_types: Mapping[str, str]

    def parse(self, payloads: DataFrame) -> DataFrame:
        """Parse each payload's body, adding ``items`` and ``status`` columns.

        The status is 'no_body', 'bad_json', 'no_list' or 'ok'. ``items`` is null unless the status is
        'ok', so a failed response is never mistaken for an empty array.
        """
        body = F.col("body")
        status = (
            F.when(F.col("items").isNotNull(), OK)
            .when(body.isNull() | (F.trim(body) == ""), "no_body")
            .when(parse_json_object(body, "unread: string").isNull(), "bad_json")
            .otherwise("no_list")
        )
        items = parse_list(body, self.list_path, self.element_fields)
        return payloads.select("*", evaluate_once(items=items)).withColumn(
            "status", status
        )

    def open(self, payloads: DataFrame) -> DataFrame:
        """Parse and deduplicate by ``payload_id``, counting ``copies``. Keep ``body`` only for failed responses."""
        return deduplicate_payloads(
            self.parse(payloads).withColumn(
                "body", F.when(F.col("status") != OK, F.col("body"))
            )
        )

    def elements(self, parsed: DataFrame) -> DataFrame:
        """Explode valid responses into one row per element, with request metadata and array ``position``."""
        return self._flattened(parsed, F.posexplode).drop("status", "body")

    def deliveries(self, parsed: DataFrame) -> DataFrame:
        """Like ``elements``, plus ``status`` and ``body``. Empty or failed responses get one null-position row."""
        return self._flattened(parsed, F.posexplode_outer)

    def rejects(self, records: DataFrame) -> DataFrame:
        """Filter the output of ``deliveries`` to failed responses and elements with a null key column."""
        null_key_condition = " OR ".join(f"{name} IS NULL" for name in self.key)
        return records.filter(
            f"status != '{OK}' OR position IS NOT NULL AND ({null_key_condition})"
        )

    def _flattened(
        self, parsed: DataFrame, explode: Callable[[str], Column]
    ) -> DataFrame:
        metadata_columns = [
            name
            for name in ("feed_id", "fetched_at", "endpoint", "status", "body")
            if name in parsed.columns
        ]
        exploded = parsed.select(
            "payload_id", *metadata_columns, explode("items").alias("position", "item")
        )
        return exploded.select(
            "payload_id", "position", *metadata_columns, *self.to_columns(F.col("item"))
        )


def _price_columns(item: Column) -> list[Column]:
    return [
        parse_station_code(item["stationcode"]).alias("stationcode"),
        item["state"].alias("state"),
        item["fueltype"].alias("fueltype"),
        item["price"].try_cast("string").alias("price"),
        item["lastupdated"].alias("lastupdated"),
    ]


def _station_columns(item: Column) -> list[Column]:
    location = F.when(~F.is_variant_null(item["location"]), F.to_json(item["location"]))
    overrides = {"code": parse_station_code(item["code"]), "location": location}
    return [
        overrides.get(name, item[name]).alias(name)
        for name in raw.columns_of(raw.STATIONS)
    ]


# The variant type distinguishes 57 from "57" and preserves numeric precision.
PRICES = ResponseKind(
    raw.PRICE_PAYLOADS,
    "prices",
    "stationcode: variant, state: string, fueltype: string, price: variant, lastupdated: string",
    _price_columns,
    raw.PRICE_KEY,
    {
        "stationcode": "number",
        "state": "string",
        "fueltype": "string",
        "price": "number",
        "lastupdated": "string",
    },
)
STATIONS = ResponseKind(
    raw.REFERENCE_PAYLOADS,
    "stations.items",
    "brandid: string, stationid: string, brand: string, code: variant, name: string, address: string, "
    "location: variant, state: string",
    _station_columns,
    raw.STATION_KEY,
    dict.fromkeys(raw.columns_of(raw.STATIONS), "string") | {"location": "object"},
)
KINDS = (PRICES, STATIONS)
