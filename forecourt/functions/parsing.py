"""Parse feed strings as numbers, timestamps and JSON. Malformed values return null instead of raising."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.domain import PRICE_TYPE

_BARE_NUMBER_PATTERN = r"\A[0-9.]+\z"
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_LENIENT_TIMESTAMP_PATTERN = r"\A\s*(\d\d?/\d\d?/\d{4})\s+(\d\d?:\d\d?:\d\d?)\s*\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_SENTINEL = uuid.uuid4().hex


def evaluate_once(**columns: Column) -> Column:
    """Project expensive expressions under the given aliases, evaluating each only once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every pushed filter,
    which doubles the cost of parsing. It does not push filters past a generator.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )


def parse_price(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent, rounded to nine decimal places."""
    decimal_value = text.try_cast(PRICE_TYPE)
    # Check the magnitude first because expanding an exponent such as 1e-999999999 stalls a task.
    magnitude = F.abs(parse_finite_double(text))
    return (
        F.when(text.rlike(_BARE_NUMBER_PATTERN), decimal_value)
        .when(magnitude < 1e-10, F.lit(0).cast(PRICE_TYPE))
        .when(magnitude < 1e30, decimal_value)
    )


def parse_finite_double(text: Column) -> Column:
    """Parse a finite double written in ASCII digits. A plain cast would also accept 'NaN', 'inf' and '1d'."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_feed_time(text: Column, zone: str = "UTC") -> Column:
    """Parse a 'day/month/year hour:minute:second' string as a timestamp in ``zone``.

    Unpadded fields and extra whitespace are accepted. The slower regex fallback only runs for
    those rare formats.
    """
    strict_ts = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit("dd/MM/yyyy HH:mm:ssX")
    )
    lenient_ts = F.try_to_timestamp(
        F.regexp_replace(text, _LENIENT_TIMESTAMP_PATTERN, "$1 $2Z"),
        F.lit("d/M/yyyy H:m:sX"),
    )
    has_valid_year = ~text.contains("/0000")
    utc_ts = F.when(
        has_valid_year,
        F.coalesce(
            F.when(F.octet_length(text) == 19, strict_ts),
            F.when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), lenient_ts),
        ),
    )
    return utc_ts if zone == "UTC" else F.to_utc_timestamp(utc_ts, zone)


def parse_station_code(value: Column) -> Column:
    """Parse a variant holding an integer or a digit string as a bigint, e.g. '0057' becomes 57."""
    text = value.try_cast("string")
    variant_type = F.schema_of_variant(value)
    return F.when(
        (variant_type == "BIGINT")
        | ((variant_type == "STRING") & text.rlike(r"\A\d+\z")),
        text.try_cast("bigint"),
    )


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse the declared ``fields`` of a JSON object. Return null unless ``text`` is exactly one valid object.

    ``from_json`` ignores content after the first value and returns partial results on errors. To detect
    both, the text is wrapped in an array and followed by a sentinel, which is parsed as the second element
    only if the text is one complete value. The sentinel is random per process, so input cannot spoof it.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"_seal":"{_JSON_SENTINEL}"}}]'))
    parsed = F.array(
        F.from_json(
            wrapped, f"array<struct<{fields}, _seal: string>>", _STRICT_JSON_OPTIONS
        )
    )
    validated = F.filter(
        parsed,
        lambda values: (F.size(values) == 2)
        & (F.get(values, 1)["_seal"] == _JSON_SENTINEL),
    )
    return F.get(F.get(validated, 0), 0)
