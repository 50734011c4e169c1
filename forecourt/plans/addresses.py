"""Data quality reporting for address parsing, and suburb cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.domain import STATE_NAMES, STATES
from forecourt.functions import address
from forecourt.functions.parsing import evaluate_once

_COUNTRY_SUFFIX = ", AU"
_STATE_POSTCODE_PATTERN = rf" (?:{'|'.join(STATES + STATE_NAMES)}) (\d{{4}})\z"


def parse_report(stations: DataFrame) -> DataFrame:
    """Count addresses per state by suburb parsing outcome: either parsed or the failure reason."""
    address_text = F.col("address")
    no_comma = ~address_text.contains(",")
    outcome = (
        F.when(F.col("suburb").isNotNull(), "parsed")
        .when(address_text.isNull() | (F.trim(address_text) == ""), "missing")
        .when(F.rtrim(address_text).endswith(_COUNTRY_SUFFIX), "trailing_country")
        .when(address_text.rlike("|".join(STATE_NAMES)), "state_spelled_out")
        .when(no_comma & ~address_text.rlike(r"\A\d"), "no_street")
        .when(no_comma, "no_comma")
        .otherwise("other")
    )
    counts = stations.groupBy("state", outcome.alias("outcome")).agg(
        F.count("*").alias("station_count")
    )
    return counts.withColumn(
        "share",
        F.col("station_count")
        / F.sum("station_count").over(Window.partitionBy("state")),
    )


def repair_suburbs(stations: DataFrame) -> DataFrame:
    """Derive each station's ``clean_suburb``, handling mixed case, stray commas and full state names.

    ``method`` is 'comma' when a comma marks where the suburb starts. Otherwise it is 'lookup', using the
    longest address suffix that matches a comma-delimited suburb in the same postcode, or 'none' if none matches.
    """
    normalised_address = F.regexp_replace(
        address.normalise_text(F.col("address")), rf"{_COUNTRY_SUFFIX}\z", ""
    )
    street_and_suburb = F.rtrim(
        F.regexp_replace("text", _STATE_POSTCODE_PATTERN, ""), F.lit(", ")
    )
    parsed = stations.select(
        "stationcode", "suburb", evaluate_once(text=normalised_address)
    ).select(
        "stationcode",
        "suburb",
        evaluate_once(
            postcode=address.regexp_extract_or_null(
                F.col("text"), _STATE_POSTCODE_PATTERN
            ),
            place=street_and_suburb,
        ),
    )
    has_delimited_suburb = F.col("postcode").isNotNull() & F.col("place").contains(",")
    parsed = parsed.withColumn(
        "after_comma",
        F.when(has_delimited_suburb, address.extract_last_segment(F.col("place"))),
    )

    known_suburbs = (
        parsed.filter(has_delimited_suburb)
        .select("postcode", F.col("after_comma").alias("ending"))
        .distinct()
    )
    word_counts = F.sequence(F.lit(1), F.regexp_count("place", F.lit(" ")) + 1)
    suffix_matches = (
        parsed.filter(~has_delimited_suburb)
        .select(
            "stationcode", "postcode", "place", F.explode(word_counts).alias("words")
        )
        .withColumn("ending", F.expr("substring_index(place, ' ', -words)"))
        .join(known_suburbs, ["postcode", "ending"])
        .groupBy("stationcode")
        .agg(F.max_by("ending", "words").alias("looked_up"))
    )
    method = F.when(F.col("after_comma").isNotNull(), "comma").when(
        F.col("looked_up").isNotNull(), "lookup"
    )
    return parsed.join(suffix_matches, "stationcode", "left").select(
        "stationcode",
        "suburb",
        F.coalesce("after_comma", "looked_up").alias("clean_suburb"),
        method.otherwise("none").alias("method"),
    )
