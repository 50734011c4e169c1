"""Impute a station's suburb from its coordinates and postcode when it can't be parsed from the address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import address
from forecourt.operators.keyed import greatest_per_key
from forecourt.operators.spatial import nearest
from forecourt.plans.geography import with_valid_position
from forecourt.session import materialize

# Hold out every fifth station by code and predict its suburb to measure accuracy.
_HOLDOUT_MODULUS = 5
# Prefer a neighbour with the same postcode over one that is up to this much closer.
_POSTCODE_MISMATCH_PENALTY_KM = 10.0
_ANY_POSTCODE = "any"


def infer_missing_suburb(stations: DataFrame) -> DataFrame:
    """Predict the suburb of each station with valid coordinates that lacks one ('missing') or is held out ('test')."""
    is_holdout = F.col("stationcode").cast("bigint") % _HOLDOUT_MODULUS == 0
    role = F.when(F.col("suburb").isNull(), "missing").when(is_holdout, "test")
    located_stations = materialize(
        with_valid_position(stations).select(
            "stationcode", role.alias("role"), "suburb", "postcode", "position"
        )
    )
    target_stations = located_stations.filter(F.col("role").isNotNull())
    predictions = predict_suburbs(
        target_stations.drop("suburb"), located_stations.filter(F.col("role").isNull())
    )
    return target_stations.join(predictions, "stationcode", "left").select(
        "stationcode", "role", "suburb", "predicted_suburb"
    )


def predict_suburbs(
    target_stations: DataFrame, labelled_stations: DataFrame
) -> DataFrame:
    """Return each target's ``predicted_suburb``: the canonical suburb name of the nearest labelled station."""

    def to_search_points(stations: DataFrame, label: str) -> DataFrame:
        scope = F.explode(
            F.array_compact(F.array("postcode", F.lit(_ANY_POSTCODE)))
        ).alias("scope")
        return stations.select(
            F.col("stationcode").alias("id"),
            F.lit(label).alias("label"),
            "position",
            scope,
        )

    penalty = F.when(
        F.col("scope") == _ANY_POSTCODE, _POSTCODE_MISMATCH_PENALTY_KM
    ).otherwise(0.0)
    matches = (
        nearest(
            to_search_points(target_stations, "unknown"),
            to_search_points(labelled_stations, "known"),
            by=["scope"],
        )
        .groupBy("id")
        .agg(
            F.min_by(
                "site_id", F.struct(F.col("distance_km") + penalty, "site_id")
            ).alias("stationcode")
        )
    )
    return matches.join(_canonicalise_suburbs(labelled_stations), "stationcode").select(
        F.col("id").alias("stationcode"), F.col("suburb").alias("predicted_suburb")
    )


def _canonicalise_suburbs(labelled_stations: DataFrame) -> DataFrame:
    """Map each station's suburb to its most common spelling, so values like '5 Elm St, Orvby' don't propagate."""
    normalised = labelled_stations.select(
        "stationcode",
        "suburb",
        address.extract_last_segment(address.normalise_text(F.col("suburb"))).alias(
            "name"
        ),
    )
    spelling_counts = (
        normalised.groupBy("name", "suburb")
        .count()
        .withColumn("clean", F.col("suburb") == F.col("name"))
    )
    canonical_spellings = greatest_per_key(
        spelling_counts, ["name"], ["count", "clean"]
    )
    return (
        normalised.drop("suburb")
        .join(canonical_spellings, "name")
        .select("stationcode", "suburb")
    )
