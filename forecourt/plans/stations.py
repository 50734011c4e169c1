"""Station lifecycle: attribute version history, closures and reopenings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.domain import UPDATED_AT
from forecourt.functions.clock import DAY, HOUR, period_number
from forecourt.operators.keyed import greatest_per_key, union_all
from forecourt.operators.series import as_of_join, with_previous, with_running_total
from forecourt.operators.spatial import pairs_within
from forecourt.plans.geography import with_valid_position
from forecourt.plans.marts import suburb_statistics
from forecourt.plans.staging import stage_stations, station_key
from forecourt.session import materialize
from forecourt.sources import responses

SAME_SITE_KM = 0.1

_TRACKED_COLUMNS = [
    "brand",
    "station_name",
    "address",
    "state",
    "latitude",
    "longitude",
]
_DETAIL_COLUMNS = [
    "brand",
    "station_name",
    "address",
    "state",
    "suburb",
    "postcode",
    "latitude",
    "longitude",
]
_OBSERVATION_ORDER = ["fetched_at", "payload_id"]


def detail_changes(elements: DataFrame) -> DataFrame:
    """Return each station's first observation and every later one in which a tracked column changed."""
    deduplicated = greatest_per_key(
        elements.dropna(subset="code"), ["code", "payload_id"], ["position"]
    )
    observations = stage_stations(deduplicated, *_OBSERVATION_ORDER)
    has_changed = ~F.col("previous").eqNullSafe(F.struct(*_TRACKED_COLUMNS))
    changes = with_previous(
        observations,
        ["stationcode"],
        _OBSERVATION_ORDER,
        period_number("fetched_at", HOUR),
        _TRACKED_COLUMNS,
        where=has_changed,
    )
    return materialize(changes.drop("previous"))


def version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from ``detail_changes``: numbered versions, each valid until the next."""
    versions = with_running_total(
        changes,
        ["stationcode"],
        _OBSERVATION_ORDER,
        period_number("fetched_at", HOUR),
        F.lit(1),
    ).withColumn("version", F.col("running_total").cast("int"))
    end_times = versions.select("stationcode", F.col("version") - 1, "fetched_at").toDF(
        "stationcode", "version", "valid_to"
    )
    return versions.join(end_times, ["stationcode", "version"], "left").select(
        "stationcode",
        "version",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        *_DETAIL_COLUMNS,
    )


def daily_by_region_as_of(
    closes: DataFrame, changes: DataFrame, baseline_stations: DataFrame
) -> DataFrame:
    """Compute daily suburb prices using each station's suburb as of the time of the close.

    Closes before a station's first observation fall back to its row in ``baseline_stations``.
    Closes that match neither are dropped.
    """
    min_timestamp = F.lit("0001-01-01 00:00:00Z").cast("timestamp")
    suburb_history = union_all(
        [
            changes.select(
                "stationcode",
                F.col("fetched_at").alias(UPDATED_AT),
                "payload_id",
                "suburb",
            ),
            baseline_stations.select(
                "stationcode", min_timestamp.alias(UPDATED_AT), "suburb"
            ),
        ]
    )
    time_bucket = period_number(UPDATED_AT, 30 * DAY)
    suburb_closes = as_of_join(
        materialize(closes),
        suburb_history,
        ["stationcode"],
        UPDATED_AT,
        time_bucket,
        "then",
    )
    return suburb_statistics(
        suburb_closes.filter(F.col("then").isNotNull()).withColumn(
            "suburb", F.col("then.suburb")
        )
    )


def delisted(
    raw_stations: DataFrame, parsed_responses: DataFrame, reports: DataFrame
) -> DataFrame:
    """Find stored or previously listed stations that are absent from every feed's latest successful response."""
    ok_responses = materialize(
        parsed_responses.filter(F.col("status") == responses.OK).drop("body")
    )
    latest_payloads = ok_responses.groupBy("feed_id").agg(
        F.max(F.struct(*_OBSERVATION_ORDER))["payload_id"].alias("current_id")
    )
    observations = responses.STATIONS.elements(ok_responses).join(
        latest_payloads, "feed_id"
    )
    # Stored rows have null arrival columns, so they sort before any observation.
    station_records = union_all([observations, raw_stations]).dropna(subset="code")
    stations = greatest_per_key(
        station_records.select(
            "code", "name", "brand", "current_id", *responses.ARRIVAL_ORDER
        ),
        ["code"],
        responses.ARRIVAL_ORDER,
        listings=F.count_if(F.col("payload_id") == F.col("current_id")),
    )
    delisted_stations = stations.filter("listings = 0").select(
        station_key("code"),
        F.col("name").alias("station_name"),
        "brand",
        F.col("fetched_at").alias("last_listed_at"),
    )
    last_report_times = reports.groupBy("stationcode").agg(
        F.max(UPDATED_AT).alias("last_price_at")
    )
    return delisted_stations.join(last_report_times, "stationcode", "left")


def relisted(
    stations: DataFrame, reports: DataFrame, radius_km: float = SAME_SITE_KM
) -> DataFrame:
    """Find pairs of stations at the same site where the old one stopped reporting before the new one started."""
    reporting_periods = reports.groupBy("stationcode").agg(
        F.min(UPDATED_AT).alias("first_at"), F.max(UPDATED_AT).alias("last_at")
    )
    normalised_address = F.lower(F.regexp_replace("address", "[^A-Za-z0-9]", ""))
    sites = materialize(
        with_valid_position(stations)
        .select("stationcode", "position", normalised_address.alias("address"))
        .join(reporting_periods, "stationcode")
    )

    def select_with_prefix(prefix: str, time_col: str) -> DataFrame:
        prefixed_cols = (
            F.col(name).alias(f"{prefix}_{name}")
            for name in ("stationcode", "address", time_col)
        )
        return sites.select("position", *prefixed_cols)

    pairs = pairs_within(
        select_with_prefix("old", "last_at"),
        select_with_prefix("new", "first_at"),
        radius_km,
        before=("old_last_at", "new_first_at"),
    )
    same_address = F.coalesce(
        F.col("old_address") == F.col("new_address"), F.lit(False)
    ).alias("same_address")
    return pairs.select(
        "old_stationcode",
        "new_stationcode",
        "distance_km",
        "old_last_at",
        "new_first_at",
        same_address,
    )
