"""Cluster stations by price premium, price volatility and reporting frequency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.domain import PRICE, REGULAR_UNLEADED
from forecourt.models import fitting
from forecourt.plans.comparisons import plausible_closes
from forecourt.plans.marts import join_stations
from forecourt.session import materialize

NUM_PRICING_STYLES = 4
MIN_CLOSES = 14
_FEATURE_COLUMNS = ("mean_premium", "volatility", "report_rate")
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_EPSILON = 1e-9


def compute_pricing_features(
    closes: DataFrame, stations: DataFrame, fuel: str = REGULAR_UNLEADED
) -> DataFrame:
    """Compute the pricing features for each station with enough plausible closing prices for ``fuel``."""
    station_prices = materialize(
        join_stations(
            plausible_closes(closes).filter(F.col("fueltype") == fuel), stations
        ).select(
            "stationcode", "report_date", F.col(PRICE).cast("double").alias("price")
        )
    )
    market_prices = station_prices.groupBy("report_date").agg(
        F.avg("price").alias("market_price")
    )
    days_active = F.datediff(F.max("report_date"), F.min("report_date")) + 1
    return (
        station_prices.join(market_prices, "report_date")
        .groupBy("stationcode")
        .agg(
            F.avg(F.col("price") - F.col("market_price")).alias("mean_premium"),
            F.stddev_pop("price").alias("volatility"),
            (F.count("*") / days_active).alias("report_rate"),
            F.count("*").alias("closes"),
        )
        .filter(F.col("closes") >= MIN_CLOSES)
        .drop("closes")
    )


def cluster_station_pricing(
    closes: DataFrame,
    stations: DataFrame,
    num_clusters: int = NUM_PRICING_STYLES,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on the standardised pricing features and return each station's features and ``cluster``."""
    features = materialize(compute_pricing_features(closes, stations))
    num_stations, *feature_stats = features.agg(
        F.count("*"),
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    if not num_stations:
        return features.withColumn("cluster", F.lit(0))
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev > _EPSILON else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
    ]
    feature_vectors = features.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=fitting.PASS_LIMIT, predictionCol="cluster"
    ).fit(feature_vectors)
    fitting.require_convergence(model.summary.numIter, "K-means")
    return model.transform(feature_vectors).drop("features")
