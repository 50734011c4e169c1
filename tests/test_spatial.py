"""Compare spatial joins with brute-force haversine distances. Small box sizes exercise the dense-cell code paths."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators.spatial import nearest, pairs_within, summarise_within
from forecourt.plans import geography
from tests.support import make_df, values

SCHEMA = "id int, label string, latitude double, longitude double"


def make_sites() -> list[tuple]:
    """Build dense, co-located, single-label, antimeridian, polar and widely scattered groups of sites."""
    rng = random.Random(1)
    clusters = [
        (-33.5, 151.2, 0.03, 120, "abc"),
        (-33.5, 151.2, 0, 20, "abcdef"),
        (-20, 140, 0.02, 40, "a"),
    ]
    clusters += [
        (10, 180, 0.02, 30, "ab"),
        (89.99, 0, 0.01, 20, "ab"),
        (0, 0, 80, 15, "ab"),
    ]
    sites = []
    for centre_lat, centre_lon, spread, count, labels in clusters:
        for _ in range(count):
            longitude = centre_lon + rng.uniform(-1, 1) * (
                180 if centre_lat > 89 else spread
            )
            latitude = centre_lat + rng.uniform(-spread, spread)
            sites.append(
                (
                    len(sites),
                    rng.choice(labels),
                    float(latitude),
                    (longitude + 180) % 360 - 180,
                )
            )
    return sites


SITES = make_sites()


@pytest.fixture(scope="module")
def distances():
    lat, lon = np.radians([site[2:] for site in SITES]).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


@pytest.fixture
def sites(spark):
    return geography.with_valid_position(make_df(spark, SITES, SCHEMA)).select(
        "id", "label", "position"
    )


@pytest.mark.parametrize("block_size", [3, 512])
def test_each_pair_within_radius_appears_once(sites, distances, block_size):
    right_df = sites.selectExpr("id AS other", "position")
    pairs = values(
        pairs_within(sites.drop("label"), right_df, 2, block_size=block_size)
    )
    assert [pair[:2] for pair in pairs] == list(zip(*np.nonzero(distances <= 2)))
    np.testing.assert_allclose(
        [pair[2] for pair in pairs], distances[distances <= 2], atol=1e-9
    )


@pytest.mark.parametrize("box_size", [1, 512])
def test_summaries_cover_exactly_the_sites_within_radius(sites, distances, box_size):
    summary_df = summarise_within(
        sites, sites, 2, F.col("id"), by=["label"], box_size=box_size
    )
    labels = np.array([site[1] for site in SITES])
    is_match = (distances <= 2) & (labels[:, None] == labels)
    expected = [
        (site_id, row.sum(), row.argmax()) for site_id, row in enumerate(is_match)
    ]
    assert (
        values(summary_df.groupBy("id").agg(F.sum("site_count"), F.min("least")))
        == expected
    )


def test_dense_cluster_is_aggregated_without_enumerating_pairs(spark):
    dense_df = geography.with_valid_position(
        spark.range(3000).selectExpr(
            "id", "-33 + id * 1e-7 AS latitude", "151d AS longitude"
        )
    )
    summary_df = summarise_within(
        dense_df.select("id", "position"), dense_df, 2, F.col("id")
    )
    row_count, total_site_count = summary_df.agg(
        F.count("*"), F.sum("site_count")
    ).first()
    assert total_site_count == 3000**2
    assert row_count <= 8 * 3000


@pytest.mark.parametrize("box_size", [2, 64])
def test_finds_nearest_site_with_different_label_at_any_distance(
    sites, distances, box_size
):
    labels = np.array([site[1] for site in SITES])
    competitor_distances = np.where(labels[:, None] != labels, distances, np.inf)
    matches = values(
        nearest(sites, sites, box_size=box_size), "id", "site_id", "distance_km"
    )
    assert [site_id for _, site_id, _ in matches] == list(
        competitor_distances.round(6).argmin(axis=1)
    )
    np.testing.assert_allclose(
        [km for *_, km in matches], competitor_distances.min(axis=1), atol=1e-9
    )


def test_nearest_competitor_is_null_with_single_brand(spark):
    schema = "stationcode string, brand string, latitude double, longitude double"
    stations_df = make_df(spark, [("1", "a", 1.0, 1.0), ("2", "a", 2.0, 2.0)], schema)
    assert values(geography.nearest_rival(stations_df)) == [
        ("1", "a", None, None, None),
        ("2", "a", None, None, None),
    ]
