"""Compare sketch estimates with exact results on groups large enough to force approximation."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from forecourt.queries import estimates
from tests.support import utc_time, run_reference_sql, append_raw_tables, make_report


@pytest.fixture(scope="module")
def reports():
    rng = random.Random(1)
    start = utc_time("2026-09-25")
    rows = [
        make_report(1, None, start),
        make_report(None, 180, start),
        make_report(2, 180, "never"),
        make_report(3, -1, start, "u91"),
    ]
    for day in (0, 1, 6, 7, 13, 14, 40):
        # Stations 0, 1 and 2 account for about 30%, 1.1% and 0.45% of each day's rows.
        codes = (
            [0] * 3000
            + [1] * 110
            + [2] * 45
            + [rng.randrange(10, 30_000) for _ in range(6845)]
        )
        for second, code in enumerate(codes):
            timestamp = start + timedelta(days=day, seconds=second)
            rows.append(
                make_report(
                    code, round(rng.gauss(180, 20), 2), timestamp, synced_at=timestamp
                )
            )
    return rows


@pytest.fixture(scope="module")
def location(spark, reports, tmp_path_factory):
    stations = [{"code": code} for code in range(25_000)]
    return append_raw_tables(
        tmp_path_factory.mktemp("busy"), fuel_prices=reports, fuel_stations=stations
    )


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, location):
    groups = (
        run_reference_sql(location, "known_closes")
        .to_pandas()
        .groupby(["report_date", "fueltype"])
    )
    quantile_rows = estimates.approx_price_quantiles(spark, location).collect()
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        closing_prices = groups.get_group(
            (row.report_date, row.fueltype)
        ).price_cents_per_litre.to_numpy(float)
        assert row.close_count == len(closing_prices)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert estimate in closing_prices
            assert (
                np.mean(closing_prices < estimate) - 0.01
                <= quantile
                <= np.mean(closing_prices <= estimate) + 0.01
            )


def test_active_station_counts_are_within_three_percent(spark, location):
    usable_df = run_reference_sql(location, "usable_reports").to_pandas()
    counts = estimates.approx_active_stations(spark, location).collect()
    assert {row[:2]: row.report_count for row in counts} == usable_df.value_counts(
        ["report_date", "fueltype"]
    ).to_dict()
    for row in counts:
        for days in (7, 14):
            in_window = usable_df.report_date.between(
                row.report_date - timedelta(days - 1), row.report_date
            )
            exact_count = usable_df.stationcode[
                in_window & (usable_df.fueltype == row.fueltype)
            ].nunique()
            assert row[f"stations_{days}day"] == pytest.approx(exact_count, rel=0.03)


def test_heavy_hitters_have_no_false_positives_or_negatives(spark, location, reports):
    reports_with_code = [row for row in reports if row["stationcode"] is not None]
    exact_counts = Counter(
        (row["synced_at"].date(), str(row["stationcode"])) for row in reports_with_code
    )
    daily_totals = Counter(day for day, _ in exact_counts.elements())
    heavy_hitters = estimates.approx_heavy_reporters(spark, location).collect()
    assert {row[:2] for row in heavy_hitters} == {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    }
    for row in heavy_hitters:
        assert row.day_rows == daily_totals[row.sync_date]
        assert abs(row.estimated_rows - exact_counts[row[:2]]) <= 0.0025 * row.day_rows
