"""Holdout accuracy and data leakage tests on synthetic towns with known price cycles."""

import random
from datetime import date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.domain import AVG_PRICE, SUBURB_FUEL_KEYS
from forecourt.market import Market
from forecourt.models import fitting
from forecourt.models.troughs import forecast_next_trough
from forecourt.plans.cycles import is_plausible_day
from forecourt.plans.marts import suburb_series_window
from forecourt.queries import estimates
from forecourt.session import materialize
from tests.support import (
    run_reference_sql,
    append_raw_tables,
    make_report,
    make_station,
)

FIRST_DAY, DAYS = date(2026, 5, 1), 130
CYCLE_DAYS = (12, 17, 23)
# Offsets that produce plausible but incorrect prices, keyed by (station, day).
PRICE_ANOMALIES = {(3, 40): 15, (27, 62): -15, (50, 81): 40}


def town_of(code: int) -> int:
    return code // 20


def make_stations() -> list[dict]:
    """Build stations for three towns, each with two suburbs of ten stations."""
    stations = [
        make_station(
            code,
            f"SUBURB {code // 10}",
            latitude=-33.01 - town_of(code) - code % 20 / 2000,
            longitude=150.01 + code // 10 % 2 / 50,
        )
        for code in range(60)
    ]
    stations[4]["address"] = "Unit 2, 4 High St, Suburb 0 NSW 2001"
    stations[12]["address"] = "12 High St SUBURB 1 NSW 2001"
    stations[33]["address"] = None
    stations[41]["location"] = None
    return [*stations, make_station(None)]


def make_reports(price_offset=lambda code, day: 0) -> list[dict]:
    rng = random.Random(1)
    rows = [
        make_report(1, "n/a", "02/05/2026 09:00:00"),
        make_report(1, 1800, "03/05/2026 09:00:00"),
        make_report(1, 180, "never"),
    ]
    rows += [
        make_report(99, 180, "03/05/2026 09:00:00"),
        make_report(1, 0, "03/05/2026 09:00:00", "EV"),
    ]
    for code in range(60):
        base_price = rng.uniform(190, 200)
        report_rate = rng.choice([0.35, 0.9])
        for day in range(DAYS):
            petrol_price = (
                base_price
                - 25 * (day / CYCLE_DAYS[town_of(code)] % 1)
                + PRICE_ANOMALIES.get((code, day), 0)
            )
            for fuel, price in (("U91", petrol_price), ("DL", base_price + day / 50)):
                noisy_price = round(
                    price + rng.gauss(0, 0.4) + price_offset(code, day), 1
                )
                if rng.random() < report_rate or (code, day) in PRICE_ANOMALIES:
                    rows.append(
                        make_report(
                            code,
                            noisy_price,
                            datetime.combine(FIRST_DAY + timedelta(day), time(2)),
                            fuel,
                        )
                    )
    return rows


@pytest.fixture(scope="module")
def towns(spark, tmp_path_factory):
    return append_raw_tables(
        tmp_path_factory.mktemp("towns"),
        fuel_stations=make_stations(),
        fuel_prices=make_reports(),
    )


def result(spark, query, location: str) -> pd.DataFrame:
    df = query(spark, location).toArrow().to_pandas()
    return df.sort_values(list(df.columns[:3]), ignore_index=True)


def run_with_modified_reports(spark, query, folder, price_offset) -> pd.DataFrame:
    return result(
        spark,
        query,
        append_raw_tables(
            folder,
            fuel_stations=make_stations(),
            fuel_prices=make_reports(price_offset),
        ),
    )


def error_relative_to_naive(df: pd.DataFrame, column: str) -> float:
    actual = df.actual_price.to_numpy(float)
    previous = df.previous_price.to_numpy(float)
    return np.linalg.norm(df[column].to_numpy() - actual) / np.linalg.norm(
        previous - actual
    )


def roc_auc(df: pd.DataFrame) -> float:
    hike_count = df.hiked.sum()
    return (
        (df.hike_probability.rank()[df.hiked].sum() - hike_count * (hike_count + 1) / 2)
        / hike_count
        / (len(df) - hike_count)
    )


def held_out(
    location: str, query_name: str, keys: list[str], price_col: str
) -> pd.DataFrame:
    """Return the four-week holdout set with each row's previous price and gap in days, computed in pandas."""
    df = (
        run_reference_sql(location, query_name)
        .to_pandas()
        .sort_values([*keys, "report_date"], ignore_index=True)
    )
    df["day"] = df.report_date.map(date.toordinal)
    lagged_df = df.groupby(keys, dropna=False)[[price_col, "day"]].shift()
    df["previous_price"], df["gap_days"] = lagged_df[price_col], df.day - lagged_df.day
    return df[(df.day > df.day.max() - 28) & df.gap_days.notna()]


def assert_same_through(
    cutoff_day: int, baseline_df: pd.DataFrame, perturbed_df: pd.DataFrame, column: str
) -> None:
    through_cutoff = baseline_df.report_date <= FIRST_DAY + timedelta(cutoff_day)
    np.testing.assert_allclose(
        perturbed_df[column][through_cutoff],
        baseline_df[column][through_cutoff],
        atol=1e-6,
    )
    assert not np.allclose(
        perturbed_df[column][~through_cutoff], baseline_df[column][~through_cutoff]
    )


def test_suburb_forecast_beats_naive_baseline_without_leakage(spark, towns, tmp_path):
    df = result(spark, estimates.forecast_suburb_price, towns)
    expected_df = held_out(
        towns, "plausible_days", ["suburb", "fueltype"], "avg_price_cents_per_litre"
    )
    assert sorted(df.previous_price) == sorted(expected_df.previous_price)
    assert error_relative_to_naive(df, "predicted_price") < 0.8
    perturbed_df = run_with_modified_reports(
        spark,
        estimates.forecast_suburb_price,
        tmp_path,
        lambda code, day: 20 * (day >= 115),
    )
    assert_same_through(115, df, perturbed_df, "predicted_price")


def test_predicts_price_hikes_without_leakage(spark, towns, tmp_path):
    df = result(spark, estimates.predict_price_hike, towns)
    expected_df = held_out(
        towns, "plausible_closes", ["stationcode", "fueltype"], "price_cents_per_litre"
    )
    assert list(df.hiked) == list(
        expected_df.price_cents_per_litre - expected_df.previous_price >= 10
    )
    assert df.hike_probability.between(0, 1).all()
    assert roc_auc(df) > 0.95
    perturbed_df = run_with_modified_reports(
        spark,
        estimates.predict_price_hike,
        tmp_path,
        lambda code, day: 20 * (day >= 115),
    )
    assert_same_through(115, df, perturbed_df, "hike_probability")


def test_estimates_unreported_prices_without_leakage(spark, towns, tmp_path):
    df = result(spark, estimates.estimate_unreported_prices, towns)
    expected_df = held_out(
        towns, "plausible_closes", ["stationcode", "fueltype"], "price_cents_per_litre"
    )
    assert list(df.gap_days) == list(expected_df.gap_days[expected_df.gap_days >= 3])
    assert error_relative_to_naive(df, "estimated_price") < 0.4

    station_df = df[df.stationcode == df.stationcode.mode()[0]]
    target_code = int(station_df.stationcode.iloc[0])
    cutoff_day = (station_df.report_date.min() - FIRST_DAY).days

    def perturb_target_and_future_prices(code: int, day: int) -> int:
        return 20 * (day > cutoff_day or (code, day) == (target_code, cutoff_day))

    perturbed_df = run_with_modified_reports(
        spark,
        estimates.estimate_unreported_prices,
        tmp_path,
        perturb_target_and_future_prices,
    )
    assert_same_through(
        cutoff_day, station_df, perturbed_df.loc[station_df.index], "estimated_price"
    )


def test_station_clusters_are_compact_and_use_expected_features(spark, towns):
    df = result(spark, estimates.cluster_station_pricing, towns).set_index(
        "stationcode"
    )
    closes_df = (
        run_reference_sql(towns, "plausible_closes")
        .to_pandas()
        .query("fueltype == 'U91'")
    )
    closes_df["premium"] = closes_df.price - closes_df.groupby(
        "report_date"
    ).price.transform("mean")
    features_df = closes_df.groupby("stationcode").agg(
        mean_premium=("premium", "mean"),
        volatility=("price", lambda prices: prices.std(ddof=0)),
        report_rate=(
            "report_date",
            lambda dates: len(dates) / ((dates.max() - dates.min()).days + 1),
        ),
    )
    np.testing.assert_allclose(df[features_df.columns], features_df)

    scaled_df = (features_df - features_df.mean()) / features_df.std(ddof=0)
    squared_distances = (
        (
            scaled_df.to_numpy()[:, None]
            - scaled_df.groupby(df.cluster).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert set(df.cluster) == {0, 1, 2, 3}
    assert list(squared_distances.argmin(axis=1)) == list(df.cluster)
    assert squared_distances.min(axis=1).sum() < 0.6 * scaled_df.size


def test_inferred_suburbs_use_most_common_spelling(spark, towns):
    df = result(spark, estimates.infer_missing_suburb, towns)
    expected_roles = dict.fromkeys(range(0, 60, 5), "test") | {
        12: "missing",
        33: "missing",
    }
    assert dict(zip(df.stationcode.map(int), df.role)) == expected_roles
    assert list(df.predicted_suburb) == [
        f"SUBURB {int(code) // 10}" for code in df.stationcode
    ]


@pytest.mark.parametrize("today", [95, 100, 110])
def test_forecasts_next_trough(spark, towns, today):
    daily_df = Market(spark, towns).daily
    forecasts = forecast_next_trough(
        daily_df.where(daily_df.report_date <= FIRST_DAY + timedelta(today))
    ).collect()
    petrol_forecasts = {row.suburb: row for row in forecasts if row.fueltype == "U91"}
    for suburb in range(6):
        cycle_days = CYCLE_DAYS[suburb // 2]
        forecast = petrol_forecasts[f"SUBURB {suburb}"]
        trough_date = FIRST_DAY + timedelta(
            today // cycle_days * cycle_days + cycle_days - 1
        )
        assert abs((forecast.predicted_date - trough_date).days) <= 2
        assert forecast.predicted_price == pytest.approx(171, abs=4)
    assert all(row.predicted_date is None for row in forecasts if row.fueltype != "U91")


@pytest.mark.parametrize(
    "query", [estimates.forecast_suburb_price, estimates.predict_price_hike]
)
def test_returns_prediction_without_training_data(spark, tmp_path, query):
    reports = [make_report(1, 180 + day, datetime(2026, 5, day)) for day in (1, 2)]
    (row,) = query(
        spark,
        append_raw_tables(
            tmp_path, fuel_stations=[make_station(1)], fuel_prices=reports
        ),
    ).collect()
    assert row[-1] in (181, 0.5)


@pytest.mark.parametrize(
    "query", [estimates.predict_price_hike, estimates.cluster_station_pricing]
)
def test_raises_when_fit_does_not_converge(spark, towns, monkeypatch, query):
    monkeypatch.setattr(fitting, "PASS_LIMIT", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        query(spark, towns)


@pytest.mark.sample
def test_trough_forecast_backtest_on_sample_tables(spark, data_dir):
    daily_df = materialize(Market(spark, str(data_dir / "sf0.1")).daily)
    # A trough is the minimum within 7 days either side, followed by a sustained rise that reaches the hike threshold.
    price = F.when(is_plausible_day(), F.col(AVG_PRICE).cast("double"))
    previous_week = suburb_series_window().rangeBetween(-7, -1)
    next_week = suburb_series_window().rangeBetween(1, 7)
    is_local_min = (price < F.min(price).over(previous_week)) & (
        price <= F.min(price).over(next_week)
    )
    has_sustained_rise = (F.max(price).over(next_week) - price >= 10) & (
        F.avg(price).over(next_week) - price >= 5
    )
    troughs_df = daily_df.withColumn("trough", is_local_min & has_sustained_rise).where(
        "trough"
    )
    for today, max_mean_error in (("2026-07-15", 8.8), ("2026-08-20", 5.2)):
        future_troughs_df = troughs_df.where(daily_df.report_date >= today)
        next_trough_df = future_troughs_df.groupBy(SUBURB_FUEL_KEYS).agg(
            F.min("report_date").alias("next")
        )
        forecasts_df = forecast_next_trough(
            daily_df.where(daily_df.report_date <= today)
        ).join(next_trough_df, SUBURB_FUEL_KEYS)
        errors = (
            forecasts_df.select(
                F.abs(F.datediff("predicted_date", "next")).alias("days")
            )
            .toPandas()
            .days
        )
        assert errors.notna().mean() > 0.85
        assert errors.median() <= 2
        assert errors.mean() < max_mean_error


@pytest.mark.sample
def test_accuracy_on_sample_tables(spark, data_dir):
    location = str(data_dir / "sf0.01")
    assert (
        error_relative_to_naive(
            result(spark, estimates.forecast_suburb_price, location), "predicted_price"
        )
        < 0.92
    )
    estimated_df = result(spark, estimates.estimate_unreported_prices, location)
    assert error_relative_to_naive(estimated_df, "estimated_price") < 0.8
    assert roc_auc(result(spark, estimates.predict_price_hike, location)) > 0.9
    holdout_df = result(spark, estimates.infer_missing_suburb, location).query(
        "role == 'test'"
    )
    assert (holdout_df.suburb == holdout_df.predicted_suburb).mean() > 0.8
