"""Tests for price cycle metrics on synthetic time series with known shapes."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from forecourt.domain import AVG_PRICE, MAX_PRICE, MIN_PRICE
from forecourt.plans import cycles
from tests.support import make_df, planned_as_large, values

FIRST_DAY = date(2026, 5, 1)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def sawtooth_prices(days: int, lag_days: int = 0) -> list[int]:
    """Return daily prices that fall from 200 to 182 in a repeating ten-day cycle."""
    return [200 - 2 * ((offset - lag_days) % 10) for offset in range(days)]


def make_daily_df(spark, prices_by_suburb: dict, stations: dict | None = None):
    rows = [
        (
            day(offset),
            suburb,
            "U91",
            *[Decimal(str(price))] * 3,
            (stations or {}).get(suburb, 1),
        )
        for suburb, prices in prices_by_suburb.items()
        for offset, price in enumerate(prices)
        if price is not None
    ]
    price_ddl = ", ".join(
        f"{name} decimal(38,9)" for name in (AVG_PRICE, MIN_PRICE, MAX_PRICE)
    )
    return make_df(
        spark,
        rows,
        f"report_date date, suburb string, fueltype string, {price_ddl}, station_count bigint",
    )


def test_flat_trough_counts_once_and_troughs_require_data_on_both_sides(spark):
    daily_df = make_daily_df(
        spark, {"FLAT": [190, 180, 180, 180, 190], "GAP": [190, 170, *[None] * 7, 190]}
    )
    assert values(cycles.turning_points(daily_df), "suburb", "report_date", "kind") == [
        ("FLAT", day(1), "trough")
    ]


def test_cycle_spans_trough_to_trough(spark):
    daily_df = make_daily_df(spark, {None: sawtooth_prices(25)})
    assert values(cycles.cycle_spans(daily_df)) == [
        (None, "U91", day(9), day(19), 10, 182, day(10), 200, 18, 1)
    ]
    assert values(cycles.current_cycle_position(daily_df)) == [
        (None, "U91", day(24), 192, pytest.approx(10 / 18), day(19), 5, 10)
    ]


def test_cycle_period_picks_shortest_on_tie_and_skips_flat_or_short_series(spark):
    daily_df = make_daily_df(
        spark,
        {
            "SAW": sawtooth_prices(90),
            "FLAT": [180.1] * 90,
            "SHORT": sawtooth_prices(36),
        },
    )
    assert values(cycles.cycle_period(daily_df)) == [
        ("SAW", "U91", 10, pytest.approx(1), 80)
    ]


def test_lead_lag_measures_suburb_offset_from_market(spark):
    prices_by_suburb = {
        "CITY": sawtooth_prices(60),
        "LATE": sawtooth_prices(60, 2),
        "EARLY": sawtooth_prices(60, -1),
    }
    lags_df = cycles.lead_lag(
        make_daily_df(spark, prices_by_suburb, stations={"CITY": 100})
    )
    assert values(lags_df, "suburb", "lag_days") == [
        ("CITY", 0),
        ("EARLY", -1),
        ("LATE", 2),
    ]


def test_lead_lag_excludes_flat_suburbs_with_auto_broadcast_disabled(spark):
    prices_by_suburb = {"CITY": sawtooth_prices(60)} | {
        f"FLAT {i}": [f"{170 + i}.1"] * 60 for i in range(40)
    }
    with planned_as_large(spark):
        assert values(
            cycles.lead_lag(make_daily_df(spark, prices_by_suburb)), "suburb"
        ) == [("CITY",)]


def test_lead_lag_is_empty_when_market_price_is_constant(spark):
    mirrored_prices = {
        "UP": [price + 0.1 for price in sawtooth_prices(60)],
        "DOWN": [400 - price for price in sawtooth_prices(60)],
    }
    assert cycles.lead_lag(make_daily_df(spark, mirrored_prices)).isEmpty()


@pytest.mark.parametrize(
    ("holidays", "nearest"),
    [
        (
            [
                (day(6), "NSW", "Before"),
                (day(12), "NSW", "After"),
                (day(12), "NSW", None),
            ],
            (day(12), "After", 3),
        ),
        (
            [(day(-300), "NSW", None), (day(9), "TAS", "Elsewhere")],
            (day(-300), None, -309),
        ),
        ([], (None, None, None)),
    ],
)
def test_matches_trough_to_nearest_holiday(spark, holidays, nearest):
    daily_df = make_daily_df(spark, {"SAW": sawtooth_prices(12)})
    troughs_df = cycles.troughs_vs_holidays(
        daily_df, make_df(spark, holidays, "public_holidays")
    )
    assert values(troughs_df, "holiday_date", "holiday_name", "days_to_holiday") == [
        nearest
    ]
