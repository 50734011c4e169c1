"""Check error-prone mart rules against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from forecourt.domain import AVG_PRICE, PRICE
from forecourt.market import Market
from forecourt.plans import marts
from tests.support import make_df, append_raw_tables, make_report, make_station, values


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    stations = [
        make_station(1),
        make_station(2, address="2 Low Rd, ALPHA BAY TAS 7001"),
        make_station(3, address="BETA NSW 2002"),
    ]
    reports = [
        make_report(1, 180.0, "26/08/2026 01:00:00"),
        make_report(1, 190.0, "26/08/2026 13:59:59"),
        make_report(1, 185.0, "26/8/2026 13:59:59"),
        make_report(1, 200.0, "26/08/2026 14:00:00"),
        make_report(1, "n/a", "27/08/2026 02:00:00"),
        make_report(2, 171.0, "26/08/2026 03:00:00"),
        make_report(2, None, " 26/08/2026 03:00:00"),
        make_report(3, 175.0, "26/08/2026 03:00:00"),
        make_report(99, 150.0, "26/08/2026 03:00:00"),
        make_report(1, 0.0, "26/08/2026 03:00:00", "EV"),
        make_report(1, 45.0, "27/08/2026 03:00:00", "EV"),
        make_report(2, 475.0, "15/06/2025 03:00:00", "E85"),
        make_report(2, 999.0, "2026-08-28T00:00:00"),
        make_report(2, 180.0, "26/08/2026 03:00:00", ""),
        make_report(None, 180.0, "26/08/2026 03:00:00"),
        make_report(2, 180.0, ""),
    ]
    return Market(
        spark,
        append_raw_tables(
            tmp_path_factory.mktemp("raw"), fuel_stations=stations, fuel_prices=reports
        ),
    )


def test_keeps_latest_report_even_when_price_is_null(market):
    assert values(market.latest, "stationcode", "fueltype", PRICE) == [
        ("1", "EV", 45),
        ("1", "U91", None),
        ("2", "E85", 475),
        ("2", "U91", 171),
        ("3", "U91", 175),
    ]


def test_daily_aggregates_use_local_dates_and_count_each_station_once(market):
    day = date(2026, 8, 26)
    next_day = date(2026, 8, 27)
    relative_change = Decimal("0.108033241")
    assert [row[:11] for row in values(marts.price_cycle(market.daily))] == [
        (date(2025, 6, 15), "ALPHA BAY", "E85", 475, 475, 475, 1, None, None, 475, 475),
        (day, None, "U91", 175, 175, 175, 1, None, None, 175, 175),
        (day, "ALPHA BAY", "EV", 0, 0, 0, 1, None, None, 0, 0),
        (day, "ALPHA BAY", "U91", 180.5, 171, 190, 2, None, None, 180.5, 180.5),
        (next_day, "ALPHA BAY", "EV", 45, 45, 45, 1, 45, None, 0, 45),
        (
            next_day,
            "ALPHA BAY",
            "U91",
            200,
            200,
            200,
            1,
            19.5,
            relative_change,
            180.5,
            200,
        ),
    ]


def test_rolling_windows_are_row_based_except_in_calendar_variant(spark):
    avg_price_by_day = {
        1: 150,
        2: 210,
        3: 205,
        4: 200,
        5: 195,
        6: 190,
        7: 185,
        8: 180,
        12: 175,
    }
    rows = [
        (date(2026, 9, day), None, "U91", Decimal(price))
        for day, price in avg_price_by_day.items()
    ]
    daily_df = make_df(
        spark,
        rows,
        f"report_date date, suburb string, fueltype string, {AVG_PRICE} decimal(38,9)",
    )
    assert values(marts.price_cycle(daily_df))[-1][4:] == (
        -5,
        Decimal("-0.027777778"),
        175,
        205,
        150,
        210,
    )
    assert values(marts.price_cycle_calendar(daily_df))[-1][4:] == (
        None,
        None,
        175,
        190,
        150,
        210,
        4,
        9,
    )
    assert values(marts.price_cycle(daily_df, sizes=[2]))[-1][6:] == (175, 180)
