import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.functions import clock, prices
from forecourt.functions.parsing import parse_feed_time, parse_price
from forecourt.plans.staging import stage_prices, stage_stations
from tests.support import utc_time, make_df, make_report, make_station, values


def evaluate_expression(spark, function, inputs, data_type="string") -> dict:
    df = make_df(
        spark, [(value,) for value in inputs], f"given {data_type}"
    ).repartition(1)
    return dict(df.select("given", function(F.col("given"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_price_returns_decimal_or_null(any_mode):
    valid_inputs = {
        "181.9": "181.9",
        " \t181.9\n": "181.9",
        "+1.819E2": "181.9",
        "-1": "-1",
        "7.": "7",
        ".5": "0.5",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "0.00000000049999999999": "0",
        "0e50": "0",
        "1e-999999999": "0",
        "9" * 29: "9" * 29,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1.2.3",
        "n/a",
        "NaN",
        "Infinity",
        "181,9",
        "1d",
        "0x10",
        "١٢",
        "1e29",
        "1e2147483647",
    ]
    expected = {
        text: Decimal(number) for text, number in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(any_mode, parse_price, expected) == expected


def test_timestamps_parse_as_day_first_utc_or_null(any_mode):
    expected = {
        "26/08/2026 13:59:59": utc_time("2026-08-26 13:59:59"),
        "1/2/2024 3:4:5": utc_time("2024-02-01 03:04:05"),
        " 01/02/2024 \t03:04:05\n": utc_time("2024-02-01 03:04:05"),
        "29/02/2024 00:00:00": utc_time("2024-02-29"),
        "08/03/2026 02:30:00": utc_time("2026-03-08 02:30"),
    } | dict.fromkeys(
        [
            None,
            "29/02/2026 00:00:00",
            "31/04/2026 00:00:00",
            "01/02/2024 24:00:00",
            "01/02/2024 03:04:60",
            "01/02/2024 03:04:05 PM",
            "01/02/24 03:04:05",
            "001/02/2024 3:04:05",
            "01/02/0000 03:04:05",
            "01/02/2024 03:04",
            "2024-02-01T03:04:05",
            "٠١/02/2024 03:04:05",
        ]
    )
    assert evaluate_expression(any_mode, parse_feed_time, expected) == expected


def test_zero_padded_timestamps_match_python_datetime(spark):
    rng = random.Random(1)
    expected = {}
    for year, month, day in (
        (y, m, d) for y in (1900, 2024, 2026) for m in range(14) for d in range(33)
    ):
        fields = (
            year,
            month,
            day,
            rng.randrange(25),
            rng.randrange(61),
            rng.randrange(61),
        )
        text = "{2:02}/{1:02}/{0} {3:02}:{4:02}:{5:02}".format(*fields)
        try:
            expected[text] = datetime(*fields)
        except ValueError:
            expected[text] = None
    assert evaluate_expression(spark, parse_feed_time, expected) == expected


def test_feed_timezone_is_configurable(spark):
    raw_df = make_df(spark, [make_report(1, 180, "26/08/2026 10:00:00")], "fuel_prices")
    assert values(stage_prices(raw_df, "Australia/Sydney"), "last_updated_at") == [
        (utc_time("2026-08-26"),)
    ]


def test_local_dates_follow_daylight_saving(spark):
    expected = {
        utc_time("2026-04-04 12:59:59"): date(2026, 4, 4),
        utc_time("2026-04-04 13:00:00"): date(2026, 4, 5),
        utc_time("2026-04-05 13:59:59"): date(2026, 4, 5),
        utc_time("2026-10-04 12:59:59"): date(2026, 10, 4),
        utc_time("2026-10-04 13:00:00"): date(2026, 10, 5),
    }
    assert (
        evaluate_expression(spark, clock.local_date, expected, "timestamp") == expected
    )


def test_formats_decimals_without_exponent_or_trailing_zeros(any_mode):
    expected = {
        Decimal(text): text
        for text in ("0", "200", "180.5", "-0.025", "0.000000001", "1" + "0" * 28)
    }
    assert (
        evaluate_expression(any_mode, prices.plain_text, expected, "decimal(38,9)")
        == expected
    )


def test_price_arithmetic_preserves_nine_decimal_places(any_mode):
    epsilon = Decimal("0.000000001")
    large_value = Decimal("12345678901234567.000000003")
    rows = [
        (large_value, epsilon),
        (-epsilon, Decimal(0)),
        (Decimal(2) + epsilon, Decimal(2)),
    ]
    pairs_df = make_df(any_mode, rows, "a decimal(38,9), b decimal(38,9)")
    assert values(
        pairs_df.select(prices.difference("a", "b"), prices.relative_change("a", "b"))
    ) == [
        (-epsilon, None),
        (epsilon, epsilon),
        (large_value - epsilon, Decimal("12345678901234567000000002")),
    ]
    rounding_tie_df = pairs_df.filter("b = 0").select(
        F.explode(F.array("a", "b")).alias("price")
    )
    assert values(rounding_tie_df.agg(prices.exact_mean("price"))) == [(-epsilon,)]


def test_difference_is_exact_or_null_on_overflow(any_mode):
    near_max = Decimal("9" * 29 + ".000000003")
    smaller = Decimal("9" * 28 + "8.000000002")
    rows = [
        (near_max, Decimal("1.000000001")),
        (near_max, Decimal(0)),
        (near_max, smaller),
        (near_max, Decimal(-1)),
    ]
    pairs_df = make_df(any_mode, rows, "a decimal(38,9), b decimal(38,9)")
    assert values(pairs_df.select(prices.difference("a", "b"))) == [
        (None,),
        (Decimal("1.000000001"),),
        (smaller,),
        (near_max,),
    ]


@pytest.mark.parametrize(
    ("address", "suburb", "postcode"),
    [
        ("1 High St, ALPHA BAY NSW 2001", "ALPHA BAY", "2001"),
        ("3 Main Rd BETA NSW 2002", None, "2002"),
        ("Shop 4, 9 Hill St, GAMMA ACT 2600", "9 Hill St, GAMMA", "2600"),
        ("5 Bay Rd, DELTA NEW SOUTH WALES 2003", None, "2003"),
        ("6 Bay Rd, DELTA NSW 2003, AU", None, None),
        ("8 Bay Rd, DELTA, NSW 2003\n", "DELTA,", "2003"),
        ("9 Bay Rd, DELTA NSW 20031", None, "0031"),
        ("9 Bay Rd, DEL\rTA NSW 2003", "DEL\rTA", "2003"),
        ("9 Bay Rd, DEL\nTA NSW 2003", None, "2003"),
        ("9 Bay Rd, DELTA NSW 2003\x85", None, None),
        (None, None, None),
    ],
)
def test_extracts_suburb_and_postcode(spark, address, suburb, postcode):
    staged_df = stage_stations(
        make_df(spark, [make_station(1, address=address)], "fuel_stations")
    )
    assert values(staged_df, "suburb", "postcode") == [(suburb, postcode)]


def test_coordinates_require_finite_numbers_in_valid_json_object(any_mode):
    valid_inputs = {
        '{"latitude":-33}': -33.0,
        '{"latitude":"-42.5"}': -42.5,
        ' {"x":[1],"latitude":1e1} ': 10.0,
    }
    # Includes intentionally malformed JSON.
    invalid_inputs = [
        None,
        "",
        '{"latitude":true}',
        '{"latitude":[1]}',
        '{"latitude":"NaN"}',
        '{"latitude":"1d"}',
        '{"latitude":1e999}',
        '{"Latitude":1}',
        "{'latitude':1}",
        '{"latitude":1,',
        '{"latitude":1} x',
        '{"latitude":1},{}',
        '[{"latitude":1}]',
        '{"latitude":1,"longitude":2}],"x":[1',
    ]
    expected = valid_inputs | dict.fromkeys(invalid_inputs)
    raw_df = make_df(
        any_mode, [make_station(1, location=text) for text in expected], "fuel_stations"
    ).repartition(1)
    assert (
        dict(values(stage_stations(raw_df, "location"), "location", "latitude"))
        == expected
    )
