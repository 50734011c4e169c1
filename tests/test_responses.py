"""Response parsing tests. All bodies are synthetic, and some are intentionally malformed."""

import json
from decimal import Decimal

from forecourt.plans.feed import lookup_lists, schema_drift, with_numeric_price
from forecourt.sources import responses
from forecourt.sources.landing import read_payloads
from tests.support import (
    utc_time,
    make_df,
    make_payload,
    make_price_body,
    make_report,
    values,
)


def make_payloads_df(spark, response_type, bodies):
    return make_df(
        spark,
        [
            make_payload(payload_id, "2026-10-12", body)
            for payload_id, body in enumerate(bodies)
        ],
        response_type.table,
    )


def open_payloads(spark, response_type, bodies):
    return response_type.open(make_payloads_df(spark, response_type, bodies))


def test_malformed_response_is_not_treated_as_empty_list(spark):
    expected = {
        "ok": [
            '{"prices":[]}',
            ' {"stations":7,\n"prices":[{}]} ',
            '{"prices":[1,null,"x",[2]]}',
        ],
        "no_body": [None, "", "   "],
        "bad_json": [
            "\n",
            "null",
            "7",
            "<html>",
            '[{"prices":[]}]',
            '{"prices":[{"stationcode":1},{"stationc',
            '{"prices":[{"stationcode":1}]',
            '{"prices":[]} trailing',
            '{"prices":[]}{"prices":[]}',
            '{"prices":[]},{"prices":[]}',
            '{"prices":[]}]}',
            "{'prices':[]}",
            '{"prices":[{"price":NaN}]}',
            '{"prices":[{"stationcode":007}]}',
            '{"prices":[],}',
            '{"prices":[{}]}],"x":[1',
            '{"prices":[{}]}],"whole":true} junk',
            '{"prices":[{}]},{"_seal":"guess"}]',
            '{"prices":[{}]}]',
            '1],"values":[{"prices":[{}]}',
            '{"prices":[{}],"x":"',
        ],
        "no_list": [
            "{}",
            '{"error":"quota"}',
            '{"Prices":[]}',
            '{"prices":null}',
            '{"prices":{}}',
            '{"prices":"[]"}',
        ],
    }
    status_by_body = {
        body: status for status, bodies in expected.items() for body in bodies
    }
    parsed_df = open_payloads(spark, responses.PRICES, status_by_body)
    assert values(parsed_df, "payload_id", "status") == list(
        enumerate(status_by_body.values())
    )
    assert {body for (body,) in values(parsed_df, "body")} == set(status_by_body) - set(
        expected["ok"]
    )
    assert responses.PRICES.elements(parsed_df).count() == 5


def test_station_list_requires_items_wrapper(spark):
    bodies = [
        '{"stations":{"items":[]},"brands":7}',
        '{"stations":[{"code":"1"}]}',
        '{"stations":{"items":{}}}',
    ]
    assert values(
        open_payloads(spark, responses.STATIONS, bodies), "payload_id", "status"
    ) == [
        (0, "ok"),
        (1, "no_list"),
        (2, "no_list"),
    ]


def test_station_codes_must_be_integers_or_digit_strings(spark):
    codes = {
        "57": 57,
        '"0057"': 57,
        "-5": -5,
        str(2**63 - 1): 2**63 - 1,
        f'"{"0" * 30}1"': 1,
    }
    codes |= dict.fromkeys(
        [
            '"-5"',
            '" 57"',
            '"57\\n"',
            "57.0",
            "5e1",
            '"x"',
            '""',
            "true",
            "[57]",
            "null",
            str(2**63),
        ]
    )
    body = (
        '{"prices":[' + ",".join(f'{{"stationcode":{code}}}' for code in codes) + "]}"
    )
    elements_df = responses.PRICES.elements(
        open_payloads(spark, responses.PRICES, [body])
    )
    assert values(elements_df, "position", "stationcode") == list(
        enumerate(codes.values())
    )


def test_parses_prices_without_float_precision_loss(spark):
    prices = {
        "181.90000000049999999": Decimal("181.9"),
        '" 1.5e2 "': 150,
        "1.5e2": 150,
        "true": None,
        "[1]": None,
    }
    body = '{"prices":[' + ",".join(f'{{"price":{price}}}' for price in prices) + "]}"
    elements_df = with_numeric_price(
        responses.PRICES.elements(open_payloads(spark, responses.PRICES, [body]))
    )
    assert values(elements_df, "position", "price") == list(enumerate(prices.values()))


def test_non_object_element_does_not_affect_valid_elements(spark):
    elements_df = responses.PRICES.elements(
        open_payloads(spark, responses.PRICES, ['{"prices":[5,{"stationcode":"08"}]}'])
    )
    assert values(elements_df, "position", "stationcode") == [(0, None), (1, 8)]


def test_location_is_preserved_as_json(spark):
    locations = [{"latitude": -33.5, "longitude": [1]}, "up north", 7, None]
    locations += ["12", "true", '{"latitude":1}', "{broken", True]
    body = json.dumps(
        {"stations": {"items": [{"location": location} for location in locations]}}
    )
    elements_df = responses.STATIONS.elements(
        open_payloads(spark, responses.STATIONS, [body])
    )
    assert [
        text and json.loads(text)
        for _, text in values(elements_df, "position", "location")
    ] == locations


def test_malformed_lookup_list_does_not_affect_valid_list(spark):
    body = '{"brands":[1],"stations":{"items":[]},"fueltypes":{"items":[{"code":"DL","name":"Diesel"},{"name":"?"}]}}'
    lookup_df = lookup_lists(make_payloads_df(spark, responses.STATIONS, [body]))
    assert values(lookup_df, "list_name", "state", "entry", "display_name") == [
        ("fueltypes", None, "DL", "Diesel")
    ]


def test_schema_drift_reports_new_missing_and_retyped_fields(spark):
    conforming = {
        "stationcode": 7,
        "state": "NSW",
        "fueltype": "U91",
        "price": 1.5,
        "lastupdated": "noon",
    }
    drifted = {"stationcode": "7", "state": None, "fueltype": "U91", "price": 1e300}
    drifted |= {"Price": [1], "é": {"nested": True}}
    valid_payload = make_payload(
        1, "2026-10-12", json.dumps({"prices": [conforming, conforming]})
    )
    drifted_payload = make_payload(
        2, "2026-10-13", json.dumps({"prices": [drifted, "12", None, False]})
    )
    malformed_payload = make_payload(3, "2026-10-14", '{"prices":[{"lost":1}]')
    drift_df = schema_drift(
        responses.PRICES,
        make_df(
            spark,
            [valid_payload, valid_payload, drifted_payload, malformed_payload],
            "price_payloads",
        ),
    )
    first_fetch = utc_time("2026-10-12")
    second_fetch = utc_time("2026-10-13")
    assert values(
        drift_df.filter("as_documented").drop("source_table", "as_documented")
    ) == [
        ("fueltype", "string", 3, 2, first_fetch, second_fetch),
        ("lastupdated", "string", 2, 1, first_fetch, first_fetch),
        ("price", "number", 3, 2, first_fetch, second_fetch),
        ("state", "string", 2, 1, first_fetch, first_fetch),
        ("stationcode", "number", 2, 1, first_fetch, first_fetch),
    ]
    assert values(drift_df.filter("NOT as_documented"), "field", "json_type") == [
        *((None, json_type) for json_type in ("boolean", "null", "string")),
        ("Price", "array"),
        ("lastupdated", "missing"),
        ("state", "null"),
        ("stationcode", "string"),
        ("é", "object"),
    ]


def test_reads_json_folder_as_payload_table(spark, tmp_path):
    folder = tmp_path / "price_payloads"
    folder.mkdir()
    body = json.dumps(
        json.loads(make_price_body(make_report(7, 180.5, "12/10/2026 01:00:00"))),
        indent=2,
    )
    (folder / "812_3_20261012T060000Z_delta.json").write_text(body)
    (folder / "813_3_20261012T120000Z_delta.json").write_text("")
    (folder / "by hand.json").write_text('{"prices":[]}')
    (folder / "notes.txt").write_text("not a response")

    parsed_df = responses.PRICES.open(
        read_payloads(spark, str(tmp_path), "price_payloads")
    )
    assert values(parsed_df, "feed_id", "endpoint", "status") == [
        (0, "snapshot", "ok"),
        (3, "delta", "no_body"),
        (3, "delta", "ok"),
    ]
    assert values(
        responses.PRICES.elements(parsed_df), "payload_id", "fetched_at", "stationcode"
    ) == [(812, utc_time("2026-10-12 06:00"), 7)]
