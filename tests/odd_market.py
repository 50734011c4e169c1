"""Generate a small synthetic market with every known data quality issue, at far higher rates than in real data."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import (
    utc_time,
    append_raw_tables,
    make_payload,
    make_price_body,
    make_report,
    make_station,
    make_station_body,
)

# The reports span the start of daylight saving time in Sydney.
FIRST_REPORT = utc_time("2026-07-20")
LAST_STORED = utc_time("2026-10-12")

# Town centres: two typical locations, one straddling the antimeridian and one near the North Pole.
_TOWNS = [(-33.5, 151.25), (-33.53, 151.27), (10.0, 179.995), (89.99, 0.0)]
_ADDRESSES = [
    "{n} High St, {suburb} NSW 2001",
    "{n} High St, {suburb} TAS 7001",
    "{n} High St {suburb} NSW 2001",
    "Shop 4, {n} Hill St, {suburb} ACT 2600",
    "{n} Bay Rd,{suburb}  NSW  2001 ",
    "{n} Bay Rd, {suburb} NEW SOUTH WALES 2001",
    "{n} Bay Rd, {suburb} NSW 2001, AU",
    "{n} Bay Rd, {suburb}, NSW 2001",
    "{suburb} NSW 2001",
    "{n} Bay Rd, {suburb} NSW 20011",
    " ",
]
_NAMES = [
    'Jo\'s "Best", Fuel',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
]
_NAMES += ["#1", "", None, "Été ⛽"]
_PRICES = [None, "", "n/a", "NaN", "181,9", " 190.5 ", "1.805e2"]
_PRICES += ["0", "-1", "50", "400", "400.1", "18.5", "1850", "170.0000000005"]
_TIMES = [
    None,
    "",
    "31/04/2026 01:00:00",
    "2026-08-28T00:00:00",
    "01/08/2026 10:00:60",
    "15/06/2025 03:00:00",
]
# Deliberately malformed response bodies.
_BAD_BODIES = [
    None,
    "",
    "  ",
    "<html>",
    '{"prices":[{"stationcode":1',
    '{"error":"quota"}',
]
_BAD_BODIES += ["[]", '{"prices":[]} x', "null"]


def write(location: Path, seed: int) -> str:
    rng = random.Random(seed)
    stations = [_make_station(rng, code) for code in [*range(1, 37), 2**40, None]]
    reports = [
        row
        for code in [*range(1, 35), 98, 99, None]
        for row in _make_reports(rng, code)
    ]
    stored_reports = list(
        {
            (row["stationcode"], row["fueltype"], row["lastupdated"]): row
            for row in reports
        }.values()
    )
    holidays = [
        (date(2026, 8, 10), "NSW", "Zulu Day"),
        (date(2026, 8, 10), "NSW", "Alpha Day"),
        (date(2026, 8, 10), "NSW", "Alpha Day"),
        (date(2026, 9, 5), "NSW", None),
        (date(2026, 9, 20), "TAS", "Island Day"),
        (None, "NSW", "Undated"),
    ]
    return append_raw_tables(
        location,
        fuel_stations=stations,
        fuel_prices=stored_reports,
        price_payloads=_make_price_payloads(rng, stored_reports),
        reference_payloads=_make_reference_payloads(rng, stations),
        public_holidays=holidays,
    )


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_station(rng: random.Random, code: int | None) -> dict:
    latitude, longitude = (
        centre + rng.choice([0, rng.uniform(-0.02, 0.02)])
        for centre in rng.choice(_TOWNS)
    )
    location = json.dumps(
        {"latitude": latitude, "longitude": (longitude + 180) % 360 - 180}
    )
    edge_case_locations = [None, "{}", '{"latitude":0,"longitude":0}']
    edge_case_locations += ['{"latitude":"-20","longitude":"30"}', '{"latitude":true}']
    suburb = rng.choice(["ALPHA BAY", "ALPHA BAY", "BAY", "Alpha Bay", "ÉBRO"])
    return make_station(
        code,
        brand=rng.choice(["Acme", "Acme", "Bolt", "Crest", "ACME", "", None]),
        name=_maybe_edge_case(rng, 0.5, _NAMES, f"Station {code}"),
        address=_maybe_edge_case(
            rng,
            0.04,
            [None],
            _maybe_edge_case(rng, 0.5, _ADDRESSES, _ADDRESSES[0]).format(
                n=1, suburb=suburb
            ),
        ),
        location=_maybe_edge_case(rng, 0.15, edge_case_locations, location),
        state=_maybe_edge_case(rng, 0.3, ["TAS", "ACT", "nsw", None], "NSW"),
    )


def _sawtooth_price(rng: random.Random, reported_at: datetime) -> float:
    return (
        200.5 - 2 * ((reported_at - FIRST_REPORT).days % 13) + rng.choice([0, 0, 0, 1])
    )


def _make_reports(rng: random.Random, code: int | None) -> list[dict]:
    """Generate a station's reports on whole hours, so some fall at midnight or exactly one or three days apart."""
    total_hours = int((LAST_STORED - FIRST_REPORT).total_seconds() // 3600)
    start_hour, end_hour = _maybe_edge_case(
        rng,
        0.3,
        [(0, total_hours // 2), (total_hours // 2, total_hours)],
        (0, total_hours),
    )
    rows = []
    for fuel in ["U91", rng.choice(["E10", "DL", "EV", "u91", " ", "", None])]:
        for hour in rng.sample(
            range(start_hour, end_hour), 900 if code == 1 else rng.choice([2, 20, 90])
        ):
            reported_at = FIRST_REPORT + timedelta(hours=hour)
            price = {"DL": 180.5 + hour // 900, "EV": rng.choice([0, 45])}.get(
                fuel
            ) or _sawtooth_price(rng, reported_at)
            synced_at = reported_at + timedelta(hours=rng.choice([-1, 0, 1, 24, 25]))
            timestamp_variants = [_maybe_edge_case(rng, 0.02, _TIMES, reported_at)]
            if rng.random() < 0.1:
                timestamp_variants.append(
                    f" {reported_at.day}/{reported_at.month}/{reported_at.year}  {reported_at.hour}:0:0"
                )
            rows += [
                make_report(
                    code,
                    _maybe_edge_case(rng, 0.06, _PRICES, price),
                    timestamp,
                    fuel,
                    synced_at=synced_at,
                )
                for timestamp in timestamp_variants
            ]
    return rows


def _make_payloads(rng: random.Random, count: int, make_body) -> list[dict]:
    """Generate API payloads with tied timestamps, out-of-order IDs, failed responses and duplicates."""
    payloads = []
    for payload_id in range(count):
        fetched_at = LAST_STORED + timedelta(hours=6 * rng.randrange(16))
        body = _maybe_edge_case(rng, 0.25, _BAD_BODIES, make_body(fetched_at))
        endpoint = rng.choice(["snapshot", "delta", "delta", "Delta"])
        payloads.append(
            make_payload(
                payload_id,
                fetched_at.isoformat(),
                body,
                endpoint,
                feed_id=rng.randrange(2),
            )
        )
    return payloads + rng.sample(payloads, 3)


def _make_price_payloads(rng: random.Random, stored_reports: list[dict]) -> list[dict]:
    new_reports = [
        make_report(
            rng.choice([1, 2, 3, 7, 35, 99]),
            190.5,
            reported_at,
            rng.choice(["U91", "P98"]),
        )
        for reported_at in (
            LAST_STORED + timedelta(hours=hour) for hour in range(0, 96, 3)
        )
    ]
    pool = rng.sample(stored_reports, 60) + new_reports

    def sample_report() -> dict:
        row = rng.choice(pool)
        code = _maybe_edge_case(
            rng,
            0.1,
            [f"00{row['stationcode']}", "seven", 1.5, -3, "-3", None],
            row["stationcode"],
        )
        return {
            **row,
            "stationcode": code,
            "price": _maybe_edge_case(rng, 0.4, [*_PRICES, 171.5, 200], row["price"]),
        }

    return _make_payloads(
        rng,
        40,
        lambda _: make_price_body(
            *(sample_report() for _ in range(rng.choice([0, 5, 25])))
        ),
    )


def _make_reference_payloads(rng: random.Random, stations: list[dict]) -> list[dict]:
    station_versions = [row for row in stations if row["code"] in (*range(1, 13), None)]
    station_versions += [
        _make_station(rng, code) for code in (1, 2, 3, 4, 99, "007", "seven")
    ]

    def make_body(fetched_at: datetime) -> str:
        brands = [
            {
                "name": rng.choice(["Acme", "Bolt", None]),
                "state": rng.choice(["NSW", None]),
            }
        ]
        names = rng.sample([None, f"Regular {fetched_at}"], 2)
        fuels = [{"code": "U91", "name": name, "state": "NSW"} for name in names]
        return make_station_body(
            *rng.choices(station_versions, k=rng.choice([0, 8, 15])),
            brands=brands,
            fueltypes=fuels,
        )

    return _make_payloads(rng, 16, make_body)
