"""Check physical plans for the properties that let the queries scale on a cluster."""

import re

import pytest

from forecourt.market import Market
from forecourt.plans import marts
from forecourt.queries.catalogue import QUERIES
from tests.support import planned_as_large


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_core_tables_have_expected_shuffle_counts(spark, odd_location, capsys):
    market = Market(spark, odd_location)
    dfs = (market.prices, market.latest, market.daily, marts.price_cycle(market.daily))
    assert [
        explain_plan(df, capsys).count("Exchange hashpartitioning") for df in dfs
    ] == [0, 1, 2, 3]


def test_price_scan_prunes_columns_pushes_down_filters_and_parses_once(
    spark, odd_location, capsys
):
    plan = explain_plan(Market(spark, odd_location).closes, capsys)
    assert (
        "ReadSchema: struct<stationcode:bigint,fueltype:string,price:string,lastupdated:string>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(stationcode\)", plan)
    assert plan.count("dd/MM/yyyy") == 1


@pytest.mark.parametrize(
    "name",
    [
        "read_price_payloads",
        "stale_prices",
        "troughs_vs_holidays",
        "cycle_period",
        "repair_suburbs",
        "station_neighbours",
        "nearest_rival",
    ],
)
def test_no_cross_join_python_udf_or_unbounded_broadcast(
    spark, odd_location, capsys, name
):
    with planned_as_large(spark):
        plan = explain_plan(QUERIES[name](spark, odd_location), capsys)
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert plan.count("BroadcastExchange") == plan.count(
        "TakeOrderedAndProject(limit=4096"
    )


def test_response_body_is_not_a_shuffle_key(spark, odd_location, capsys):
    plan = explain_plan(Market(spark, odd_location).price_responses, capsys)
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == [
        "payload_id"
    ] * plan.count("Exchange")
