"""Check partition balance and correctness on skewed data: one hot station key and one dense town."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from forecourt.operators import keyed
from forecourt.queries.catalogue import QUERIES
from tests.support import (
    assert_same_rows,
    utc_time,
    run_reference_sql,
    append_raw_tables,
    planned_as_large,
    make_report,
    make_station,
)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    stations = [
        make_station(n, latitude=-33.5 + n % 41 / 9001, longitude=151.2 + n % 43 / 7001)
        for n in range(1700)
    ]
    start = utc_time("2026-05-01")
    base_reports = [
        make_report(code, 170 + code % 17, start) for code in range(1, 1700)
    ]
    hike_reports = [
        make_report(code, 200, start + timedelta(days=code)) for code in range(1, 9)
    ]
    hot_key_reports = [
        make_report(
            0, 150 + step % 2 * (20 + step % 173), start + timedelta(hours=step)
        )
        for step in range(8000)
    ]
    return append_raw_tables(
        tmp_path_factory.mktemp("skewed"),
        fuel_stations=stations,
        fuel_prices=base_reports + hike_reports + hot_key_reports,
    )


def largest_partition_share(df) -> float:
    partition_sizes = df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("name", ["cheapest_nearby", "nearest_rival"])
def test_first_join_is_distributed_across_partitions(spark, skewed, monkeypatch, name):
    captured_dfs, original_fn = [], keyed.dealt_out
    monkeypatch.setattr(
        keyed,
        "dealt_out",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[-1],
    )
    with planned_as_large(spark):
        assert_same_rows(QUERIES[name](spark, skewed), run_reference_sql(skewed, name))
        assert largest_partition_share(captured_dfs[0]) < 0.55
