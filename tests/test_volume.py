"""Test shuffle volume and per-task memory usage when jobs are planned as for large tables."""

from contextlib import contextmanager
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from forecourt import session
from forecourt.market import Market
from forecourt.operators import sieves
from forecourt.operators.spatial import summarise_within
from forecourt.plans import cycles
from forecourt.plans.geography import with_valid_position
from forecourt.queries.catalogue import QUERIES
from forecourt.sources.files import Folder
from forecourt.sources.table import Table
from tests.support import (
    assert_same_rows,
    utc_time,
    run_reference_sql,
    make_df,
    append_raw_tables,
    planned_as_large,
    make_report,
    make_station,
    values,
)

STATIONS, DAYS = 200, 100
REPORT_COUNT = STATIONS * DAYS


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    start = utc_time("2026-05-01")
    stations = [
        make_station(code, f"SUBURB {code // 2}", latitude=-30 - code / 30)
        for code in range(STATIONS)
    ]
    series = [(150 + day % 5 * 11, start + timedelta(day)) for day in range(DAYS)]
    prices = [
        make_report(code, price, time)
        for code in range(STATIONS)
        for price, time in series
    ]
    return append_raw_tables(
        tmp_path_factory.mktemp("history"), fuel_stations=stations, fuel_prices=prices
    )


@contextmanager
def metered(spark):
    """Collect stage metrics for the block, planning its jobs as for large tables.

    On exit, ``shuffled`` is the total number of shuffle records written, ``widest`` is the
    maximum task count of any stage, and ``stages`` lists the stages from oldest to newest.
    """
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    spark.range(1).count()
    metrics = SimpleNamespace(shuffled=0, widest=0, stages=[])
    baseline_stage_id = iter_stages().next().stageId()
    with planned_as_large(spark):
        yield metrics
    stages_newest_first = iter_stages()
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.widest = max(metrics.widest, stage.numTasks())
        metrics.stages.insert(0, stage)


@pytest.mark.parametrize("slot_bits", [1, 20])
def test_prefilter_loses_no_rows_even_when_saturated(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(sieves, "_SLOT_BITS", slot_bits)
    codes = [(None,), (0,), *((code,) for code in range(900))]
    df = make_df(spark, codes, "code long")
    keys_df = make_df(spark, codes[::9], "code int")
    candidates_df, unmatched_df = sieves.split_by_possible_match(df, keys_df, ["code"])
    assert set(codes[::9]) <= set(values(candidates_df))
    assert values(candidates_df.union(unmatched_df)) == codes


def test_merge_does_not_shuffle_unchanged_rows(spark, tmp_path):
    df = spark.range(REPORT_COUNT).selectExpr(
        "string(id % 4) AS month", "id AS code", "1 AS price"
    )
    table = Table(spark, str(tmp_path), F.col("month"))
    table.replace(df)
    with metered(spark) as metrics:
        table.merge(df.filter("code < 4").withColumn("price", F.lit(2)), ["code"])
    assert values(table.read().groupBy("price").count()) == [
        (1, REPORT_COUNT - 4),
        (2, 4),
    ]
    assert 0 < metrics.shuffled < REPORT_COUNT / 100


def test_partitions_scale_with_log_size_without_changing_session_size_settings(
    spark, history, monkeypatch
):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    assert Market(new_session, history).closes.rdd.getNumPartitions() == 8
    monkeypatch.setattr(session, "_LOG_BYTES_PER_PARTITION", 256)
    assert Market(new_session, history).closes.rdd.getNumPartitions() > 16
    assert new_session.conf.get("spark.sql.files.maxPartitionBytes") == "8m"
    assert (
        new_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1k"
    )


def test_spatial_join_does_not_shuffle_probes_to_empty_cells(spark, history):
    sites_df = with_valid_position(Market(spark, history).stations).select(
        "stationcode", "position"
    )
    probes_df = sites_df.select(
        "position", F.explode(F.sequence(F.lit(1), F.lit(DAYS))).alias("day")
    )
    with metered(spark) as metrics:
        assert (
            summarise_within(probes_df, sites_df, 0.5, F.col("stationcode"))
            .toArrow()
            .num_rows
            == REPORT_COUNT
        )
    assert metrics.shuffled < 2 * REPORT_COUNT


@pytest.mark.parametrize(
    "name",
    [
        "daily_by_region_filled",
        "weekday_price_profile",
    ],
)
def test_large_log_uses_more_tasks_with_same_result(spark, history, monkeypatch, name):
    expected = QUERIES[name](spark, history).toArrow()
    new_session = spark.newSession()
    partition_bytes = Folder(spark, history).size_of("fuel_prices.parquet") // 40
    monkeypatch.setattr(session, "_LOG_BYTES_PER_PARTITION", partition_bytes)
    monkeypatch.setitem(
        session._TASK_SIZE_SETTINGS,
        "spark.sql.files.maxPartitionBytes",
        str(partition_bytes),
    )
    with metered(new_session) as metrics:
        assert_same_rows(QUERIES[name](new_session, history), expected)
    assert metrics.widest >= 40


@pytest.mark.parametrize(
    "name",
    [
        "daily_by_region_filled",
        "weekday_price_profile",
    ],
)
def test_log_scan_uses_no_execution_memory(spark, history, name):
    with metered(spark) as metrics:
        assert_same_rows(
            QUERIES[name](spark, history), run_reference_sql(history, name)
        )
    scan_stage = next(
        stage for stage in metrics.stages if stage.inputRecords() == REPORT_COUNT
    )
    assert scan_stage.peakExecutionMemory() == 0


def test_gap_fill_scales_tasks_without_shuffling_filled_days(
    spark, tmp_path, monkeypatch
):
    prices = [
        make_report(1, 180, utc_time("1969-07-01")),
        make_report(2, 190, utc_time("1970-06-30")),
    ]
    location = append_raw_tables(
        tmp_path, fuel_stations=[make_station(1), make_station(2)], fuel_prices=prices
    )
    monkeypatch.setattr(cycles, "_FILLED_DAYS_PER_TASK", 10, raising=False)
    with metered(spark) as metrics:
        filled = QUERIES["daily_by_region_filled"](spark, location).toArrow()
    assert_same_rows(filled, run_reference_sql(location, "daily_by_region_filled"))
    assert filled.num_rows == 365
    assert metrics.shuffled < 60
    assert metrics.widest == 36


def test_weekday_profile_aggregates_before_shuffle_with_many_partitions(spark, history):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "64")
    with metered(new_session) as metrics:
        profile = QUERIES["weekday_price_profile"](new_session, history).toArrow()
    assert_same_rows(profile, run_reference_sql(history, "weekday_price_profile"))
    assert metrics.shuffled < 3.25 * REPORT_COUNT
