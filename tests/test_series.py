"""Compare the chunked operators with plain Python, using chunk sizes from one row to a whole series."""

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from forecourt.operators.medians import mark_median_rows
from forecourt.operators.series import (
    as_of_join,
    find_runs,
    with_previous,
    with_running_total,
)
from tests.support import make_df, values

SCHEMA = "key string, time int, value int"


def make_series(seed: int) -> dict[str | None, list[tuple[int, int]]]:
    """Build a dense series, a null-keyed series with runs spanning many chunks, and a single-row series."""
    rng = random.Random(seed)
    times = sorted(rng.sample(range(-200, 200), 150))
    return {
        "busy": [(time, rng.choice([1, 1, 1, 2])) for time in times],
        None: [(time, time // 130) for time in times[::3]],
        f"lone {seed}": [(0, 7)],
    }


def series_to_df(spark, series):
    return make_df(
        spark, [(key, *row) for key, rows in series.items() for row in rows], SCHEMA
    )


@pytest.fixture(params=[1, 16, 1000])
def chunk(spark, request):
    return F.floor(F.col("time") / request.param)


def test_previous_rows(spark, chunk):
    series = make_series(1)
    result_df = with_previous(
        series_to_df(spark, series), ["key"], ["time"], chunk, ["time", "value"]
    )
    expected = [
        (key, *row, previous_row)
        for key, rows in series.items()
        for row, previous_row in zip(rows, [None, *rows])
    ]
    assert Counter(values(result_df)) == Counter(expected)


def test_find_runs(spark, chunk):
    series, expected = make_series(2), []
    for key, rows in series.items():
        runs = [
            (value, [time for time, _ in run])
            for value, run in groupby(rows, lambda row: row[1])
        ]
        padded_runs = [(None, [None]), *runs, (None, [None])]
        for previous_run, (value, times), next_run in zip(
            padded_runs, runs, padded_runs[2:]
        ):
            expected.append(
                (
                    key,
                    value,
                    times[0],
                    len(times),
                    previous_run[0],
                    next_run[0],
                    next_run[1][0],
                )
            )
    result_df = find_runs(series_to_df(spark, series), ["key"], "time", chunk, "value")
    columns = [
        "key",
        "value",
        "run_start",
        "run_length",
        "previous_value",
        "next_value",
        "next_start",
    ]
    assert Counter(values(result_df, *columns)) == Counter(expected)


def test_running_totals(spark, chunk):
    series, expected = make_series(3), []
    for key, rows in series.items():
        totals = list(accumulate(value for _, value in rows))
        expected += [(key, *row, total, totals[-1]) for row, total in zip(rows, totals)]
    result_df = with_running_total(
        series_to_df(spark, series), ["key"], ["time"], chunk, F.col("value")
    )
    assert Counter(values(result_df)) == Counter(expected)


def test_as_of_join(spark, chunk):
    probes = make_series(4)
    states = {key: rows[5::9] for key, rows in make_series(5).items()}
    states["busy"] += [(probes["busy"][70][0], value) for value in (8, 9)]
    expected = [
        (
            key,
            time,
            max(
                (state for state in states.get(key, []) if state[0] <= time),
                default=None,
            ),
        )
        for key, rows in probes.items()
        for time, _ in rows
    ]
    result_df = as_of_join(
        series_to_df(spark, probes),
        series_to_df(spark, states),
        ["key"],
        "time",
        chunk,
        "state",
    )
    assert Counter(values(result_df, "key", "time", "state")) == Counter(expected)


def test_medians_are_exact(spark):
    rng = random.Random(6)
    groups = {
        size: [rng.randrange(-30, 30) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 51, 400)
    }
    df = make_df(
        spark,
        [(size, value) for size, group in groups.items() for value in group],
        "size int, value double",
    )
    marked_df = mark_median_rows(
        df.groupBy("size", "value").count(), ["size"], "value", "count"
    )
    assert dict(marked_df.groupBy("size").avg("middle").collect()) == {
        size: statistics.median(group) for size, group in groups.items()
    }
