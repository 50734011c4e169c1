import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from forecourt.jobs.archive import PriceArchive
from forecourt.plans.staging import stage_prices
from forecourt.session import (
    run_concurrently,
    materialize,
    scratch_folder,
    scratch_scope,
)
from forecourt.sources import table as table_module
from forecourt.sources.files import Folder
from forecourt.sources.table import Table
from tests.support import utc_time, make_df, make_report, values

SCHEMA = "month string, code int, price int"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), F.col("month"))
    table.replace(
        make_df(spark, [("05", 1, 180), ("05", None, 181), ("06", 1, 190)], SCHEMA)
    )
    return table


def with_failing_column(df, column="price"):
    return df.repartition(2).withColumn(
        column, F.raise_error("made-up failure").cast("int")
    )


def test_merge_rewrites_only_affected_partitions_and_matches_null_keys(spark, table):
    unaffected_folders = table.version().folders["06"]
    table.merge(
        make_df(spark, [("05", None, 170), ("07", 2, 200)], SCHEMA), ["month", "code"]
    )
    assert values(table.read()) == [
        ("05", None, 170),
        ("05", 1, 180),
        ("06", 1, 190),
        ("07", 2, 200),
    ]
    assert table.version().folders["06"] == unaffected_folders


def test_merge_can_empty_a_partition(spark, table):
    table.merge(
        make_df(spark, [], SCHEMA), ["month", "code"], replacing=table.read(["06"])
    )
    assert list(table.version().folders) == ["05"]
    assert values(table.read(["06"])) == []


def test_failed_write_leaves_table_unchanged(table):
    original_rows = values(table.read())
    with pytest.raises(SparkRuntimeException):
        table.replace(with_failing_column(table.read()))
    assert values(table.read()) == original_rows


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, [], SCHEMA), note={"why": "emptied"})
    assert (
        snapshot_df.count(),
        table.read(version=1).count(),
        table.read().count(),
    ) == (3, 3, 0)
    assert table.version().note == {"why": "emptied"}


def test_second_commit_of_same_version_fails(spark, tmp_path):
    versions = Folder(spark, str(tmp_path))
    versions.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        versions.publish_text("1.json", "second")
    assert versions.read_text("1.json") == "first"


def test_appends_are_compacted_without_data_loss(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "_FOLDERS_BEFORE_COMPACTION", 2)
    for code in (2, 3, 4):
        assert values(table.append(make_df(spark, [("06", code, 190)], SCHEMA))) == [
            ("06", code, 190)
        ]
    assert len(table.version().folders["06"]) == 2
    assert values(table.read(["06"]), "code") == [(1,), (2,), (3,), (4,)]


def test_only_unreferenced_folders_are_obsolete(table):
    first_write_dir = Path(table.path, "data", table.version().folders["05"][0]).parent
    table.replace(table.read(), ["05"])
    assert table.obsolete_paths(keep_versions=2) == []
    assert table.obsolete_paths(keep_versions=1) == [
        f"{table.path}/versions/0000000001.json",
        f"{first_write_dir}/period=05",
    ]
    table.replace(table.read())
    assert str(first_write_dir) in table.obsolete_paths(keep_versions=1)
    assert first_write_dir.exists()


def test_non_table_folder_has_no_obsolete_paths(spark, tmp_path):
    (tmp_path / "data" / "precious").mkdir(parents=True)
    assert Table(spark, str(tmp_path)).obsolete_paths(keep_versions=1) == []


def test_archive_overwrites_only_selected_month(spark, tmp_path):
    def make_staged_prices(price):
        times = ["31/05/2026 23:59:59", "01/06/2026 00:00:00", "never"]
        return stage_prices(
            make_df(
                spark, [make_report(1, price, time) for time in times], "fuel_prices"
            )
        )

    archive = PriceArchive(spark, str(tmp_path))
    archive.store(make_staged_prices(180))
    archive.store(make_staged_prices(180))
    archive.store(make_staged_prices(None), months=["2026-06"])
    assert values(archive.manifest(), "event_month", "row_count", "priced_rows") == [
        ("2026-05", 1, 1),
        ("2026-06", 1, 0),
        ("unknown", 1, 1),
    ]
    assert len(archive.read(["2026-05"]).inputFiles()) == 1


def test_writer_deletes_only_its_own_replaced_folders(spark, table):
    def get_data_folders(version: int) -> list[Path]:
        return [
            Path(table.path, "data", folder)
            for folder in sorted(table.version(version).all_folders())
        ]

    second_writer = Table(spark, table.path, F.col("month"))
    second_writer.replace(second_writer.read())
    second_writer.replace(second_writer.read(), ["05"])
    second_writer.free_replaced()
    assert [
        folder.exists() for folder in get_data_folders(1) + get_data_folders(2)
    ] == [True, True, False, True]
    assert values(second_writer.read()) == values(table.read(version=1))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    folder_before = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark),
            *run_concurrently(spark, lambda: scratch_folder(spark)),
        ]
    folder_after = scratch_folder(spark)
    assert [
        Path(folder).exists()
        for folder in (folder_before, *scoped_folders, folder_after)
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)
