"""Helpers for building small test inputs and comparing results with reference SQL run in DuckDB."""

import json
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.queries.definitions import build_definition
from forecourt.sources import raw
from forecourt.sources.table import Table


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp in UTC into a datetime comparable with those in collected rows."""
    return datetime.fromisoformat(text)


def make_station(
    code,
    suburb="ALPHA BAY",
    *,
    brand="Acme",
    latitude=-33.5,
    longitude=151.25,
    **overrides,
) -> dict:
    return {
        "brandid": "",
        "stationid": "",
        "brand": brand,
        "code": code,
        "name": f"Station {code}",
        "address": f"{code} High St, {suburb} NSW 2001",
        "location": json.dumps({"latitude": latitude, "longitude": longitude}),
        "state": "NSW",
        **overrides,
    }


def make_report(code, price, reported_at, fueltype="U91", **overrides) -> dict:
    """Build a raw price row. ``reported_at`` is a raw feed string, or a datetime to render in the feed's format."""
    return {
        "stationcode": code,
        "state": "NSW",
        "fueltype": fueltype,
        "price": None if price is None else str(price),
        "lastupdated": (
            reported_at.strftime("%d/%m/%Y %H:%M:%S")
            if isinstance(reported_at, datetime)
            else reported_at
        ),
        "synced_at": utc_time("2026-10-01"),
        **overrides,
    }


def make_payload(
    payload_id: int, fetched_at: str, body: str | None, endpoint="snapshot", feed_id=1
) -> dict:
    return {
        "payload_id": payload_id,
        "feed_id": feed_id,
        "fetched_at": utc_time(fetched_at),
        "endpoint": endpoint,
        "body": body,
    }


def make_price_body(*reports: dict) -> str:
    prices = [
        {name: value for name, value in row.items() if name != "synced_at"}
        for row in reports
    ]
    return json.dumps({"stations": [], "prices": prices})


def make_station_body(*stations: dict, **reference_lists: list) -> str:
    items = [
        {**row, "location": json.loads(row["location"] or "null")} for row in stations
    ]
    return json.dumps(
        {
            name: {"items": entries}
            for name, entries in {"stations": items, **reference_lists}.items()
        }
    )


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a raw table."""
    schema = raw.SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_raw_tables(location: Path, **tables: list[dict]) -> str:
    """Append rows as a new Parquet file to each of the named raw tables at ``location``."""
    for name, rows in tables.items():
        table_dir = location / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, raw.SCHEMAS[name]),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(location)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def failing_once(owner: type, method: str):
    """Expect the block to be stopped by a made-up failure of one method."""

    def fail(*_args, **_kwargs):
        raise InterruptedError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, method, fail)
        yield


@contextmanager
def planned_as_large(spark: SparkSession):
    """Disable automatic broadcast joins and AQE partition coalescing, so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def corrupt_parquet_files(*directories: Path | str) -> None:
    """Corrupt the Parquet files in the given directories so that reading them fails."""
    for file in (
        file for directory in directories for file in Path(directory).glob("*.parquet")
    ):
        file.write_text("spoiled")


def corrupt_periods(table: Table, exclude: list[str]) -> None:
    target_dirs = [
        directory
        for period, directories in table.version().folders.items()
        if period not in exclude
        for directory in directories
    ]
    assert target_dirs
    corrupt_parquet_files(
        *(f"{table.path}/data/{directory}" for directory in target_dirs)
    )


def run_reference_sql(location: Path | str, name: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the raw tables at ``location``."""
    with duckdb.connect() as connection:
        for table in raw.SCHEMAS:
            path = Path(location) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(build_definition(name)).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and nullability constraints, then sort the rows by all columns, floating-point ones last."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    normalized = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    left, right = (
        _normalize_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert list(left.schema) == list(right.schema)
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not left[name].equals(right[name]):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(left[name], right[name]))
                if pair[0] != pair[1]
            )
            assert (
                left.slice(mismatch_index, 1).to_pylist()
                == right.slice(mismatch_index, 1).to_pylist()
            )
