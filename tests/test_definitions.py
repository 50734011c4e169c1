"""Check that every query with a SQL definition returns the same rows as that definition."""

import json

import pyarrow as pa
import pytest

from forecourt.queries.catalogue import QUERIES
from forecourt.queries.definitions import has_definition
from tests.support import assert_same_rows, run_reference_sql, planned_as_large

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]


def _normalize_location_json(table: pa.Table) -> pa.Table:
    if "location" not in table.column_names:
        return table
    # JSON has a single number type, so 0 and 0.0 should compare equal.
    raw_json = table["location"].to_pylist()
    normalized_json = [
        text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)
        for text in raw_json
    ]
    return table.set_column(
        table.column_names.index("location"),
        "location",
        pa.array(normalized_json, pa.string()),
    )


def _assert_matches_definition(spark, location: str, name: str) -> None:
    actual = QUERIES[name](spark, location).toArrow()
    expected = run_reference_sql(location, name)
    assert_same_rows(
        _normalize_location_json(actual), _normalize_location_json(expected)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_reference_sql_on_dirty_data_with_large_table_plan(
    spark, odd_location, name
):
    assert run_reference_sql(odd_location, name).num_rows > 0
    with planned_as_large(spark):
        _assert_matches_definition(spark, odd_location, name)


@pytest.mark.sample
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_reference_sql_on_sample_data(spark, data_dir, name):
    _assert_matches_definition(spark, str(data_dir / "sf0.001"), name)
