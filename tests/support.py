"""Helpers for building small test datasets and comparing results regardless of row order."""

import math
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formtide.definitions import build_definition_sql
from formtide.sources.tables import TABLES

START_TIME = datetime(2025, 9, 1, tzinfo=UTC)

# Synthetic request fields that pass every validation check.
VALID_FIELDS = {
    "name": "Ana Ruiz",
    "email": "ana@example.com",
    "phone": "",
    "service": "pisos",
    "message": "",
}


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_log_row(second, **columns):
    """Build a log row for user 1 and load 1 with no arrival delay; ``columns`` override these."""
    return {
        "user_id": 1,
        "load_id": 1,
        "ts": at(second),
        "received_at": at(second),
        **columns,
    }


def make_event(event_id, second, kind, **columns):
    return make_log_row(second, event_id=event_id, kind=kind, **columns)


def make_request(request_id, second=0, **columns):
    return make_log_row(second, request_id=request_id, **{**VALID_FIELDS, **columns})


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.schema)))


def make_df(spark, table, rows):
    """Create a DataFrame with a raw table's schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def evaluate_column_function(spark, function, texts):
    """Apply a column function to a list of strings and return the results as a list."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(function(df.text)).toArrow().column(0).to_pylist()


def crash(*_):
    raise InterruptedError("stopped by the test")


def write_site(data_dir, **rows_by_table):
    """Write all raw tables as Parquet, empty unless rows are given, and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.pop(table.name, []))
        pq.write_table(arrow_table, table.path(str(data_dir)))
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def query_site(data_dir, sql):
    """Run SQL in DuckDB over a site's raw tables."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table.path(str(data_dir))).create_view(table.name)
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table):
    """Return the rows of a DataFrame or an Arrow table as sorted tuples, with nulls first."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_definition(actual, name, data_dir):
    """Assert that an Arrow table's schema and rows match those of the named SQL definition."""
    expected = query_site(data_dir, build_definition_sql(name))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def _column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if type(value) is float else value)
        for value in row
    ]


def _same_value(got, wanted):
    if type(got) is float and type(wanted) is float:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
