"""Helpers for building small DataFrames and comparing results."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.operators.analysis import ResultTables
from postpulse.schemas import INPUT_TABLES, MESSAGES, POSTS, RESULT_TABLES

START = datetime(2024, 3, 4, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
UNKNOWN_TIME = datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC)
HOUR = 3600


def data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``, which is midnight UTC on a Monday."""
    return START + timedelta(seconds=seconds)


def ms(seconds):
    return START_MS + round(seconds * 1000)


def make_arrow_table(schema, data):
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in data
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema, *data):
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    return spark.createDataFrame(make_arrow_table(schema, data), schema)


def make_posts_df(spark, *posts):
    """Create a posts DataFrame from texts or dicts. ``post_id`` defaults to the 1-based position."""
    records = [post if isinstance(post, dict) else {"text": post} for post in posts]
    return make_df(
        spark,
        POSTS,
        *[{"post_id": i, **record} for i, record in enumerate(records, start=1)],
    )


def make_result_tables(spark, **rows_by_table):
    return ResultTables(
        *[
            make_df(spark, schema, *rows_by_table.get(name, []))
            for name, schema in RESULT_TABLES.items()
        ]
    )


def payload(seconds, text):
    return json.dumps([str(ms(seconds)), text])


def make_messages_df(spark, *payloads):
    """Create a messages DataFrame with IDs starting at 0 and arrival times one second apart."""
    return make_df(
        spark, MESSAGES, *[(i, at(i), content) for i, content in enumerate(payloads)]
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return (list if isinstance(value, list) else tuple)(
            map(_normalize_value, value)
        )
    return value


def _sort_key(row):
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def normalize_and_sort_rows(data):
    return sorted((_normalize_value(tuple(row)) for row in data), key=_sort_key)


def rows(df):
    """Collect a DataFrame as normalized tuples in a deterministic order."""
    return normalize_and_sort_rows(df.collect())


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, counting duplicates and ignoring order."""
    actual_rows = rows(df)
    expected_rows = normalize_and_sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def run_sql(sql, input_dir):
    """Run a DuckDB query over the input tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, input_dir):
    return [tuple(record.values()) for record in run_sql(sql, input_dir).to_pylist()]


def assert_matches_sql(df, sql, input_dir):
    """Assert that columns, non-nested types and rows match the SQL result, and return the row count."""
    expected = run_sql(sql, input_dir)
    assert df.columns == expected.column_names, (df.columns, expected.column_names)
    for actual_field, expected_field in zip(
        to_arrow_schema(df.schema), expected.schema
    ):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), (actual_field, expected_field)
    assert_rows_equal(df, [record.values() for record in expected.to_pylist()])
    return expected.num_rows


def get_physical_plan(df):
    """Return the physical plan as a string. After ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()
