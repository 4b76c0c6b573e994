"""Test helpers for building small tables and comparing results."""

import csv
import json
import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cratemill.schemas import TABLE_SCHEMAS
from cratemill.sources.files import touch

CRAWL_START = datetime(2021, 3, 1, tzinfo=UTC)


def make_source_id(prefix, number):
    """Build a valid source id. The last character is fixed so distinct ids get distinct keys."""
    return f"{prefix}{number:020}A"


def hours_after_start(hours):
    """Return the timestamp ``hours`` hours after the start of the crawl."""
    return CRAWL_START + timedelta(hours=hours)


def response(endpoint, request_id, payload, page_offset=None):
    """Build an HTTP 200 response record with a JSON body."""
    request = {
        "endpoint": endpoint,
        "request_id": request_id,
        "page_offset": page_offset,
    }
    return {**request, "status": 200, "body": json.dumps(payload)}


def table(columns, *rows):
    """Convert rows to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row)) for row in rows]


def make_arrow_table(name, rows):
    """Build an Arrow input table from dicts.

    Missing columns are null, except ``seq`` and ``fetched_at``, which are derived from row order.
    """
    rows_with_defaults = [
        {"seq": seq, "fetched_at": hours_after_start(seq / 60), **row}
        for seq, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(TABLE_SCHEMAS[name])
    )


def write_tables(directory, **tables):
    """Write lists of dicts as Parquet input tables and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(directory, f"{name}.parquet"))
    return str(directory)


def read_rows(directory, name):
    """Read a Parquet table as a list of dicts, without Spark."""
    return pq.read_table(Path(directory, f"{name}.parquet")).to_pylist()


def read_csv_folder(directory):
    """Read all CSV part files under a directory as a list of dicts, without Spark."""
    records = []
    for path in sorted(Path(directory).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected):
    """Assert that two results have the same rows, ignoring order and float rounding error."""
    actual_rows, expected_rows = (
        sorted(collect_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_duckdb_query(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df):
    """Assert that the physical plan avoids operators that scale poorly.

    Rejects Cartesian and nested loop joins, row-at-a-time Python UDFs, single-partition windows,
    and ``row_number`` windows without a group limit, which rank a whole group in one task.
    """
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan
    group_limits = re.findall(r"WindowGroupLimit .* Final", plan)
    assert len(group_limits) >= plan.count("Window [row_number()"), plan


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def as_if_huge(spark):
    """Force large-data code paths: disable automatic broadcast joins and split skewed groups."""
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch("cratemill.operators.skew.ROWS_PER_SHARD", 10),
        patch("cratemill.operators.statistics.MAX_SORTED_GROUP", 12),
        patch("cratemill.operators.pairs.BLOCK_MEMBERS", 3),
    ):
        yield


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def crash_before_commit_marker(path_substring):
    """Return a patch that crashes a job between writing matching output and its commit marker."""

    def touch_or_crash(spark, path):
        if path_substring in path:
            raise Stopped(path)
        touch(spark, path)

    return patch("cratemill.sources.files.touch", touch_or_crash)


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
