"""Test helpers for comparing results, inspecting query plans and temporarily overriding Spark settings."""

import contextlib
import csv
import io
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest

from creditroll.specs import build_reference_sql
from tests.catalogs import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def rows(table):
    """Return the rows of a DataFrame or list as a multiset."""
    collected = table if isinstance(table, list) else table.collect()
    return Counter(
        tuple(v.timestamp() if isinstance(v, datetime) else v for v in row)
        for row in collected
    )


def assert_matches_sql(spark, query, data_dir):
    """Assert that a query's columns, types and rows match its reference SQL on DuckDB."""
    result = query(spark, data_dir)
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)
    return result


def run_sql(query, data_dir):
    """Run a query's reference SQL on DuckDB and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        connection.execute(f"CREATE TABLE expected AS {build_reference_sql(query)}")
        schema = connection.sql("DESCRIBE expected").fetchall()
        dtypes = [
            (name, SPARK_TYPES.get(sql_type, sql_type.lower()))
            for name, sql_type, *_ in schema
        ]
        return dtypes, connection.sql("FROM expected").fetchall()


def assert_same_rows(actual, expected):
    """Assert that two tables contain the same rows in any order, within floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:5]}, missing: {missing[:5]}"
    for actual_row, expected_row in zip(extra, missing):
        approx_row = tuple(
            pytest.approx(v, rel=1e-11, abs=0) if isinstance(v, float) else v
            for v in expected_row
        )
        assert (
            actual_row == approx_row
        ), f"unexpected: {actual_row}, missing: {expected_row}"


def read_csv_rows(folder):
    """Read the rows of each CSV part file in a folder, including headers, in file name order."""
    contents = [
        path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*.csv"))
    ]
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in contents]


def list_data_files(folder):
    """Return the part files under a folder. Spark generates new file names on every write."""
    return set(Path(folder).rglob("part-*"))


def physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextlib.contextmanager
def shuffled_rows(spark):
    """Count the shuffle records written by jobs in the block. The yielded counter's ``total`` is set on exit."""
    context = spark.sparkContext
    counter = SimpleNamespace(total=0)
    job_group = f"measured-{uuid.uuid4()}"
    context.setLocalProperty("spark.jobGroup.id", job_group)
    yield counter
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    jobs = tracker.getJobIdsForGroup(job_group)
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    # In a long session, Spark evicts skipped stages first, regardless of age. They wrote nothing; all others must remain.
    retained_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    assert len(stages) - len(retained_stages) <= sum(
        status_store.job(job).numSkippedStages() for job in jobs
    )
    counter.total = sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in retained_stages
    )


@contextlib.contextmanager
def settings(spark, values):
    original_settings = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]
