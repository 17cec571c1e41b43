"""Spark jobs against the DuckDB reference SQL, on the sf0.001 tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from sheetwise import jobs
from sheetwise.plans.reference_sql import oracle_queries

TABLES = ["workbooks", "sheets", "sheet_rows", "export_lines"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(folder):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return connection


def _norm(value):
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference(spark, con, folder, name):
    frame = getattr(jobs, name)(spark, folder)
    spark_rows = sorted((tuple(_norm(v) for v in r) for r in frame.collect()), key=_sort_key)
    result = con.execute(oracle_queries()[name])
    columns = [d[0] for d in result.description]
    duck_rows = sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_sort_key)
    assert columns == frame.columns
    assert spark_rows == duck_rows
