"""Spark results against reference SQL run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from cellarflow import runners
from cellarflow.oracles import REFERENCE_SQL
from cellarflow.sources.tables import INPUT_TABLES, SALES_CORRECTIONS, table_path
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _views(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*INPUT_TABLES, SALES_CORRECTIONS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="module")
def duck(sf_dir):
    return _views(sf_dir)


def _duck_rows(con, sql):
    rows = con.execute(sql).fetchall()
    out = []
    for r in rows:
        out.append(tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) else x for x in r))
    return out


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf_dir, duck, name):
    df = getattr(runners, name)(spark, sf_dir)
    expected = _duck_rows(duck, REFERENCE_SQL[name])
    actual = rows_of(df)
    assert_same_rows(actual, expected)
