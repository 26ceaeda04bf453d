"""Each query with reference SQL gives the same rows in Spark and in DuckDB, at sf0.01."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from cinestar import jobs
from cinestar.plans.model import SOURCES
from cinestar.plans.reference_sql import REFERENCE_SQL


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(sf):
    c = duckdb.connect()
    for name in list(SOURCES) + ["title_snapshots", "name_snapshots", "rating_snapshots", "code_pages"]:
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf}/{name}.parquet')")
    return c


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, sf, con, name):
    df = getattr(jobs, name)(spark, sf)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = con.sql(REFERENCE_SQL[name])
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(want)
    assert got == want


GOLD_WITH_SQL = ["dim_genre", "dim_profession", "dim_name", "dim_title", "dim_principals", "fact_title_ratings",
                 "fact_episodes", "bridge_title_genre", "bridge_profession", "bridge_title_crew"]


@pytest.mark.parametrize("name", GOLD_WITH_SQL)
def test_gold_table_matches_reference_sql(spark, sf, con, name):
    from cinestar.plans.reference_sql import with_layers
    rel = con.sql(with_layers([name], f"SELECT * FROM {name}"))
    cols = rel.columns
    df = getattr(jobs, f"gold_{name}")(spark, sf).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert got == want
