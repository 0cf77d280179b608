"""The Spark jobs against plain SQL restatements, on the sf0.01 tables."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from ledgerline import jobs
from ledgerline.plans.restated_sql import RESTATED_SQL
from ledgerline.sources.tables import RAW_TABLES


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    for table in ["load_log", *RAW_TABLES.values()]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf_small, table)}.parquet')")
    yield con
    con.close()


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", sorted(RESTATED_SQL))
def test_job_matches_sql(spark, duck, sf_small, name):
    frame = getattr(jobs, name)(spark, sf_small)
    result = duck.execute(RESTATED_SQL[name])
    assert frame.columns == [d[0] for d in result.description]
    expected = collections.Counter(_norm(r) for r in result.fetchall())
    actual = collections.Counter(_norm(tuple(r)) for r in frame.collect())
    assert actual == expected
