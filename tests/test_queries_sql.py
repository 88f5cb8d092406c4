"""Every query that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_over, rows_of_spark, rows_of_sql
from shelfwatch.operators import warehouse_sql as W
from shelfwatch.plans import jobs as J
from shelfwatch.sources import ingest_sql as I

PAIRS = sorted({n[:-4].lower(): getattr(M, n) for M in (W, I) for n in dir(M) if n.endswith("_SQL")}.items())


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, sf001, con, name, sql):
    job = getattr(J, name + "_job")
    only_spark, only_sql = diff(rows_of_spark(job(spark, sf001)), rows_of_sql(con, sql))
    assert not only_spark and not only_sql, (only_spark, only_sql)
