"""Queries over the small tables with NULLs, repeated rows and repeated keys agree with their SQL."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_over, rows_of_spark, rows_of_sql
from shelfwatch.operators import warehouse_sql as W
from shelfwatch.plans import jobs as J
from shelfwatch.sources import ingest_sql as I

NAMES = ["daily_sales", "staging_rejects", "raw_duplicate_audit", "dim_product", "top_brands",
         "crawl_day_products", "category_closure", "new_and_lost_products"]
SQL = {n[:-4].lower(): getattr(M, n) for M in (W, I) for n in dir(M) if n.endswith("_SQL")}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_sql(spark, odd, name):
    con = duckdb_over(odd)
    only_spark, only_sql = diff(rows_of_spark(getattr(J, name + "_job")(spark, odd)), rows_of_sql(con, SQL[name]))
    assert not only_spark and not only_sql, (only_spark, only_sql)
