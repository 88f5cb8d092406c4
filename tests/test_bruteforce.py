"""Queries without a SQL statement, checked against brute force, stated bounds or round trips."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwatch.plans import jobs as J
from shelfwatch.plans.warehouse import report_warehouse, stage_once, stored_warehouse
from shelfwatch.schemas import RAW_COLUMNS, STAGING_COLUMNS


def _signed(h: int) -> int:
    return h - (1 << 64) if h >= (1 << 63) else h


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return J.fact_snapshot_incremental_job(spark, sf001).toPandas()


def test_daily_appends_equal_the_stored_fact(spark, sf001, fact):
    stored = stored_warehouse(spark, f"{sf001}/raw_listings.parquet").fact.toPandas()
    key = ["snapshot_id"]
    pd.testing.assert_frame_equal(fact.sort_values(key, ignore_index=True), stored.sort_values(key, ignore_index=True))


def test_approx_observed_within_two_percent(spark, sf001, fact):
    exact = fact.assign(d=fact.extracted_at.dt.date).groupby("d").product_id.nunique()
    for r in J.approx_observed_products_job(spark, sf001).collect():
        assert abs(r.est_products - exact[r.full_date]) <= 0.02 * exact[r.full_date]


def test_approx_quantiles_rank_bound(spark, sf001, fact):
    for r in J.approx_price_quantiles_job(spark, sf001).collect():
        prices = sorted(fact[fact.date_id == r.date_id].price)
        n = len(prices)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitter_sellers(spark, sf001, fact):
    total = fact.estimated_sold_increment.sum()
    exact = fact.groupby("seller_id").estimated_sold_increment.sum()
    got = {r.seller_id: r.est_units for r in J.approx_top_sellers_job(spark, sf001).collect()}
    assert set(exact[exact >= 0.01 * total].index) <= set(got)
    assert all(exact[s] >= 0.009 * total and abs(u - exact[s]) <= 0.001 * total for s, u in got.items())


def test_consecutive_day_delta_brute_force(spark, sf001):
    full = J.fact_snapshot_full_job(spark, sf001).toPandas().sort_values(["product_id", "extracted_at"])
    prev = full.groupby("product_id")[["extracted_at", "quantity_sold"]].shift(1)
    gap = (full.extracted_at.dt.normalize() - prev.extracted_at.dt.normalize()).dt.days
    want = {}
    for sid, g, q, pq in zip(full.snapshot_id, gap, full.quantity_sold, prev.quantity_sold):
        want[sid] = None if pd.isna(g) or g != 1 else (int(q - pq) if q >= pq else 0)
    got = {r.snapshot_id: r.consecutive_increment for r in J.consecutive_day_delta_job(spark, sf001).collect()}
    assert got == want


def test_category_keys_match_xxh64(spark, sf001):
    for r in J.dim_category_job(spark, sf001).collect():
        assert r.category_id == _signed(xxhash.xxh64_intdigest(r.primary_category_path.encode("utf-8"), seed=0))
        parts = r.primary_category_path.split("/")
        assert [r.category_level_1, r.category_level_2, r.category_level_3, r.category_level_4] == \
            (parts + [None] * 4)[:4]


def test_delivery_keys_match_xxh64(spark, sf001):
    for r in J.dim_delivery_job(spark, sf001).collect():
        text = (r.order_route + r.freeship_campaign + r.fastest_delivery_time
                + "".join("true" if f else "false" for f in (r.is_express_delivery, r.is_nextday_delivery,
                                                               r.is_normal_delivery)))
        assert r.delivery_id == _signed(xxhash.xxh64_intdigest(text.encode("utf-8"), seed=0))


def test_staging_for_run_date_is_that_days_staging(spark, sf001):
    day = dt.date(2026, 4, 14)
    got = J.staging_for_run_date_job(spark, sf001)
    raw = J.raw_listings(spark, sf001).where(F.col("source_file").contains("20260414")
                                             & (F.to_date("landed_at") <= F.lit(day)))
    want = J.stage_products(raw)
    assert sorted(map(tuple, got.select(*STAGING_COLUMNS).collect())) == \
        sorted(map(tuple, want.select(*STAGING_COLUMNS).collect()))


def test_unified_raw_keeps_current_rows(spark, sf001):
    unified = J.raw_listings_unified_job(spark, sf001)
    raw = J.raw_listings(spark, sf001)
    current = unified.join(raw.select("source_file").distinct(), "source_file", "left_semi")
    assert sorted(map(tuple, current.select(*RAW_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, raw.select(*RAW_COLUMNS).collect()), key=repr)
    legacy = unified.join(raw.select("source_file").distinct(), "source_file", "left_anti")
    assert legacy.where(F.col("quantity_sold").isNotNull() & ~F.col("quantity_sold").rlike("^[0-9]+$")).count() == 0


def test_category_rollup_brute_force(spark, sf001, data_root):
    closure = J.category_closure_job(spark, sf001).toPandas()
    w = report_warehouse(spark, stage_once(spark, J.raw_listings(spark, sf001)))
    rows = (w.fact.join(w.dim_category, "category_id").select("primary_category_path", "estimated_sold_increment",
                                                              "price").toPandas())
    rows["leaf"] = pd.to_numeric(rows.primary_category_path.str.split("/").str[-1], errors="coerce")
    rows["rev"] = rows.estimated_sold_increment.astype("int64") * rows.price
    by_leaf = rows.dropna(subset=["leaf"]).groupby("leaf")[["estimated_sold_increment", "rev"]].sum()
    want = {}
    for node in closure.category_id.unique():
        desc = set(closure[closure.ancestor_id == node].category_id)
        sub = by_leaf[by_leaf.index.isin(desc)]
        want[int(node)] = (int(sub.estimated_sold_increment.sum()), int(sub.rev.sum()))
    got = {r.category_id: (r.units, r.revenue) for r in J.category_sales_rollup_job(spark, sf001).collect()}
    assert got == want
