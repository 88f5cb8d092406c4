"""Whole jobs on made-up rows: the crawl job after a stop, checks per day, the stream's result, model changes, named tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from rows import raw_frame, staged_frame, staged_row
from shelfwatch.operators.dimensions import dim_date
from shelfwatch.operators.facts import FACT_TABLE, expected_stream_fact, load_fact_day, read_fact
from shelfwatch.plans import crawl, daily
from shelfwatch.plans.warehouse import replayed_warehouse, staged_rows
from shelfwatch.schemas import CATEGORY_EDGES_SCHEMA, FACT_SCHEMA, LISTING_PAGES_SCHEMA
from shelfwatch.sources.store import TableStore


def listing(product: int, date: str, counter: int, file: str | None = None, landed: str | None = None, price: int = 10, **more) -> dict:
    return {"id": product, "seller_id": 1, "price": price, "quantity_sold": str(counter), "extracted_at": date,
            "source_file": f"products_{file or date}.parquet", "landed_at": dt.datetime.strptime(landed or file or date, "%Y%m%d")} | more


def page(request: int, day: int, category: int, number: int, products: list | None, status: int = 200) -> tuple:
    body = None if products is None else json.dumps({"data": [
        {"id": p, "name": f"p{p}", "seller_id": 1, "price": 10, "quantity_sold": {"text": "", "value": q},
         "primary_category_path": f"1/{category}"} for p, q in products]})
    return (request, day, category, number, status, dt.datetime(2026, 4, day, 1), body)


@pytest.fixture(scope="module")
def crawled(spark):
    """Two crawl dates of one category, and the category tree."""
    pages = spark.createDataFrame([page(1, 15, 70, 1, [(1, 12), (2, 5)]), page(2, 15, 70, 2, []),
                                   page(3, 16, 70, 1, [(1, 15), (3, 2)]), page(4, 16, 70, 2, [])], LISTING_PAGES_SCHEMA)
    edges = spark.createDataFrame([(7700, 70, "leaf", 200, 1, dt.datetime(2026, 4, 15))], CATEGORY_EDGES_SCHEMA)
    return pages, edges


def tables(store) -> dict:
    return {n: sorted(map(str, t.collect())) for n, t in daily.warehouse_tables(store).items() if n != "dim_date"}


def test_crawl_job_goes_on_after_a_stop(spark, scratch, crawled, monkeypatch):
    def start(name):
        store = TableStore(spark, f"{scratch}/{name}")
        staged = staged_rows(raw_frame(spark, [listing(1, "20260414", 10)]))
        daily.store_tables(store, replayed_warehouse(spark, staged).tables())
        return store
    whole, stopped = start("whole"), start("stopped")
    crawl.crawl_to_warehouse(spark, whole, *crawled)
    found = {(r["date_id"], r["product_id"]): r["estimated_sold_increment"] for r in read_fact(whole).collect()}
    assert found == {(20260414, 1): 0, (20260415, 1): 2, (20260415, 2): 0, (20260416, 1): 3, (20260416, 3): 0}
    assert [tuple(r) for r in crawl.run_results(whole).orderBy("run_date").collect()] == [
        (dt.date(2026, 4, 15), True, []), (dt.date(2026, 4, 16), True, [])]

    ran = []

    def failing(step, name, at):
        def run(store, day):
            ran.append((day.day, name))
            if len(ran) == at:
                raise RuntimeError("stopped")
            step(store, day)
        return run
    for at in (2, 6):  # within the first date's dimensions, then within the second date's dimensions
        ran.clear()
        with monkeypatch.context() as m, pytest.raises(RuntimeError):
            m.setattr(crawl, "STEPS", {n: failing(s, n, at) for n, s in crawl.STEPS.items()})
            crawl.crawl_to_warehouse(spark, stopped, *crawled)
    assert ran[0] == (15, "dimensions")
    crawl.crawl_to_warehouse(spark, stopped, *crawled)
    assert tables(stopped) == tables(whole)
    crawl.run_crawl_date(stopped, dt.date(2026, 4, 16))
    assert tables(stopped) == tables(whole)


LANDED = [listing(1, "20260301", 5), listing(1, "20260301", 6, price=12), listing(1, "20260303", 9), listing(1, "20260302", 7, landed="20260304"),
          listing(1, "20260305", 20), listing(1, "20260304", 8, file="20260305"), listing(2, "20260306", 3, file="20260305"),
          listing(2, "20260407", 9, file="20260406"), listing(2, "20260408", 4), listing(3, "20450101", 4, file="20260408")]


def test_expected_stream_fact(spark, scratch):
    raw = raw_frame(spark, LANDED)
    found = {(r["source_file"][9:17], r["product_id"], r["date_id"]): tuple(r)[4:] for r in expected_stream_fact(staged_rows(raw)).collect()}
    assert found == {
        ("20260301", 1, 20260301): (10, 12, 5, 6, 0, 0), ("20260303", 1, 20260303): (10, 10, 9, 9, 3, 4),
        ("20260302", 1, 20260302): (10, 10, 7, 7, 1, 2), ("20260305", 1, 20260305): (10, 10, 20, 20, 11, 11),
        ("20260305", 1, 20260304): (10, 10, 8, 8, 0, 0), ("20260305", 2, 20260306): (10, 10, 3, 3, 0, 0),
        ("20260406", 2, 20260407): (10, 10, 9, 9, 0, 0), ("20260408", 2, 20260408): (10, 10, 4, 4, 0, 0),
        ("20260408", 3, None): (10, 10, 4, 4, 0, 0)}


def test_fact_follows_a_new_model(spark, scratch):
    store = TableStore(spark, scratch)
    day = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    batch = [staged_frame(spark, [staged_row(1, d, 10, 5 * i, discount=3)]) for i, d in enumerate(day)]
    load_fact_day(store, batch[0], day[0])
    load_fact_day(store, batch[1], day[1])
    kept = [f for f in FACT_SCHEMA.fields if f.name not in ("discount", "quantity_sold", "price")]
    wider = T.StructType(kept + [T.StructField("quantity_sold", T.LongType()), T.StructField("price", T.LongType()),
                                 T.StructField("previous_date_id", T.IntegerType())])
    load_fact_day(store, batch[2], day[2], model=wider)
    columns = ["date_id", "quantity_sold", "previous_date_id", "estimated_sold_increment"]
    rows = store.read_partitioned(FACT_TABLE, wider).select(*columns).orderBy("date_id").collect()
    assert [tuple(r) for r in rows] == [(20240101, 0, None, 0), (20240102, 5, None, 5), (20240103, 10, 20240102, 5)]
    text = T.StructType(kept + [T.StructField("quantity_sold", T.IntegerType()), T.StructField("price", T.StringType())])
    load_fact_day(store, batch[2], day[2], model=text)  # a type that files can't be read by: stored rows are written again
    rows = store.read_partitioned(FACT_TABLE, text).select("date_id", "quantity_sold", "price").orderBy("date_id").collect()
    assert [tuple(r) for r in rows] == [(20240101, 0, "10"), (20240102, 5, "10"), (20240103, 10, "10")]
