"""The restated fact and the trends over it: rows worked out by hand, and the SQL statements. Hand-written rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from compare import duckdb_over, rows_of_spark, rows_of_sql, shuffles_of
from rows import raw_frame
from shelfwatch.operators import trends as N
from shelfwatch.operators import trends_sql
from shelfwatch.operators.restatement import last_landed, read_restated, restate, with_increments
from shelfwatch.plans import jobs as J
from shelfwatch.plans.warehouse import staged_rows
from shelfwatch.sources.store import TableStore


def day(n: int) -> dt.date:
    return dt.date(2026, 3, 1) + dt.timedelta(days=n)


def file_of(spark, name: str, landed: int, rows: list[tuple]):
    """Staged rows (product, day, price, counter) of one file that landed on a day."""
    return staged_rows(raw_frame(spark, [
        {"id": p, "seller_id": 1, "price": price, "original_price": price, "quantity_sold": str(q),
         "extracted_at": f"{day(d):%Y%m%d}", "source_file": name, "landed_at": dt.datetime.combine(day(landed), dt.time())}
        for p, d, price, q in rows]))


FILES = [("products_20260301.parquet", 0, [(1, 0, 10, 5), (2, 0, 7, 100)]),
         ("products_20260302.parquet", 1, [(1, 1, 10, 8), (2, 1, 7, 103)]),
         ("products_20260303.parquet", 2, [(1, 2, 12, 20)]),
         ("products_20260302_2.parquet", 9, [(1, 1, 11, 15), (3, 1, 9, 1), (1, 1, 11, 14)])]
RESTATED = {(1, 0): (10, 5, 0), (2, 0): (7, 100, 0), (1, 1): (11, 15, 10), (2, 1): (7, 103, 3), (3, 1): (9, 1, 0),
            (1, 2): (12, 20, 5)}


def stored(store) -> dict:
    rows = read_restated(store).collect()
    found = {(r["product_id"], (r["full_date"] - day(0)).days): (r["price"], r["quantity_sold"], r["estimated_sold_increment"])
             for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)])
def test_order_of_files_does_not_matter(spark, scratch, order):
    store = TableStore(spark, scratch)
    for i in order:
        restate(store, file_of(spark, *FILES[i]))
    assert stored(store) == RESTATED
    assert restate(store, file_of(spark, *FILES[3])) == [] and stored(store) == RESTATED


def test_staged_rows_are_shuffled_once(spark):
    shuffles = shuffles_of(with_increments(last_landed(file_of(spark, *FILES[0]))))
    assert len(shuffles) == 1 and "hashpartitioning(product_id" in shuffles[0]


def test_only_dates_with_changed_rows_are_written(spark, scratch):
    store = TableStore(spark, scratch)
    for name, landed, rows in FILES[:3]:
        restate(store, file_of(spark, name, landed, rows + [(4, landed, 1, 1)]))
    restate(store, file_of(spark, "products_20260304.parquet", 3, [(1, 3, 12, 30)]))
    assert restate(store, file_of(spark, *FILES[3])) == [day(1), day(2)]
    assert restate(store, file_of(spark, "none.parquet", 9, [(1, 5, 0, 3)])) == []


def test_previous_date_beyond_the_lookback_counts_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    restate(store, file_of(spark, "a.parquet", 0, [(1, 0, 10, 5), (1, 31, 10, 9), (1, 61, 10, 12), (1, 62, 10, 11)]))
    assert [v[2] for _, v in sorted(stored(store).items())] == [0, 0, 3, 0]


def fact(spark, rows: list[tuple]):
    """Restated rows from (product, day, counter, price, original price)."""
    return spark.createDataFrame([(p, day(d), q, price, full) for p, d, q, price, full in rows],
                                 "product_id long, full_date date, quantity_sold int, price long, original_price long")


def test_sales_are_spread_over_missed_days(spark):
    # product 1: 6 units over two days, a lost counter, then 3 units; product 2 falls and recovers without a sale
    found = N.smoothed_daily_sales(fact(spark, [(1, 0, 10, 5, 5), (1, 2, 16, 5, 5), (1, 3, 0, 5, 5), (1, 4, 19, 10, 10),
                                                (2, 0, 50, 1, 1), (2, 1, 20, 1, 1), (2, 5, 50, 1, 1)])).orderBy("full_date").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0), (3, 15, 3), (3, 15, 3), (1.5, 15, 1.5), (1.5, 15, 1.5), (0, 0, 0)]


def test_discount_bands(spark):
    # product 1 sells 4 a day at full price, 9 at 30.5 % off; product 2 has no full-price day
    rows = [(1, 0, 10, 1000, 1000), (1, 1, 14, 1000, 1000), (1, 2, 23, 695, 1000), (1, 5, 99, 500, 1000),
            (2, 0, 1, 50, 100), (2, 1, 9, 50, 100), (3, 0, 5, 90, 100), (3, 1, 5, 100, 90), (3, 2, 8, 90, 100)]
    found = {r["discount_band"]: tuple(r)[1:] for r in N.discount_response(fact(spark, rows)).collect()}
    assert found == {0: (2, 2.0, 2.0, 1.0), 10: (1, 3.0, 0.0, None), 40: (1, 9.0, 4.0, 2.25)}


def test_price_index_compares_products_with_themselves(spark):
    rows = [(1, 0, 1, 100, 1), (1, 2, 1, 200, 1), (2, 1, 1, 10, 1), (2, 2, 1, 20, 1), (3, 2, 1, 999, 1), (1, 40, 1, 50, 1)]
    kinds = spark.createDataFrame([(1, "a"), (2, "b")], "product_id long, category string")
    found = {(r["category"], (r["full_date"] - day(0)).days): (r["products"], round(r["price_index"], 6))
             for r in N.price_index(fact(spark, rows), kinds).collect()}
    assert [found["all", d] for d in (0, 1, 2, 3)] == [(0, 100), (1, 100), (2, 200), (3, 200)]
    assert ("b", 0) not in found and found["b", 1] == (0, 100) and found["b", 2] == (1, 200)
    # prices end 30 days after their row, so the last one of product 1 has none to compare with
    assert found["a", 32] == (1, 200) and found["a", 33] == found["a", 40] == (0, 200)


def test_weekly_change_of_revenue(spark):
    monday = 1  # 2026-03-02; readings from Sunday the 1st to Sunday the 15th hold two whole weeks
    rows = [(1, 0, 10, 5, 5), (1, monday + 1, 14, 5, 5), (1, monday + 8, 20, 6, 6),       # 4 at 5, then 6 at 6
            (2, 0, 10, 3, 3), (2, monday + 2, 11, 3, 3),                                 # sells in the first week only
            (3, monday, 7, 8, 8), (3, monday + 13, 9, 8, 8)]                             # sells in the second week only
    found = N.revenue_change_drivers(fact(spark, rows), spark.createDataFrame([(1, "a"), (2, "a")], "product_id long, category string"))
    assert {r["category"]: tuple(r)[2:] for r in found.collect()} == {"a": (23, 0, -3, 10, 6, 36), None: (0, 16, 0, 0, 0, 16)}
    assert {r["week_start"] for r in found.collect()} == {day(monday + 7)}


@pytest.mark.parametrize("name", sorted(n[:-4].lower() for n in dir(trends_sql) if n.endswith("_SQL")))
def test_trend_matches_sql(spark, sf0001, name):
    con = duckdb_over(sf0001, ("raw_listings", "resent_listings"))

    def order(row):
        return [str(v) for v in row if not isinstance(v, float)]
    found = sorted(rows_of_spark(getattr(J, f"{name}_job")(spark, sf0001)), key=order)
    stated = sorted(rows_of_sql(con, getattr(trends_sql, f"{name.upper()}_SQL")), key=order)
    assert len(found) == len(stated) > 0
    for a, b in itertools.chain.from_iterable(zip(x, y) for x, y in zip(found, stated)):
        assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) if isinstance(a, float) else a == b


def test_spread_units_add_up_to_the_counters(spark, sf0001):
    restated = J.restate_fact_job(spark, sf0001)
    spread = N.smoothed_daily_sales(restated).agg(F.sum("units")).first()[0]
    ends = N.readings(restated).agg(F.sum("units")).first()[0]
    assert math.isclose(spread, ends, rel_tol=1e-9)
