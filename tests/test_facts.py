"""Sales-increment golden cases, and the one-pass replay against real day-by-day loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import shuffles_of
from rows import staged_frame, staged_row
from shelfwatch.operators import facts
from shelfwatch.operators.dimensions import dim_date
from shelfwatch.operators.facts import (
    daily_batch, fact_incremental_replay, fact_snapshot_full, one_row_per_snapshot, previous_counter_asof,
    previous_counter_of_day, read_fact,
)
from shelfwatch.operators.reports import daily_sales
from shelfwatch.plans.daily import replay_fact_loads
from shelfwatch.sources.store import TableStore


def D(month: int, day: int) -> dt.date:
    return dt.date(2024, month, day)


# (product, date, price, counter, increment with the 30-day rule, increment with no limit)
GOLDEN = [
    (1, D(1, 1), 100, 10, 0, 0), (1, D(1, 2), 100, 15, 5, 5), (1, D(1, 3), 120, 15, 0, 0),
    (1, D(1, 5), 120, 22, 7, 7),
    (2, D(1, 1), 50, 40, 0, 0), (2, D(1, 2), 50, 0, 0, 0), (2, D(1, 3), 50, 43, 43, 43),
    (3, D(1, 1), 10, 5, 0, 0), (3, D(1, 31), 10, 9, 4, 4),
    (4, D(1, 1), 10, 5, 0, 0), (4, D(2, 1), 10, 9, 0, 4),
    (5, D(1, 1), 20, 1, 0, 0), (5, D(1, 2), 0, 3, None, None), (5, D(1, 3), 20, 6, 5, 5),
]


def _golden_staged(spark, extra=()):
    rows = [staged_row(p, d, price, q) for p, d, price, q, _, _ in GOLDEN] + [r for r, _ in extra]
    runs = [d for _, d, _, _, _, _ in GOLDEN] + [d for _, d in extra]
    return staged_frame(spark, rows, runs)


def _increments(df):
    return {(r["product_id"], r["extracted_at"].date()): r["estimated_sold_increment"] for r in df.collect()}


def test_incremental_golden(spark):
    got = _increments(fact_incremental_replay(_golden_staged(spark)))
    want = {(p, d): inc for p, d, _, _, inc, _ in GOLDEN if inc is not None}
    assert got == want


def test_full_build_golden(spark):
    got = _increments(fact_snapshot_full(_golden_staged(spark).drop("run_date")))
    want = {(p, d): inc for p, d, _, _, _, inc in GOLDEN if inc is not None}
    assert got == want


def test_daily_sales_golden(spark):
    fact = fact_incremental_replay(_golden_staged(spark))
    got = [tuple(r) for r in daily_sales(fact, dim_date(spark)).collect()]
    assert got == [(D(1, 1), 0, 0), (D(1, 2), 5, 500), (D(1, 3), 48, 2250), (D(1, 5), 7, 840),
                   (D(1, 31), 4, 40), (D(2, 1), 0, 0)]


def test_increment_never_negative(spark, sf001):
    from shelfwatch.plans.jobs import fact_snapshot_incremental_job
    fact = fact_snapshot_incremental_job(spark, sf001)
    assert fact.where(F.col("estimated_sold_increment") < 0).count() == 0
    assert fact.groupBy("snapshot_id").count().where("count > 1").count() == 0


def _sequential(spark, staged_by_run, scratch, dates):
    store = TableStore(spark, scratch)
    batches = {d: staged_by_run.where(F.col("run_date") == F.lit(d)).drop("run_date") for d in set(dates)}
    return replay_fact_loads(store, lambda d: batches[d], dates, idempotent=True)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_one_pass_equals_day_by_day_loads(spark, scratch):
    # made-up rows dated off the day whose file holds them, plus a repeated snapshot
    extra = [
        (staged_row(1, D(1, 4), 120, 30), D(1, 6)),
        (staged_row(6, D(1, 9), 10, 9), D(1, 2)),
        (staged_row(6, D(1, 2), 10, 4), D(1, 3)),
        (staged_row(2, D(1, 3), 60, 50, extracted_at=dt.datetime(2024, 1, 3, 9, 0)), D(1, 3)),
        (staged_row(2, D(1, 3), 50, 43), D(1, 3)),
    ]
    staged = _golden_staged(spark, extra)
    one_pass = fact_incremental_replay(staged)
    dates = sorted({d for _, d, *_ in GOLDEN} | {d for _, d in extra})
    loaded = _sequential(spark, staged, scratch, dates)
    assert _rows(one_pass) == _rows(loaded)


def test_reload_is_idempotent(spark, scratch):
    staged = _golden_staged(spark)
    dates = sorted({d for _, d, *_ in GOLDEN})
    twice = [d for day in dates for d in (day, day)] + [D(1, 2)]
    loaded = _sequential(spark, staged, scratch, twice)
    assert _rows(loaded) == _rows(fact_incremental_replay(staged))


def test_plain_append_duplicates_a_rerun(spark, scratch):
    staged = _golden_staged(spark)
    dates = sorted({d for _, d, *_ in GOLDEN})
    store = TableStore(spark, scratch)
    batches = {d: staged.where(F.col("run_date") == F.lit(d)).drop("run_date") for d in dates}
    replay_fact_loads(store, lambda d: batches[d], dates + [dates[-1]], idempotent=False)
    fact = read_fact(store)
    dup = fact.groupBy("snapshot_id").count().where("count > 1")
    assert dup.count() == fact.where(F.col("date_id") == 20240201).select("snapshot_id").distinct().count()


def test_descriptions_settle_ties_but_stay_out_of_the_shuffle(spark):
    day = D(1, 1)
    rows = [staged_row(1, day, 10, 5, sku="b", primary_category_path="1/2"), staged_row(1, day, 10, 5, sku="a", primary_category_path="1/9"),
            *[staged_row(p, day, 10, 5, name="long name " * 2000) for p in range(2, 40)]]
    kept = one_row_per_snapshot(staged_frame(spark, rows))
    assert {r["product_id"]: r["primary_category_path"] for r in kept.collect()} == {1: "1/2", **dict.fromkeys(range(2, 40), "1/2/3")}
    assert "name" not in kept.columns
    shuffles = shuffles_of(fact_snapshot_full(staged_frame(spark, rows)))
    assert len(shuffles) == 1 and "hashpartitioning(product_id" in shuffles[0]  # the window needs no second one


def test_load_of_one_day_finds_the_counters_that_the_as_of_lookup_finds(spark):
    day = dt.date(2026, 3, 5)
    batch = daily_batch(staged_frame(spark, [staged_row(p, day, 100, 50 + p) for p in (1, 2, 3)]), day)
    history = spark.createDataFrame([(1, 20260301, 9), (1, 20260303, 7), (1, 20260303, 8), (2, 20260304, 5), (4, 20260304, 1)],
                                    "product_id bigint, date_id int, quantity_sold int")

    def found(lookup):
        return sorted(lookup(batch, history).select("product_id", "_prev", "previous_date_id").collect())

    assert found(previous_counter_of_day) == found(previous_counter_asof) == [(1, 8, 20260303), (2, 5, 20260304), (3, None, None)]


def test_large_tables_are_sorted_by_more_tasks_than_the_session_asks_for(spark, monkeypatch):
    rows = [staged_row(p, D(1, 1 + p % 3), 10, p) for p in range(60)]
    staged = staged_frame(spark, rows, [r["extracted_at"].date() for r in rows])
    few = _rows(fact_incremental_replay(staged))
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 5)
    for build in (fact_snapshot_full, fact_incremental_replay):
        assert "hashpartitioning(product_id" in (shuffle := shuffles_of(build(staged))[0]) and ", 12)" in shuffle
    assert _rows(fact_incremental_replay(staged)) == few
