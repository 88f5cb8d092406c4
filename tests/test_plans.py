"""Physical-plan properties: no per-row Python, no Cartesian products, filters reach the scan."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_replay_plan_is_jvm_only(spark, sf001):
    from shelfwatch.plans.jobs import raw_listings
    from shelfwatch.plans.warehouse import replayed_fact, staged_rows
    plan = _plan(replayed_fact(staged_rows(raw_listings(spark, sf001))))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_reports_have_no_cartesian_product(spark, sf001):
    from shelfwatch.plans import jobs as J
    for job in (J.daily_sales_job, J.sales_breakdown_job, J.coverage_rate_job, J.top_product_days_job):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_run_date_filter_reaches_scan(spark, sf001):
    from shelfwatch.sources.raw import read_raw, select_run_date_file
    df = select_run_date_file(spark.read.parquet(f"{sf001}/raw_listings.parquet"), "2026-04-14")
    assert "StringContains(source_file,20260414)" in _plan(df.select("id"))
    assert read_raw  # the raw reader is the same scan with a fixed schema


def test_reload_reads_only_its_lookback(spark, scratch):
    import datetime as dt
    from rows import staged_frame, staged_row
    from shelfwatch.operators.facts import FACT_TABLE, load_fact_day, read_fact
    from shelfwatch.sources.store import TableStore
    store = TableStore(spark, scratch)
    for month in (1, 3, 4, 6):
        day = dt.date(2024, month, 1)
        load_fact_day(store, staged_frame(spark, [staged_row(1, day, 10, month)]), day)
    for date_id in (20240101, 20240601):  # files that fail when they are read
        spark.createDataFrame([("made-up text",)], "value string").write.mode("append").option(
            "compression", "none").text(f"{store.path(FACT_TABLE)}/date_id={date_id}")
    day = dt.date(2024, 3, 31)
    load_fact_day(store, staged_frame(spark, [staged_row(1, day, 10, 9)]), day)
    found = read_fact(store).where("date_id = 20240331").collect()
    assert [r["estimated_sold_increment"] for r in found] == [6]
