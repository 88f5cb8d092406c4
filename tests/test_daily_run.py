"""The one-pass warehouse state equals what running the daily job day by day leaves."""

from __future__ import annotations

import datetime as dt

from shelfwatch.operators.quality import evaluate_checks
from shelfwatch.plans.daily import run_daily_range, warehouse_tables
from shelfwatch.plans.warehouse import replayed_warehouse, stage_once
from shelfwatch.sources.raw import partition_by_file_date, read_raw
from shelfwatch.sources.store import TableStore

START, END = dt.date(2026, 3, 1), dt.date(2026, 3, 8)


def _rows(df, drop=()):
    cols = sorted(c for c in df.columns if c not in drop)
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_replayed_warehouse_equals_daily_runs(spark, sf0001, scratch):
    raw = read_raw(spark, f"{sf0001}/raw_listings.parquet")
    store = TableStore(spark, f"{scratch}/warehouse")
    dates = [START + dt.timedelta(days=i) for i in range((END - START).days + 1)]
    result = run_daily_range(spark, store, partition_by_file_date(raw, f"{scratch}/raw"), dates).collect()
    assert [r.run_date for r in result] == dates
    stored = warehouse_tables(store)
    one_pass = replayed_warehouse(spark, stage_once(spark, raw), START, END).tables()
    for name in stored:
        drop = ("updated_at",) if name == "dim_date" else ()
        assert _rows(stored[name], drop) == _rows(one_pass[name], drop), name
    assert sorted(map(tuple, evaluate_checks(stored))) == sorted(map(tuple, evaluate_checks(one_pass)))
    assert result[-1].checks_failed == sum(1 for r in evaluate_checks(stored) if not r.passed)
