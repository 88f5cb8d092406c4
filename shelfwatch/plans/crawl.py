"""From crawled listing pages to checked tables: the whole daily job as one resumable run.

For every crawl date the job lands the raw data, stages it, refreshes the
dimensions, loads the fact and runs the checks. Each finished step is recorded
beside the tables. A run that was stopped goes on after the last finished step,
and since every step replaces what it wrote before, the tables end up the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.calendar import as_date, yyyymmdd
from shelfwatch.operators.facts import load_fact_day
from shelfwatch.operators.quality import evaluate_checks
from shelfwatch.operators.staging import stage_products
from shelfwatch.plans.daily import STAGING_TABLE, default_run_ts, upsert_dimensions, warehouse_tables
from shelfwatch.schemas import STAGING_COLUMNS
from shelfwatch.sources.pages import raw_snapshot_rows, read_raw_snapshot, write_raw_snapshot
from shelfwatch.sources.store import TableStore

RAW_TABLE = "raw_crawl"
STEPS_TABLE = "finished_steps"
RUNS_TABLE = "run_results"
STEPS_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("run_date", T.DateType())])
RUNS_SCHEMA = T.StructType([T.StructField("failed_rules", T.ArrayType(T.StringType())), T.StructField("passed", T.BooleanType()),
                            T.StructField("run_date", T.DateType())])


def finished_steps(store: TableStore) -> set[tuple[dt.date, str]]:
    """The recorded steps, as (run date, step)."""
    return {(r["run_date"], r["step"]) for r in store.read_partitioned(STEPS_TABLE, STEPS_SCHEMA).collect()}


def _record(store: TableStore, day: dt.date, step: str) -> None:
    row = store.spark.createDataFrame([(step, day)], STEPS_SCHEMA).coalesce(1)
    store.append(STEPS_TABLE, row, ["run_date"])


def land_crawl_dates(store: TableStore, pages: DataFrame, edges: DataFrame) -> list[dt.date]:
    """Write every crawl date's raw rows, one partition per date; returns the dates in order."""
    path = store.path(RAW_TABLE)
    write_raw_snapshot(raw_snapshot_rows(pages, edges), path)
    dates = read_raw_snapshot(store.spark, path).select(F.to_date("extracted_at", "yyyyMMdd")).distinct().collect()
    return sorted(r[0] for r in dates)


def _stage(store: TableStore, day: dt.date) -> None:
    raw = read_raw_snapshot(store.spark, store.path(RAW_TABLE)).where(F.col("extracted_at") == yyyymmdd(day))
    store.replace(STAGING_TABLE, stage_products(raw).select(*STAGING_COLUMNS))


def _check(store: TableStore, day: dt.date) -> None:
    """Run the checks on the stored tables and mark the run as passed or failed; the tables stay as loaded."""
    failed = sorted(r["rule"] for r in evaluate_checks(warehouse_tables(store)) if not r["passed"])
    result = store.spark.createDataFrame([(failed, not failed)], "failed_rules array<string>, passed boolean")
    store.replace_partition(RUNS_TABLE, "run_date", day, result.coalesce(1))


STEPS = {
    "stage": _stage,
    "dimensions": lambda store, day: upsert_dimensions(store, store.read(STAGING_TABLE), default_run_ts(day)),
    "fact": lambda store, day: load_fact_day(store, store.read(STAGING_TABLE), day),
    "checks": _check,
}


def run_crawl_date(store: TableStore, run_date, done: set[tuple[dt.date, str]] = frozenset()) -> None:
    """Take one landed crawl date through all steps that aren't in ``done``."""
    day = as_date(run_date)
    for name, step in STEPS.items():
        if (day, name) not in done:
            step(store, day)
            _record(store, day, name)


def crawl_to_warehouse(spark: SparkSession, store: TableStore, pages: DataFrame, edges: DataFrame) -> list[dt.date]:
    """Load every crawl date of the pages into the warehouse in ``store``; returns the dates.

    Called again after a stop, it skips the steps that were finished.
    """
    done = finished_steps(store)
    dates = sorted(day for day, step in done if step == "land")
    if not dates:
        dates = land_crawl_dates(store, pages, edges)
        for day in dates:
            _record(store, day, "land")
    for day in dates:
        run_crawl_date(store, day, done)
    return dates


def run_results(store: TableStore) -> DataFrame:
    """Whether each crawl date's run passed its checks, and the rules that failed."""
    return store.read_partitioned(RUNS_TABLE, RUNS_SCHEMA).select("run_date", "passed", "failed_rules")
