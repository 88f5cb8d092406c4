"""The daily job: stage the day's file, refresh the dimensions, load the fact, check the result.

Each step is idempotent, so rerunning a date, or restarting after a stop in
the middle of a run, leaves the same tables:

* staging is replaced by a new committed version, and the rows it drops
  become the run date's partition of a quarantine table;
* the five data-driven dimensions are type-1 upserts of the day's reduced
  batch (re-applying the same batch changes nothing);
* the calendar is written once;
* the fact load replaces the day's partition;
* the 26 checks run after the load has committed, and a failure marks the run
  failed without rolling the tables back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.calendar import as_date, date_range
from shelfwatch.operators import dimensions as D
from shelfwatch.operators.facts import FACT_TABLE, LOAD_HOUR, load_fact_day, read_fact
from shelfwatch.operators.quality import DataQualityError, evaluate_checks
from shelfwatch.operators.staging import stage_products, staging_rejects
from shelfwatch.schemas import DELIVERY_ATTRIBUTES, FACT_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from shelfwatch.session import one_open_file_per_partition
from shelfwatch.sources.raw import select_run_date_file
from shelfwatch.sources.store import TableStore

STAGING_TABLE = "staging"
REJECTS_TABLE = "staging_rejects"
DIMENSION_KEYS = {
    "dim_product": ["product_id"],
    "dim_seller": ["seller_id"],
    "dim_brand": ["brand_id"],
    "dim_category": ["primary_category_path"],
    "dim_delivery": DELIVERY_ATTRIBUTES,
}
DIMENSION_BUILDERS = {
    "dim_product": D.dim_product,
    "dim_seller": D.dim_seller,
    "dim_brand": D.dim_brand,
    "dim_category": D.dim_category,
    "dim_delivery": D.dim_delivery,
}


def default_run_ts(run_date) -> dt.datetime:
    return dt.datetime.combine(as_date(run_date), dt.time(LOAD_HOUR))


def stage_run_date(store: TableStore, raw: DataFrame, run_date) -> DataFrame:
    """Replace the staging table with the run date's file, cleaned; returns the table read back."""
    return stage_run_date_counted(store, raw, run_date)[0]


def stage_run_date_counted(store: TableStore, raw: DataFrame, run_date) -> tuple[DataFrame, dict]:
    """As ``stage_run_date``, also returning row counts observed during the write.

    ``rows`` is the staged row count and ``off_date_rows`` the rows dated off
    the run date, which tell the fact load whether it needs its slower path.
    """
    day = as_date(run_date)
    obs = Observation(f"staging_{day:%Y%m%d}")
    staged = (stage_products(select_run_date_file(raw, day)).select(*STAGING_COLUMNS)
              .observe(obs, F.count(F.lit(1)).alias("rows"),
                       F.count(F.when(F.to_date("extracted_at") != F.lit(day), 1)).alias("off_date_rows")))
    table = store.replace(STAGING_TABLE, staged)
    return table, {k: int(v or 0) for k, v in obs.get.items()}


def store_rejects(store: TableStore, raw: DataFrame, run_date) -> None:
    """Keep the rows that staging drops from the run date's file, with their reason, as that date's partition."""
    day = as_date(run_date)
    store.replace_partition(REJECTS_TABLE, "run_date", day, staging_rejects(select_run_date_file(raw, day)))


def upsert_dimension(store: TableStore, name: str, staging: DataFrame, run_ts) -> DataFrame:
    """Reduce the day's staging to one row per key and merge it into the stored dimension."""
    batch = DIMENSION_BUILDERS[name](staging, run_ts)
    return store.upsert(name, batch, DIMENSION_KEYS[name])


def upsert_dimensions(store: TableStore, staging: DataFrame, run_ts) -> None:
    """Upsert the five dimensions concurrently: they are independent Spark jobs on small tables,
    so running them side by side fills the cluster instead of queueing one after another."""
    with ThreadPoolExecutor(max_workers=len(DIMENSION_KEYS)) as pool:
        for f in [pool.submit(upsert_dimension, store, n, staging, run_ts) for n in DIMENSION_KEYS]:
            f.result()


def warehouse_tables(store: TableStore) -> dict[str, DataFrame]:
    """The stored tables under the names the data-quality rules use."""
    spark = store.spark
    tables = {"staging": store.read(STAGING_TABLE) if store.exists(STAGING_TABLE)
              else spark.createDataFrame([], STAGING_SCHEMA)}
    for name in list(DIMENSION_KEYS) + ["dim_date"]:
        tables[name] = store.read(name)
    tables["fact"] = read_fact(store)
    return tables


def _load_day(spark: SparkSession, store: TableStore, raw: DataFrame, day: dt.date, run_ts,
              before_rewrite=lambda: None) -> dict:
    """Stage the day, then upsert the dimensions and load the fact side by side (both read only staging).

    ``before_rewrite`` is called before fact partitions of other days are written.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        rejects = pool.submit(store_rejects, store, raw, day)
        staging, counts = stage_run_date_counted(store, raw, day)
        rejects.result()
    if store.current_path("dim_date") is None:
        store.replace("dim_date", D.dim_date(spark, run_ts=run_ts))
    if counts["rows"] == 0:
        store.empty_partition(FACT_TABLE, "date_id", int(day.strftime("%Y%m%d")), FACT_SCHEMA)
        return {"fact_rows": 0, "units": 0}
    if counts["off_date_rows"]:
        before_rewrite()
    with ThreadPoolExecutor(max_workers=2) as pool:
        dims = pool.submit(upsert_dimensions, store, staging, run_ts)
        fact = pool.submit(load_fact_day, store, staging, day, True, regular=counts["off_date_rows"] == 0)
        dims.result()
        return fact.result()


def _failed_checks(tables: dict[str, DataFrame]) -> list[str]:
    return [r["rule"] for r in evaluate_checks(tables) if not r["passed"]]


def _tables_after_load(store: TableStore) -> dict[str, DataFrame] | None:
    """The stored tables as the load left them, or None before every dimension exists.

    The frames point at the committed versions (and the fact files listed now),
    so later loads do not change what these checks read.
    """
    if not all(store.current_path(n) is not None for n in DIMENSION_KEYS):
        return None
    return warehouse_tables(store)


def run_daily(spark: SparkSession, store: TableStore, raw: DataFrame, run_date, run_ts=None,
              raise_on_failure: bool = True) -> dict:
    """One daily run, which fails after its load when a check fails; returns the run date, fact rows loaded, their units and the failed-check count."""
    day = as_date(run_date)
    loaded = _load_day(spark, store, raw, day, run_ts or default_run_ts(day))
    tables = _tables_after_load(store)
    failed = _failed_checks(tables) if tables is not None else []
    if failed and raise_on_failure:
        raise DataQualityError(f"run {day}: {len(failed)} check(s) failed: {', '.join(sorted(failed))}")
    return {"run_date": day, "fact_rows": loaded["fact_rows"], "units": loaded["units"],
            "checks_failed": len(failed)}


def run_daily_range(spark: SparkSession, store: TableStore, raw: DataFrame, run_dates: Iterable) -> DataFrame:
    """Run the daily job for each date in order; one result row per run date.

    Each day's checks run in the background on the tables that day left while
    the next day loads. A load that writes fact partitions these checks read
    (a date loaded again, or rows dated off their day) waits for them.
    """
    results = []

    def finish_checks() -> None:
        for _, _, pending in results:
            if pending is not None:
                pending.result()

    with ThreadPoolExecutor(max_workers=2) as checks:
        for d in run_dates:
            day = as_date(d)
            if any(day == earlier for earlier, _, _ in results):
                finish_checks()
            loaded = _load_day(spark, store, raw, day, default_run_ts(day), finish_checks)
            tables = _tables_after_load(store)
            pending = checks.submit(_failed_checks, tables) if tables is not None else None
            results.append((day, loaded, pending))
        rows = [{"run_date": day, "fact_rows": loaded["fact_rows"], "units": loaded["units"],
                 "checks_failed": len(pending.result()) if pending is not None else 0}
                for day, loaded, pending in results]
    return spark.createDataFrame(rows, "run_date date, fact_rows bigint, units bigint, checks_failed int")


# -- replays that store tables -----------------------------------------------------------------

def replay_dim_product(store: TableStore, staged_for, run_dates: Iterable) -> DataFrame:
    """Maintain dim_product by one type-1 upsert per run date, in date order; returns the table.

    ``staged_for(run_date)`` gives the staged rows of that run date.
    """
    for d in run_dates:
        store.upsert("dim_product", D.dim_product(staged_for(d), default_run_ts(d)), ["product_id"])
    return store.read("dim_product")


def replay_fact_loads(store: TableStore, staged_for, run_dates: Iterable, idempotent: bool = True,
                      regular: bool = False) -> DataFrame:
    """Load the fact one run date at a time, in the given order (repeats allowed); returns the table.

    ``staged_for(run_date)`` gives the staged rows of that run date; ``regular``
    states that all of them are dated on their run date.
    """
    for d in run_dates:
        load_fact_day(store, staged_for(d), d, idempotent=idempotent, regular=regular)
    return read_fact(store)


def stage_runs_once(staged_by_run: DataFrame, path: str) -> DataFrame:
    """Store staged rows of many run dates partitioned by run date, so each day's load reads one partition."""
    with one_open_file_per_partition(staged_by_run.sparkSession):
        staged_by_run.write.mode("errorifexists").partitionBy("run_date").parquet(path)
    return staged_by_run.sparkSession.read.parquet(path)


def staged_reader(stored_runs: DataFrame):
    """``staged_for(run_date)`` over rows stored by ``stage_runs_once``."""
    return lambda d: stored_runs.where(F.col("run_date") == F.lit(as_date(d))).select(*STAGING_COLUMNS)


def store_tables(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Store a whole warehouse state, named as the data-quality rules name it, as the daily job would leave it."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        fact = pool.submit(store_fact, store, tables["fact"])
        for f in [pool.submit(store.replace, n, t) for n, t in tables.items() if n != "fact"] + [fact]:
            f.result()


def store_fact(store: TableStore, fact: DataFrame) -> None:
    """Write a whole fact (a backfill) into the stored table, partitioned by date id, in few files a date."""
    store.overwrite_partitions(FACT_TABLE, fact.hint("rebalance", "date_id"), ["date_id"])


