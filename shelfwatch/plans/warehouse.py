"""Warehouse states computed in one pass from staged rows.

Running the daily job for every run date in order leaves staging holding the
last day, dimensions that the last batch holding each key wrote, the full
calendar, and the fact of the incremental replay. ``replayed_warehouse``
derives those tables directly from staged rows with a handful of
aggregations and one window, which is how reports and checks read "the
warehouse after the daily runs" without running one job per day. The
day-by-day job itself is ``shelfwatch.plans.daily.run_daily``; tests check that
both agree.

Reports read ``stored_warehouse``: staging, dimensions and the fact are each
computed once and stored, so a report costs no more than its own query.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.calendar import as_date
from shelfwatch.operators import dimensions as D
from shelfwatch.operators.facts import fact_incremental_replay, fact_snapshot_full
from shelfwatch.operators.restatement import read_restated, restate
from shelfwatch.operators.staging import stage_products
from shelfwatch.schemas import FACT_COLUMNS, FACT_SCHEMA, STAGING_COLUMNS
from shelfwatch.session import fresh_dir
from shelfwatch.sources.raw import file_date, on_time_files, read_raw, unify_legacy
from shelfwatch.sources.store import TableStore

# Raw columns kept beside the staging columns so later steps can pick run dates.
FILE_COLUMNS = ("source_file", "landed_at")


def run_date_range(rows: DataFrame) -> tuple[dt.date, dt.date]:
    """The first and last date that the landed files of ``rows`` name."""
    return tuple(rows.select(file_date(F.col("source_file")).alias("d")).agg(F.min("d"), F.max("d")).first())


def staged_rows(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Staged rows of every raw row, with the landed file name and landing time kept."""
    return stage_products(raw, carry=FILE_COLUMNS, tasks=tasks)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a frame as Parquet and read it back: later steps read the stored rows, not its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_once(spark: SparkSession, raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Staged rows stored once under the checkpoint folder, for every later step of one job."""
    return materialize(staged_rows(raw, tasks), fresh_dir(spark, "staging"))


def by_run_date(staged: DataFrame, start=None, end=None) -> DataFrame:
    """Staged rows of every daily run in [start, end] (each bound optional), tagged with the run date that stages them.

    Late files (landed after their own date) are never staged, as in the daily job.
    """
    return on_time_files(staged, start, end)


def staged_by_run(raw: DataFrame, start=None, end=None) -> DataFrame:
    """``by_run_date`` straight from raw rows."""
    return by_run_date(staged_rows(raw), start, end)


def staged_by_run_with_legacy(staged: DataFrame, legacy: DataFrame, start=None,
                              legacy_end=None, end=None) -> DataFrame:
    """Staged rows of a backfill: legacy files for the early run dates, current files after.

    Legacy rows are converted to the raw schema first, then cleaned by the
    same staging rules; a legacy file belongs to the run date its name gives.
    """
    old = unify_legacy(legacy).withColumn("run_date", file_date(F.col("source_file")))
    old = old.where(F.col("run_date").isNotNull())
    if start is not None:
        old = old.where(F.col("run_date") >= F.lit(as_date(start)))
    if legacy_end is not None:
        old = old.where(F.col("run_date") <= F.lit(as_date(legacy_end)))
    old_staged = stage_products(old, carry=FILE_COLUMNS + ("run_date",))
    new_start = None if legacy_end is None else as_date(legacy_end) + dt.timedelta(days=1)
    return old_staged.unionByName(by_run_date(staged, new_start, end))


@dataclass
class Warehouse:
    """The tables of one warehouse state."""
    staging: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    dim_brand: DataFrame
    dim_category: DataFrame
    dim_delivery: DataFrame
    dim_date: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The tables under the names the data-quality rules use."""
        return {"staging": self.staging, "dim_product": self.dim_product, "dim_seller": self.dim_seller,
                "dim_brand": self.dim_brand, "dim_category": self.dim_category,
                "dim_delivery": self.dim_delivery, "dim_date": self.dim_date, "fact": self.fact}


def replayed_fact(staged: DataFrame, start=None, end=None) -> DataFrame:
    """The fact table after the daily incremental load of every run date in [start, end]."""
    return fact_incremental_replay(by_run_date(staged, start, end))


def replayed_warehouse(spark: SparkSession, staged: DataFrame, start=None,
                       end=None) -> Warehouse:
    """All tables as running the daily job for every date in [start, end] from empty tables leaves them."""
    runs = by_run_date(staged, start, end)
    last = runs.where(F.col("run_date") == F.lit(as_date(end) if end is not None else run_date_range(staged)[1])).select(*STAGING_COLUMNS)
    return Warehouse(
        staging=last,
        dim_product=D.replayed_dim_product(runs),
        dim_seller=D.replayed_dim_seller(runs),
        dim_brand=D.replayed_dim_brand(runs),
        dim_category=D.replayed_dim_category(runs),
        dim_delivery=D.replayed_dim_delivery(runs),
        dim_date=D.dim_date(spark),
        fact=fact_incremental_replay(runs),
    )


def full_warehouse(spark: SparkSession, staged: DataFrame, run_ts=D.DEFAULT_RUN_TS) -> Warehouse:
    """A first build over every staged row: dimensions from all staged days and the full fact."""
    return Warehouse(
        staging=staged.select(*STAGING_COLUMNS),
        dim_product=D.dim_product(staged, run_ts),
        dim_seller=D.dim_seller(staged, run_ts),
        dim_brand=D.dim_brand(staged, run_ts),
        dim_category=D.dim_category(staged, run_ts),
        dim_delivery=D.dim_delivery(staged, run_ts),
        dim_date=D.dim_date(spark, run_ts=run_ts),
        fact=fact_snapshot_full(staged, run_ts),
    )


def report_warehouse(spark: SparkSession, staged: DataFrame, start=None, end=None,
                     run_ts=D.DEFAULT_RUN_TS) -> Warehouse:
    """What dashboard reports read: the fact the daily loads leave, and dimensions over every staged row."""
    full = full_warehouse(spark, staged, run_ts)
    full.fact = replayed_fact(staged, start, end)
    return full


def _stored_dimension(build):
    """A dimension over every staged row, as a property of ``StoredWarehouse``."""
    return property(lambda self: self._stored(build.__name__, lambda: build(self.staging)), doc=build.__doc__)


class StoredWarehouse:
    """The tables of ``report_warehouse``, each built and stored when it is first asked for."""

    def __init__(self, spark: SparkSession, raw_path: str):
        self.spark = spark
        self.raw_path = raw_path
        self.store = TableStore(spark, fresh_dir(spark, "warehouse"))
        self.daily_state: TableStore | None = None
        self.restated: tuple | None = None
        self.restated_store: TableStore | None = None

    def _stored(self, name: str, build, schema=None, partition_by: tuple[str, ...] = ()) -> DataFrame:
        if self.store.current_path(name) is None:
            self.store.replace(name, build(), partition_by)
        return self.store.read(name, schema)

    @property
    def staging(self) -> DataFrame:
        """Staged rows of every landed file, with the file's name and landing time."""
        return self._stored("staging", lambda: staged_rows(read_raw(self.spark, self.raw_path)))

    @property
    def fact(self) -> DataFrame:
        """The fact that the daily loads leave, partitioned by date."""
        return self._stored("fact", lambda: replayed_fact(self.staging).hint("rebalance", "date_id"), FACT_SCHEMA,
                            ("date_id",)).select(*FACT_COLUMNS)

    @property
    def dim_date(self) -> DataFrame:
        """The calendar, which no data goes into."""
        return D.dim_date(self.spark, run_ts=D.DEFAULT_RUN_TS)

    dim_product = _stored_dimension(D.dim_product)
    dim_seller = _stored_dimension(D.dim_seller)
    dim_brand = _stored_dimension(D.dim_brand)
    dim_category = _stored_dimension(D.dim_category)
    dim_delivery = _stored_dimension(D.dim_delivery)


_warehouses: dict[tuple, StoredWarehouse] = {}


def stored_warehouse(spark: SparkSession, raw_path: str) -> StoredWarehouse:
    """The stored tables over the raw files at ``raw_path``.

    Reports of one session share them for as long as the files stay the same;
    a new or changed file starts new tables.
    """
    files = TableStore(spark, raw_path).listing(raw_path)
    key = (spark.sparkContext.applicationId, raw_path, files)
    if key not in _warehouses:
        _warehouses[key] = StoredWarehouse(spark, raw_path)
    return _warehouses[key]


def stored_restated_fact(spark: SparkSession, raw_path: str, resent_path: str) -> DataFrame:
    """The restated fact over the raw files and the files sent again later, stored when first asked for."""
    warehouse, folder = stored_warehouse(spark, raw_path), TableStore(spark, resent_path)
    files = folder.listing(resent_path)
    if warehouse.restated != files:
        store = TableStore(spark, fresh_dir(spark, "restated"))
        restate(store, warehouse.staging)
        restate(store, staged_rows(read_raw(spark, resent_path)))
        warehouse.restated, warehouse.restated_store = files, store
    return read_restated(warehouse.restated_store)


def write_warehouse(w: Warehouse, out_dir: str, skip: tuple[str, ...] = (), parallelism: int = 4) -> dict[str, str]:
    """Store the tables of a warehouse state as Parquet under ``out_dir``; the fact by date id.

    The tables are independent jobs, so they are written concurrently from a
    thread pool; each write commits on its own. ``skip`` names tables already
    stored elsewhere (such as the staging table a job wrote first).
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in w.tables() if name not in skip}

    def write(name: str) -> None:
        df = w.tables()[name]
        if name == "fact":
            # one writer per date where possible; AQE still splits a date that is too large
            writer = df.hint("rebalance", "date_id").write.mode("errorifexists").partitionBy("date_id")
        else:
            writer = df.write.mode("errorifexists")
        writer.parquet(paths[name])

    order = sorted(paths, key=lambda n: n != "fact")  # the largest table starts first
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for f in [pool.submit(write, n) for n in order]:
            f.result()
    return paths
