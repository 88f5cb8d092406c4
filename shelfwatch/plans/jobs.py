"""Entry points: one function per report or job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``raw_listings``, ``legacy_listings``, ``listing_pages``, ``category_edges``).
Every function reads those tables and returns a lazy DataFrame; jobs that
store tables write them under the session's checkpoint folder and return the
stored rows read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shelfwatch.functions.calendar import as_date, date_from_id, date_range
from shelfwatch.operators import approx as X
from shelfwatch.operators import audits as A
from shelfwatch.operators import dimensions as D
from shelfwatch.operators import quality as Q
from shelfwatch.operators import reports as R
from shelfwatch.operators import trends as N
from shelfwatch.operators.check_history import daily_check_failures
from shelfwatch.operators.dashboard import dashboard_charts
from shelfwatch.operators.facts import (
    FACT_TABLE, expected_stream_fact, fact_incremental_replay, fact_snapshot_full, has_off_date_rows,
    load_fact_day, read_fact,
)
from shelfwatch.operators.forecast import product_sales_forecast
from shelfwatch.operators.staging import brand_resolution_audit, stage_products, staging_rejects
from shelfwatch.plans.crawl import crawl_to_warehouse
from shelfwatch.plans.daily import (
    DIMENSION_KEYS, replay_dim_product, replay_fact_loads, run_daily_range, stage_run_date, stage_runs_once, staged_reader,
    store_fact, store_tables, warehouse_tables,
)
from shelfwatch.plans.warehouse import (
    by_run_date, replayed_warehouse, run_date_range, staged_by_run_with_legacy, staged_rows,
    stored_restated_fact, stored_warehouse,
)
from shelfwatch.schemas import CATEGORY_EDGES_SCHEMA, FACT_SCHEMA, LISTING_PAGES_SCHEMA
from shelfwatch.session import fresh_dir
from shelfwatch.sources import pages as P
from shelfwatch.sources.catalog import register_tables
from shelfwatch.sources.categories import CRAWL_ROOT, category_closure, category_leaves
from shelfwatch.sources.raw import file_date, partition_by_file_date, read_legacy, read_raw, unified_raw
from shelfwatch.sources.store import TableStore, sync_partitioned

log = logging.getLogger(__name__)


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, f"{data_dir.rstrip('/')}/raw_listings.parquet")


def _warehouse(spark, data_dir):
    """The stored tables that reports read."""
    return stored_warehouse(spark, f"{data_dir.rstrip('/')}/raw_listings.parquet")


def _staged(spark, data_dir):
    """Staged rows of every raw row, stored."""
    return _warehouse(spark, data_dir).staging


def _staged_direct(spark, data_dir):
    """Staged rows for a job with a single consumer of them: nothing is stored."""
    return staged_rows(raw_listings(spark, data_dir))


def _fact(spark, data_dir):
    """The stored fact that the daily loads leave."""
    return _warehouse(spark, data_dir).fact


# -- staging and dimensions (first build over all staged days) ----------------------------------

def stage_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listing row cleaned and typed into the 35-column staging layout."""
    return stage_products(raw_listings(spark, data_dir))


def dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension over all staged days."""
    return D.dim_product(_staged_direct(spark, data_dir))


def dim_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension over all staged days."""
    return D.dim_seller(_staged_direct(spark, data_dir))


def dim_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand dimension over all staged days."""
    return D.dim_brand(_staged_direct(spark, data_dir))


def dim_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension over all staged days."""
    return D.dim_category(_staged_direct(spark, data_dir))


def dim_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery junk dimension over all staged days."""
    return D.dim_delivery(_staged_direct(spark, data_dir))


# -- facts ---------------------------------------------------------------------------------------

def fact_snapshot_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build of the snapshot fact from every staged day."""
    return fact_snapshot_full(_staged_direct(spark, data_dir))


def fact_snapshot_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run date's rows appended to the stored fact, in date order, after a look at 30 days of it."""
    return _append_days(spark, _stored_runs(spark, data_dir), "fact-daily")


def expected_stream_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the file-by-file stream must have stored once every raw file has arrived."""
    return expected_stream_fact(_staged_direct(spark, data_dir))


# -- reports over the fact the daily loads leave ------------------------------------------------

def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per calendar date: the flagship trend."""
    w = _warehouse(spark, data_dir)
    return R.daily_sales(w.fact, w.dim_date)


def top_product_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.top_product_days(w.fact, w.dim_date, w.dim_product)


def sales_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.sales_breakdown(w.fact, w.dim_date, w.dim_category, w.dim_brand, w.dim_seller)


def observed_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.observed_products(_fact(spark, data_dir))


def weighted_avg_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.weighted_avg_price_by_category(w.fact, w.dim_date, w.dim_category)


def _day_report(report, spark, data_dir, day):
    """A report on one day of the stored fact (the last landed day if none is given), which reads that day's partition."""
    return report(_fact(spark, data_dir), day or run_date_range(raw_listings(spark, data_dir))[1])


def revenue_on_day_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return _day_report(R.revenue_on_day, spark, data_dir, day)


def units_on_day_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return _day_report(R.units_on_day, spark, data_dir, day)


# The layer that each stored table is found under in SQL.
LAYERS = {"staging": "staging", FACT_TABLE: "marts", "dim_date": "marts", **dict.fromkeys(DIMENSION_KEYS, "marts")}


def dashboard_refresh_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Every chart of the sales dashboard, read from the stored tables by their names in SQL."""
    register_tables(_daily_state(spark, data_dir), LAYERS)
    tables = [spark.table(f"marts.{t}") for t in (FACT_TABLE, "dim_date", "dim_brand", "dim_seller")]
    return dashboard_charts(*tables, day or run_date_range(raw_listings(spark, data_dir))[1])


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.top_products(w.fact, w.dim_product)


def top_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.top_brands(w.fact, w.dim_brand)


def top_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.top_sellers(w.fact, w.dim_seller)


def top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.top_categories(w.fact, w.dim_category)


def verified_revenue_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.verified_revenue_share(_fact(spark, data_dir))


def active_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.active_products(_fact(spark, data_dir))


def weekday_sales_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.weekday_sales_profile(w.fact, w.dim_date)


def delivery_mix_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.delivery_mix_revenue(w.fact, w.dim_delivery)


def seller_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.seller_daily_sales(w.fact, w.dim_seller)


def brand_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and selling products per brand name and date."""
    w = _warehouse(spark, data_dir)
    return R.brand_daily_sales(w.fact, w.dim_brand, w.dim_date)


def star_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.star_join(w.fact, w.dim_product, w.dim_seller, w.dim_brand, w.dim_category, w.dim_delivery,
                       w.dim_date)


def daily_sales_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.daily_sales_dataset(w.fact, w.dim_product, w.dim_seller, w.dim_brand, w.dim_category, w.dim_date)


def product_detail_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return R.product_detail_dataset(w.fact, w.dim_product, w.dim_brand, w.dim_seller, w.dim_category)


# -- jobs that store tables ----------------------------------------------------------------------

def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, fresh_dir(spark, purpose))


def staging_for_run_date_job(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Replace the staging table with the run date's file as it stood at run time."""
    raw = raw_listings(spark, data_dir)
    return stage_run_date(_store(spark, "staging"), raw, run_date or run_date_range(raw)[1])


def _stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of every run date, stored once partitioned by run date."""
    return stage_runs_once(by_run_date(_staged_direct(spark, data_dir)), fresh_dir(spark, "staged-runs"))


def _append_days(spark: SparkSession, stored_runs: DataFrame, purpose: str) -> DataFrame:
    """The fact after appending each run date's staged rows to an empty table, in date order."""
    dates = [r[0] for r in stored_runs.select("run_date").distinct().orderBy("run_date").collect()]
    return replay_fact_loads(_store(spark, purpose), staged_reader(stored_runs), dates, idempotent=False,
                             regular=not has_off_date_rows(stored_runs))


def dim_product_upsert_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain dim_product by daily type-1 upserts over every run date, in order."""
    stored = _stored_runs(spark, data_dir)
    return replay_dim_product(_store(spark, "dim-product-replay"), staged_reader(stored),
                              date_range(*run_date_range(raw_listings(spark, data_dir))))


def fact_load_idempotent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run date loaded twice in a row, then one early date again: each snapshot stays once."""
    stored = _stored_runs(spark, data_dir)
    dates = [d for day in date_range(*run_date_range(raw_listings(spark, data_dir))) for d in (day, day)]
    dates.append(dt.date(2026, 3, 10))
    return replay_fact_loads(_store(spark, "fact-idempotent"), staged_reader(stored), dates, idempotent=True,
                             regular=not has_off_date_rows(stored))


# From this run date on the fact has a new model: the date that the increment is measured against
# is added, the discount is dropped and the counter is wider.
NEW_MODEL_FROM = dt.date(2026, 4, 8)
NEW_FACT_MODEL = StructType([StructField("quantity_sold", LongType()) if f.name == "quantity_sold" else f
                             for f in FACT_SCHEMA.fields if f.name != "discount"]
                            + [StructField("previous_date_id", IntegerType())])


def fact_model_change_job(spark: SparkSession, data_dir: str, changed=NEW_MODEL_FROM, reloaded=dt.date(2026, 3, 10)) -> DataFrame:
    """The daily loads across a change of the fact's model; at the end an old date is loaded again by the new one."""
    stored = _stored_runs(spark, data_dir)
    store, staged_for = _store(spark, "fact-model"), staged_reader(stored)
    before = stored.where(F.col("run_date") < F.lit(changed))
    sync_partitioned(store, FACT_TABLE, FACT_SCHEMA, ["date_id"])
    store_fact(store, fact_incremental_replay(before))
    dates = [r[0] for r in stored.where(F.col("run_date") >= F.lit(changed)).select("run_date").distinct().collect()]
    regular = not has_off_date_rows(stored)
    for day in [*sorted(dates), reloaded]:
        load_fact_day(store, staged_for(day), day, regular=regular, model=NEW_FACT_MODEL)
    return store.read_partitioned(FACT_TABLE, NEW_FACT_MODEL).select(*NEW_FACT_MODEL.names)


def fact_append_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed fact stored, then the last run date appended once more with no key check."""
    stored = _stored_runs(spark, data_dir)
    store = _store(spark, "fact-append")
    store_fact(store, fact_incremental_replay(stored))
    return replay_fact_loads(store, staged_reader(stored),
                             [run_date_range(raw_listings(spark, data_dir))[1]], idempotent=False,
                             regular=not has_off_date_rows(stored))


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job for every run date in order, from empty tables; one result row per date.

    Raw files are first laid out by the date they name, as a landing zone
    keeps them, so each day's job reads its own file only.
    """
    raw = partition_by_file_date(raw_listings(spark, data_dir), fresh_dir(spark, "raw-by-date"))
    return run_daily_range(spark, _store(spark, "daily"), raw, date_range(*run_date_range(raw_listings(spark, data_dir))))


def raw_listings_unified_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy raw files under the one fixed raw schema."""
    legacy = read_legacy(spark, f"{data_dir.rstrip('/')}/legacy_listings.parquet")
    return unified_raw(raw_listings(spark, data_dir), legacy)


def backfill_legacy_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy days loaded into the fact before the current days, in date order."""
    raw = raw_listings(spark, data_dir)
    legacy = read_legacy(spark, f"{data_dir.rstrip('/')}/legacy_listings.parquet")
    last_legacy = run_date_range(raw)[0] - dt.timedelta(days=1)
    runs = staged_by_run_with_legacy(_staged_direct(spark, data_dir), legacy, legacy_end=last_legacy)
    return _append_days(spark, stage_runs_once(runs, fresh_dir(spark, "staged-backfill")), "fact-backfill")


# -- the restated fact and trends over it ----------------------------------------------------------

def resent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, f"{data_dir.rstrip('/')}/resent_listings.parquet")


def _restated(spark, data_dir):
    folder = data_dir.rstrip("/")
    return stored_restated_fact(spark, f"{folder}/raw_listings.parquet", f"{folder}/resent_listings.parquet")


def _product_categories(spark, data_dir):
    resent = staged_rows(resent_listings(spark, data_dir))
    return N.product_categories(_staged(spark, data_dir).unionByName(resent))


def restate_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact after late and re-sent files: the last landed row of each product and date."""
    return _restated(spark, data_dir)


def smoothed_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.smoothed_daily_sales(_restated(spark, data_dir))


def discount_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.discount_response(_restated(spark, data_dir))


def price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.price_index(_restated(spark, data_dir), _product_categories(spark, data_dir))


def revenue_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.revenue_change_drivers(_restated(spark, data_dir), _product_categories(spark, data_dir))


# -- quality checks on the warehouse the daily runs leave ----------------------------------------

def _store_daily_state(spark, data_dir, purpose) -> TableStore:
    """A new store holding the tables that the daily runs leave."""
    store = _store(spark, purpose)
    store_tables(store, replayed_warehouse(spark, _staged(spark, data_dir)).tables() | {"fact": _fact(spark, data_dir)})
    return store


def _daily_state(spark, data_dir) -> TableStore:
    """The stored tables that the daily runs leave, shared by the jobs that only read them."""
    w = _warehouse(spark, data_dir)
    if w.daily_state is None:
        w.daily_state = _store_daily_state(spark, data_dir, "daily-state")
    return w.daily_state


def _check_tables(spark, data_dir) -> dict:
    """The stored tables that the daily runs leave: rules are checked after the load has committed."""
    return warehouse_tables(_daily_state(spark, data_dir))


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_null(_check_tables(spark, data_dir))


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique(_check_tables(spark, data_dir))


def check_relationship_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_relationship(_check_tables(spark, data_dir))


def daily_check_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules that fail after the daily run of each date, as ``daily_run_job`` counts them."""
    return daily_check_failures(by_run_date(_staged(spark, data_dir)), _warehouse(spark, data_dir).dim_date,
                                *run_date_range(raw_listings(spark, data_dir)))


def run_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.run_checks(_check_tables(spark, data_dir))


# -- audits ----------------------------------------------------------------------------------------

def staging_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that staging drops, written to a quarantine table with their reason; returns the table read back."""
    return _store(spark, "quarantine").replace("staging_rejects", staging_rejects(raw_listings(spark, data_dir)))


def brand_resolution_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_resolution_audit(raw_listings(spark, data_dir))


def raw_duplicate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.raw_duplicate_audit(raw_listings(spark, data_dir))


def late_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_file_report(raw_listings(spark, data_dir))


def brand_name_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.brand_name_conflicts(_staged_direct(spark, data_dir))


def counter_drop_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.counter_drop_events(fact_snapshot_full(_staged_direct(spark, data_dir)))


def competing_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.competing_offers(_staged(spark, data_dir))


def price_change_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_change_events(fact_snapshot_full(_staged_direct(spark, data_dir)))


def consecutive_day_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.consecutive_day_delta(fact_snapshot_full(_staged_direct(spark, data_dir)))


def new_and_lost_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_and_lost_products(_fact(spark, data_dir))


def fact_product_daily_job(spark: SparkSession, data_dir: str, end_date=None) -> DataFrame:
    return A.fact_product_daily(_fact(spark, data_dir), end_date or run_date_range(raw_listings(spark, data_dir))[1])


def coverage_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = replayed_warehouse(spark, _staged(spark, data_dir))
    return A.coverage_rate(R.observed_products(_fact(spark, data_dir)), w.dim_product)


def daily_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w, fact = replayed_warehouse(spark, _staged(spark, data_dir)), _fact(spark, data_dir)
    coverage = A.coverage_rate(R.observed_products(fact), w.dim_product)
    return A.daily_alerts(coverage, R.daily_sales(fact, w.dim_date))


def category_sales_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    closure = category_closure(_edges(spark, data_dir))
    return R.category_sales_rollup(w.fact, w.dim_category, closure)


def approx_observed_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_observed_products(_fact(spark, data_dir))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_price_quantiles(_fact(spark, data_dir))


def approx_top_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_top_sellers(_fact(spark, data_dir))


def product_sales_forecast_job(spark: SparkSession, data_dir: str, end_date=None) -> DataFrame:
    return product_sales_forecast(_fact(spark, data_dir), end_date or run_date_range(raw_listings(spark, data_dir))[1])


# -- crawl ingest ----------------------------------------------------------------------------------

def _edges(spark, data_dir):
    return spark.read.schema(CATEGORY_EDGES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/category_edges.parquet")


def _pages(spark, data_dir):
    return spark.read.schema(LISTING_PAGES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/listing_pages.parquet")


def category_leaves_job(spark: SparkSession, data_dir: str, root: int = CRAWL_ROOT) -> DataFrame:
    return category_leaves(_edges(spark, data_dir), root)


def category_closure_job(spark: SparkSession, data_dir: str, root: int = CRAWL_ROOT) -> DataFrame:
    return category_closure(_edges(spark, data_dir), root)


def listing_page_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.listing_page_products(_pages(spark, data_dir))


def crawl_day_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.crawl_day_products(_pages(spark, data_dir), _edges(spark, data_dir))


def land_raw_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land listing pages as raw daily data partitioned by crawl date; returns it read back."""
    path = fresh_dir(spark, "raw-landing")
    pages, edges = _pages(spark, data_dir), _edges(spark, data_dir)
    P.write_raw_snapshot(P.raw_snapshot_rows(pages, edges), path)
    landed = P.read_raw_snapshot(spark, path)
    log.info("landed raw snapshot: %s", P.landing_counts(pages, edges, landed))
    return landed


def crawl_to_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job from crawled pages to checked tables, on top of the raw files' days; returns the fact rows it loaded."""
    store = _store_daily_state(spark, data_dir, "crawl")
    dates = crawl_to_warehouse(spark, store, _pages(spark, data_dir), _edges(spark, data_dir))
    day = date_from_id(F.col("date_id"))
    return (read_fact(store).where(F.col("date_id").isin([int(f"{d:%Y%m%d}") for d in dates]))
            .select("product_id", day.alias("full_date"), "seller_id", "brand_id", "price", "quantity_sold",
                    "estimated_sold_increment"))


def missing_product_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known products that each crawl lacks, with the reason."""
    pages, edges = _pages(spark, data_dir), _edges(spark, data_dir)
    columns = ["id", "extracted_at", "primary_category_path"]
    rows = raw_listings(spark, data_dir).select(*columns).unionByName(P.raw_snapshot_rows(pages, edges).select(*columns))
    return A.missing_product_causes(A.seen_products(rows), pages, category_leaves(edges))


def crawl_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.crawl_audit(_pages(spark, data_dir))
