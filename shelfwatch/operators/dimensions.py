"""The six dimensions of the star schema, built from staged rows.

Each dimension is one aggregation keyed on its natural key. Attributes come
from a single staged row per key, the latest snapshot (then the lowest
product id), picked with ``max_by`` so the choice is deterministic and the
aggregation combines partially on the map side before the shuffle. A hot key
(the marketplace's own seller, the 'unknown' brand) therefore costs one
partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.calendar import CALENDAR_END, CALENDAR_START, as_date, as_timestamp, date_id_of
from shelfwatch.functions.cleaning import path_levels
from shelfwatch.functions.keys import category_key, delivery_key
from shelfwatch.schemas import (
    DELIVERY_ATTRIBUTES, DIM_BRAND_COLUMNS, DIM_CATEGORY_COLUMNS, DIM_DATE_COLUMNS,
    DIM_DELIVERY_COLUMNS, DIM_PRODUCT_COLUMNS, DIM_SELLER_COLUMNS,
)

DEFAULT_RUN_TS = dt.datetime(2026, 4, 15, 6, 0, 0)

PRODUCT_ATTRIBUTES = ["sku", "name", "url_key", "url_path", "thumbnail_url", "imported", "origin",
                      "shippable"]
SELLER_ATTRIBUTES = ["seller_name", "is_from_official_store"]
BRAND_ATTRIBUTES = ["brand_name"]


def latest_first() -> list[Column]:
    """Preference order of staged rows: latest snapshot, then the lowest product id."""
    return [F.col("extracted_at"), -F.col("product_id")]


def pick_latest(staged: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                order: Sequence[Column] | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key, all ``attrs`` taken from the single most preferred row.

    ``order`` lists the preference, most significant first (default: latest
    snapshot, then lowest product id). ``extra`` adds more aggregates.
    """
    order = list(order) if order is not None else latest_first()
    # rows still tied keep the greatest attribute values, so the pick never depends on task order
    order = order + [F.col(a) for a in attrs]
    picked = F.max_by(F.struct(*[F.col(a) for a in attrs]), F.struct(*order)).alias("_row")
    grouped = staged.groupBy(*keys).agg(picked, *extra)
    return grouped.select(*keys, *[F.col(f"_row.{a}").alias(a) for a in attrs],
                          *[F.col(c) for c in grouped.columns if c not in set(keys) | {"_row"}])


def _stamp(df: DataFrame, run_ts) -> DataFrame:
    return df.withColumn("updated_at", F.lit(as_timestamp(run_ts)).cast("timestamp_ntz"))


def dim_product(staged: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Product dimension: one row per product with attributes of its latest snapshot."""
    return _stamp(pick_latest(staged, ["product_id"], PRODUCT_ATTRIBUTES), run_ts).select(*DIM_PRODUCT_COLUMNS)


def dim_seller(staged: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Seller dimension: one row per seller with name and official-store flag."""
    return _stamp(pick_latest(staged, ["seller_id"], SELLER_ATTRIBUTES), run_ts).select(*DIM_SELLER_COLUMNS)


def dim_brand(staged: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Brand dimension: one row per resolved brand id, synthetic and -1 included; never merged by name."""
    return _stamp(pick_latest(staged, ["brand_id"], BRAND_ATTRIBUTES), run_ts).select(*DIM_BRAND_COLUMNS)


def category_attributes(df: DataFrame) -> DataFrame:
    """Hashed key and the first four path levels of a frame keyed by category path."""
    levels = path_levels(F.col("primary_category_path"))
    return df.select(category_key(F.col("primary_category_path")).alias("category_id"), "*",
                     *[lv.alias(f"category_level_{i + 1}") for i, lv in enumerate(levels)])


def dim_category(staged: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Category dimension: one row per category path, 'unknown' included."""
    picked = pick_latest(staged, ["primary_category_path"], ["primary_category_name"])
    return _stamp(category_attributes(picked), run_ts).select(*DIM_CATEGORY_COLUMNS)


def delivery_attributes(df: DataFrame) -> DataFrame:
    """Hashed key of each delivery combination of a frame holding the six delivery attributes."""
    key = delivery_key(*[F.col(c) for c in ["order_route", "freeship_campaign", "fastest_delivery_time",
                                            "is_express_delivery", "is_nextday_delivery",
                                            "is_normal_delivery"]])
    return df.select(key.alias("delivery_id"), "*")


def dim_delivery(staged: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Delivery junk dimension: distinct combinations of three flags and three texts, with a hashed key.

    Two combinations whose texts run together the same way share a key; both rows stay.
    """
    combos = staged.select(*DELIVERY_ATTRIBUTES).distinct()
    return _stamp(delivery_attributes(combos), run_ts).select(*DIM_DELIVERY_COLUMNS)


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Inclusive calendar with id, parts, English weekday and month names, and a weekend flag."""
    s, e = as_date(start), as_date(end)
    days = spark.range((e - s).days + 1).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("full_date"))
    d = F.col("full_date")
    out = days.select(
        date_id_of(d).alias("date_id"), d,
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_of_week"), F.date_format(d, "MMMM").alias("month_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
    return _stamp(out, run_ts).select(*DIM_DATE_COLUMNS)


# -- dimensions as daily type-1 upserts leave them ------------------------------------------

def _replayed(staged_by_run: DataFrame, keys: Sequence[str], attrs: Sequence[str],
              load_hour: int) -> DataFrame:
    """Per key, the row the last run date's batch wrote, stamped with that run's load time.

    Equivalent to upserting each run date's reduced batch in date order: the
    last batch holding a key overwrites all earlier ones.
    """
    order = [F.col("run_date")] + latest_first()
    picked = pick_latest(staged_by_run, keys, attrs, order=order,
                         extra=[F.max("run_date").alias("_last_run")])
    stamp = F.make_timestamp_ntz(F.year("_last_run"), F.month("_last_run"), F.dayofmonth("_last_run"),
                                 F.lit(load_hour), F.lit(0), F.lit(0))
    return picked.withColumn("updated_at", stamp).drop("_last_run")


def replayed_dim_product(staged_by_run: DataFrame, load_hour: int = 6) -> DataFrame:
    return _replayed(staged_by_run, ["product_id"], PRODUCT_ATTRIBUTES, load_hour).select(*DIM_PRODUCT_COLUMNS)


def replayed_dim_seller(staged_by_run: DataFrame, load_hour: int = 6) -> DataFrame:
    return _replayed(staged_by_run, ["seller_id"], SELLER_ATTRIBUTES, load_hour).select(*DIM_SELLER_COLUMNS)


def replayed_dim_brand(staged_by_run: DataFrame, load_hour: int = 6) -> DataFrame:
    return _replayed(staged_by_run, ["brand_id"], BRAND_ATTRIBUTES, load_hour).select(*DIM_BRAND_COLUMNS)


def replayed_dim_category(staged_by_run: DataFrame, load_hour: int = 6) -> DataFrame:
    picked = _replayed(staged_by_run, ["primary_category_path"], ["primary_category_name"], load_hour)
    return category_attributes(picked).select(*DIM_CATEGORY_COLUMNS)


def replayed_dim_delivery(staged_by_run: DataFrame, load_hour: int = 6) -> DataFrame:
    combos = staged_by_run.groupBy(*DELIVERY_ATTRIBUTES).agg(F.max("run_date").alias("_last_run"))
    stamp = F.make_timestamp_ntz(F.year("_last_run"), F.month("_last_run"), F.dayofmonth("_last_run"),
                                 F.lit(load_hour), F.lit(0), F.lit(0))
    return delivery_attributes(combos.withColumn("updated_at", stamp)).select(*DIM_DELIVERY_COLUMNS)
