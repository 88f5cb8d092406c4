"""Builders of small input rows for tests."""

from __future__ import annotations

import datetime as dt

from shelfwatch.schemas import RAW_SCHEMA, STAGING_SCHEMA


def raw_frame(spark, rows: list[dict]):
    """Raw listing rows; columns not given are NULL."""
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)


def staged_row(product_id: int, day: dt.date, price: int, counter: int, **over) -> dict:
    """One staged row with plain defaults, dated at midnight of ``day``."""
    row = {f.name: None for f in STAGING_SCHEMA.fields}
    row.update(product_id=product_id, seller_id=1, brand_id=-1, price=price, original_price=price, discount=0,
               discount_rate=0.0, rating_average=0.0, review_count=0, quantity_sold=counter,
               sku="unknown", name=f"p{product_id}", url_key="unknown", url_path="unknown",
               thumbnail_url="unknown", origin="unknown", seller_name="s1", brand_name="unknown",
               primary_category_path="1/2/3", primary_category_name="c", order_route="unknown",
               freeship_campaign="none", fastest_delivery_time="unknown",
               extracted_at=dt.datetime(day.year, day.month, day.day))
    for flag in ["is_high_price_penalty", "is_top_brand", "is_verified", "is_authentic", "is_hero", "imported",
                 "shippable", "is_from_official_store", "is_express_delivery", "is_nextday_delivery",
                 "is_normal_delivery"]:
        row[flag] = False
    row.update(over)
    return row


def staged_frame(spark, rows: list[dict], run_dates: list | None = None):
    """Staged rows; with ``run_dates`` a run_date column is added (one per row)."""
    names = [f.name for f in STAGING_SCHEMA.fields]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], STAGING_SCHEMA)
    if run_dates is None:
        return df
    from pyspark.sql import types as T
    schema = T.StructType(STAGING_SCHEMA.fields + [T.StructField("run_date", T.DateType())])
    return spark.createDataFrame([tuple(r[n] for n in names) + (d,) for r, d in zip(rows, run_dates)], schema)
