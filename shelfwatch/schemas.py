"""Fixed schemas of the warehouse layers.

Raw files are read under one fixed schema, matched by column name, so a
column a file lacks reads as NULL and every later step sees the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 51 columns of a landed daily listing file, in landed order.
RAW_FIELDS = [
    ("id", _L), ("sku", _S), ("name", _S), ("url_key", _S), ("url_path", _S),
    ("availability", _L), ("seller_id", _L), ("seller_name", _S), ("price", _L),
    ("original_price", _L), ("badges_new", _S), ("badges_v3", _S), ("discount", _L),
    ("discount_rate", _L), ("rating_average", _D), ("review_count", _L),
    ("category_ids", _S), ("primary_category_path", _S), ("primary_category_name", _S),
    ("thumbnail_url", _S), ("thumbnail_width", _L), ("thumbnail_height", _L),
    ("productset_id", _L), ("seller_product_id", _L), ("seller_product_sku", _S),
    ("master_product_sku", _S), ("video_url", _S), ("shippable", _B),
    ("is_gift_available", _B), ("fastest_delivery_time", _S), ("order_route", _S),
    ("is_express_delivery", _B), ("is_nextday_delivery", _B),
    ("is_from_official_store", _B), ("is_authentic", _L), ("is_verified", _L),
    ("is_hero", _L), ("freeship_campaign", _S), ("impression_info", _S),
    ("visible_impression_info", _S), ("layout_type", _S), ("is_high_price_penalty", _B),
    ("is_top_brand", _B), ("quantity_sold", _S), ("brand_id", _D), ("brand_name", _S),
    ("origin", _S), ("imported", _S), ("extracted_at", _S), ("source_file", _S),
    ("landed_at", _TS),
]
RAW_SCHEMA = _struct(RAW_FIELDS)
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# The 24 columns written by the older crawler, with their drifted types.
LEGACY_FIELDS = [
    ("id", _L), ("sku", _S), ("name", _S), ("url_key", _S), ("seller_id", _D),
    ("seller_name", _S), ("price", _D), ("original_price", _D), ("discount", _D),
    ("discount_rate", _D), ("rating_average", _D), ("review_count", _L),
    ("quantity_sold", _L), ("brand_id", _S), ("brand_name", _S),
    ("primary_category_path", _S), ("primary_category_name", _S), ("thumbnail_url", _S),
    ("shippable", _S), ("is_authentic", _B), ("is_verified", _B), ("extracted_at", _S),
    ("source_file", _S), ("landed_at", _TS),
]
LEGACY_SCHEMA = _struct(LEGACY_FIELDS)

# The 35 typed, never-NULL columns of the staging layer, in order.
STAGING_FIELDS = [
    ("product_id", _L), ("seller_id", _I), ("brand_id", _L), ("price", _L),
    ("original_price", _L), ("discount", _L), ("discount_rate", _D),
    ("rating_average", _D), ("review_count", _I), ("quantity_sold", _I),
    ("is_high_price_penalty", _B), ("is_top_brand", _B), ("is_verified", _B),
    ("is_authentic", _B), ("is_hero", _B), ("sku", _S), ("name", _S), ("url_key", _S),
    ("url_path", _S), ("thumbnail_url", _S), ("imported", _B), ("origin", _S),
    ("shippable", _B), ("seller_name", _S), ("is_from_official_store", _B),
    ("brand_name", _S), ("primary_category_path", _S), ("primary_category_name", _S),
    ("is_express_delivery", _B), ("is_nextday_delivery", _B), ("is_normal_delivery", _B),
    ("order_route", _S), ("freeship_campaign", _S), ("fastest_delivery_time", _S),
    ("extracted_at", _TS),
]
STAGING_SCHEMA = _struct(STAGING_FIELDS)
STAGING_COLUMNS = [n for n, _ in STAGING_FIELDS]

# The 22 columns of the periodic snapshot fact, in order.
FACT_FIELDS = [
    ("snapshot_id", _L), ("product_id", _L), ("seller_id", _I), ("brand_id", _L),
    ("category_id", _L), ("date_id", _I), ("delivery_id", _L), ("price", _L),
    ("original_price", _L), ("discount", _L), ("discount_rate", _D),
    ("rating_average", _D), ("review_count", _I), ("quantity_sold", _I),
    ("estimated_sold_increment", _I), ("is_high_price_penalty", _B),
    ("is_top_brand", _B), ("is_verified", _B), ("is_authentic", _B), ("is_hero", _B),
    ("extracted_at", _TS), ("loaded_at", _TS),
]
FACT_SCHEMA = _struct(FACT_FIELDS)
FACT_COLUMNS = [n for n, _ in FACT_FIELDS]

DIM_PRODUCT_COLUMNS = ["product_id", "sku", "name", "url_key", "url_path", "thumbnail_url",
                       "imported", "origin", "shippable", "updated_at"]
DIM_SELLER_COLUMNS = ["seller_id", "seller_name", "is_from_official_store", "updated_at"]
DIM_BRAND_COLUMNS = ["brand_id", "brand_name", "updated_at"]
DIM_CATEGORY_COLUMNS = ["category_id", "primary_category_name", "primary_category_path",
                        "category_level_1", "category_level_2", "category_level_3",
                        "category_level_4", "updated_at"]
DELIVERY_ATTRIBUTES = ["is_express_delivery", "is_nextday_delivery", "is_normal_delivery",
                       "order_route", "freeship_campaign", "fastest_delivery_time"]
DIM_DELIVERY_COLUMNS = ["delivery_id"] + DELIVERY_ATTRIBUTES + ["updated_at"]
DIM_DATE_COLUMNS = ["date_id", "full_date", "year", "month", "day", "quarter",
                    "day_of_week", "month_name", "is_weekend", "updated_at"]

# Listing-page and category-lookup inputs of the ingest jobs.
LISTING_PAGES_SCHEMA = _struct([
    ("request_id", _L), ("run_id", _L), ("category_id", _L), ("page", _I),
    ("status", _I), ("fetched_at", _TS), ("body", _S),
])
CATEGORY_EDGES_SCHEMA = _struct([
    ("parent_id", _L), ("category_id", _L), ("category_name", _S), ("status", _I),
    ("position", _I), ("fetched_at", _TS),
])
