"""The staging layer: every raw listing row cleaned and typed into 35 never-NULL columns.

Staging is a pure projection plus a filter, so it runs as one map-only stage
fused with the Parquet scan; only the columns it reads are scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.cleaning import (
    NO_CAMPAIGN, UNKNOWN, brand_resolution_source, parse_flag, parse_quantity_sold,
    parse_snapshot_time, recover_brand_name, recover_origin, resolve_brand_id, trim_blank,
)
from shelfwatch.schemas import STAGING_COLUMNS

# Texts that default to 'unknown' when missing after cleaning.
TEXT_COLUMNS = ["sku", "name", "url_key", "url_path", "thumbnail_url", "origin", "seller_name",
                "brand_name", "primary_category_path", "primary_category_name", "order_route",
                "fastest_delivery_time"]

# Raw columns parsed as flags, by staging name (the raw name is the same).
FLAG_COLUMNS = ["is_high_price_penalty", "is_top_brand", "is_verified", "is_authentic", "is_hero",
                "imported", "shippable", "is_from_official_store", "is_express_delivery",
                "is_nextday_delivery"]

# Measures with their staging type; each defaults to 0.
MEASURES = {"price": "bigint", "original_price": "bigint", "discount": "bigint",
            "discount_rate": "double", "rating_average": "double", "review_count": "int"}


def _typed(df: DataFrame, name: str, target: str) -> Column:
    """A raw column converted to ``target``: text is trimmed first, and bad values become NULL."""
    dtype = df.schema[name].dataType
    src = trim_blank(F.col(name)) if isinstance(dtype, T.StringType) else F.col(name)
    return src.try_cast(target)


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def clean_listings(raw: DataFrame, carry: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """The staging projection without the row filter, plus the raw columns named in ``carry``.

    With ``tasks`` the rows are first spread over that many tasks, for input in too
    few files; without it nothing is shuffled. Adds the helper column ``_brand_source`` (how the brand was resolved).
    """
    texts = ["sku", "name", "url_key", "url_path", "thumbnail_url", "origin", "seller_name",
             "brand_name", "primary_category_path", "primary_category_name", "order_route",
             "freeship_campaign", "fastest_delivery_time", "extracted_at", "badges_new",
             "visible_impression_info", "quantity_sold"]
    # Nested texts are read only to recover a missing brand or origin; blanking them
    # elsewhere keeps them out of the shuffle that spreads a single-task scan.
    needs_nested = F.col("brand_name").isNull() | F.col("origin").isNull() | F.col("brand_name").rlike(r"^\s*$") \
        | F.col("origin").rlike(r"^\s*$")
    narrowed = raw.select(
        *[F.col(c) for c in raw.columns if c not in ("badges_new", "visible_impression_info")],
        *[F.when(needs_nested, F.col(c)).alias(c) for c in ("badges_new", "visible_impression_info")
          if c in raw.columns])
    if tasks:
        narrowed = narrowed.repartition(tasks, "id")
    first = narrowed.select(
        *[trim_blank(F.col(c)).alias(c) for c in texts],
        F.col("id"), F.col("seller_id"), F.col("brand_id").alias("raw_brand_id"),
        *[F.col(c) for c in MEASURES],
        *[F.col(c) for c in FLAG_COLUMNS],
        *[F.col(c).alias(f"_carry_{c}") for c in carry],
    )
    brand = recover_brand_name(F.col("brand_name"), F.col("visible_impression_info"), F.col("badges_new"))
    origin = recover_origin(F.col("origin"), F.col("visible_impression_info"))
    second = first.select(
        "*",
        brand.alias("_brand"),
        origin.alias("_origin"),
        brand_resolution_source(F.col("raw_brand_id"), F.col("brand_name"),
                                F.col("visible_impression_info"), F.col("badges_new")).alias("_brand_source"),
    )
    out = {
        "product_id": _typed(raw, "id", "bigint"),
        "seller_id": _typed(raw, "seller_id", "int"),
        "brand_id": resolve_brand_id(F.col("raw_brand_id"), F.col("_brand")),
        **{m: F.coalesce(_typed(raw, m, t), F.lit(0).cast(t)) for m, t in MEASURES.items()},
        "quantity_sold": parse_quantity_sold(F.col("quantity_sold")),
        **{f: parse_flag(F.col(f), _dtype(raw, f)) for f in FLAG_COLUMNS},
        "is_normal_delivery": F.lit(False),
        "sku": F.col("sku"), "name": F.col("name"), "url_key": F.col("url_key"),
        "url_path": F.col("url_path"), "thumbnail_url": F.col("thumbnail_url"),
        "origin": F.col("_origin"), "seller_name": F.col("seller_name"),
        "brand_name": F.col("_brand"),
        "primary_category_path": F.col("primary_category_path"),
        "primary_category_name": F.col("primary_category_name"),
        "order_route": F.col("order_route"),
        "fastest_delivery_time": F.col("fastest_delivery_time"),
        "freeship_campaign": F.coalesce(F.col("freeship_campaign"), F.lit(NO_CAMPAIGN)),
        "extracted_at": parse_snapshot_time(F.col("extracted_at")),
    }
    for t in TEXT_COLUMNS:
        out[t] = F.coalesce(out[t], F.lit(UNKNOWN))
    return second.select(*[out[c].alias(c) for c in STAGING_COLUMNS], F.col("_brand_source"),
                         *[F.col(f"_carry_{c}").alias(c) for c in carry])


def valid_rows(df: DataFrame) -> DataFrame:
    """Drop rows lacking a product id, an int seller id or a snapshot time."""
    return df.where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull()
                    & F.col("extracted_at").isNotNull())


def stage_products(raw: DataFrame, carry: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """Clean and type raw listing rows into the 35-column staging layout; no deduplication.

    ``carry`` keeps extra raw columns (such as ``source_file`` or ``run_date``)
    after the 35 staging columns. ``tasks`` spreads rows that come in too few files.
    """
    cleaned = clean_listings(raw, carry, tasks)
    return valid_rows(cleaned).select(*STAGING_COLUMNS, *carry)


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that staging drops, each with the first reason that applies.

    Reasons: 'missing_product_id', 'bad_seller_id' (NULL or beyond 32 bits) and
    'bad_extracted_at' (NULL, blank or not a recognised time). Raw values are kept unchanged.
    """
    ts = parse_snapshot_time(trim_blank(F.col("extracted_at")))
    reason = (F.when(F.col("id").isNull(), F.lit("missing_product_id"))
              .when(_typed(raw, "seller_id", "int").isNull(), F.lit("bad_seller_id"))
              .when(ts.isNull(), F.lit("bad_extracted_at")))
    return (raw.select(F.col("id").cast("bigint").alias("id"),
                       F.col("seller_id").try_cast("bigint").alias("seller_id"),
                       F.col("extracted_at").cast("string").alias("extracted_at"),
                       F.col("source_file"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def brand_resolution_audit(raw: DataFrame) -> DataFrame:
    """Per landed file, how many staged rows got their brand from each source."""
    staged = valid_rows(clean_listings(raw, carry=("source_file",)))
    return (staged.groupBy("source_file", F.col("_brand_source").alias("source"))
            .agg(F.count(F.lit(1)).alias("rows")))
