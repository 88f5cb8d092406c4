"""Dashboard reports over the snapshot fact and its dimensions.

Units are ``sum(estimated_sold_increment)`` and revenue is
``sum(estimated_sold_increment * price)``, both bigint; the cumulative counter
is never summed as sales.

Reports aggregate the fact on its own keys first (partial aggregation on the
map side), and only then attach dimension labels to the much smaller result.
The calendar is broadcast because its size is fixed; other dimensions grow
with the catalog, so their join strategy is left to the planner and AQE, which
broadcast only what they measured as small. Top-N reports attach labels after
the limit, so a big dimension is probed for at most N keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.calendar import as_date


def units() -> Column:
    return F.coalesce(F.sum(F.col("estimated_sold_increment").cast("bigint")), F.lit(0)).cast("bigint")


def revenue() -> Column:
    return F.coalesce(F.sum(F.col("estimated_sold_increment").cast("bigint") * F.col("price")),
                      F.lit(0)).cast("bigint")


def truncated_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero, exact for bigint operands."""
    return F.call_function("div", a.cast("bigint"), b.cast("bigint"))


def weighted_avg_price(revenue_col: Column, units_col: Column) -> Column:
    """Revenue divided by units, truncated toward zero; NULL when units are 0."""
    return F.when(units_col != 0, truncated_div(revenue_col, units_col))


def calendar_of(dim_date: DataFrame, cols: Sequence[str] = ("full_date",)) -> DataFrame:
    """The calendar's id and chosen columns, broadcast: its size is fixed by its date range."""
    return F.broadcast(dim_date.select("date_id", *cols))


def attach_labels(small: DataFrame, dim: DataFrame, key: str, cols: Sequence[str],
                  rename: dict | None = None) -> DataFrame:
    """Left-join dimension labels onto a small result (a top-N list).

    The dimension is first cut to the keys in ``small`` with a broadcast of
    those keys, so a large dimension is streamed once and never shuffled whole.
    """
    rename = rename or {}
    keys = F.broadcast(small.select(key).distinct())
    labels = dim.join(keys, key, "left_semi").select(key, *[F.col(c).alias(rename.get(c, c)) for c in cols])
    return small.join(labels, key, "left")


def one_row_per_delivery(dim_delivery: DataFrame) -> DataFrame:
    """dim_delivery reduced to one row per key: lower order route, and false before true."""
    return dim_delivery.groupBy("delivery_id").agg(F.min("order_route").alias("order_route"),
                                                   F.min("is_express_delivery").alias("is_express_delivery"))


# -- per-date trends ---------------------------------------------------------------------------

def daily_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Units and revenue per calendar date that has fact rows, in date order."""
    per_day = fact.groupBy("date_id").agg(units().alias("daily_units_sold"),
                                          revenue().alias("estimated_daily_revenue"))
    return (per_day.join(calendar_of(dim_date), "date_id", "inner")
            .select("full_date", "daily_units_sold", "estimated_daily_revenue")
            .orderBy("full_date"))


def observed_products(fact: DataFrame) -> DataFrame:
    """Exact distinct products per date of extracted_at, in date order."""
    return (fact.groupBy(F.to_date("extracted_at").alias("full_date"))
            .agg(F.count_distinct("product_id").alias("observed_products"))
            .orderBy("full_date"))


def revenue_on_day(fact: DataFrame, day) -> DataFrame:
    """Single-number revenue of one day; 0 when the day has no rows."""
    d = as_date(day)
    return (fact.where(F.col("date_id") == int(d.strftime("%Y%m%d")))
            .agg(revenue().alias("revenue")).select(F.lit(d).alias("day"), "revenue"))


def units_on_day(fact: DataFrame, day) -> DataFrame:
    """Single-number units of one day; 0 when the day has no rows."""
    d = as_date(day)
    return (fact.where(F.col("date_id") == int(d.strftime("%Y%m%d")))
            .agg(units().alias("units")).select(F.lit(d).alias("day"), "units"))


def active_products(fact: DataFrame) -> DataFrame:
    """Distinct products with a positive increment, per date id."""
    return fact.groupBy("date_id").agg(
        F.count_distinct(F.when(F.col("estimated_sold_increment") > 0, F.col("product_id")))
        .alias("active_products"))


def weekday_sales_profile(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean daily units and revenue per weekday, over dates with fact rows."""
    per_day = (fact.groupBy("date_id").agg(units().alias("u"), revenue().alias("r"))
               .join(calendar_of(dim_date, ["day_of_week"]), "date_id", "inner"))
    return per_day.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("dates"), F.avg(F.col("u").cast("double")).alias("avg_units"),
        F.avg(F.col("r").cast("double")).alias("avg_revenue"))


def verified_revenue_share(fact: DataFrame) -> DataFrame:
    """Revenue per value of the verified flag and its share of the total."""
    per_flag = fact.groupBy("is_verified").agg(revenue().alias("revenue"))
    # at most three rows (true, false, NULL), so one window over all of them is cheap
    total = F.sum("revenue").over(Window.partitionBy())
    return per_flag.select("is_verified", "revenue",
                           F.when(total != 0, F.col("revenue") / total).alias("revenue_share"))


def delivery_mix_revenue(fact: DataFrame, dim_delivery: DataFrame) -> DataFrame:
    """Daily revenue split by express-delivery availability, with each part's share of the day."""
    per_key = fact.groupBy("date_id", "delivery_id").agg(units().alias("u"), revenue().alias("r"))
    express = one_row_per_delivery(dim_delivery).select("delivery_id", "is_express_delivery")
    parts = (per_key.join(express, "delivery_id", "left")
             .groupBy("date_id", "is_express_delivery")
             .agg(F.sum("u").cast("bigint").alias("units"), F.sum("r").cast("bigint").alias("revenue")))
    day_total = F.sum("revenue").over(Window.partitionBy("date_id"))
    return parts.select("date_id", "is_express_delivery", "units", "revenue",
                        F.when(day_total != 0, F.col("revenue") / day_total).alias("revenue_share"))


def seller_daily_sales(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Units, revenue and distinct listed products per seller and date."""
    per = fact.groupBy("date_id", "seller_id").agg(units().alias("units"), revenue().alias("revenue"),
                                                   F.count_distinct("product_id").alias("products"))
    names = dim_seller.select("seller_id", "seller_name")
    return per.join(names, "seller_id", "left").select("date_id", "seller_id", "seller_name", "units",
                                                       "revenue", "products")


def brand_daily_sales(fact: DataFrame, dim_brand: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Units, revenue and distinct selling products per brand name and date.

    Ids sharing a name merge, as on the brand chart; the fact is reduced to
    (date, brand id, product) first, so the label join sees far fewer rows.
    """
    per = fact.groupBy("date_id", "brand_id", "product_id").agg(units().alias("u"), revenue().alias("r"))
    named = (per.join(dim_brand.select("brand_id", "brand_name"), "brand_id", "left")
             .join(calendar_of(dim_date), "date_id", "left"))
    return named.groupBy("full_date", "brand_name").agg(
        F.sum("u").cast("bigint").alias("units"), F.sum("r").cast("bigint").alias("revenue"),
        F.count_distinct(F.when(F.col("u") > 0, F.col("product_id"))).alias("selling_products"))


# -- breakdowns --------------------------------------------------------------------------------

def sales_breakdown(fact: DataFrame, dim_date: DataFrame, dim_category: DataFrame,
                    dim_brand: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Units and revenue by date, top category level, brand name and seller name.

    Ids sharing a name merge, and a missing dimension row is its own NULL group.
    """
    per_key = fact.groupBy("date_id", "category_id", "brand_id", "seller_id").agg(
        units().alias("u"), revenue().alias("r"))
    labelled = (per_key.join(calendar_of(dim_date), "date_id", "left")
                .join(dim_category.select("category_id", "category_level_1"), "category_id", "left")
                .join(dim_brand.select("brand_id", "brand_name"), "brand_id", "left")
                .join(dim_seller.select("seller_id", "seller_name"), "seller_id", "left"))
    return labelled.groupBy("full_date", "category_level_1", "brand_name", "seller_name").agg(
        F.sum("u").cast("bigint").alias("daily_units_sold"),
        F.sum("r").cast("bigint").alias("estimated_daily_revenue"))


def weighted_avg_price_by_category(fact: DataFrame, dim_date: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Sales-weighted average selling price per date and category path."""
    per_key = fact.groupBy("date_id", "category_id").agg(units().alias("u"), revenue().alias("r"))
    grouped = (per_key.join(calendar_of(dim_date), "date_id", "left")
               .join(dim_category.select("category_id", "primary_category_path"), "category_id", "left")
               .groupBy("full_date", "primary_category_path")
               .agg(F.sum("u").cast("bigint").alias("units"), F.sum("r").cast("bigint").alias("revenue")))
    return grouped.select("*", weighted_avg_price(F.col("revenue"), F.col("units"))
                          .alias("avg_price"))


# -- top-N lists -------------------------------------------------------------------------------

def _top(df: DataFrame, by: str, n: int, tie: Sequence[str]) -> DataFrame:
    return df.orderBy(F.col(by).desc(), *[F.col(t).asc_nulls_last() for t in tie]).limit(n)


def top_product_days(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, n: int = 20) -> DataFrame:
    """The n (date, product) pairs with the most units, as one global list, with name and revenue."""
    per = fact.groupBy("date_id", "product_id").agg(units().alias("daily_units_sold"),
                                                    revenue().alias("estimated_revenue"))
    top = _top(per, "daily_units_sold", n, ["date_id", "product_id"])
    out = attach_labels(top, dim_product, "product_id", ["name"], {"name": "product_name"})
    out = out.join(calendar_of(dim_date), "date_id", "left")
    return _top(out.select("full_date", "product_id", "product_name", "daily_units_sold", "estimated_revenue",
                           "date_id"), "daily_units_sold", n, ["date_id", "product_id"]).drop("date_id")


def top_products(fact: DataFrame, dim_product: DataFrame, start=None, end=None, n: int = 20) -> DataFrame:
    """Products ranked by units over [start, end], with revenue and weighted average price."""
    f = fact
    if start is not None:
        f = f.where(F.col("date_id") >= int(as_date(start).strftime("%Y%m%d")))
    if end is not None:
        f = f.where(F.col("date_id") <= int(as_date(end).strftime("%Y%m%d")))
    per = f.groupBy("product_id").agg(units().alias("units"), revenue().alias("revenue"))
    top = _top(per, "units", n, ["product_id"])
    out = attach_labels(top, dim_product, "product_id", ["name"], {"name": "product_name"})
    out = out.select("product_id", "product_name", "units", "revenue",
                     weighted_avg_price(F.col("revenue"), F.col("units")).alias("avg_price"))
    return _top(out, "units", n, ["product_id"])


def _top_by_label(fact: DataFrame, dim: DataFrame, key: str, label_cols: Sequence[str], n: int) -> DataFrame:
    per_key = fact.groupBy(key).agg(units().alias("u"), revenue().alias("r"))
    grouped = (per_key.join(dim.select(key, *label_cols), key, "left").groupBy(*label_cols)
               .agg(F.sum("r").cast("bigint").alias("revenue"), F.sum("u").cast("bigint").alias("units")))
    return _top(grouped, "revenue", n, list(label_cols))


def top_brands(fact: DataFrame, dim_brand: DataFrame, n: int = 20) -> DataFrame:
    """The n brand names with the most revenue; ids sharing a name merge."""
    return _top_by_label(fact, dim_brand, "brand_id", ["brand_name"], n)


def top_sellers(fact: DataFrame, dim_seller: DataFrame, n: int = 20) -> DataFrame:
    """The n seller names with the most revenue; ids sharing a name merge."""
    return _top_by_label(fact, dim_seller, "seller_id", ["seller_name"], n)


def top_categories(fact: DataFrame, dim_category: DataFrame, n: int = 20) -> DataFrame:
    """The n leaf category paths with the most revenue, with their names and units."""
    return _top_by_label(fact, dim_category, "category_id",
                         ["primary_category_path", "primary_category_name"], n)


# -- datasets for the dashboard ------------------------------------------------------------------

def star_join(fact: DataFrame, dim_product: DataFrame, dim_seller: DataFrame, dim_brand: DataFrame,
              dim_category: DataFrame, dim_delivery: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every fact row with all six dimensions left-joined; never more or fewer rows than the fact."""
    return (fact.select("snapshot_id", "product_id", "seller_id", "brand_id", "category_id", "delivery_id",
                        "date_id", "estimated_sold_increment", "price")
            .join(dim_product.select("product_id", "name"), "product_id", "left")
            .join(dim_seller.select("seller_id", "seller_name"), "seller_id", "left")
            .join(dim_brand.select("brand_id", "brand_name"), "brand_id", "left")
            .join(dim_category.select("category_id", "category_level_1"), "category_id", "left")
            .join(one_row_per_delivery(dim_delivery).select("delivery_id", "order_route"), "delivery_id", "left")
            .join(calendar_of(dim_date), "date_id", "left")
            .select("snapshot_id", "product_id", "date_id", "estimated_sold_increment", "price", "name",
                    "seller_name", "brand_name", "category_level_1", "order_route", "full_date"))


def daily_sales_dataset(fact: DataFrame, dim_product: DataFrame, dim_seller: DataFrame,
                        dim_brand: DataFrame, dim_category: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales dataset: every fact row with its labels and revenue estimate (increment times price)."""
    return (fact.select("snapshot_id", "date_id", "product_id", "seller_id", "brand_id", "category_id",
                        "is_verified", "estimated_sold_increment", "price")
            .join(dim_product.select("product_id", F.col("name").alias("product_name")), "product_id", "left")
            .join(dim_brand.select("brand_id", "brand_name"), "brand_id", "left")
            .join(dim_seller.select("seller_id", "seller_name"), "seller_id", "left")
            .join(dim_category.select("category_id", "category_level_1"), "category_id", "left")
            .join(calendar_of(dim_date), "date_id", "left")
            .select("snapshot_id", "full_date", "product_id", "product_name", "brand_name", "seller_name",
                    "category_level_1", "is_verified", "estimated_sold_increment", "price",
                    (F.col("estimated_sold_increment").cast("bigint") * F.col("price")).alias("revenue_estimate")))


def product_detail_dataset(fact: DataFrame, dim_product: DataFrame, dim_brand: DataFrame,
                           dim_seller: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Product-detail dataset: every fact row with product, brand, seller and category attributes."""
    return (fact.select("snapshot_id", "date_id", "product_id", "brand_id", "seller_id", "category_id", "price",
                        "quantity_sold", "estimated_sold_increment", "rating_average", "review_count")
            .join(dim_product.select("product_id", "name", "url_key"), "product_id", "left")
            .join(dim_brand.select("brand_id", "brand_name"), "brand_id", "left")
            .join(dim_seller.select("seller_id", "seller_name", "is_from_official_store"), "seller_id", "left")
            .join(dim_category.select("category_id", "primary_category_name", "category_level_4"),
                  "category_id", "left")
            .select("snapshot_id", "date_id", "product_id", "name", "url_key", "brand_name", "seller_name",
                    "is_from_official_store", "primary_category_name", "category_level_4", "price",
                    "quantity_sold", "estimated_sold_increment", "rating_average", "review_count"))


def category_sales_rollup(fact: DataFrame, dim_category: DataFrame, closure: DataFrame) -> DataFrame:
    """Units and revenue of every category node under the root, descendants included.

    A fact row's leaf is the last segment of its category path; rows whose leaf
    is not in the tree are left out. Each row counts once per ancestor.
    """
    per_cat = fact.groupBy("category_id").agg(units().alias("u"), revenue().alias("r"))
    leaves = (per_cat.join(dim_category.select("category_id", "primary_category_path"), "category_id", "inner")
              .select(F.element_at(F.split("primary_category_path", "/"), -1).try_cast("bigint").alias("leaf"),
                      "u", "r")
              .groupBy("leaf").agg(F.sum("u").alias("u"), F.sum("r").alias("r")))
    pairs = closure.select("ancestor_id", F.col("category_id").alias("leaf"))
    sums = pairs.join(leaves, "leaf", "inner").groupBy("ancestor_id").agg(
        F.sum("u").cast("bigint").alias("units"), F.sum("r").cast("bigint").alias("revenue"))
    nodes = closure.select(F.col("category_id")).distinct()
    return (nodes.join(sums.withColumnRenamed("ancestor_id", "category_id"), "category_id", "left")
            .select("category_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue")))


