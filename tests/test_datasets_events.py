"""Dashboard datasets, events between snapshots and conflicts, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest

from rows import raw_frame, staged_frame, staged_row
from shelfwatch.operators import reports as R
from shelfwatch.operators.facts import fact_snapshot_full
from shelfwatch.operators.staging import stage_products
from shelfwatch.plans.warehouse import full_warehouse

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 4)]


@pytest.fixture(scope="module")
def warehouse(spark):
    """Product 1 over three days and product 2 on one, whose seller, brand and category have no dimension row."""
    known = [staged_row(1, d, price, counter, name=f"name {i}", seller_name="Shop", brand_id=7, brand_name="Acme",
                        primary_category_path="1/2/7700/88/99", primary_category_name="leaf", order_route="air", is_verified=i == 2)
             for i, (d, price, counter) in enumerate(zip(DAYS, (10, 12, 12), (5, 9, 3)))]
    lost = staged_row(2, DAYS[2], 4, 8, seller_id=5, brand_id=8, primary_category_path="9", order_route="sea")
    w = full_warehouse(spark, staged_frame(spark, known))
    w.fact = fact_snapshot_full(staged_frame(spark, [*known, lost])).cache()
    return w


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_star_join_keeps_facts_without_dimension_rows(warehouse):
    w = warehouse
    found = R.star_join(w.fact, w.dim_product, w.dim_seller, w.dim_brand, w.dim_category, w.dim_delivery, w.dim_date)
    columns = ["product_id", "full_date", "estimated_sold_increment", "price", "name", "seller_name", "brand_name", "category_level_1", "order_route"]
    assert rows(found, *columns) == [
        (1, DAYS[0], 0, 10, "name 2", "Shop", "Acme", "1", "air"), (1, DAYS[1], 4, 12, "name 2", "Shop", "Acme", "1", "air"),
        (1, DAYS[2], 0, 12, "name 2", "Shop", "Acme", "1", "air"), (2, DAYS[2], 0, 4, None, None, None, None, None)]


def test_sales_dataset(warehouse):
    w = warehouse
    found = R.daily_sales_dataset(w.fact, w.dim_product, w.dim_seller, w.dim_brand, w.dim_category, w.dim_date)
    assert rows(found, "product_id", "full_date", "product_name", "is_verified", "revenue_estimate") == [
        (1, DAYS[0], "name 2", False, 0), (1, DAYS[1], "name 2", False, 48), (1, DAYS[2], "name 2", True, 0), (2, DAYS[2], None, False, 0)]


def test_product_dataset(warehouse):
    w = warehouse
    found = R.product_detail_dataset(w.fact, w.dim_product, w.dim_brand, w.dim_seller, w.dim_category)
    assert rows(found, "product_id", "date_id", "quantity_sold", "primary_category_name", "category_level_4", "is_from_official_store") == [
        (1, 20260301, 5, "leaf", "88", False), (1, 20260302, 9, "leaf", "88", False), (1, 20260304, 3, "leaf", "88", False),
        (2, 20260304, 8, None, None, None)]


def test_whole_staged_row(spark):
    row = {"id": 7, "sku": " s1 ", "name": "\tMug\n", "url_key": "", "url_path": None, "thumbnail_url": "t", "seller_id": 3, "seller_name": " Shop",
           "price": 90, "original_price": 100, "discount": 10, "discount_rate": 10, "rating_average": 4.5, "review_count": 2,
           "quantity_sold": "{'text': 'x', 'value': 1200}", "brand_id": 18802.0, "brand_name": None,
           "visible_impression_info": "{'amplitude': {'brand_name': \"Bà Tư's\", 'origin': 'Việt Nam'}}", "origin": " ",
           "primary_category_path": "1/2/7700", "primary_category_name": "leaf", "is_verified": 1, "is_authentic": 0, "is_hero": None,
           "imported": "TRUE", "shippable": True, "is_express_delivery": True, "order_route": None, "freeship_campaign": " ",
           "fastest_delivery_time": "2h", "extracted_at": "20260301"}
    found = stage_products(raw_frame(spark, [row])).first().asDict()
    assert found == {
        "product_id": 7, "seller_id": 3, "brand_id": 18802, "price": 90, "original_price": 100, "discount": 10, "discount_rate": 10.0,
        "rating_average": 4.5, "review_count": 2, "quantity_sold": 1200, "is_high_price_penalty": False, "is_top_brand": False,
        "is_verified": True, "is_authentic": False, "is_hero": False, "sku": "s1", "name": "Mug", "url_key": "unknown", "url_path": "unknown",
        "thumbnail_url": "t", "imported": True, "origin": "Việt Nam", "shippable": True, "seller_name": "Shop", "is_from_official_store": False,
        "brand_name": "Bà Tư's", "primary_category_path": "1/2/7700", "primary_category_name": "leaf", "is_express_delivery": True,
        "is_nextday_delivery": False, "is_normal_delivery": False, "order_route": "unknown", "freeship_campaign": "none",
        "fastest_delivery_time": "2h", "extracted_at": dt.datetime(2026, 3, 1)}
