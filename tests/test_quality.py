"""Data-quality rules pass on clean tables and fail on planted violations."""

from __future__ import annotations

from shelfwatch.operators import quality as Q


def _tables(spark, fact_keys=(1, 2), staging_ids=(1, 2)):
    def one(name, rows, ddl):
        return spark.createDataFrame(rows, ddl)

    return {
        "staging": one("s", [(i, 10, 1, None) for i in staging_ids],
                       "product_id long, price long, seller_id int, extracted_at timestamp_ntz"),
        "dim_product": one("p", [(1,), (2,)], "product_id long"),
        "dim_seller": one("s", [(1,)], "seller_id int"),
        "dim_brand": one("b", [(-1,)], "brand_id long"),
        "dim_category": one("c", [(7,)], "category_id long"),
        "dim_delivery": one("d", [(8,)], "delivery_id long"),
        "dim_date": spark.sql("select 20240101 as date_id, date'2024-01-01' as full_date"),
        "fact": one("f", [(k, k, 1, -1, 20240101) for k in fact_keys],
                    "snapshot_id long, product_id long, seller_id int, brand_id long, date_id int"),
    }


def test_unique_and_relationship_counts(spark):
    t = _tables(spark, fact_keys=(1, 1, None, None, 9), staging_ids=(1, 2))
    uniq = {r.rule: r.failures for r in Q.check_unique(t).collect()}
    assert uniq["unique:fact.snapshot_id"] == 1
    rel = {r.rule: r.failures for r in Q.check_relationship(t).collect()}
    assert rel["relationships:fact.product_id"] == 1


def test_all_rules_and_failures(spark):
    clean = Q.run_checks(_tables(spark)).collect()
    assert len(clean) == 26
    failed = {r.rule for r in clean if not r.passed}
    assert failed == {"not_null:staging.extracted_at"}
    dirty = _tables(spark, fact_keys=(1, 1), staging_ids=(1, 1))
    failed = set(Q.failed_rules(Q.run_checks(dirty)))
    assert {"unique:fact.snapshot_id", "unique:staging.product_id"} <= failed


def test_assert_checks_raises(spark):
    import pytest
    with pytest.raises(Q.DataQualityError):
        Q.assert_checks(Q.run_checks(_tables(spark)))
