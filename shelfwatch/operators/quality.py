"""Data-quality rules run after each load: not-null, uniqueness and foreign keys.

Each rule reports how many violations it found and whether it passed. All
not-null rules of a table are answered by one aggregate over that table;
uniqueness and foreign-key rules are one aggregation or anti join each.
``run_checks`` unions the rules into one lazy result; ``evaluate_checks``
runs them at once as concurrent small jobs, which is faster after each load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The warehouse's rules, as (table, column) pairs and foreign keys from the fact.
NOT_NULL_RULES = [
    ("staging", "product_id"), ("staging", "price"), ("staging", "seller_id"), ("staging", "extracted_at"),
    ("dim_product", "product_id"), ("dim_seller", "seller_id"), ("dim_brand", "brand_id"),
    ("dim_category", "category_id"), ("dim_delivery", "delivery_id"), ("dim_date", "date_id"),
    ("dim_date", "full_date"), ("fact", "snapshot_id"), ("fact", "product_id"),
]
UNIQUE_RULES = [
    ("staging", "product_id"), ("dim_product", "product_id"), ("dim_seller", "seller_id"),
    ("dim_brand", "brand_id"), ("dim_category", "category_id"), ("dim_delivery", "delivery_id"),
    ("dim_date", "date_id"), ("dim_date", "full_date"), ("fact", "snapshot_id"),
]
RELATIONSHIP_RULES = [
    ("fact", "product_id", "dim_product", "product_id"), ("fact", "seller_id", "dim_seller", "seller_id"),
    ("fact", "brand_id", "dim_brand", "brand_id"), ("fact", "date_id", "dim_date", "date_id"),
]

RESULT_SCHEMA = "rule string, failures bigint, passed boolean"


class DataQualityError(RuntimeError):
    """Raised when a load's checks fail; the tables stay as loaded."""


def _result(rule: str, failures) -> list:
    return [F.lit(rule).alias("rule"), failures.cast("bigint").alias("failures")]


def _finish(df: DataFrame) -> DataFrame:
    return df.select("rule", "failures", (F.col("failures") == 0).alias("passed"))


def check_not_null(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str]] = NOT_NULL_RULES) -> DataFrame:
    """Rows where each rule's column is NULL, one aggregate per table."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, col in rules:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        agg = tables[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_{i}") for i, c in enumerate(cols)])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(f"not_null:{table}.{c}").alias("rule"), F.col(f"_{i}").cast("bigint").alias("failures"))
            for i, c in enumerate(cols)])).alias("r")).select("r.*")
        parts.append(stacked)
    return _finish(_union(parts))


def check_unique(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str]] = UNIQUE_RULES) -> DataFrame:
    """Distinct non-NULL values occurring on more than one row, per rule."""
    parts = []
    for table, col in rules:
        repeated = (tables[table].where(F.col(col).isNotNull()).groupBy(col).count()
                    .where(F.col("count") > 1))
        parts.append(repeated.agg(*_result(f"unique:{table}.{col}", F.count(F.lit(1)))))
    return _finish(_union(parts))


def check_relationship(tables: Mapping[str, DataFrame],
                       rules: Sequence[tuple[str, str, str, str]] = RELATIONSHIP_RULES) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, per rule."""
    parts = []
    for child, col, parent, field in rules:
        keys = tables[parent].select(F.col(field).alias(col)).distinct()
        orphans = tables[child].where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(orphans.agg(*_result(f"relationships:{child}.{col}", F.count(F.lit(1)))))
    return _finish(_union(parts))


def run_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All 26 rules: thirteen not-null, nine unique and four relationship rules."""
    return check_not_null(tables).unionByName(check_unique(tables)).unionByName(check_relationship(tables))


def rule_frames(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Each of the 26 rules as its own one-row frame (not-null rules grouped per table)."""
    frames = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, col in NOT_NULL_RULES:
        by_table.setdefault(table, []).append((table, col))
    frames += [check_not_null(tables, rules) for rules in by_table.values()]
    frames += [check_unique(tables, [rule]) for rule in UNIQUE_RULES]
    frames += [check_relationship(tables, [rule]) for rule in RELATIONSHIP_RULES]
    return frames


def evaluate_checks(tables: Mapping[str, DataFrame], parallelism: int = 8) -> list:
    """Run every rule now and return its result rows (26 small rows).

    The rules are independent small jobs, so they are submitted from a
    thread pool and run side by side instead of as one long chain of stages.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(lambda f: f.collect(), rule_frames(tables)))
    return [row for part in parts for row in part]


def failed_rules(results: DataFrame) -> list[str]:
    """Names of the rules that failed (a small list, one row per rule)."""
    return [r["rule"] for r in results.where(~F.col("passed")).select("rule").collect()]


def assert_checks(results: DataFrame) -> DataFrame:
    """Fail the run when any rule fails; returns the results otherwise."""
    failed = failed_rules(results)
    if failed:
        raise DataQualityError(f"{len(failed)} data-quality rule(s) failed: {', '.join(sorted(failed))}")
    return results


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
