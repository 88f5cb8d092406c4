"""Cheap monitoring aggregates: sketch-based distinct counts, price quantiles, heavy-hitter sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 0.5% keeps a 2% bound at four sigma.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_observed_products(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct products per date of extracted_at, from mergeable HLL++ sketches."""
    return (fact.groupBy(F.to_date("extracted_at").alias("full_date"))
            .agg(F.approx_count_distinct("product_id", rsd).cast("bigint").alias("est_products")))


def approx_price_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median and 90th-percentile price per date id."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("date_id", "rows", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def approx_top_sellers(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all units, with their unit counts.

    Per-seller sums are combined map-side, so the state is one number per
    seller and task, and the total is a scalar subquery (no single-task
    window over all sellers); the counts are exact, which meets any error bound.
    """
    total = fact.select(F.sum(F.col("estimated_sold_increment").cast("bigint"))).scalar()
    per = (fact.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
           .agg(F.sum(F.col("estimated_sold_increment").cast("bigint")).alias("est_units")))
    return (per.where(F.col("est_units") >= F.lit(share) * total)
            .select("seller_id", F.col("est_units").cast("bigint")))
