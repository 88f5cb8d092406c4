"""Per-product sales forecast for the coming week from the daily increment history.

Estimated increments pile a product's missed days onto the day it returns,
so the forecast works on the dense product-by-date table: a product's daily
rate is its units over the trailing window divided by the window's days
(days before the first sighting excluded), blended with a longer window so
a quiet last week does not zero out a steady seller. Everything is a windowed
aggregation per product; no model is fitted on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.calendar import as_date
from shelfwatch.operators.audits import fact_product_daily

HORIZON_DAYS = 7
SHORT_WINDOW = 7
LONG_WINDOW = 28
SHORT_WEIGHT = 0.6


def product_sales_forecast(fact: DataFrame, end_date, horizon: int = HORIZON_DAYS,
                           short_window: int = SHORT_WINDOW, long_window: int = LONG_WINDOW,
                           short_weight: float = SHORT_WEIGHT) -> DataFrame:
    """Forecast units per product for each of the ``horizon`` days after ``end_date``."""
    end = as_date(end_date)
    dense = fact_product_daily(fact, end)
    lo_short = F.lit(end - dt.timedelta(days=short_window - 1))
    lo_long = F.lit(end - dt.timedelta(days=long_window - 1))
    in_short = F.col("full_date") >= lo_short
    in_long = F.col("full_date") >= lo_long
    rates = dense.groupBy("product_id").agg(
        F.sum(F.when(in_short, F.col("increment")).otherwise(0)).alias("_us"),
        F.count(F.when(in_short, 1)).alias("_ds"),
        F.coalesce(F.sum(F.when(in_long, F.col("increment"))), F.lit(0)).alias("_ul"), F.count(F.when(in_long, 1)).alias("_dl"),
        F.max(F.when(F.col("is_observed"), F.col("full_date"))).alias("last_seen_date"))
    short_rate = F.when(F.col("_ds") > 0, F.col("_us") / F.col("_ds")).otherwise(0.0)
    long_rate = F.when(F.col("_dl") > 0, F.col("_ul") / F.col("_dl")).otherwise(0.0)
    rate = F.lit(short_weight) * short_rate + F.lit(1 - short_weight) * long_rate
    out = rates.select("product_id", "last_seen_date", rate.alias("daily_rate"),
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    return out.select("product_id", F.date_add(F.lit(end), F.col("_h")).alias("forecast_date"),
                      F.col("daily_rate").alias("forecast_units"), "last_seen_date")
