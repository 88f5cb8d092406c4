"""Sales and price trends over the restated fact.

All of them compare a product only with itself. ``readings`` drops counters that
were lost or fell, so that a recovered counter isn't booked as sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.calendar import CALENDAR_END, CALENDAR_START
from shelfwatch.functions.cleaning import path_levels
from shelfwatch.operators.facts import LOOKBACK_DAYS
from shelfwatch.operators.reports import truncated_div

ALL = "all"


def in_calendar(fact: DataFrame) -> DataFrame:
    """Rows dated within the calendar."""
    return fact.where(F.col("full_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))


def readings(fact: DataFrame) -> DataFrame:
    """Rows whose counter is above 0 and not below any earlier one, with the product's reading before.

    Adds previous_date, units (the counters' difference) and revenue (units times the price), NULL on the first reading.
    """
    w = Window.partitionBy("product_id").orderBy("full_date")
    highest = F.max("quantity_sold").over(w.rowsBetween(Window.unboundedPreceding, -1))
    kept = (in_calendar(fact).withColumn("_highest", highest)
            .where((F.col("quantity_sold") > 0) & (F.col("quantity_sold") >= F.coalesce("_highest", F.lit(0)))))
    units = (F.col("quantity_sold") - F.lag("quantity_sold").over(w)).cast("bigint")
    return (kept.withColumn("previous_date", F.lag("full_date").over(w)).withColumn("units", units)
            .select("product_id", "full_date", "price", "original_price", "previous_date", "units",
                    (F.col("units") * F.col("price")).alias("revenue")))


def all_dates(fact: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last of the fact's rows."""
    return (in_calendar(fact).agg(F.min("full_date").alias("a"), F.max("full_date").alias("b")).where("a IS NOT NULL")
            .select(F.explode(F.sequence("a", "b")).alias("full_date")))


def smoothed_daily_sales(fact: DataFrame) -> DataFrame:
    """Units and revenue per date, each sale spread evenly over the days in which it can have happened.

    Sales are summed per interval between two readings, of which there are few.
    An interval's daily part is added on its first day and taken away after its
    last, as exact decimals, and a running sum over the calendar gives each day.
    """
    length = F.datediff("full_date", "previous_date")
    spans = (readings(fact).where("units > 0").groupBy("previous_date", "full_date")
             .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    daily = spans.select(
        "previous_date", "full_date",
        *[(F.col(c).cast("decimal(28,10)") / length.cast("decimal(5,0)")).alias(c) for c in ("units", "revenue")],
        (length > 1).alias("_gap"))
    parts = {"units": F.col("units"), "revenue": F.col("revenue"),
             "gap_units": F.when(F.col("_gap"), F.col("units")).otherwise(F.lit(0))}
    steps = daily.select(F.explode(F.array(*[
        F.struct(F.date_add(day, 1).alias("full_date"), *[(sign * v).cast("decimal(38,16)").alias(n) for n, v in parts.items()])
        for day, sign in (("previous_date", F.lit(1)), ("full_date", F.lit(-1)))])).alias("s")).select("s.*")
    sums = steps.groupBy("full_date").agg(*[F.sum(n).alias(n) for n in parts])
    # one row per calendar date: a single ordered window is small at any size of the fact
    so_far = Window.orderBy("full_date")
    return all_dates(fact).join(sums, "full_date", "left").select(
        "full_date", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("double").alias(n) for n in parts])


def discount_response(fact: DataFrame) -> DataFrame:
    """Mean daily units per depth of discount, beside what the same products sell at full price.

    Counts readings one day apart. A band is the discount in percent, rounded up to a multiple of 10.
    """
    off = F.col("original_price") - F.col("price")
    band = F.when(off > 0, 10 * truncated_div(10 * off + F.col("original_price") - 1, F.col("original_price"))).otherwise(0)
    days = readings(fact).where(F.datediff("full_date", "previous_date") == 1).withColumn("discount_band", band.cast("int"))
    per = days.groupBy("product_id", "discount_band").agg(F.count("*").alias("n"), F.sum("units").alias("u"))
    full_price = F.max(F.when(F.col("discount_band") == 0, F.col("u") / F.col("n"))).over(Window.partitionBy("product_id"))
    mean = F.col("avg_units"), F.col("usual_units")
    return (per.withColumn("usual", full_price).where("usual IS NOT NULL").groupBy("discount_band")
            .agg(F.sum("n").alias("product_days"), (F.sum("u") / F.sum("n")).alias("avg_units"),
                 (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("usual_units"))
            .withColumn("uplift", F.when(mean[1] != 0, mean[0] / mean[1])))


def product_categories(staged: DataFrame) -> DataFrame:
    """Each product's fourth category level, from its latest staged row that has one."""
    level = path_levels(F.col("primary_category_path"))[3]
    return (staged.withColumn("category", level).where("category IS NOT NULL").groupBy("product_id")
            .agg(F.max(F.struct("extracted_at", "category"))["category"].alias("category")))


def price_index(fact: DataFrame, categories: DataFrame, hold_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Price level per date and category, 100 on the category's first date; 'all' covers every product.

    A price holds until the product's next row, for ``hold_days`` at most. A day moves the index by the geometric
    mean of the price ratios of products that have a price on it and on the day before.
    Rows become counts that start and end on a date, so no row is repeated per day.
    """
    w = Window.partitionBy("product_id").orderBy("full_date")
    # the price before still held yesterday
    joined = F.coalesce(F.datediff("full_date", F.lag("full_date").over(w)) <= hold_days + 1, F.lit(False))
    ratio = F.when(joined, F.log(F.col("price") / F.lag("price").over(w))).otherwise(0.0)
    last = F.least(F.date_sub(F.lead("full_date").over(w), 1), F.date_add("full_date", hold_days))
    rows = (in_calendar(fact).withColumn("_joined", joined).withColumn("_ratio", ratio).withColumn("_last", last)
            .join(categories, "product_id", "left"))
    steps = rows.select("category", "full_date", F.explode(F.array(
        F.struct(F.when(F.col("_joined"), F.col("full_date")).otherwise(F.date_add("full_date", 1)).alias("day"),
                 F.lit(1).alias("products"), F.col("_ratio").alias("ratio")),
        F.struct(F.date_add("_last", 1).alias("day"), F.lit(-1).alias("products"), F.lit(0.0).alias("ratio")))).alias("s"))
    per = steps.groupBy("category", "s.day").agg(
        F.sum("s.products").alias("n"), F.sum("s.ratio").alias("r"), F.min("full_date").alias("first"))
    named = (per.select(F.explode(F.array("category", F.lit(ALL))).alias("category"), "day", "n", "r", "first")
             .where("category IS NOT NULL").groupBy("category", "day")
             .agg(F.sum("n").alias("n"), F.sum("r").alias("r"), F.min("first").alias("first")))
    end = in_calendar(fact).agg(F.max("full_date")).scalar()
    days = (named.groupBy("category").agg(F.min("first").alias("first"))
            .select("category", F.explode(F.sequence("first", end)).alias("day")))
    so_far = Window.partitionBy("category").orderBy("day")
    found = days.join(named.drop("first"), ["category", "day"], "left").withColumn(
        "products", F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint"))
    step = F.when(F.col("products") > 0, F.coalesce("r", F.lit(0.0)) / F.col("products")).otherwise(0.0)
    return found.withColumn("_step", step).select(
        F.col("day").alias("full_date"), "category", "products", (100 * F.exp(F.sum("_step").over(so_far))).alias("price_index"))


def revenue_change_drivers(fact: DataFrame, categories: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each week's change of revenue per category, split into new and lost sales, volume and price.

    A product's change is volume as far as its units changed at the old average price, and price for the rest.
    """
    read = readings(fact)
    sold = (read.where((F.col("units") > 0) & (F.datediff("full_date", "previous_date") <= lookback_days))
            .groupBy("product_id", F.date_trunc("week", "full_date").cast("date").alias("week"))
            .agg(F.sum("units").alias("u"), F.sum("revenue").alias("r")))
    # the Mondays of the first and last week that lie wholly between the first and last reading
    first = read.agg(F.date_trunc("week", F.date_add(F.min("full_date"), 6)).cast("date")).scalar()
    last = read.agg(F.date_sub(F.date_trunc("week", F.date_add(F.max("full_date"), 1)).cast("date"), 7)).scalar()
    both = sold.where(F.col("week") >= first).select("product_id", F.explode(F.array(
        F.struct(F.col("week").alias("week_start"), "u", "r", F.lit(0).cast("bigint").alias("u0"), F.lit(0).cast("bigint").alias("r0")),
        F.struct(F.date_add("week", 7).alias("week_start"), F.lit(0).cast("bigint").alias("u"), F.lit(0).cast("bigint").alias("r"),
                 F.col("u").alias("u0"), F.col("r").alias("r0")))).alias("s")).select("product_id", "s.*")
    per = (both.where((F.col("week_start") > first) & (F.col("week_start") <= last))
           .groupBy("product_id", "week_start").agg(*[F.sum(c).alias(c) for c in ("u", "r", "u0", "r0")]))
    volume = F.when((F.col("u") > 0) & (F.col("u0") > 0), (F.col("u") - F.col("u0")) * truncated_div(F.col("r0"), F.col("u0")))

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    return (per.withColumn("volume", volume).join(categories, "product_id", "left").groupBy("week_start", "category").agg(
        total(F.col("r0"), "previous_revenue"), total(F.when(F.col("u0") == 0, F.col("r")), "new_sales"),
        total(F.when(F.col("u") == 0, -F.col("r0")), "lost_sales"), total(F.col("volume"), "volume_effect"),
        total(F.when(F.col("volume").isNotNull(), F.col("r") - F.col("r0") - F.col("volume")), "price_effect"),
        total(F.col("r"), "revenue")))
