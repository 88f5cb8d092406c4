"""The restated fact: every landed file counts, and the last one landed has the last word.

Files arrive late and are sent again with corrections. The restated fact keeps
one row per product and date, taken from the file that landed last, whatever
the order of loading. A file's rows replace what they correct, and the sales
estimate of the row that follows a changed one is put right too. Only
the dates that hold such rows are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.cleaning import counter_delta
from shelfwatch.operators.facts import LOOKBACK_DAYS
from shelfwatch.sources.store import TableStore

RESTATED_TABLE = "fact_product_day"
KEYS = ["product_id", "full_date"]
# What decides between rows of one product and date: the greatest wins.
PRECEDENCE = ["landed_at", "source_file", "quantity_sold", "price", "original_price"]
SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("full_date", T.DateType()),
    T.StructField("source_file", T.StringType()), T.StructField("price", T.LongType()),
    T.StructField("original_price", T.LongType()), T.StructField("quantity_sold", T.IntegerType()),
    T.StructField("estimated_sold_increment", T.IntegerType()), T.StructField("landed_at", T.TimestampNTZType())])
COLUMNS = [f.name for f in SCHEMA.fields]


def last_landed(staged: DataFrame) -> DataFrame:
    """The winning row of each product and date among priced staged rows that carry their file and landing time."""
    rows = staged.where(F.col("price") > 0).withColumn("full_date", F.to_date("extracted_at"))
    # dealt out by product first: rows are sorted once, for this pick and for windows over a product's dates
    return (rows.select(*KEYS, F.struct(*PRECEDENCE).alias("_row")).repartition("product_id")
            .groupBy(*KEYS).agg(F.max("_row").alias("_row")).select(*KEYS, "_row.*"))


def with_increments(rows: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each row's sales estimate against the product's latest earlier date within the lookback."""
    w = Window.partitionBy("product_id").orderBy("full_date")
    near = F.datediff("full_date", F.lag("full_date").over(w)) <= lookback_days
    previous = F.when(near, F.lag("quantity_sold").over(w))
    return rows.withColumn("estimated_sold_increment", counter_delta(F.col("quantity_sold"), previous).cast("int"))


def restate(store: TableStore, staged: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> list:
    """Load staged rows of any landed files into the stored fact; returns the dates that were written.

    Only products that the rows name are looked at, on the dates from one
    lookback before the rows to one after them. Loading the same rows again
    changes nothing, and the order of loads doesn't matter.
    """
    if not store.has_files(RESTATED_TABLE):
        first = with_increments(last_landed(staged), lookback_days).select(*COLUMNS)
        store.overwrite_partitions(RESTATED_TABLE, first.hint("rebalance", "full_date"), ["full_date"])
        return [r[0] for r in read_restated(store).select("full_date").distinct().collect()]
    incoming = last_landed(staged).checkpoint()
    start, end = incoming.agg(F.min("full_date"), F.max("full_date")).first()
    if start is None:
        return []
    stored = store.read_partitioned(RESTATED_TABLE, SCHEMA).select(*COLUMNS)
    near = (stored.where(F.col("full_date").between(F.date_sub(F.lit(start), lookback_days), F.date_add(F.lit(end), lookback_days)))
            .join(incoming.select("product_id").distinct(), "product_id", "left_semi"))
    values = F.struct(*PRECEDENCE)
    now = (near.select(*KEYS, values.alias("_row"), F.struct(*PRECEDENCE, "estimated_sold_increment").alias("_was"))
           .unionByName(incoming.select(*KEYS, values.alias("_row")), allowMissingColumns=True)
           .groupBy(*KEYS).agg(F.max("_row").alias("_row"), F.max("_was").alias("_was")).select(*KEYS, "_row.*", "_was"))
    # rows before the first incoming date were only read as history
    changed = (with_increments(now, lookback_days).where(F.col("full_date") >= F.lit(start))
               .where(~F.col("_was").eqNullSafe(F.struct(*PRECEDENCE, "estimated_sold_increment")))
               .select(*COLUMNS).checkpoint())
    dates = [r[0] for r in changed.select("full_date").distinct().collect()]
    if dates:
        kept = stored.where(F.col("full_date").isin(dates)).join(changed.select(*KEYS), KEYS, "left_anti")
        # partitions are replaced when the whole write has ended, so it may read what it replaces
        store.overwrite_partitions(RESTATED_TABLE, kept.select(*COLUMNS).unionByName(changed).hint("rebalance", "full_date"),
                                   ["full_date"])
    return sorted(dates)


def read_restated(store: TableStore) -> DataFrame:
    """The stored restated fact."""
    return store.read_partitioned(RESTATED_TABLE, SCHEMA).select(*COLUMNS[:-1])
