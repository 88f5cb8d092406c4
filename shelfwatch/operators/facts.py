"""The periodic snapshot fact and its daily sales estimate.

Listings expose only a cumulative units-sold counter, so a day's sales are
estimated as the non-negative change of that counter since the product's
previous snapshot, and revenue as that change times the current price.

Three builds share the row layout:

* ``fact_snapshot_full`` - first build over many days: the previous snapshot
  is the product's preceding row, however old (a ``lag`` window).
* ``fact_incremental_replay`` - what loading every day in order with a 30-day
  lookback leaves, computed in one pass with a bounded range window instead of
  one job per day.
* ``load_fact_day`` - the real daily load into a stored fact table: it reads
  only the last 30 days of history (partition pruning on ``date_id``) and
  appends, or replaces the day's partition for an idempotent rerun.

All of them shuffle staged rows once, on ``product_id``: repeated rows collapse
and the window runs over the same sorted rows.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.calendar import as_date, as_timestamp, calendar_date_id
from shelfwatch.functions.cleaning import counter_delta
from shelfwatch.functions.keys import category_key, delivery_key, snapshot_key
from shelfwatch.operators.dimensions import DEFAULT_RUN_TS
from shelfwatch.schemas import FACT_COLUMNS, FACT_SCHEMA, STAGING_COLUMNS
from shelfwatch.sources.raw import file_date
from shelfwatch.sources.store import TableStore, sync_partitioned

LOOKBACK_DAYS = 30
LOAD_HOUR = 6
EPOCH = dt.date(1970, 1, 1)


def load_time(run_date: Column, hour: int = LOAD_HOUR) -> Column:
    """The load timestamp of a run date's daily job."""
    return F.make_timestamp_ntz(F.year(run_date), F.month(run_date), F.dayofmonth(run_date),
                                F.lit(hour), F.lit(0), F.lit(0))


# Preference among repeated staged rows of one snapshot: the highest counter, then the highest
# price, then the other staged columns in layout order, the derived brand id last.
SNAPSHOT_PREFERENCE = ("quantity_sold", "price")
SNAPSHOT_ORDER = (list(SNAPSHOT_PREFERENCE)
                  + [c for c in STAGING_COLUMNS
                     if c not in SNAPSHOT_PREFERENCE + ("product_id", "extracted_at", "brand_id")]
                  + ["brand_id"])


# Descriptions that no fact row holds: they only settle ties between rows that repeat one snapshot.
DESCRIPTIONS = SNAPSHOT_ORDER[SNAPSHOT_ORDER.index("sku"):SNAPSHOT_ORDER.index("brand_name") + 1]

# Slots of the map of repeated snapshots: 256 bitmaps of 32,768 bits, 1 MB whatever the input.
MAP_PARTS = 256
PART_BITS = 32768

# Staged rows that one task sorts, in some 100 MB of memory.
ROWS_PER_TASK = 250_000


def sorting_tasks(staged: DataFrame, rows: int | None = None) -> int | None:
    """Among how many tasks a table of many days is dealt out, so that a task's memory doesn't grow with the table.

    None where the session's own number of shuffle partitions is enough. The rows are counted if their number isn't given.
    """
    needed = -(-(staged.count() if rows is None else rows) // ROWS_PER_TASK)
    return needed if needed > int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _dealt_by_product(rows: DataFrame, tasks: int | None) -> DataFrame:
    return rows.repartition(tasks, "product_id") if tasks else rows.repartition("product_id")


def _repeated(staged: DataFrame, keys: list[str], tasks: int | None = None) -> Column:
    """Whether a row's snapshot may have other staged rows: always true when it has, rarely when it has not.

    Repeated snapshots are marked by hash in a map of fixed size, which every task gets.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(MAP_PARTS * PART_BITS))
    part, bit = F.floor(slot / PART_BITS).cast("int"), slot % PART_BITS
    rows = _dealt_by_product(staged.select(*keys), tasks) if tasks else staged
    marked = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
              .groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits")))
    by_part = marked.agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("m"))
    parts = by_part.select(F.transform(F.sequence(F.lit(0), F.lit(MAP_PARTS - 1)), lambda i: F.try_element_at("m", i)))
    byte = F.substring(F.get(parts.scalar(), part), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(value, (bit % 8).cast("int")) == 1, F.lit(False))


def one_row_per_snapshot(staged: DataFrame, by: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """Collapse staged rows of one product and time (one snapshot) to a single whole row, without its descriptions.

    The kept row is the greatest by ``SNAPSHOT_ORDER``, the same on every
    rerun. Long descriptions travel only with snapshots that may be repeated.
    Rows are dealt out and sorted by product once, in the order that windows
    over a product's rows need too. ``by`` adds grouping columns (such as the run date).
    ``tasks`` is the number of tasks that sort them (see ``sorting_tasks``).
    """
    keys = ["product_id", *by, "extracted_at"]
    kept = [c for c in SNAPSHOT_ORDER if c not in DESCRIPTIONS and c != "primary_category_name"]
    repeated = _repeated(staged, keys, tasks)
    order = []
    for c in SNAPSHOT_ORDER:
        if c == DESCRIPTIONS[0]:
            order.append(F.when(F.col("_repeated"), F.struct(*DESCRIPTIONS)).alias("_described"))
        elif c == "primary_category_name":
            order.append(F.when(F.col("_repeated"), F.col(c)).alias(c))
        elif c in kept:
            order.append(F.col(c))
    rows = staged.withColumn("_repeated", repeated).select(*keys, F.struct(*order).alias("_r"))
    return (_dealt_by_product(rows, tasks).groupBy(*keys).agg(F.max("_r").alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in kept]))


def snapshot_rows(staged: DataFrame, loaded_at: Column, carry: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """Fact rows of priced staged rows, one per snapshot, before the sales estimate.

    Keys are hashed, not looked up: the snapshot (product and time), the
    category path and the delivery combination. ``date_id`` is NULL for a date
    outside the calendar, as a left join to ``dim_date`` would give.
    ``loaded_at`` may refer to the ``carry`` columns, which group the rows too.
    """
    s = one_row_per_snapshot(staged.where(F.col("price") > 0), by=carry, tasks=tasks)
    return s.select(
        snapshot_key(F.col("product_id"), F.col("extracted_at")).alias("snapshot_id"),
        "product_id", "seller_id", "brand_id",
        category_key(F.col("primary_category_path")).alias("category_id"),
        calendar_date_id(F.col("extracted_at")).alias("date_id"),
        delivery_key(F.col("order_route"), F.col("freeship_campaign"), F.col("fastest_delivery_time"),
                     F.col("is_express_delivery"), F.col("is_nextday_delivery"),
                     F.col("is_normal_delivery")).alias("delivery_id"),
        "price", "original_price", "discount", "discount_rate", "rating_average", "review_count",
        "quantity_sold", "is_high_price_penalty", "is_top_brand", "is_verified", "is_authentic",
        "is_hero", "extracted_at", loaded_at.cast("timestamp_ntz").alias("loaded_at"),
        *carry,
    )


def fact_snapshot_full(staged: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """First build over all staged days: increment against the previous snapshot, however old."""
    rows = snapshot_rows(staged, F.lit(as_timestamp(run_ts)), tasks=sorting_tasks(staged))
    prev = F.lag("quantity_sold").over(Window.partitionBy("product_id").orderBy("extracted_at"))
    return (rows.withColumn("estimated_sold_increment", counter_delta(F.col("quantity_sold"), prev).cast("int"))
            .select(*FACT_COLUMNS))


def with_previous_snapshot(facts: DataFrame) -> DataFrame:
    """Each fact row with the same product's preceding row (by extracted_at): time, counter, price."""
    w = Window.partitionBy("product_id").orderBy("extracted_at")
    return facts.select("*",
                        F.lag("extracted_at").over(w).alias("prev_extracted_at"),
                        F.lag("quantity_sold").over(w).alias("prev_quantity_sold"),
                        F.lag("price").over(w).alias("prev_price"))


# -- one-pass replay of the daily incremental load --------------------------------------------

_PREV_SCHEMA = T.StructType([T.StructField("run_date", T.DateType()),
                             T.StructField("snapshot_id", T.LongType()),
                             T.StructField("_prev", T.IntegerType())])


def _exact_previous(lookback: int):
    """Previous counter per row for one product, by the daily load's rules, with plain numpy."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        prev = pd.array([pd.NA] * n, dtype="Int32")
        if n:
            run = pd.to_datetime(pdf["run_date"]).to_numpy(dtype="datetime64[D]").astype(np.int64)
            day = pdf["_day"].to_numpy(dtype=np.int64)
            did = pdf["date_id"].to_numpy(dtype="float64", na_value=np.nan)
            qty = pdf["quantity_sold"].to_numpy(dtype=np.int64)
            has_id = ~np.isnan(did)
            # a candidate was stored by an earlier run, has a smaller date id,
            # and is dated within the lookback of the loading run's date
            cand = ((run[None, :] < run[:, None]) & has_id[None, :] & has_id[:, None]
                    & (did[None, :] < did[:, None]) & (day[None, :] >= (run[:, None] - lookback)))
            # greatest date id first, then the higher counter
            score = np.where(cand, np.nan_to_num(did).astype(np.int64)[None, :] * (1 << 31) + qty[None, :], -1)
            best = score.argmax(axis=1)
            found = cand[np.arange(n), best]
            prev[found] = qty[best[found]]
        return pd.DataFrame({"run_date": pdf["run_date"].to_numpy(),
                             "snapshot_id": pdf["snapshot_id"].to_numpy(), "_prev": prev})
    return fn


def has_off_date_rows(staged_by_run: DataFrame) -> bool:
    """Whether any staged row is dated off the run date that loads it (one short scan)."""
    return not staged_by_run.where(F.to_date("extracted_at") != F.col("run_date")).isEmpty()


def fact_incremental_replay(staged_by_run: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                            load_hour: int = LOAD_HOUR, exact_fallback: bool | None = None) -> DataFrame:
    """The stored fact after loading each run date's batch in date order with a bounded lookback.

    ``staged_by_run`` holds staged rows with a ``run_date`` column (the day
    whose job loads them). A row's previous counter is that of the stored row
    of the same product with the greatest smaller ``date_id``, among rows
    loaded by earlier runs and dated within ``lookback_days`` of the run date.

    When every row of a product is dated on its run date (the normal case),
    "loaded earlier" is the same as "dated earlier", and the lookup is a
    range window over the product's days. Products with a row dated off its
    run date take an exact per-product pass instead; both paths share the
    shuffle on ``product_id``. ``exact_fallback=None`` plans that pass only
    when such rows exist.
    """
    off_date = F.to_date("extracted_at") != F.col("run_date")
    counted, off_date_rows = staged_by_run.agg(F.count(F.lit(1)), F.count(F.when(off_date, 1))).first()
    if exact_fallback is None:
        exact_fallback = off_date_rows > 0
    day = F.datediff(F.to_date("extracted_at"), F.lit(EPOCH))
    rows = snapshot_rows(staged_by_run.withColumn("_day", day), load_time(F.col("run_date"), load_hour), carry=("_day", "run_date"),
                         tasks=sorting_tasks(staged_by_run, counted))
    flagged = rows.withColumn(
        "_odd", F.max((F.to_date("extracted_at") != F.col("run_date")).cast("int"))
        .over(Window.partitionBy("product_id")))

    w = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-lookback_days, -1)
    # the latest earlier day wins; two snapshots on that day resolve to the higher counter
    rank = F.when(F.col("date_id").isNotNull(), F.struct("_day", "quantity_sold"))
    prev = F.when(F.col("date_id").isNotNull(), F.max_by("quantity_sold", rank).over(w))
    regular = flagged.where(F.col("_odd") == 0).withColumn("_prev", prev)
    if not exact_fallback:
        return _with_increment(regular)

    odd = flagged.where(F.col("_odd") == 1)
    odd_prev = (odd.select("product_id", "run_date", "snapshot_id", "date_id", "_day", "quantity_sold")
                .groupBy("product_id").applyInPandas(_exact_previous(lookback_days), _PREV_SCHEMA))
    irregular = odd.join(odd_prev, ["run_date", "snapshot_id"], "left")

    return _with_increment(regular.unionByName(irregular.select(*regular.columns)))


def _with_increment(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("estimated_sold_increment",
                            counter_delta(F.col("quantity_sold"), F.col("_prev")).cast("int"))
            .select(*FACT_COLUMNS))


# -- the real daily load into a stored fact table --------------------------------------------

FACT_TABLE = "fact_product_snapshot"


def previous_counter_asof(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Backward as-of lookup: each batch row's latest history counter with a smaller date id.

    Written as a union and one window over ``product_id`` (no join fan-out):
    the counter is carried forward from history rows only. Adds it as ``_prev``, and its date as previous_date_id.
    """
    hist = history.select("product_id", "date_id", F.col("quantity_sold").alias("_hq"))
    cur = batch.select("product_id", "date_id", F.struct(*batch.columns).alias("_row"))
    both = cur.unionByName(hist, allowMissingColumns=True)
    w = Window.partitionBy("product_id").orderBy("date_id").rangeBetween(Window.unboundedPreceding, -1)
    # the greatest earlier date id wins; two stored rows on it resolve to the higher counter
    rank = F.when(F.col("_row").isNull(), F.struct("date_id", "_hq"))
    prev = F.when(F.col("date_id").isNotNull(), F.max(rank).over(w))
    return (both.withColumn("_p", prev).where(F.col("_row").isNotNull())
            .select("_row.*", F.col("_p._hq").alias("_prev"), F.col("_p.date_id").alias("previous_date_id")))


def previous_counter_of_day(batch: DataFrame, history: DataFrame) -> DataFrame:
    """``previous_counter_asof`` for a batch dated on one day, with ``history`` from before that day only.

    All rows of a product then share one previous counter, so history shrinks
    to a row per product before it is shuffled, and the batch stays where it is.
    """
    latest = history.groupBy("product_id").agg(F.max(F.struct("date_id", "quantity_sold")).alias("_p"))
    prev = F.when(F.col("date_id").isNotNull(), F.col("_p"))
    return (batch.join(latest, "product_id", "left").withColumn("_p", prev)
            .select(*batch.columns, F.col("_p.quantity_sold").alias("_prev"), F.col("_p.date_id").alias("previous_date_id")))


def daily_batch(staged_day: DataFrame, run_date, load_hour: int = LOAD_HOUR) -> DataFrame:
    """One run date's fact rows before the sales estimate: priced, one row per snapshot."""
    loaded = F.lit(dt.datetime.combine(as_date(run_date), dt.time(load_hour)))
    return snapshot_rows(staged_day, loaded)


def load_fact_day(store: TableStore, staged_day: DataFrame, run_date, idempotent: bool = True,
                  lookback_days: int = LOOKBACK_DAYS, load_hour: int = LOAD_HOUR, regular: bool = False,
                  model: T.StructType = FACT_SCHEMA) -> dict:
    """Load one run date's staged rows into the stored fact table.

    History is read only from the partitions of the last ``lookback_days``
    days before the run date. With ``idempotent`` the day's partition is
    replaced, so a rerun or retry leaves each snapshot once and keeps the
    earlier choice among repeated staged rows; otherwise rows are appended
    with no key check, as a plain append load does. Returns the number of
    rows loaded and their units, observed during the write. ``regular``
    states that every staged row is dated on the run date, which skips the
    check for rows landing in other days' partitions and shuffles less history. The stored table is
    aligned with ``model`` first, which may also hold previous_date_id, the
    date that the increment is measured against.
    """
    sync_partitioned(store, FACT_TABLE, model, ["date_id"])
    day = as_date(run_date)
    run_id = int(day.strftime("%Y%m%d"))
    floor = day - dt.timedelta(days=lookback_days)
    loaded_at = dt.datetime.combine(day, dt.time(load_hour))
    history = (store.read_partitioned(FACT_TABLE, model)
               .where((F.col("date_id") >= int(floor.strftime("%Y%m%d")))
                      & (F.to_date("extracted_at") >= F.lit(floor))))
    if idempotent:
        # a rerun must not see its own earlier output
        history = history.where((F.col("date_id") != run_id) & (F.col("loaded_at") != F.lit(loaded_at)))
    batch = daily_batch(staged_day, day, load_hour)
    foreign = []
    if idempotent and not regular:
        foreign = [r[0] for r in batch.where(F.col("date_id").isNull() | (F.col("date_id") != run_id))
                   .select("date_id").distinct().collect()]
    if idempotent or regular:
        # reloading an old date reads nothing stored after its rows
        history = history.where(F.col("date_id") <= max([run_id, *(f for f in foreign if f is not None)]))
    obs = Observation(f"fact_load_{run_id}")
    measured = (previous_counter_of_day(batch, history.where(F.col("date_id") < run_id)) if regular
                else previous_counter_asof(batch, history))
    out = (measured
           .withColumn("estimated_sold_increment", counter_delta(F.col("quantity_sold"), F.col("_prev")).cast("int"))
           .select(*[F.col(f.name).cast(f.dataType) for f in model.fields])
           .observe(obs, F.count(F.lit(1)).alias("fact_rows"),
                    F.count(F.when(F.col("date_id") == run_id, 1)).alias("own_rows"),
                    F.coalesce(F.sum("estimated_sold_increment"), F.lit(0)).cast("bigint").alias("units")))
    if not idempotent:
        store.append(FACT_TABLE, out, ["date_id"])
    elif not foreign:
        store.overwrite_partitions(FACT_TABLE, out, ["date_id"])
    else:
        # Rows dated off the run date land in other days' partitions: rewrite those
        # partitions with their other rows kept, from a checkpointed copy, because the
        # write replaces the files it would otherwise read.
        ids = [f for f in foreign if f is not None]
        in_foreign = F.col("date_id").isin(ids) if ids else F.lit(False)
        if None in foreign:
            in_foreign = in_foreign | F.col("date_id").isNull()
        keep = (store.read_partitioned(FACT_TABLE, model).where(in_foreign)
                .where(F.col("loaded_at") != F.lit(loaded_at)).select(*model.names))
        merged = keep.unionByName(out).checkpoint(eager=True)
        store.overwrite_partitions(FACT_TABLE, merged, ["date_id"])
    metrics = obs.get
    if idempotent and not metrics["own_rows"]:
        # a write replaces only partitions it has rows for
        store.empty_partition(FACT_TABLE, "date_id", run_id, model)
    if foreign:
        written = store.read_partitioned(FACT_TABLE, model).where(F.col("loaded_at") == F.lit(loaded_at))
        row = written.agg(F.count(F.lit(1)), F.coalesce(F.sum("estimated_sold_increment"), F.lit(0))).first()
        metrics = {"fact_rows": row[0], "units": row[1]}
    return {"fact_rows": int(metrics["fact_rows"] or 0), "units": int(metrics["units"] or 0)}


def load_fact_file(store: TableStore, staged: DataFrame, run_date, load_key: str, part: int = 0,
                   table: str = FACT_TABLE, lookback_days: int = LOOKBACK_DAYS, load_hour: int = LOAD_HOUR) -> list:
    """Load one landed file's staged rows as ``run_date``'s batch; safe to repeat for the same file and part.

    The table is partitioned by ``date_id``, ``load_key`` (the file) and
    ``part``, so a repeated load replaces exactly its own rows, and the lookup
    never sees rows of the same file. Where a file lands in several parts, a
    later one adds the snapshots that the others lack. History is read from the
    last ``lookback_days`` days only. Returns the date ids the file's rows landed in, observed during the write.
    """
    day = as_date(run_date)
    floor = day - dt.timedelta(days=lookback_days)
    schema = T.StructType(FACT_SCHEMA.fields + [T.StructField("load_key", T.StringType()),
                                                T.StructField("part", T.LongType())])
    stored = store.read_partitioned(table, schema)
    others = stored.where((F.col("load_key") == load_key) & (F.col("part") != part)).select("snapshot_id")
    history = (stored
               .where((F.col("date_id") >= int(floor.strftime("%Y%m%d")))
                      & (F.to_date("extracted_at") >= F.lit(floor)) & (F.col("load_key") != load_key)))
    batch = daily_batch(staged, day, load_hour).join(others, "snapshot_id", "left_anti")
    date_id = calendar_date_id(F.col("extracted_at"))
    first, last = staged.where(F.col("price") > 0).agg(F.min(date_id), F.max(date_id)).first()
    # nearly every file holds one date only, which needs a row of history per product instead of all of it
    measured = (previous_counter_of_day(batch, history.where(F.col("date_id") < first)) if first is not None and first == last
                else previous_counter_asof(batch, history))
    obs = Observation(f"file_load_{abs(hash((load_key, part)))}")
    out = (measured
           .withColumn("estimated_sold_increment", counter_delta(F.col("quantity_sold"), F.col("_prev")).cast("int"))
           .select(*FACT_COLUMNS, F.lit(load_key).alias("load_key"), F.lit(part).cast("long").alias("part"))
           .observe(obs, F.collect_set("date_id").alias("date_ids"),
                    F.count(F.when(F.col("date_id").isNull(), 1)).alias("undated")))
    store.overwrite_partitions(table, out, ["date_id", "load_key", "part"])
    metrics = obs.get
    return list(metrics["date_ids"] or []) + ([None] if metrics["undated"] else [])


def expected_stream_fact(staged: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """What loading landed files one by one as they arrive must store, with the range open to each value.

    ``staged`` carries source_file and landed_at. A row is measured against the
    latest earlier date of its product among files that arrived before its own,
    so a late file changes only what is loaded after it. Repeated rows leave a
    choice, hence a lowest and a highest price, counter and increment. One
    window per product finds both the earlier dates and the earlier files.
    """
    arrival = staged.groupBy("source_file").agg(F.min("landed_at").alias("landed"))
    arrival = arrival.select("source_file", F.row_number().over(Window.orderBy("landed", "source_file")).alias("_arrival"))
    rows = (staged.where(F.col("price") > 0).groupBy("source_file", "product_id", "extracted_at").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min("quantity_sold").alias("min_quantity"), F.max("quantity_sold").alias("max_quantity"))
        .withColumn("date_id", calendar_date_id(F.col("extracted_at"))).withColumn("_day", F.unix_date(F.to_date("extracted_at")))
        .withColumn("_floor", F.unix_date(file_date(F.col("source_file"))) - lookback_days)
        .join(arrival, "source_file"))
    # the lookback counts from the file's date, so rows dated after it look back further
    reach = staged.agg(F.max(F.datediff(F.to_date("extracted_at"), file_date(F.col("source_file"))))).first()[0] or 0
    w = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-lookback_days - max(reach, 0), -1)
    dated = F.when(F.col("date_id").isNotNull(), F.struct("_arrival", "_day", "min_quantity", "max_quantity"))
    rows = rows.withColumn("_earlier", F.filter(F.collect_list(dated).over(w), lambda x: (
        x["_arrival"] < F.col("_arrival")) & (x["_day"] >= F.col("_floor"))))
    highest = F.array_max(F.transform("_earlier", lambda x: F.struct(x["_day"], x["max_quantity"].alias("q"))))["q"]
    lowest = -F.array_max(F.transform("_earlier", lambda x: F.struct(x["_day"], (-x["min_quantity"]).alias("q"))))["q"]

    def increment(quantity: str, previous: Column) -> Column:
        return F.when(F.col("date_id").isNull(), 0).otherwise(counter_delta(F.col(quantity), previous)).cast("int")
    return rows.select(
        "source_file", snapshot_key(F.col("product_id"), F.col("extracted_at")).alias("snapshot_id"), "product_id", "date_id",
        "min_price", "max_price", "min_quantity", "max_quantity", increment("min_quantity", highest).alias("min_increment"),
        increment("max_quantity", lowest).alias("max_increment"))


def read_fact(store: TableStore) -> DataFrame:
    """The stored fact table with its columns in order."""
    return store.read_partitioned(FACT_TABLE, FACT_SCHEMA).select(*FACT_COLUMNS)
