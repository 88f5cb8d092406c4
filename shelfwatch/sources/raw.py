"""Raw listing files: reading under the fixed schema, per-day selection, legacy unification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.calendar import as_date, yyyymmdd
from shelfwatch.schemas import LEGACY_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from shelfwatch.session import one_open_file_per_partition


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw listing files under the fixed 51-column schema, matched by name.

    Columns a file lacks read as NULL. The path may be one file, a folder of
    daily files, or a folder partitioned by crawl date.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_legacy(spark: SparkSession, path: str) -> DataFrame:
    """Scan files of the older crawler under their own fixed 24-column schema."""
    return spark.read.schema(LEGACY_SCHEMA).parquet(path)


def file_date(source_file: Column) -> Column:
    """The date named by a landed file, from the first yyyyMMdd run of digits in its name."""
    return F.try_to_date(F.regexp_extract(source_file, r"(\d{8})", 1), "yyyyMMdd")


FILE_DATE = "file_date"


def select_run_date_file(raw: DataFrame, run_date) -> DataFrame:
    """Rows of the run date's file as it stood at run time.

    A row belongs to the run when its file name contains the date as yyyyMMdd
    and it landed on or before that date; a file that lands later is not seen.
    On raw data laid out by ``partition_by_file_date`` only that date's
    partition is read.
    """
    day = as_date(run_date)
    cond = F.col("source_file").contains(yyyymmdd(day)) & (F.to_date("landed_at") <= F.lit(day))
    if FILE_DATE in raw.columns:
        cond = (F.col(FILE_DATE) == F.lit(day)) & cond
    return raw.where(cond)


def partition_by_file_date(raw: DataFrame, path: str) -> DataFrame:
    """Store raw rows partitioned by the date their file names, and read them back.

    Landed files are named ``products_yyyyMMdd.parquet``, so a daily job then
    reads one partition instead of scanning every day's rows.
    """
    with one_open_file_per_partition(raw.sparkSession):
        with_file_date(raw, FILE_DATE).write.mode("errorifexists").partitionBy(FILE_DATE).parquet(path)
    return raw.sparkSession.read.parquet(path)


def with_file_date(df: DataFrame, name: str = "run_date") -> DataFrame:
    """Add the date each row's file names, as a plain projection."""
    return df.withColumn(name, file_date(F.col("source_file")))


def on_time_files(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Every row a daily job would see, tagged with the run date that sees it.

    This is the union of ``select_run_date_file`` over all run dates, computed
    in one scan: the run date is the date in the file name, and rows that
    landed after it are left out. Works on raw or staged rows that carry
    ``source_file`` and ``landed_at``.
    """
    tagged = with_file_date(raw)
    cond = F.col("run_date").isNotNull() & (F.to_date("landed_at") <= F.col("run_date"))
    if start is not None:
        cond = cond & (F.col("run_date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("run_date") <= F.lit(as_date(end)))
    return tagged.where(cond)


def _whole(col: Column) -> Column:
    """A double as bigint when it is a whole number in range, else NULL."""
    return F.when(col == F.floor(col), col.try_cast("bigint"))


def unify_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy rows converted to the raw schema: drifted types fixed, missing columns NULL."""
    conv = {
        "seller_id": _whole(F.col("seller_id")),
        "price": _whole(F.col("price")),
        "original_price": _whole(F.col("original_price")),
        "discount": _whole(F.col("discount")),
        "discount_rate": _whole(F.col("discount_rate")),
        "brand_id": F.btrim(F.col("brand_id")).try_cast("double"),
        "shippable": F.when(F.lower(F.col("shippable")) == "true", F.lit(True))
                      .when(F.lower(F.col("shippable")) == "false", F.lit(False)),
        "is_authentic": F.col("is_authentic").cast("bigint"),
        "is_verified": F.col("is_verified").cast("bigint"),
        "quantity_sold": F.col("quantity_sold").cast("string"),
    }
    present = set(legacy.columns)
    cols = []
    for f in RAW_SCHEMA.fields:
        if f.name in conv and f.name in present:
            expr = conv[f.name]
        elif f.name in present:
            expr = F.col(f.name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return legacy.select(*cols)


def unified_raw(raw: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current and legacy raw rows under the one raw schema, repeats kept."""
    return raw.select(*RAW_COLUMNS).unionByName(unify_legacy(legacy))
