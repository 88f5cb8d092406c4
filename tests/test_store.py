"""Stored tables follow a changed model, and rejected rows are kept in a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter

from rows import raw_frame
from shelfwatch.plans.daily import stage_runs_once
from shelfwatch.plans.jobs import staging_rejects_job
from shelfwatch.session import OPEN_FILES
from shelfwatch.sources.raw import partition_by_file_date
from shelfwatch.sources.store import TableStore


def test_upsert_follows_a_changed_model(spark, scratch):
    store = TableStore(spark, f"{scratch}/changed")
    store.replace("t", spark.createDataFrame([(1, "7", "x"), (2, "8", "y")], "id int, size string, dropped string"))
    store.upsert("t", spark.createDataFrame([(2, 9, "new")], "id int, size int, added string"), ["id"])
    table = store.read("t")
    assert table.dtypes == [("id", "int"), ("size", "int"), ("added", "string")]
    assert sorted(map(tuple, table.collect())) == [(1, 7, None), (2, 9, "new")]


def test_rejected_rows_are_stored(spark, sf0001):
    files = staging_rejects_job(spark, sf0001).inputFiles()
    assert files and all("staging_rejects" in f for f in files)


def test_listing_sees_files_within_partitions(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite_partitions("days", spark.createDataFrame([(1, "a"), (2, "b")], "id int, day string"), ["day"])
    before = store.listing(store.path("days"))
    assert before == store.listing(store.path("days"))
    store.replace_partition("days", "day", "a", spark.createDataFrame([(3,)], "id int"))
    assert before != store.listing(store.path("days"))


def test_rows_are_laid_out_by_date_without_sorting_them(spark, scratch, monkeypatch):
    write, open_files = DataFrameWriter.parquet, []

    def watched(self, *args, **options):
        open_files.append(int(spark.conf.get(OPEN_FILES)))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(OPEN_FILES)
    days = [dt.date(2026, 3, 1 + i % 3) for i in range(9)]
    runs = stage_runs_once(spark.createDataFrame(list(enumerate(days)), "id int, run_date date").coalesce(1), f"{scratch}/runs")
    raw = raw_frame(spark, [{"id": i, "source_file": f"products_{d:%Y%m%d}.parquet"} for i, d in enumerate(days)])
    files = partition_by_file_date(raw, f"{scratch}/raw")
    assert sorted(map(tuple, runs.collect())) == list(enumerate(days))
    assert sorted(map(tuple, files.select("id", "file_date").collect())) == list(enumerate(days))
    assert len(open_files) == 2 and min(open_files) > 3 and spark.conf.get(OPEN_FILES) == before
