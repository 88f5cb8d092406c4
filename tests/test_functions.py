"""Golden cases of the column-level cleaning rules and hashed keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwatch.functions import cleaning as C
from shelfwatch.functions import keys as K


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_blank(spark):
    assert _eval(spark, ["  a ", "", "  ", "\ta\n", None], C.trim_blank) == ["a", None, None, "a", None]


def test_brand_recovery_order(spark):
    rows = [("A", "{'brand_name': 'B'}", None), (None, "{'brand_name': 'B'}", None),
            (None, None, "[{'code': 'brand_name', 'text': 'C'}]"), (None, None, None),
            (None, "{'tracking': {'brand_name': \"O'Lam\"}}", None),
            (None, None, "[{'code': 'other', 'text': 'X'}, {'code': 'brand_name', 'type': 'b', 'text': \"Bà's\"}]")]
    df = spark.createDataFrame(rows, "n string, i string, b string")
    got = [r[0] for r in df.select(C.recover_brand_name(F.col("n"), F.col("i"), F.col("b"))).collect()]
    assert got == ["A", "B", "C", None, "O'Lam", "Bà's"]


def test_badge_text_stays_within_one_badge(spark):
    badges = "[{'code': 'brand_name', 'type': 'x'}, {'code': 'other', 'text': 'Not a brand'}]"
    assert _eval(spark, [badges], lambda c: C.badge_text(c, "brand_name")) == [None]


def test_synthetic_brand_id(spark):
    df = spark.createDataFrame([(18802.0, None), (None, "A"), (None, "a"), (None, None)], "i double, n string")
    got = [r[0] for r in df.select(C.resolve_brand_id(F.col("i"), F.col("n"))).collect()]
    assert got == [18802, -221806051, -221806051, -1]


def test_quantity_sold(spark):
    values = ["{'text': 'sold 1k', 'value': 1200}", "37", "{}", None, "3000000000", '{"value": 5}']
    assert _eval(spark, values, C.parse_quantity_sold) == [1200, 37, 0, 0, 0, 5]


def test_flags(spark):
    values = ["True", "TRUE", "1", "yes", "1.0", "0", None]
    assert _eval(spark, values, C.parse_flag) == [True, True, True, False, False, False, False]


def test_snapshot_time(spark):
    got = _eval(spark, ["20260605", "2026-06-05 10:30:00", "20261305", "202606", None], C.parse_snapshot_time)
    assert got == [dt.datetime(2026, 6, 5), dt.datetime(2026, 6, 5, 10, 30), None, None, None]


def test_path_levels(spark):
    df = spark.createDataFrame([("1/2/3/4/5",), ("1/2",), ("unknown",)], "p string")
    got = [tuple(r) for r in df.select(*C.path_levels(F.col("p"))).collect()]
    assert got == [("1", "2", "3", "4"), ("1", "2", None, None), ("unknown", None, None, None)]


def test_hash_vectors(spark):
    texts = ["a", "unknown", "1/2/8322/316", "nhã nam"]
    expected = [-3292477735350538661, -7775506722156024039, -42607493263205171, -4557889288920350503]
    assert _eval(spark, texts, K.xxh64) == expected
    df = spark.createDataFrame([(101, dt.datetime(2026, 6, 5))], "p long, t timestamp_ntz")
    assert df.select(K.snapshot_key(F.col("p"), F.col("t"))).first()[0] == 9169385471014806584


def test_null_text_has_no_key(spark):
    assert _eval(spark, [None], K.xxh64) == [None]


def test_counter_delta(spark):
    df = spark.createDataFrame([(15, 10), (0, 40), (43, 0), (5, None)], "c int, p int")
    assert [r[0] for r in df.select(C.counter_delta(F.col("c"), F.col("p"))).collect()] == [5, 0, 43, 0]
