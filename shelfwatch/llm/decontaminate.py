"""Finding benchmark passages in training documents by winnowed fingerprints.

Every run of five words is hashed, and of each six neighbouring hashes the
smallest is kept. Texts that share ten words in a row then share a kept
hash, although only about two in seven are kept. The kept hashes of documents
and benchmark items are joined, and around each hit the ten-word windows are
compared as text. Everything is DataFrame code.

Arrays are taken apart by ``explode_outer``: for ``explode`` the optimizer adds
a filter on the array's size, and would compute the whole array again for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storing import stored

WINDOW = 10
GRAM = 5
BROADCAST_ROWS = 500_000

_UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
_BREAKS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """Words of a text: ASCII letters (in lower case), digits and all characters beyond ASCII. Null has none."""
    plain = F.translate(text, _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    return F.coalesce(F.filter(F.split(plain, " +"), lambda w: w != ""), F.array().cast("array<string>"))


def _gram_hashes(w: Column, size: int) -> Column:
    """Hashes of every ``size`` consecutive words, in order."""
    return F.when(F.size(w) >= size, F.transform(F.sequence(F.lit(1), F.size(w) - size + 1),
                                                 lambda i: F.xxhash64(F.slice(w, i, size)))).otherwise(
        F.array().cast("array<bigint>"))


def _winnow(hashes: Column) -> Column:
    """The smallest hash of every run of neighbouring hashes that one window spans, each once."""
    span = WINDOW - GRAM + 1
    return F.when(F.size(hashes) >= span, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(hashes) - span + 1), lambda i: F.array_min(F.slice(hashes, i, span))))).otherwise(
        F.array().cast("array<bigint>"))


def _small(df: DataFrame) -> DataFrame:
    """A frame marked for broadcast if a count proves it small, else left for a shuffled join."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a ten-word window of a benchmark item.

    An item shorter than ten words is one window; an item without words has
    none. Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted
    ids of the items found, joined by commas), contaminated and spans (start
    and length in words of each window found). Null texts have no words.
    Documents are told apart by doc_id; items without an id are not counted.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(
        "size(w) > 0")
    windows = (items.select("item", F.explode_outer(F.when(F.size("w") <= WINDOW, F.array(F.array_join("w", " "))).otherwise(
        F.transform(F.sequence(F.lit(1), F.size("w") - WINDOW + 1),
                    lambda i: F.array_join(F.slice("w", i, WINDOW), " ")))).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items")))
    sizes = sorted(r[0] for r in items.where(F.size("w") < WINDOW).select(F.size("w")).distinct().collect())

    def marks_of(df: DataFrame) -> DataFrame:
        """Adds ``marks``: kept hashes of the words ``w``. Each step is a column, so it is computed once a row."""
        return (df.withColumn("_grams", _gram_hashes(F.col("w"), GRAM))
                .withColumn("marks", F.array_distinct(F.concat(
                    _winnow(F.col("_grams")), *(_gram_hashes(F.col("w"), n) for n in sizes)))))

    whole = items.where(F.size("w") >= WINDOW)
    marks = (marks_of(whole).select(F.explode_outer("marks").alias("mark"))
             .union(items.where(F.size("w") < WINDOW).select(F.xxhash64("w"))).distinct())
    held = stored(marks_of(docs.select("doc_id", words(F.col("text")).alias("w")))
                  .select("doc_id", F.explode_outer("marks").alias("mark")).join(_small(marks), "mark").distinct())

    # Where the hit documents hold the kept hashes: joined by position, so that long matches take no longer than others.
    texts = docs.select("doc_id", "text").join(_small(held.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", words(F.col("text")).alias("w"))
    starts = [(GRAM, WINDOW - GRAM, WINDOW), *((n, 0, n) for n in sizes)]
    places = reduce(DataFrame.union, [
        texts.select("doc_id", F.posexplode_outer(_gram_hashes(F.col("w"), size)).alias("i", "mark"))
        .join(held, ["doc_id", "mark"])
        .select("doc_id", F.explode_outer(F.sequence(F.col("i") + 1 - back, F.col("i") + 1)).alias("start"), F.lit(length).alias("length"))
        for size, back, length in starts]).where("start >= 1").distinct()
    near = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("near"))
    candidates = (docs.select("doc_id", "text").join(near, "doc_id", "left").select("doc_id", "near", words(F.col("text")).alias("w"))
                  .select("doc_id", F.size("w").cast("long").alias("n_words"), F.transform(
                      F.filter("near", lambda x: x["start"] + x["length"] - 1 <= F.size("w")),
                      lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"),
                                         F.array_join(F.slice("w", x["start"], x["length"]), " ").alias("window"))).alias("near")))
    found = (candidates.select("doc_id", "n_words", F.explode_outer("near").alias("at"))
             .select("doc_id", "n_words", "at.start", "at.length", "at.window")
             .join(_small(windows), "window", "left")
             .groupBy("doc_id", "n_words")
             .agg(F.array_sort(F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "length"))))
                  .alias("spans"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(1).alias("next")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(s["start"], a["next"]))).alias("n"),
            F.greatest(a["next"], s["start"] + s["length"]).alias("next")), lambda a: a["n"].cast("long"))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")
