"""How far the sources of a language differ in the words they use.

Each source of a language gives every term of that language a share of its
words. Two sources are compared by the squared differences of these shares, each
over the other source's share. A source's terms are kept as sorted arrays of
term ids and shares, cut into ranges of terms. Every pair of sources is one
merge of two such arrays: a search of the shorter in the longer finds the common
terms, and the terms that one or both lack are priced from the share that a
source gives a term it never uses. One merge answers both directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.batches import LOWER, longs, span_hashes, text_slices, word_spans
from shelfwatch.llm.storing import stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Terms of one array, and bytes of text whose words are counted together.
RANGE_TERMS = 50_000
COUNT_BYTES = 8 << 20

# ASCII characters other than letters part the terms.
IS_BREAK = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
GROUP = ["lang", "source"]


def _texts_of_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - begins
    offsets = np.append(0, np.cumsum(sizes))
    at = np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each language, source and term, over a few megabytes of text at a time."""
    for batch in batches:
        for rows, data, starts in text_slices(batch, max_bytes=COUNT_BYTES):
            data = LOWER[data]
            begins, ends, first = word_spans(data, starts, IS_BREAK)
            if not len(begins):
                continue
            langs, sources = (pc.dictionary_encode(rows.column(c)) for c in GROUP)
            group = langs.indices.to_numpy() * len(sources.dictionary) + sources.indices.to_numpy()
            owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
            hashes = span_hashes(data, begins, ends)
            # terms in order within each group; those of one document stay together
            order = np.lexsort((hashes, group[owner]))
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (group[owner[order]][1:] != group[owner[order]][:-1])
            in_new_doc = new.copy()
            in_new_doc[1:] |= owner[order][1:] != owner[order][:-1]
            cuts = np.flatnonzero(new)
            one = order[cuts]
            yield pa.RecordBatch.from_arrays(
                [*(x.dictionary.take(x.indices.take(pa.array(owner[one]))) for x in (langs, sources)),
                 _texts_of_spans(data, begins[one], ends[one]), longs(np.diff(np.append(cuts, len(order)))),
                 longs(np.add.reduceat(in_new_doc.astype(np.int64), cuts))],
                [*GROUP, "term", "n", "docs"])


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of a group's words in units of 1e-9, never 0: exact for any count."""
    wide = "decimal(38,0)"
    return F.lit(1) + F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"),
                                      (total + terms).cast(wide))


def divergence(p, q):
    """The squared difference of two shares over the second, rounded down (arrays of 64-bit integers)."""
    return (p - q) * (p - q) // q


def merge_shares(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int],
                 terms: int) -> tuple[int, int]:
    """Divergence of a from b and of b from a over ``terms`` terms.

    Each side holds its sorted term ids, their shares, and its share of a term that it lacks.
    """
    if len(a[0]) > len(b[0]):
        return merge_shares(b, a, terms)[::-1]
    (ids, p, p0), (others, q, q0) = a, b
    at = np.searchsorted(others, ids)
    both = at < len(others)
    both[both] = others[at[both]] == ids[both]
    only_b = np.ones(len(others), bool)
    only_b[at[both]] = False
    p = np.concatenate([p, np.full(only_b.sum(), p0)])
    q = np.concatenate([np.where(both, q[np.minimum(at, len(q) - 1)], q0) if len(q) else np.full(len(ids), q0), q[only_b]])
    absent = terms - len(p)
    return (int(divergence(p, q).sum()) + absent * divergence(p0, q0),
            int(divergence(q, p).sum()) + absent * divergence(q0, p0))


def _merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The divergence of each pair's range of terms, in both directions."""
    for batch in batches:
        out = []
        for i in range(batch.num_rows):
            ids, shares = ([batch.column(f"{x}_{side}")[i] for side in "ab"] for x in ("ids", "shares"))
            sides = [(*(v.values.to_numpy().astype(np.int64) if v.is_valid else np.zeros(0, np.int64) for v in (x, y)),
                      batch.column(f"none_{side}")[i].as_py()) for x, y, side in zip(ids, shares, "ab")]
            out.append(merge_shares(*sides, batch.column("terms")[i].as_py()))
        found = np.array(out, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("source_a"), batch.column("source_b"), longs(found[:, 0]), longs(found[:, 1])],
            ["lang", "source_a", "source_b", "a_from_b", "b_from_a"])


def _ranked(df: DataFrame, part: str, top: int | None = None) -> DataFrame:
    """Rows of lang, source, item and value with their rank in the group."""
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    out = df.withColumn("rank", F.row_number().over(order))
    if top is not None:
        out = out.where(F.col("rank") <= top)
    return out.select(*GROUP, F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), "rank")


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set each source apart.

    Terms are runs of letters with A-Z in lower case; a language keeps those of
    ``min_docs`` documents or more. Returns lang, source, part, item, value and
    rank (from 1, by descending value, then item). In part ``pair`` the item is
    another source of the language and the value how far this source's shares
    lie from it over all kept terms. In part ``term`` the items are the
    ``top_terms`` terms that the source uses more than its language does. Null
    text, lang and source count as empty; a source without terms has pairs only.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counted = stored(texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                     .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = stored(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
                  .where(F.col("docs") >= min_docs).select("lang", "term", "lang_n"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    most = langs.agg(F.max("terms")).first()[0] or 0
    ranges = F.lit(math.ceil(most / RANGE_TERMS) or 1)
    place = F.row_number().over(Window.partitionBy("lang", "range").orderBy("term"))
    named = kept.withColumn("range", F.pmod(F.xxhash64("term"), ranges)).withColumn("id", place).join(langs, "lang").select(
        "lang", "term", "range", "id", share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    counts = stored(counted.join(named, ["lang", "term"]).drop("docs"))
    groups = stored(texts.select(*GROUP).distinct()
                    .join(counts.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left").join(langs, "lang", "left")
                    .na.fill(0, ["total", "terms"]).select(*GROUP, "total", "terms"))

    shares = counts.join(groups, GROUP).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    above = shares.where("p > q").select(*GROUP, F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    arrays = (shares.groupBy(*GROUP, "range")
              .agg(F.sort_array(F.collect_list(F.struct("id", F.col("p").cast("int").alias("p")))).alias("x"))
              .select(*GROUP, "range", F.col("x.id").alias("ids"), F.col("x.p").alias("shares")))
    sizes = kept.groupBy("lang", F.pmod(F.xxhash64("term"), ranges).alias("range")).agg(F.count("*").alias("terms"))
    none = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))
    a, b = (groups.select("lang", F.col("source").alias(f"source_{x}"), none.alias(f"none_{x}")) for x in "ab")
    pairs = a.join(b, "lang").where("source_a < source_b")
    tasks = pairs.join(sizes, "lang")
    for x in "ab":
        tasks = tasks.join(arrays.toDF("lang", f"source_{x}", "range", f"ids_{x}", f"shares_{x}"),
                           ["lang", f"source_{x}", "range"], "left")
    merged = tasks.mapInArrow(_merge_pairs, "lang string, source_a string, source_b string, a_from_b long, b_from_a long")
    merged = merged.groupBy("lang", "source_a", "source_b").agg(F.sum("a_from_b").alias("ab"), F.sum("b_from_a").alias("ba"))
    both = pairs.join(merged, ["lang", "source_a", "source_b"], "left").select("lang", F.explode(F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item"), F.col("ab").alias("value")),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item"), F.col("ba").alias("value")))).alias("x"))
    both = both.select("lang", "x.source", "x.item", F.coalesce("x.value", F.lit(0)).alias("value"))
    return _ranked(both, "pair").union(_ranked(above, "term", top_terms))
