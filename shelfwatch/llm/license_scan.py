"""Licence notices in texts, by the Dice coefficient over word bigrams.

A text is compared by lines, sentences, paragraphs and as a whole, and by windows
of each notice's length. Only notices of which the text holds enough bigrams to
reach the limit are compared. Of licences that match overlapping words, the one
with the highest coefficient counts.
Everything is DataFrame code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.license_templates import NOTICES

MIN_DICE = 0.85


def _words_of(notice: str) -> list[str]:
    return re.sub(r"[^a-z0-9]+", " ", notice.lower()).split()


def _bigrams_of(notice: str) -> list[str]:
    words = _words_of(notice)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _templates(notices: dict[str, list[str]]) -> Column:
    """Notices and their paragraphs as an array of licence, number of words, bigrams."""
    parts = {(name, len(_words_of(part)), tuple(_bigrams_of(part))) for name, texts in notices.items() for text in texts
             for part in [text, *text.split("\n\n")]}
    return F.array(*(F.struct(F.lit(name).alias("license"), F.lit(n).alias("n_words"), F.lit(list(grams)).alias("grams"))
                     for name, n, grams in sorted(parts)))


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """The licences whose notices each whole text holds.

    Returns doc_id, licenses (sorted names), license (the best match, the first
    name of equals) and dice (its coefficient). A text without a notice, an
    empty one or null has no licences, null and 0. Rows with equal ids count as
    one document.
    """
    templates = _templates(NOTICES if notices is None else notices)
    low = min_dice / (2 - min_dice)
    words = F.filter(F.split(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), "[^a-z0-9]+", " "), " "),
                     lambda w: w != "")
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    every = F.array_distinct(F.flatten(F.transform(templates, lambda t: t["grams"])))

    def spans(ends: str) -> Column:
        """First word and number of words of each part of the text between matches of ``ends``."""
        counts = F.transform(F.split(F.lower("text"), ends), lambda part: F.regexp_count(part, F.lit("[a-z0-9]+")))
        none = F.array().cast("array<struct<start:int,n:int>>")
        return F.aggregate(counts, F.struct(F.lit(0).alias("at"), none.alias("out")), lambda s, n: F.struct(
            (s["at"] + n).alias("at"), F.when(n > 1, F.array_append(s["out"], F.struct(s["at"].alias("start"), n.alias("n"))))
            .otherwise(s["out"]).alias("out")), lambda s: s["out"])

    def matches(t: Column) -> Column:
        """The spans of the text that are like enough to a notice."""
        begins = F.filter(F.transform("grams", lambda g, i: F.when(F.array_contains(t["grams"], g), i)),
                          lambda i: i.isNotNull())
        windows = F.transform(begins, lambda i: F.struct(i.alias("start"), t["n_words"].alias("n")))
        near = F.filter(F.concat("parts", windows), lambda s: s["n"] - 1 >= low * F.size(t["grams"]))

        def match(s: Column) -> Column:
            part = F.slice("grams", s["start"] + 1, s["n"] - 1)
            dice = 2 * F.size(F.array_intersect(part, t["grams"])) / (F.size(F.array_distinct(part)) + F.size(t["grams"]))
            return F.struct(dice.alias("dice"), t["license"].alias("license"), s["start"].alias("start"),
                            (s["start"] + s["n"]).alias("end"))

        return F.filter(F.transform(near, match), lambda m: m["dice"] >= min_dice)

    def beaten(m: Column) -> Column:
        return F.exists("matches", lambda o: (o["dice"] > m["dice"]) & (o["license"] != m["license"])
                        & (o["start"] < m["end"]) & (m["start"] < o["end"]))

    found = (docs.select("doc_id", "text", words.alias("words"))
             .withColumn("grams", F.filter(pairs, lambda g: g.isNotNull())).drop("words")
             .withColumn("known", F.array_intersect("grams", every))
             .withColumn("near", F.when(F.size("known") > 0, F.filter(templates, lambda t: F.size(
                 F.array_intersect("known", t["grams"])) >= low * F.size(t["grams"]))))
             .withColumn("parts", F.when(F.size("near") > 0, F.array_distinct(F.concat(
                 *(spans(ends) for ends in ("\n", "\n[ \t\r]*\n", r"[.!?;]\s", "$^"))))))
             .withColumn("matches", F.when(F.size("near") > 0, F.array_distinct(F.flatten(F.transform("near", matches)))))
             .withColumn("found", F.transform(F.filter("matches", lambda m: ~beaten(m)),
                                              lambda m: F.struct(m["dice"].alias("dice"), m["license"].alias("license"))))
             .groupBy("doc_id").agg(F.flatten(F.collect_set(F.when(F.size("found") > 0, F.col("found"))))
                                    .alias("found")))
    best = F.array_min(F.transform("found", lambda m: F.struct((-m["dice"]).alias("less"), m["license"].alias("name"))))
    return found.select("doc_id", F.array_sort(F.array_distinct(F.col("found.license"))).alias("licenses"),
                        best["name"].alias("license"), F.coalesce(-best["less"], F.lit(0.0)).alias("dice"))
