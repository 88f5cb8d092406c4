"""The documents that answer each search item best, by exact lexical scores.

A document is reduced to the terms that some item asks for, rarest first, with
their counts. Documents of a task that begin with the same terms share a path of
a tree. Every node knows the highest term counts and the smallest length measure
below it, which bound the score of all its documents. For each item the tree
is searched depth first, the most promising branch before the others, and
branches that can't reach the item's best documents so far are left out.
Small branches are scored at once. Nothing is approximate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.batches import LOWER, chunk, longs, span_hashes, text_slices, word_spans
from shelfwatch.llm.storing import stored

TOP = 20
# Items are searched in blocks of about this much text, so that what every task holds of them is bounded.
ITEM_BLOCK_CHARS = 4_000_000
# Documents that are scored at once, terms of a document's path, and bytes of documents in one tree.
LEAF = 256
DEPTH = 6
TREE_BYTES = 24 << 20

# ASCII characters other than letters and digits part the terms.
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def gain(count, measure):
    """What a term adds per weight, from its count and the document's length measure."""
    return 1_000_000_000 * count // (1000 * count + 12 * measure)


def term_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term, and the index of each text's first term (with the total last)."""
    data = LOWER[data]
    begins, ends, first = word_spans(data, starts, IS_BREAK)
    return span_hashes(data, begins, ends), first


def _item_terms(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct term hashes of each text and how often each occurs."""
    column = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    out = []
    for _, data, starts in text_slices(column):
        hashes, first = term_hashes(data, starts)
        out += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first.tolist(), first[1:].tolist())]
    return out


def _count_terms(batches: Iterator[pa.RecordBatch], asked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and its counts of the terms in ``asked`` (sorted hashes)."""
    for batch in batches:
        for rows, data, starts in text_slices(batch):
            hashes, first = term_hashes(data, starts)
            term = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
            hit = np.flatnonzero(asked[term] == hashes)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
            pairs, counts = np.unique(owner[hit] * len(asked) + term[hit], return_counts=True)
            offsets = np.searchsorted(pairs, np.arange(rows.num_rows + 1) * len(asked)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), longs(np.diff(first)),
                 pa.ListArray.from_arrays(offsets, pa.array((pairs % len(asked)).astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))],
                ["doc_id", "n", "terms", "counts"])


def _document_counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many of the task's documents hold each term."""
    found = np.zeros(size, np.int64)
    for batch in batches:
        found += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
    yield pa.RecordBatch.from_arrays([longs(np.flatnonzero(found)), longs(found[found > 0])], ["term", "df"])


class Best:
    """The best documents of one item so far: scores descending, then ids ascending."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that may still enter the list."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enter = scores >= self.least
        if enter.any():
            scores, ids = np.append(self.scores, scores[enter]), np.append(self.ids, ids[enter])
            order = np.lexsort((ids, -scores))[:self.top]
            self.scores, self.ids = scores[order], ids[order]


class TermTree:
    """Documents in the order of their rarest-first term paths; a node is a run of them and a depth."""

    def __init__(self, ids: np.ndarray, measure: np.ndarray, at: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 size: int):
        sizes = np.diff(at)
        rows = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((terms, rows))
        terms, counts = terms[order], counts[order]
        # first terms of each path, their counts, and the highest count of the terms after each
        self.path = np.full((len(ids), DEPTH), size)
        self.own, self.rest = np.zeros((2, len(ids), DEPTH), np.int64)
        later = np.zeros(len(ids), np.int64)
        place = np.arange(len(terms)) - at[rows]
        deep = place >= DEPTH
        np.maximum.at(later, rows[deep], counts[deep])
        self.path[rows[~deep], place[~deep]] = terms[~deep]
        self.own[rows[~deep], place[~deep]] = counts[~deep]
        for d in reversed(range(DEPTH)):
            self.rest[:, d] = later
            later = np.maximum(later, self.own[:, d])
        by_path = np.lexsort(self.path.T[::-1])
        self.path, self.own, self.rest = self.path[by_path], self.own[by_path], self.rest[by_path]
        self.ids, self.measure, self.sizes = ids[by_path], measure[by_path], sizes[by_path]
        self.at = at[:-1][by_path]
        self.terms, self.gains = terms, gain(counts, measure[rows])
        self.nodes: dict[tuple[int, int], tuple] = {}

    def children(self, first: int, depth: int, last: int) -> tuple:
        """The node's branches: where each begins and ends, its term, and bounds for that term and later ones."""
        if (first, depth) not in self.nodes:
            run = self.path[first:last, depth]
            cuts = np.append(0, np.flatnonzero(run[1:] != run[:-1]) + 1)
            least = np.minimum.reduceat(self.measure[first:last], cuts)
            self.nodes[first, depth] = (
                first + cuts, first + np.append(cuts[1:], last - first), run[cuts],
                gain(np.maximum.reduceat(self.own[first:last, depth], cuts), least),
                gain(np.maximum.reduceat(self.rest[first:last, depth], cuts), least))
        return self.nodes[first, depth]

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self.sizes[docs]
        ends = np.cumsum(sizes)
        entries = np.repeat(self.at[docs] - (ends - sizes), sizes) + np.arange(ends[-1])
        sums = np.append(0, np.cumsum(weights[self.terms[entries]] * self.gains[entries]))
        return sums[ends] - sums[ends - sizes]

    def search(self, weights: np.ndarray, later: np.ndarray, best: Best) -> None:
        """Put the tree's documents that belong there into ``best``.

        ``weights`` holds the item's weight of each term, ``later`` the sum of those of all rarer-ranked ones after it.
        """
        todo = [(0, len(self.ids), 0, 0, None)]
        while todo:
            first, last, depth, above, bound = todo.pop()
            if bound is not None and bound < best.least:
                continue
            begins, ends, terms, own, rest = self.children(first, depth, last)
            paths = above + weights[terms] * own
            bounds = paths + later[terms] * rest
            order = np.argsort(-bounds, kind="stable")
            order = order[bounds[order] >= best.least]
            small = (ends - begins)[order] <= LEAF
            if depth + 1 == DEPTH:
                small[:] = True
            # large branches wait on the stack, the best one on top; small ones are scored together
            todo += [(int(begins[i]), int(ends[i]), depth + 1, int(paths[i]), int(bounds[i]))
                     for i in order[~small][::-1].tolist()]
            order = order[small]
            held = np.cumsum((ends - begins)[order])
            done = 0
            while done < len(order) and bounds[order[done]] >= best.least:
                stop = max(done + 1, int(np.searchsorted(held, (held[done - 1] if done else 0) + LEAF, "right")))
                part = order[done:stop]
                lengths = (ends - begins)[part]
                docs = np.repeat(begins[part] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                best.add(self.scores(docs, weights), self.ids[docs])
                done = stop


def _trees(batches: Iterator[pa.RecordBatch], measure, rank: np.ndarray) -> Iterator[TermTree]:
    def build() -> TermTree:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = chunk(table, "terms")
        at = np.asarray(lists.offsets)
        return TermTree(table["doc_id"].to_numpy(), measure(table["n"].to_numpy()), (at - at[0]).astype(np.int64),
                        rank[lists.flatten().to_numpy()],
                        chunk(table, "counts").flatten().to_numpy().astype(np.int64), len(rank))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.nbytes for b in held) >= TREE_BYTES:
            yield build()
            held = []
    if held:
        yield build()


def _search_block(texts: DataFrame, items: list[str | None], top: int) -> DataFrame:
    """Candidates of one block of items: item (its place in the block), doc_id and score."""
    found = _item_terms(items)
    asked = np.unique(np.concatenate([np.zeros(1, np.uint64), *(hashes for hashes, _ in found)]))
    vectors = stored(texts.mapInArrow(lambda batches: _count_terms(batches, asked),
                                      "doc_id long, n long, terms array<int>, counts array<int>"))
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(asked), np.int64)
    for row in vectors.mapInArrow(lambda batches: _document_counts(batches, len(asked)), "term long, df long").groupBy(
            "term").agg(F.sum("df").alias("df")).collect():
        df[row["term"]] = row["df"]
    rank = np.argsort(np.argsort(df, kind="stable"))
    weight = np.zeros(len(asked) + 1, np.int64)
    weight[rank] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()]
    wanted = [(rank[np.searchsorted(asked, hashes)], times) for hashes, times in found]

    def measure(n: np.ndarray) -> np.ndarray:
        return 100 - 25 + 25 * n * n_docs // n_terms

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in wanted]
        for tree in _trees(batches, measure, rank):
            for (terms, times), own in zip(wanted, best):
                weights = np.zeros(len(weight), np.int64)
                weights[terms] = weight[terms] * times
                later = np.append(np.cumsum(weights[::-1])[::-1][1:], 0)
                tree.search(weights, later, own)
        for item, own in enumerate(best):
            yield pa.RecordBatch.from_arrays([longs(np.full(len(own.ids), item)), longs(own.ids), longs(own.scores)],
                                             ["item", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item of ``items`` (item_id, text).

    Terms are runs of letters and digits, with A-Z in lower case. A term's
    weight falls with the number of documents that hold it; a term counts for
    less the longer the document is, and for more the more often it occurs.
    Repeated terms of an item count again. Returns item_id, rank (from 1),
    doc_id and score; equal scores rank by ascending ``doc_id``, which must be a
    unique integer. Null and empty texts hold no terms: such documents are
    never found and such items find none. Rows of ``items`` that repeat an
    item_id are one item with the terms of all its distinct texts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.groupBy("item_id").agg(F.concat_ws("\n", F.array_sort(F.collect_set("text"))).alias("text"))
    blocks = math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / ITEM_BLOCK_CHARS) or 1
    ids = T.StructType([T.StructField("item", T.LongType()), asked.schema["item_id"]])
    parts = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], ids)
        found = _search_block(texts, [r["text"] for r in rows], top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        parts.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                     .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
