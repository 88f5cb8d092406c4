"""Groups of near-duplicate documents by bottom-k sketches.

A document is its set of five-word shingles, hashed by one function; its sketch
is the k smallest hashes. Documents with equal sets form one class. Between
classes, inverted lists of sketch values bring together documents that
may overlap, the sketch of their union estimates how much they do, and the full
sets confirm every link. Linked documents, directly or in steps, form a group.

A list holds a document only under its rarest values: two sets that are
similar enough share so many values that one of these is among them. Passages
that many documents share therefore don't bring unlike documents together.
Long lists and large groups are cut into blocks. All meet the first block; only
documents that this leaves unconnected meet the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import (
    LOWER, chunk, longs, ngram_hashes, span_hashes, text_slices, whole_groups, word_spans,
)
from shelfwatch.llm.components import connected_components
from shelfwatch.llm.storing import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SKETCH = 64
# Values that the sketches of two similar sets share at least; fewer has a chance below one in a million.
SHARED = 32
ESTIMATE = SHARED / SKETCH
BLOCK = 3000
BROADCAST_ROWS = 500_000


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data = LOWER[data]
    begins, ends, first = word_spans(data, starts)
    hashes = span_hashes(data, begins, ends)
    grams = ngram_hashes(hashes, size)
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= size:
            found = np.sort(grams[a:b - size + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        else:
            yield ngram_hashes(hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64)


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, starts in text_slices(batch):
            sets = list(shingle_sets(data, starts, size))
            least = [s[:SKETCH] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), longs(np.array([len(s) for s in sets])),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, least)]).astype(np.int32),
                                          pa.array(np.concatenate(least).view(np.int64)))],
                ["doc_id", "n_shingles", "set_key", "sketch"])


def spanning_links(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all items that similar ones connect, directly or in steps.

    Each reached item is compared with the items not reached yet, so a group
    of m alike items takes about m links and comparisons, not m squared.
    """
    left, links = np.arange(count), []
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            item = reached.pop()
            hit = similar(item, left)
            links += [(item, j) for j in left[hit].tolist()]
            reached += left[hit].tolist()
            left = left[~hit]
    return links


def _sketch_links(offsets: np.ndarray, values: np.ndarray) -> list[tuple[int, int]]:
    """Links between sketches whose estimated overlap may be large enough."""
    sizes = np.diff(offsets)
    table = np.full((len(sizes), SKETCH), np.iinfo(np.uint64).max, np.uint64)
    filled = np.arange(SKETCH) < sizes[:, None]
    table[filled] = values.view(np.uint64)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        own, rows, real = table[i, :sizes[i]], table[others], filled[others]
        at = np.searchsorted(own, rows)
        common = real & (own[np.minimum(at, len(own) - 1)] == rows)
        rank = np.arange(1, SKETCH + 1) + at + common - np.cumsum(common, axis=1)
        union = np.minimum(SKETCH, sizes[i] + sizes[others] - common.sum(axis=1))
        return (common & (rank <= SKETCH)).sum(axis=1) >= ESTIMATE * union

    return spanning_links(len(sizes), similar)


def _set_links(offsets: np.ndarray, values: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that share at least ``percent`` of their union."""
    sizes = np.diff(offsets)
    names, ids = np.unique(values, return_inverse=True)
    mine = np.zeros(len(names), np.int32)
    state = {"rows": np.arange(len(sizes)), "ids": ids, "at": offsets[:-1] - offsets[0]}

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < len(state["rows"]):  # forget the sets that are reached
            state.update(rows=others, ids=np.concatenate([ids[offsets[j] - offsets[0]:offsets[j + 1] - offsets[0]]
                                                          for j in others]),
                         at=np.append(0, np.cumsum(sizes[others])[:-1]))
        own = ids[offsets[i] - offsets[0]:offsets[i + 1] - offsets[0]]
        mine[own] = 1
        common = np.add.reduceat(mine[state["ids"]], state["at"])[np.searchsorted(state["rows"], others)]
        mine[own] = 0
        return 100 * common >= percent * (sizes[i] + sizes[others] - common)

    return spanning_links(len(sizes), similar)


def _group_links(rows: DataFrame, find: Callable) -> DataFrame:
    """Links (a, b) that ``find`` sees between the arrays ``values`` of rows with the same key and part."""
    spread = (rows.select("key", F.explode("parts").alias("part"), "doc_id", "values")
              .repartition("key", "part").sortWithinPartitions("key", "part"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["key", "part"]):
            ids, arrays = table["doc_id"].to_numpy(), chunk(table, "values")
            at, flat = np.asarray(arrays.offsets), arrays.values.to_numpy()
            found = [(a + x, a + y) for a, b in zip(cuts.tolist(), cuts[1:].tolist()) if b - a > 1
                     for x, y in find(at[a:b + 1], flat[at[a]:at[b]])]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([longs(ids[pairs[:, 0]]), longs(ids[pairs[:, 1]])], ["a", "b"])

    return spread.mapInArrow(link, "a long, b long").distinct()


def _similar_components(members: DataFrame, with_values: Callable[[DataFrame], DataFrame], find: Callable,
                        several_blocks: bool) -> DataFrame:
    """What links within groups connect, directly or in steps: node and root, as ``connected_components`` returns them.

    ``members`` has the columns key, blocks and doc_id; ``with_values`` adds the
    arrays that ``find`` compares. A group of one block is compared at once. In
    a group of several, every block first meets block 0, which connects near
    copies. Then only those outside the group's largest component meet all
    the others, so a group of copies of any size is read about twice.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    meets_first = F.when((own > 0) | (F.col("blocks") == 1), F.array(own)).otherwise(
        F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1))
    found = connected_components(_group_links(with_values(members.withColumn("parts", meets_first)), find))
    if not several_blocks:
        return found

    large = members.where("blocks > 1").select("key", "blocks", "doc_id", own.alias("own"))
    large = stored(large.join(found, F.col("doc_id") == F.col("node"), "left")
                   .select("key", "blocks", "doc_id", "own", F.coalesce("root", "doc_id").alias("root")))
    largest = (large.groupBy("key", "blocks", "root").agg(F.count("*").alias("n"))
               .groupBy("key", "blocks").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("all"))
               .withColumn("rest", F.ceil((F.col("all") - F.col("most.n")) / BLOCK)).where("rest > 0")
               .select("key", F.col("most.root").alias("main"), "rest",
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("own")))
    # Parts are pairs of a block of the rest and a block of all members.
    as_member = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rest") - 1), lambda r: r * F.col("blocks") + F.col("own"))
    as_rest = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                          lambda b: F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rest")) * F.col("blocks") + b)
    again = stored(large.join(largest, ["key", "own"]).select(
        "key", "blocks", "doc_id",
        F.when(F.col("root") == F.col("main"), as_member).otherwise(F.array_union(as_member, as_rest)).alias("parts")))
    if again.isEmpty():
        return found
    return connected_components(found.toDF("a", "b").union(_group_links(with_values(again), find)))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents linked by shingle sets that share ``percent`` of their union.

    ``doc_id`` must be a unique integer. Returns doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (whether it is the
    document's own). Null, empty and blank texts are groups of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(lambda batches: _sketches(batches, shingle_words),
                                       "doc_id long, n_shingles long, set_key binary, sketch array<long>"))

    classes = (sketches.where("n_shingles > 0").groupBy("set_key", "n_shingles")
               .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")))
    values = classes.select("doc_id", F.explode("sketch").alias("key"))
    common = stored(values.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    shared = (values.join(common, "key").groupBy("doc_id")
              .agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("lists")))
    least = F.when(F.col("n_shingles") * 100 <= SKETCH * percent,
                   F.ceil(F.col("n_shingles") * percent / 100)).otherwise(SHARED)
    rarest = F.size("sketch") - least + 1 - (F.size("sketch") - F.size("lists"))
    listed = (classes.join(shared, "doc_id").withColumn("_take", rarest.cast("int")).where("_take > 0")
              .select("doc_id", F.col("sketch").alias("values"), F.explode(F.slice("lists", F.lit(1), F.col("_take"))).alias("list"))
              .select("list.key", F.ceil(F.col("list.n") / BLOCK).alias("blocks"), "doc_id", "values"))

    def with_sketch(rows: DataFrame) -> DataFrame:
        return rows if "values" in rows.columns else rows.join(
            sketches.select("doc_id", F.col("sketch").alias("values")), "doc_id")

    maybe = _similar_components(listed, with_sketch, _sketch_links, not common.where(F.col("n") > BLOCK).isEmpty())

    members = maybe.union(maybe.select("root", "root").distinct()).toDF("doc_id", "key")
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    members = stored(members.join(sizes, "key", "left").select("key", F.coalesce("blocks", F.lit(1).cast("long")).alias("blocks"), "doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch):
                found = list(shingle_sets(data, starts, shingle_words))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), rows.column("parts"), rows.column("doc_id"),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32),
                                              pa.array(np.concatenate(found).view(np.int64)))],
                    ["key", "parts", "doc_id", "values"])

    def with_set(rows: DataFrame) -> DataFrame:
        if rows.count() <= BROADCAST_ROWS:
            rows = F.broadcast(rows)
        return texts.join(rows, "doc_id").select("key", "parts", "doc_id", "text").mapInArrow(
            sets, "key long, parts array<long>, doc_id long, values array<long>")

    groups = _similar_components(members, with_set, lambda at, x: _set_links(at, x, percent),
                                 not members.where("blocks > 1").isEmpty())

    first = classes.select("set_key", F.col("doc_id").alias("node")).join(groups, "node", "left").select(
        "set_key", F.coalesce("root", "node").alias("_group"))
    found = F.coalesce("_group", "doc_id")
    return sketches.drop("sketch").join(first, "set_key", "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), (F.col("doc_id") == found).alias("kept"))
