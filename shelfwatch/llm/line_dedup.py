"""Lines that stand in several documents, dropped from all but the first.

Every line's key is hashed once. Lines of two or more documents go into an
index that is dealt over shards by hash. A shard is a minimal perfect hash over
its lines and three plain arrays: a fingerprint that tells other lines apart,
the number of documents that hold the line, and the first of them. Documents
send their line hashes, packed into arrays, to the shards and get back the
numbers of the lines to drop, so no line is joined as a row of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import IS_SPACE, LOWER, chunk, longs, mix, span_hashes, text_slices, whole_groups
from shelfwatch.llm.storing import stored

MIN_CHARS = 10
MIN_DOCUMENTS = 2
# Lines of one shard (about 20 bytes each), and line hashes that one task looks up in it.
SHARD_LINES = 1_000_000
TASK_LINES = 4_000_000

_NEWLINE = ord("\n")
_PRINT_SEED = np.uint64(0x5851F42D4C957F2D)


def line_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last offset of every line (without its newline), and the index of each text's first line."""
    breaks = np.flatnonzero(data == _NEWLINE)
    ends = np.insert(breaks, np.searchsorted(breaks, starts[1:]), starts[1:])
    first = np.searchsorted(breaks, starts) + np.arange(len(starts))
    begins = np.append(0, ends[:-1] + 1)
    begins[first[:-1]] = starts[:-1]
    return begins, ends, first


def line_keys(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, min_chars: int) -> np.ndarray:
    """A hash of each line without outer white space and in lower case; 0 for lines that are too short."""
    black = np.flatnonzero(~IS_SPACE[data])
    i, j = np.searchsorted(black, begins), np.searchsorted(black, ends)
    keys = np.zeros(len(begins), np.uint64)
    some = np.flatnonzero(j > i)
    a, b = black[i[some]], black[j[some] - 1] + 1
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    long = chars[b] - chars[a] >= min_chars
    hashes = span_hashes(LOWER[data], a[long], b[long])
    keys[some[long]] = np.where(hashes == 0, np.uint64(1), hashes)
    return keys


class PerfectHash:
    """Numbers 0 to n-1 for n distinct hashes, in about four bits each.

    Each level gives every hash that is left one bit; a hash alone on its bit
    keeps it, the others go on to the next level. A hash's number is the count
    of set bits before its own. Hashes that were not built in get any number or -1.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, words = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = cls._place(keys, len(sizes), size)
            taken = np.bincount(at, minlength=size)
            words.append(np.packbits(taken == 1, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[taken[at] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate(words) if words else np.zeros(0, np.uint64))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        found, left, offset = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = offset + self._place(keys[left], level, size)
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (word & bit) != 0
            found[left[hit]] = (self.before[at >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            left, offset = left[~hit], offset + size
        return found


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ _PRINT_SEED) >> np.uint64(32)).astype(np.uint32)


def _build_shards(batches: Iterator[pa.RecordBatch], parts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The index row of each shard, once for every task that answers from it; rows come sorted by shard."""
    for table, cuts in whole_groups(batches, ["shard"]):
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            part = table.slice(a, b - a)
            keys = part["key"].to_numpy().view(np.uint64)
            hashed = PerfectHash.build(keys)
            order = np.argsort(hashed.find(keys))
            arrays = (hashed.sizes, hashed.words, _prints(keys)[order],
                      np.minimum(part["docs"].to_numpy()[order], 2**32 - 1).astype(np.uint32),
                      part["first"].to_numpy()[order])
            shard = part["shard"][0].as_py()
            for copy in range(int(parts[shard])):
                yield pa.RecordBatch.from_arrays(
                    [longs(np.array([shard])), longs(np.array([copy])),
                     *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                    ["shard", "part", "sizes", "words", "prints", "counts", "firsts"])


def _read_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, starts in text_slices(batch):
            begins, ends, first = line_bounds(data, starts)
            keys = line_keys(data, begins, ends, min_chars)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(first.astype(np.int32), longs(keys.view(np.int64)))],
                ["doc_id", "keys"])


def _ask(batches: Iterator[pa.RecordBatch], parts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The batch's line hashes packed by shard; a shard asked for often is dealt over several tasks."""
    for number, batch in enumerate(batches):
        lists = batch.column("keys")
        at, keys = np.asarray(lists.offsets), lists.flatten().to_numpy()
        at = at - at[0]
        owner = np.repeat(np.arange(len(lists)), np.diff(at))
        line = np.arange(len(keys)) - at[owner]
        real = np.flatnonzero(keys)
        shard = keys[real] % len(parts)
        order = np.argsort(shard, kind="stable")
        real, shard = real[order], shard[order]
        cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))[:len(shard)], len(shard))
        shards, ids = shard[cuts[:-1]], batch.column("doc_id").to_numpy()
        lists_of = [pa.ListArray.from_arrays(cuts.astype(np.int32), x) for x in (
            longs(ids[owner[real]]), pa.array(line[real].astype(np.int32)), longs(keys[real]))]
        turn = int(ids[0]) + number if len(ids) else 0
        yield pa.RecordBatch.from_arrays([longs(shards), longs(turn % parts[shards]), *lists_of],
                                         ["shard", "part", "doc_ids", "lines", "keys"])


def _answer(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from rows in which each shard's index comes before the questions put to it."""
    hashed = prints = counts = firsts = own = None
    for batch in batches:
        for i, shard in enumerate(batch.column("shard").to_pylist()):
            if batch.column("prints")[i].is_valid:
                sizes, words, prints, counts, firsts = (
                    np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in (
                        ("sizes", np.int64), ("words", np.uint64), ("prints", np.uint32), ("counts", np.uint32),
                        ("firsts", np.int64)))
                hashed, own = PerfectHash(sizes, words), shard
            if shard != own or not batch.column("keys")[i].is_valid:
                continue
            docs, lines, keys = (batch.column(c)[i].values.to_numpy() for c in ("doc_ids", "lines", "keys"))
            keys = keys.view(np.uint64)
            slot = hashed.find(keys)
            drop = (slot >= 0) & (prints[slot] == _prints(keys)) & (counts[slot] >= min_docs) & (firsts[slot] != docs)
            docs, lines = docs[drop], lines[drop]
            if len(docs):
                cuts = np.append(np.flatnonzero(np.append(True, docs[1:] != docs[:-1])), len(docs))
                yield pa.RecordBatch.from_arrays(
                    [longs(docs[cuts[:-1]]), pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(lines))],
                    ["doc_id", "lines"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines whose numbers stand beside them."""
    for batch in batches:
        for rows, data, starts in text_slices(batch):
            begins, ends, first = line_bounds(data, starts)
            lists = rows.column("lines")
            sizes = np.asarray(lists.value_lengths().fill_null(0))
            keep = np.ones(len(begins), bool)
            keep[np.repeat(first[:-1], sizes) + lists.flatten().to_numpy()] = False
            # every line is written with a newline after it, which the last one kept loses again
            whole = np.insert(data, starts[1:], _NEWLINE)
            text = np.repeat(np.arange(len(sizes)), np.diff(first))
            size = np.where(keep, ends - begins + 1, 0)
            last = np.zeros(len(begins), bool)
            kept = np.flatnonzero(keep)
            last[kept[np.append(text[kept][1:] != text[kept][:-1], True)[:len(kept)]]] = True
            stay = np.repeat(keep, ends - begins + 1)
            stay[(np.cumsum(ends - begins + 1) - 1)[last]] = False
            lengths = np.bincount(text, weights=size - last, minlength=len(sizes)).astype(np.int64)
            offsets = np.append(0, np.cumsum(lengths))
            texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(whole[stay]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), longs(np.diff(first)), longs(sizes), texts.cast(pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """Texts without the lines that an earlier document holds too.

    A line's key is the line without outer white space, with A-Z in lower case.
    A key of ``min_chars`` characters or more that stands in ``min_docs``
    documents or more loses its lines in all of them but the one with the
    smallest ``doc_id``, where also repeated ones stay. ``doc_id`` must be a
    unique integer. Returns doc_id, n_lines (before dropping), n_dropped and
    text. A null or empty text is one empty line and stays empty. Keys are told
    apart by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = stored(texts.mapInArrow(lambda batches: _read_keys(batches, min_chars), "doc_id long, keys array<long>"))
    found = (keys.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key <> 0")
             .groupBy("key").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first")))
    repeated = stored(found.where(F.col("docs") >= min_docs))
    shards = max(1, math.ceil(repeated.count() / SHARD_LINES))
    dealt = repeated.withColumn("shard", F.pmod("key", F.lit(shards)))

    # Other lines spread evenly; what a shard's own lines add is known from their counts.
    even = keys.agg(F.sum(F.size("keys"))).first()[0] or 0
    parts = np.full(shards, math.ceil(even / shards / TASK_LINES) or 1)
    for row in dealt.groupBy("shard").agg(F.sum("docs").alias("n")).collect():
        parts[row["shard"]] += row["n"] // TASK_LINES
    index = (dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        lambda batches: _build_shards(batches, parts),
        "shard long, part long, sizes binary, words binary, prints binary, counts binary, firsts binary"))
    asked = keys.mapInArrow(lambda batches: _ask(batches, parts),
                            "shard long, part long, doc_ids array<long>, lines array<int>, keys array<long>")
    dropped = (asked.unionByName(index, allowMissingColumns=True).repartition("shard", "part")
               .sortWithinPartitions("shard", "part", F.col("prints").isNull())
               .mapInArrow(lambda batches: _answer(batches, min_docs), "doc_id long, lines array<int>")
               .groupBy("doc_id").agg(F.flatten(F.collect_list("lines")).alias("lines")))
    return (texts.join(dropped, "doc_id", "left").select("doc_id", "text", "lines")
            .mapInArrow(_without_lines, "doc_id long, n_lines long, n_dropped long, text string"))
