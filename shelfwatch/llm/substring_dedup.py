"""Removal of passages that an earlier document already holds, by sorted suffixes.

A passage is any run of ``LENGTH`` bytes. Sorting all suffixes of a corpus would
move many times its size, so only a cover of positions is sorted: in
every window the position whose next ``GRAM`` bytes hash lowest. The choice
depends on the window's bytes alone, so equal windows choose equal places.

Suffixes at cover positions fall into buckets by their first bytes. A map of
fixed size marks the buckets that may hold two texts; the others are dropped. Within a bucket the suffixes are ranked, and so
is the text before them, read backwards. Two windows are equal when the cover
positions they chose have equal ranks to the window's end and to its start; no
longer comparison is needed. Buckets are read one after another, which bounds
memory. Where very many texts share the bytes at a cover position, such as a
separator line, each of its windows is dealt out by its own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import chunk, longs, mix, span_hashes, text_slices, whole_groups
from shelfwatch.llm.storing import shuffles_removed, stored

LENGTH = 50
GRAM = 16
CHOICES = LENGTH - GRAM + 1
PLACE_BITS = 24
SEGMENT = 1 << 23
PACKED = 4
SLICE_BYTES = 2 << 20
# Size of the map of repeated hashes that all tasks share (16 MB). Where it is crowded, more buckets are sorted in vain.
MAP_BITS = 27
# Cover positions with equal bytes that are ranked together at most, and hashes that are counted at a time.
GROUP_ROWS = 10_000
# Size of the map of crowded cover hashes, by their first bits. Hashes that share a bit with a crowded one are treated alike.
CROWDED_BITS = 20
COUNTED = 1 << 22

_BASE = 0xD6E8FEB86659FD93
_VALUES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, doubling the length four times."""
    h = _VALUES[data]
    for step in (1, 2, 4, 8):
        h = h[:-step] * np.uint64(pow(_BASE, step, 2**64)) + h[step:]
    return mix(h)


def cover(data: np.ndarray, starts: np.ndarray):
    """The cover positions of texts laid end to end.

    Returns for each the text's index, the first and last window that choose it
    (by their first byte), the position and the hash of the bytes that follow.
    """
    out = []
    text_end = np.repeat(starts[1:], np.diff(starts))
    for a in range(0, max(1, len(data) - LENGTH + 1), SEGMENT):
        part = data[a:a + SEGMENT + LENGTH - 1]
        if len(part) < LENGTH:
            break
        hashes = _gram_hashes(part)
        low = np.uint64((1 << PLACE_BITS) - 1)
        best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        for step in (1, 2, 4, 8, 16, CHOICES - 32):
            best = np.minimum(best[:-step], best[step:])
        place = (best & low).astype(np.int64)
        windows = np.flatnonzero(np.arange(a, a + len(place)) + LENGTH <= text_end[a:a + len(place)])
        if not len(windows):
            continue
        place = place[windows]
        first = np.append(True, (place[1:] != place[:-1]) | (windows[1:] != windows[:-1] + 1))
        begins = np.flatnonzero(first)
        last = np.append(begins[1:], len(windows)) - 1
        out.append((windows[begins] + a, windows[last] + a, place[begins] + a, hashes[place[begins]]))
    if not out:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    first, last, place, hashes = map(np.concatenate, zip(*out))
    return np.searchsorted(starts, first, "right") - 1, first, last, place, hashes


def _sides(data: np.ndarray, starts: np.ndarray, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Two hashes for each cover position: of the bytes from it on, and of the bytes around its end.

    A window reaches at least ``half`` bytes beyond the position's gram on one
    of its sides, so that equal windows have one of these hashes in common.
    """
    half = (LENGTH - GRAM) // 2
    ahead = span_hashes(data, place, np.minimum(place + GRAM + half, starts[text + 1]))
    back = span_hashes(data, np.maximum(place - half, starts[text]), place + GRAM)
    return np.stack([ahead, mix(back + np.uint64(1))])


def _bucket_hashes(batches: Iterator[pa.RecordBatch], bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct hashes of each slice of texts, packed by bucket; those of two texts come twice."""
    for batch in batches:
        for _, data, starts in text_slices(batch, max_bytes=SLICE_BYTES):
            text, _, _, place, _ = cover(data, starts)
            hashes, text = _sides(data, starts, text, place).ravel(), np.tile(text, 2)
            order = np.lexsort((text, hashes))
            text, hashes = text[order], hashes[order]
            new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
            again = np.flatnonzero(~new[1:] & (text[1:] != text[:-1])) + 1 if len(hashes) else np.zeros(0, int)
            hashes = np.sort(np.concatenate([hashes[new], np.unique(hashes[again])]))
            found, at = np.unique(hashes >> np.uint64(64 - bucket_bits), return_index=True)
            raw = (hashes >> np.uint64(64 - bucket_bits - 8 * PACKED)).astype("<u4").tobytes()
            ends = [*at[1:].tolist(), len(hashes)]
            yield pa.RecordBatch.from_arrays(
                [longs(found), pa.array([raw[PACKED * i:PACKED * j] for i, j in zip(at.tolist(), ends)], pa.binary())],
                ["bucket", "hashes"])


def _map_repeated(batches: Iterator[pa.RecordBatch], bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """For each bucket, its part of the map: a bit for each hash that is in it more than once."""
    size = 1 << MAP_BITS - bucket_bits
    for table, cuts in whole_groups(batches, ["bucket"]):
        column, names = chunk(table, "hashes"), table["bucket"].to_numpy()
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            hashes = np.sort(np.frombuffer(b"".join(column.slice(a, b - a).to_pylist()), "<u4"))
            bits = np.zeros(size, bool)
            bits[hashes[1:][hashes[1:] == hashes[:-1]] >> 8 * PACKED + bucket_bits - MAP_BITS] = True
            yield pa.RecordBatch.from_arrays([longs(names[a:a + 1]), pa.array([np.packbits(bits).tobytes()], pa.binary())],
                                             ["bucket", "bits"])


def _maybe_repeated(data: np.ndarray, starts: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, ...]:
    """The cover positions, as ``cover`` returns them, that the map doesn't rule out."""
    found = cover(data, starts)
    bit = (_sides(data, starts, found[0], found[3]) >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    maybe = (repeated[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 == 1).any(axis=0)
    return tuple(x[maybe] for x in found)


def _frequent_covers(batches: Iterator[pa.RecordBatch], repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often cover hashes occur, without those that are rarer than one in 2**17 of the hashes counted with them."""
    def counts(parts: list[np.ndarray]) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(parts), return_counts=True)
        often = n > n.sum() >> 17
        return pa.RecordBatch.from_arrays([longs(hashes[often].view(np.int64)), longs(n[often])], ["cover", "n"])

    parts = []
    for batch in batches:
        for _, data, starts in text_slices(batch, max_bytes=SLICE_BYTES):
            parts.append(_maybe_repeated(data, starts, repeated)[4])
            if sum(map(len, parts)) >= COUNTED:
                yield counts(parts)
                parts = []
    if parts:
        yield counts(parts)


def _cover_texts(batches: Iterator[pa.RecordBatch], repeated: np.ndarray,
                 crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each cover position that may be repeated, with the text of all windows that choose it.

    ``place`` packs the first window's start, the position after it and the
    number of windows. Where texts of one slice hold the same windows, those after the smallest
    doc_id are known to be repeats; they carry no text and are dealt out by document. Windows of
    cover hashes in the map ``crowded`` come one by one under their own hash, without text and with 0 as their number.
    """
    for batch in batches:
        for rows, data, starts in text_slices(batch, max_bytes=SLICE_BYTES):
            text, first, last, place, hashes = _maybe_repeated(data, starts, repeated)
            if not len(text):
                continue
            single = crowded[hashes >> np.uint64(64 - CROWDED_BITS)]
            if single.any():
                count = np.where(single, last - first + 1, 1)
                row = np.repeat(np.arange(len(count)), count)
                first = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                text, single = text[row], single[row]
                last, place = np.where(single, first, last[row]), np.where(single, first, place[row])
                hashes = np.where(single, span_hashes(data, first, first + LENGTH), hashes[row])
            ids = rows.column("doc_id").to_numpy()[text]
            ends = last + LENGTH
            same = span_hashes(data, first, ends) ^ mix((place - first).astype(np.uint64))
            order = np.lexsort((ids, same))
            new = np.append(True, same[order][1:] != same[order][:-1])
            least = np.empty(len(ids), np.int64)
            least[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
            known = ids != least
            hashes = np.where(known, mix(ids.astype(np.uint64)), hashes)
            sizes = np.where(known | single, 0, ends - first)
            at = np.append(0, np.cumsum(sizes))
            picked = data[np.repeat(first - at[:-1], sizes) + np.arange(at[-1])]
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at.astype(np.int32)),
                                                                  pa.py_buffer(picked)])
            yield pa.RecordBatch.from_arrays(
                [longs(hashes.view(np.int64)), longs(ids),
                 longs(first - starts[text] << 16 | place - first << 8 | np.where(single & ~known, 0, last - first + 1)), texts],
                ["cover", "doc_id", "place", "text"])


def _ranks(group: np.ndarray, sides: np.ndarray):
    """Sort order of byte rows within groups, and how many first bytes each row shares with the one before it."""
    wide = np.zeros((len(sides), -(-sides.shape[1] // 8) * 8), np.uint8)
    wide[:, :sides.shape[1]] = sides
    order = np.lexsort((*wide.view(">u8").T[::-1], group))
    differ = np.ones((len(sides), sides.shape[1] + 1), bool)
    differ[1:, :-1] = sides[order][1:] != sides[order][:-1]
    shared = differ.argmax(axis=1)
    shared[np.append(True, group[order][1:] != group[order][:-1])] = -1
    return order, shared


def _repeated_windows(group, ids, ahead, windows, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each cover position and each window that chooses it, whether a smaller doc_id has the window too."""
    n = len(ids)
    text = np.append(text, np.zeros(1, np.uint8))
    after = at[:-1, None] + ahead[:, None] + np.arange(LENGTH)
    before = at[:-1, None] + ahead[:, None] - 1 - np.arange(CHOICES - 1)
    after = np.where(after < at[1:, None], text[np.minimum(after, len(text) - 1)], 0)
    before = np.where(before >= at[:-1, None], text[np.maximum(before, 0)], 0)
    (order_a, shared_a), (order_b, shared_b) = _ranks(group, after), _ranks(group, before)
    rank_a, rank_b, found = np.empty(n, np.int64), np.empty(n, np.int64), np.zeros((n, CHOICES), bool)
    for back in range(CHOICES):
        rows = np.flatnonzero((back <= ahead) & (ahead - back < windows))
        if not len(rows):
            continue
        rank_a[order_a] = np.cumsum(shared_a < LENGTH - back)
        rank_b[order_b] = np.cumsum(shared_b < back)
        keys = rank_a[rows] * (n + 1) + rank_b[rows]
        order = np.lexsort((ids[rows], keys))
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        least = ids[rows][order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        hit = rows[order][ids[rows][order] > least]
        found[hit, ahead[hit] - back] = True
    return found


def _single_repeats(batches: Iterator[pa.RecordBatch], spans: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the rows to rank; of windows that come one by one, add those that a smaller doc_id has to ``spans``.

    The rows are sorted by hash and doc_id, so only the last hash and its first doc_id are remembered.
    """
    hash_before = owner = None
    for batch in batches:
        place = batch.column("place").to_numpy()
        single = place & 255 == 0
        if single.any():
            hashes, ids = (batch.column(c).to_numpy()[single] for c in ("cover", "doc_id"))
            new = np.append(hashes[0] != hash_before, hashes[1:] != hashes[:-1])
            least = np.append(0 if owner is None else owner, ids[new])[np.cumsum(new)]
            hash_before, owner = hashes[-1], least[-1]
            later, start = ids > least, place[single] >> 16
            spans.append(pa.RecordBatch.from_arrays([longs(ids[later]), longs(start[later]), longs(start[later] + LENGTH)],
                                                    ["doc_id", "start", "end"]))
        yield batch.filter(pa.array(~single))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes that repeated windows cover: doc_id, start and end."""
    spans = []
    for table, cuts in whole_groups(_single_repeats(batches, spans), ["cover"]):
        yield from spans
        spans.clear()
        ids, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
        start, ahead, windows = place >> 16, place >> 8 & 255, place & 255
        texts = chunk(table, "text")
        at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        raw = texts.buffers()[2]
        text = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        at = at - at[0]
        known = np.diff(at) == 0
        flags = np.zeros((len(ids), CHOICES + 2), np.int8)
        flags[:, 1:-1] = known[:, None] & (np.arange(CHOICES) < windows[:, None])
        rows = np.flatnonzero(~known)
        if len(rows):
            group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            flags[rows, 1:-1] = _repeated_windows(group[rows], ids[rows], ahead[rows], windows[rows], text,
                                                  np.append(at[:-1][rows], at[-1]))
        turns = np.diff(flags, axis=1)
        row, begin = np.nonzero(turns == 1)
        _, end = np.nonzero(turns == -1)
        yield pa.RecordBatch.from_arrays([longs(ids[row]), longs(start[row] + begin),
                                          longs(start[row] + end - 1 + LENGTH)], ["doc_id", "start", "end"])
    yield from spans


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, starts in text_slices(batch):
            out = []
            spans = rows.column("spans").to_pylist()
            for a, b, cut in zip(starts.tolist(), starts[1:].tolist(), spans):
                text, edges = data[a:b], np.zeros(b - a + 1, np.int64)
                if cut:
                    begin, end = np.array([(s["start"], s["end"]) for s in cut]).T
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, end, -1)
                gone = np.cumsum(edges)[:-1] > 0
                out.append((b - a, int(gone.sum()), int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum()),
                            text[~gone].tobytes()))
            size, removed, runs, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Each whole text without the bytes of 50-byte strings that also start in a document with a smaller doc_id.

    ``doc_id`` must be a unique integer. Strings are judged on the given texts
    as UTF-8 bytes and never cross documents. Returns doc_id, n_bytes,
    n_removed, n_spans (runs removed) and kept (the bytes left). Null and empty
    texts keep nothing; repeats within one document stay. ``group_rows`` bounds
    how many cover positions are ranked together; it doesn't change the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bucket_bits = min(20, max(10, 2 + int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()))
    with shuffles_removed(spark):
        parts = (texts.mapInArrow(lambda x: _bucket_hashes(x, bucket_bits), "bucket long, hashes binary")
                 .repartition("bucket").sortWithinPartitions("bucket")
                 .mapInArrow(lambda x: _map_repeated(x, bucket_bits), "bucket long, bits binary").collect())
    repeated = np.zeros((1 << bucket_bits, 1 << MAP_BITS - bucket_bits - 3), np.uint8)
    for part in parts:
        repeated[part["bucket"]] = np.frombuffer(part["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(repeated.ravel())
    with shuffles_removed(spark):
        frequent = (texts.mapInArrow(lambda x: _frequent_covers(x, shared.value), "cover long, n long")
                    .groupBy("cover").agg(F.sum("n").alias("n")).where(F.col("n") > group_rows)
                    .select(F.shiftrightunsigned("cover", 64 - CROWDED_BITS).alias("slot")).distinct().collect())
    slots = np.zeros(1 << CROWDED_BITS, bool)
    slots[[r["slot"] for r in frequent]] = True
    crowded = spark.sparkContext.broadcast(slots)
    spans = (texts.mapInArrow(lambda x: _cover_texts(x, shared.value, crowded.value),
                              "cover long, doc_id long, place long, text binary")
             .repartition("cover").sortWithinPartitions("cover", "doc_id")
             .mapInArrow(_repeats, "doc_id long, start long, end long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (texts.join(stored(spans), "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
