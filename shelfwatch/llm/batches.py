"""Text columns of Arrow batches as numpy arrays, and hashes of their words and n-grams.

Operators that work outside SQL expressions read text through ``text_slices``:
it hands out a few megabytes of whole texts at a time, so memory stays bounded
whatever the batch size, and a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Bytes that end a word: the space and the controls from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Each byte with A-Z turned to a-z and all others kept.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        out = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        out[0] = 1
        _powers[kind] = np.multiply.accumulate(out)
    return _powers[kind][:n]


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows holding at most ``max_bytes`` of text (one row at least).

    Yields the rows, their text as one array of UTF-8 bytes, and the offsets
    at which each text starts, with the end last. A null text is empty.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        yield batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, starts: np.ndarray, is_space: np.ndarray = IS_SPACE):
    """Start and end offset of every word, and the index of each text's first word (with the total last)."""
    n = len(data)
    space = np.ones(n + 1, bool)
    space[:n] = is_space[data]
    before = np.ones(n + 1, bool)
    before[1:] = space[:-1]
    edge = np.zeros(n + 1, bool)
    edge[starts] = True
    begins = np.flatnonzero(~space & (before | edge))
    ends = np.flatnonzero(~space[:n] & (space[1:] | edge[1:])) + 1
    return begins, ends, np.searchsorted(begins, starts)


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", n), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _power("down", n + 1)[begins])


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive items, from the items' own hashes (texts are not kept apart)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[:len(hashes) - n + 1].copy()
    for i in range(1, n):
        out *= np.uint64(_BASE)
        out += hashes[i:len(hashes) - n + 1 + i]
    return mix(out)


def longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).astype(np.int64, copy=False))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by integer ``keys``, with the row at which each group starts.

    A group that a batch cuts off is carried over; the last offset is the table's length.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (table if rest is None else pa.concat_tables([rest, table])).combine_chunks()
        if not table.num_rows:
            continue
        named = np.stack([table[c].to_numpy() for c in keys])
        cuts = np.append(0, np.flatnonzero((named[:, 1:] != named[:, :-1]).any(axis=0)) + 1)
        if cuts[-1]:
            yield table.slice(0, int(cuts[-1])).combine_chunks(), cuts
        rest = table.slice(int(cuts[-1]))
    if rest is not None:
        yield rest.combine_chunks(), np.array([0, rest.num_rows])


def chunk(table: pa.Table, column: str) -> pa.Array:
    """A column of a table of one chunk."""
    return table[column].chunk(0)
