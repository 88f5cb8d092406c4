"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut into pieces: an English contraction ending, a run of
letters, of digits or of other signs (each with one space before it), or white
space. The cuts come from a small automaton over character classes. Reading one
character maps each state to another, and such maps compose associatively, so
numpy scans all characters of a batch at once. Each distinct piece is
then merged by the ranks of the vocabulary and cached.

Ids equal those of a plain left-to-right encoder: the adjacent pair whose joined
bytes have the lowest rank is merged first, the leftmost of equals.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm.batches import text_slices

# Character classes. White space and apostrophes are told apart further by what follows them.
LETTER, NUMBER, OTHER = 0, 1, 2
SPACE_INSIDE = 3      # white space before more white space or the end of the text
SPACE_PREFIX = 4      # a plain space before a visible character: it joins the next piece
SPACE_ALONE = 5       # other white space before a visible character
ENDING_1, ENDING_2 = 6, 7  # an apostrophe before a contraction ending of one or two letters
FIRST = 8             # added to the class of a text's first character

# States: what the piece read so far is.
S_NEW, S_LETTERS, S_NUMBERS, S_OTHER, S_PREFIX, S_SPACE, S_ONE_MORE, S_TWO_MORE = range(8)

# Contraction endings that are pieces of their own after an apostrophe.
ONE_LETTER_ENDINGS = "stmd"
TWO_LETTER_ENDINGS = ("re", "ve", "ll")

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]

CACHED_PIECES = 400_000
LONG_PIECE = 256
BLOCK = 128


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether the character begins a new piece."""
    if symbol >= FIRST:
        return _step(S_NEW, symbol - FIRST)[0], True
    if symbol == LETTER:
        if state in (S_ONE_MORE, S_TWO_MORE):
            return (S_NEW if state == S_ONE_MORE else S_ONE_MORE), False
        return S_LETTERS, state not in (S_LETTERS, S_PREFIX)
    if symbol == NUMBER:
        return S_NUMBERS, state not in (S_NUMBERS, S_PREFIX)
    if symbol == SPACE_INSIDE:
        return S_SPACE, state != S_SPACE
    if symbol in (SPACE_PREFIX, SPACE_ALONE):
        return (S_PREFIX if symbol == SPACE_PREFIX else S_NEW), True
    if symbol in (ENDING_1, ENDING_2) and state not in (S_OTHER, S_PREFIX):
        return (S_ONE_MORE if symbol == ENDING_1 else S_TWO_MORE), True
    return S_OTHER, state not in (S_OTHER, S_PREFIX)


@lru_cache(1)
def _automaton():
    """Every map of states that a run of characters can make, closed under composition.

    Returns the maps, the flat table of their compositions, the map of each
    symbol, and whether a symbol begins a piece in each state.
    """
    steps = [tuple(_step(s, symbol)[0] for s in range(8)) for symbol in range(2 * FIRST)]
    known, todo = {}, [tuple(range(8))]
    while todo:
        f = todo.pop()
        if f not in known:
            known[f] = len(known)
            todo += [tuple(g[s] for s in f) for g in steps]
    compose = np.array([[known[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    begins = np.array([[_step(s, symbol)[1] for symbol in range(2 * FIRST)] for s in range(8)])
    return np.array(list(known), np.uint8), compose, np.array([known[m] for m in steps], np.uint16), begins


def _scan(maps: np.ndarray, compose: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The state before each character, from the start state.

    Blocks are composed side by side, column by column; the totals of the
    blocks are scanned the same way, and give each block its first state.
    """
    n = len(maps)
    if n <= BLOCK:
        out, state = np.zeros(n, np.uint8), S_NEW
        for i, m in enumerate(maps.tolist()):
            out[i] = state
            state = table[m, state]
        return out
    identity = 0  # the first map found
    rows = -(-n // BLOCK)
    grid = np.full(rows * BLOCK, identity, np.uint16)
    grid[:n] = maps
    grid = np.ascontiguousarray(grid.reshape(rows, BLOCK).T)
    flat, width = compose.ravel(), len(compose)
    for j in range(1, BLOCK):
        grid[j] = flat[grid[j - 1].astype(np.int32) * width + grid[j]]
    first = _scan(grid[-1], compose, table)
    states = np.empty((rows, BLOCK), np.uint8)
    states[:, 0] = first
    states[:, 1:] = table[grid[:-1], first].T
    return states.ravel()[:n]


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    out[WHITE_SPACE] = SPACE_INSIDE
    return out


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte offsets at which pieces begin in texts laid end to end; every non-empty text begins one."""
    if not len(data):
        return np.zeros(0, np.int64)
    chars = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(chars)
    first = np.zeros(n + 2, bool)
    first[np.searchsorted(at, starts)] = True
    first[n:] = True
    kind = _classes()[chars]
    space = kind == SPACE_INSIDE
    visible_next = np.zeros(n, bool)
    visible_next[:-1] = ~space[1:] & ~first[1:n]
    kind[space & visible_next] = SPACE_ALONE
    kind[(chars == 0x20) & visible_next] = SPACE_PREFIX
    marks = np.flatnonzero(chars == ord("'"))
    if len(marks):
        ahead = np.append(chars, [0, 0]).astype(np.uint32)
        one, two = ahead[marks + 1], ahead[marks + 2]
        inside = ~first[marks + 1]
        short = inside & np.isin(one, [ord(c) for c in ONE_LETTER_ENDINGS])
        long = np.zeros(len(marks), bool)
        for a, b in TWO_LETTER_ENDINGS:
            long |= inside & ~first[marks + 2] & (one == ord(a)) & (two == ord(b))
        kind[marks[short]] = ENDING_1
        kind[marks[long]] = ENDING_2
    kind[first[:n]] += FIRST
    table, compose, maps, begins = _automaton()
    return at[begins[_scan(maps[kind], compose, table), kind]]


class Vocabulary:
    """Ranks of byte strings, with the merges they allow and a cache of encoded pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(ranks.values()) + 1
        pairs = {ranks[a] * self.width + ranks[b]: i for t, i in ranks.items() for k in range(1, len(t))
                 if (a := t[:k]) in ranks and (b := t[k:]) in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.pieces: dict[bytes, bytes] = {}

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        """Read the lines "base64-bytes rank" of a rank file."""
        return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a})

    def pair_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each pair's joined bytes, or the vocabulary's width where there is none."""
        want = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
        return np.where(self.keys[at] == want, self.merged[at], self.width)

    def merge_long(self, piece: bytes) -> bytes:
        """Encode one long piece with a heap of pairs: time grows as n log n."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n, none = len(ids), self.width
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        joined = self.pair_ids(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(joined) if r < none]
        heapq.heapify(heap)
        ranks, bytes_of = self.ranks, self.bytes_of
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = r, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (new := ranks.get(bytes_of[ids[x]] + bytes_of[ids[y]])) is not None:
                    heapq.heappush(heap, (new, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Encode many pieces side by side: each round merges one pair in every piece that has any left."""
        lengths = np.array([len(p) for p in pieces])
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        out: list[bytes] = [b""] * len(pieces)
        none = self.width
        last = np.append(owner[1:] != owner[:-1], True)
        joined = np.full(len(ids), none)
        inner = np.flatnonzero(~last)
        joined[inner] = self.pair_ids(ids[inner], ids[inner + 1])
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(joined * len(ids) + np.arange(len(ids)), first)
            rank, at = np.divmod(best, len(ids))
            done = rank >= none
            if done.any():
                ends = np.append(first[1:], len(ids))
                raw, names = ids.astype("<u4").tobytes(), owner[first[done]].tolist()
                for name, a, b in zip(names, (first[done] * 4).tolist(), (ends[done] * 4).tolist()):
                    out[name] = raw[a:b]
                keep = np.repeat(~done, ends - first)
                shift = np.cumsum(keep) - 1
                at, rank = shift[at[~done]], rank[~done]
                ids, owner, joined, last = ids[keep], owner[keep], joined[keep], last[keep]
                if not len(ids):
                    break
            ids[at] = rank
            last[at] = last[at + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            ids, owner, joined, last = ids[keep], owner[keep], joined[keep], last[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            joined[changed] = none
            changed = changed[~last[changed]]
            joined[changed] = self.pair_ids(ids[changed], ids[changed + 1])
        return out

    def encode(self, data: np.ndarray, starts: np.ndarray) -> list[list[bytes]]:
        """The encoded pieces of each text: little-endian unsigned 32-bit ids."""
        cuts = piece_starts(data, starts)
        raw = data.tobytes()
        at = cuts.tolist()
        pieces = [raw[a:b] for a, b in zip(at, [*at[1:], len(raw)])]
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        known = self.pieces
        ids = list(map(known.get, pieces))
        if None in ids:
            short = []
            for p in {p for p, i in zip(pieces, ids) if i is None}:
                if p in self.ranks:
                    known[p] = np.array([self.ranks[p]], "<u4").tobytes()
                elif len(p) > LONG_PIECE:
                    known[p] = self.merge_long(p)
                else:
                    short.append(p)
            known.update(zip(short, self.merge(short) if short else []))
            ids = [known[p] if i is None else i for p, i in zip(pieces, ids)]
        of_text = np.searchsorted(cuts, starts).tolist()
        return [ids[a:b] for a, b in zip(of_text, of_text[1:])]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that encoded ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, built once per worker process."""
    key = hash(content)
    if key not in _loaded:
        _loaded[key] = Vocabulary.parse(content)
    return _loaded[key]


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default the multilingual one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, token_ids (array of int) and token_ends (array of int: the
    byte offset in the text at which each token ends). A null or empty text has
    empty arrays; rows with equal ids are encoded each on their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        sizes = np.zeros(vocabulary.width, np.int64)
        for i, b in vocabulary.bytes_of.items():
            sizes[i] = len(b)
        for batch in batches:
            for rows, data, starts in text_slices(batch):
                ids = [np.frombuffer(b"".join(x), "<u4").astype(np.int32) for x in vocabulary.encode(data, starts)]
                at = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                ends = [np.cumsum(sizes[x]).astype(np.int32) for x in ids]
                arrays = [pa.ListArray.from_arrays(at, np.concatenate(x)) for x in (ids, ends)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *arrays], ["doc_id", "token_ids", "token_ends"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>, token_ends array<int>")


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The texts that ``token_ids`` stand for: doc_id and text. Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            texts = [vocabulary.decode(np.array(x or [], "<u4").tobytes()).decode("utf-8", "replace")
                     for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded bytes), in lower-case
    hex. A null text is read as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for rows, data, starts in text_slices(batch):
                ids = [b"".join(x) for x in vocabulary.encode(data, starts)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                     pa.array([hashlib.sha256(vocabulary.decode(x)).hexdigest() for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
