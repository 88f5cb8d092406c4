"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

The model is fitted on a bounded sample of labelled texts and scores whole
texts in Arrow batches. A text's features are its words and its
runs of three and five bytes, hashed into one weight table. Their weights are
summed and divided by the root of their number, so that length matters little. Case can be
kept or ignored.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import LOWER, span_hashes, word_spans

BITS = 18
CHAR_RUNS = (3, 5)
SAMPLE_ROWS = 3000
PASSES = 60
# Texts whose features are weighed at a time while fitting, which bounds the memory beside the features themselves.
BLOCK_TEXTS = 300


def _buckets(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * salt)
    return (x >> np.uint64(64 - BITS)).astype(np.int32)


def _features(data: np.ndarray, starts: np.ndarray, keep_case: bool):
    """Groups of features: hashed ids in text order, and the index of each text's first one."""
    data = data if keep_case else LOWER[data]
    begins, ends, first = word_spans(data, starts)
    yield _buckets(span_hashes(data, begins, ends), 0), first
    for n in CHAR_RUNS:
        if len(data) < n:
            yield np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
            continue
        inside = np.ones(len(data) - n + 1, bool)
        for k in range(1, n):
            cut = starts[1:] - k
            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
        runs = np.zeros(len(inside), np.uint64)
        for k in range(n):
            runs |= data[k:len(inside) + k].astype(np.uint64) << np.uint64(8 * k)
        at = np.append(0, np.cumsum(inside))
        yield _buckets(runs[inside], n), at[np.minimum(starts, len(inside))]


@dataclass
class NgramModel:
    """Weights of hashed n-grams, an intercept, and the slope and shift of the calibration."""
    weights: np.ndarray
    intercept: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    keep_case: bool = False

    def probabilities(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The calibrated probability of label 1 for texts laid end to end; an empty text gets the base rate."""
        total, count = np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
        for ids, first in _features(data, starts, self.keep_case):
            sums = np.append(0.0, np.cumsum(self.weights[ids], dtype=np.float64))
            total += sums[first[1:]] - sums[first[:-1]]
            count += np.diff(first)
        z = total / np.sqrt(np.maximum(count, 1)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(self.slope * z + self.shift, -30, 30)))


def _sparse(texts: list[str], keep_case: bool):
    """Distinct features of the texts, block by block: each text's number of features, their ids and values."""
    blocks = []
    for first in range(0, len(texts), BLOCK_TEXTS):
        sizes, ids, values = [], [], []
        for text in texts[first:first + BLOCK_TEXTS]:
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            groups = [x for x, _ in _features(data, np.array([0, len(data)]), keep_case)]
            found, n = np.unique(np.concatenate(groups), return_counts=True)
            sizes.append(len(found))
            ids.append(found)
            values.append((n / np.sqrt(max(1, n.sum()))).astype(np.float32))
        blocks.append((np.array(sizes), np.concatenate(ids), np.concatenate(values)))
    return blocks


def fit(texts: list[str], labels: list[int], keep_case: bool = False, passes: int = PASSES) -> NgramModel:
    """Fit on four fifths of the texts and calibrate on the rest.

    With no text, or labels all alike, the model answers the share of label 1
    (one half for no text).
    """
    y = np.asarray(labels, np.float64)
    model = NgramModel(np.zeros(1 << BITS, np.float32), keep_case=keep_case)
    if not len(y) or y.min() == y.max():
        rate = (y.sum() + 1) / (len(y) + 2)
        model.shift = float(np.log(rate / (1 - rate)))
        return model
    blocks = _sparse(texts, keep_case)
    n, fitted = len(y), np.arange(len(y)) % 5 != 4
    weight = np.where(y == 1, 0.5 / max(1, y[fitted].sum()), 0.5 / max(1, (1 - y[fitted]).sum())) * fitted
    w, b, squares, b_squares = np.zeros(1 << BITS), 0.0, np.full(1 << BITS, 1e-12), 1e-12

    def scores():
        return b + np.concatenate([np.bincount(np.repeat(np.arange(len(sizes)), sizes), w[ids] * values, len(sizes))
                                   for sizes, ids, values in blocks])

    for _ in range(passes):
        error = weight * (1 / (1 + np.exp(-np.clip(scores(), -30, 30))) - y)
        slope = 1e-7 * w
        for i, (sizes, ids, values) in enumerate(blocks):
            part = error[i * BLOCK_TEXTS:i * BLOCK_TEXTS + len(sizes)]
            slope += np.bincount(ids, np.repeat(part, sizes) * values, 1 << BITS)
        squares += slope**2
        w -= 0.1 * slope / np.sqrt(squares)
        b_squares += error.sum()**2
        b -= 0.1 * error.sum() / np.sqrt(b_squares)
    z, target = scores()[~fitted], y[~fitted]
    a, c = 1.0, 0.0
    for _ in range(500):
        p = 1 / (1 + np.exp(-np.clip(a * z + c, -30, 30)))
        a -= 0.3 * (((p - target) * z).mean() + 1e-3 * (a - 1)) if len(z) else 0
        c -= 0.3 * (p - target).mean() if len(z) else 0
    return NgramModel(w.astype(np.float32), float(b), float(max(a, 0.1)), float(c), keep_case)


def learn_from_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Callable[[list[str], list[int]], object],
                      rows: int = SAMPLE_ROWS):
    """What ``learn`` makes of at most ``rows`` labelled texts, half of each label where there are enough.

    The ids are drawn from the labels by a fixed hash. That list has a known
    bound, so it is broadcast and one scan of the documents finds the texts.
    One task learns from them, so only the model reaches the driver.
    """
    drawn = None
    for value in (0, 1):
        part = (labels.where(F.col(label) == value).select("doc_id", F.lit(value).alias("_label")).distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2))
        drawn = part if drawn is None else drawn.unionByName(part)
    found = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
             .join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "_label"))

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            sample = pa.Table.from_batches(parts).sort_by([("_label", "ascending"), ("doc_id", "ascending")])
            model = learn(sample["text"].to_pylist(), sample["_label"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    models = found.repartition(1).mapInArrow(fit_all, "model binary").collect()
    return pickle.loads(models[0]["model"]) if models else learn([], [])


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of each id: the CRC-32 of its text modulo the number of folds."""
    return F.crc32(doc_id.cast("string")) % folds
