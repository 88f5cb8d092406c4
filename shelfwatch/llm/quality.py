"""Quality rules: counts that reject repetitive or tiny texts, then a classifier's verdict.

The rules count words, symbols, repeated lines and repeated word windows over
the whole text. A logistic regression on hashed word and character n-grams,
fitted on labelled rows and calibrated, decides on the texts that pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm.batches import IS_SPACE, longs, mix, ngram_hashes, span_hashes, text_slices, word_spans
from shelfwatch.llm.ngram_model import SAMPLE_ROWS, NgramModel, fit, learn_from_sample

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
KEEP_PROBABILITY = 0.5

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of values between neighbouring offsets."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[at])


def _repeats(hashes: np.ndarray, text: np.ndarray):
    """For items of many texts: whether each is found again in its text, and whether it was found before."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def text_counts(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The rule counts of texts laid end to end."""
    begins, ends, first = word_spans(data, starts)
    n_words = np.diff(first)
    out = {"n_words": n_words, "word_chars": _sums(((data & 0xC0) != 0x80) & ~IS_SPACE[data], starts),
           "n_symbols": _sums(IS_SYMBOL[data], starts)}

    breaks = np.flatnonzero(data == 0x0A)
    line_begins = np.unique(np.concatenate([starts[:-1], breaks + 1]))
    line_begins = line_begins[line_begins < len(data)]
    line_ends = np.minimum(np.append(line_begins[1:], len(data)), len(data))
    line_ends = line_ends - ((line_ends > line_begins) & (data[line_ends - 1] == 0x0A))
    has_word = np.searchsorted(begins, line_ends) > np.searchsorted(begins, line_begins)
    line_begins, line_ends = line_begins[has_word], line_ends[has_word]
    text = np.searchsorted(starts, line_begins, "right") - 1
    _, later = _repeats(span_hashes(data, line_begins, line_ends), text)
    out["n_dup_lines"] = np.bincount(text[later], minlength=len(starts) - 1)

    windows = ngram_hashes(span_hashes(data, begins, ends), WINDOW)
    text = np.repeat(np.arange(len(n_words)), n_words)
    whole = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    twice, _ = _repeats(windows[whole], text[whole])
    edge = np.zeros(len(begins) + 1, np.int64)
    edge[whole[twice]] += 1
    edge[whole[twice] + WINDOW] -= 1
    out["n_repeat_words"] = _sums(np.cumsum(edge)[:-1] > 0, first)
    return out


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> NgramModel:
    """A model of ``labels.quality``, fitted on at most ``rows`` labelled texts."""
    return learn_from_sample(docs, labels, "quality", lambda texts, good: fit(texts, good, keep_case=True), rows)


def _verdicts(data: np.ndarray, starts: np.ndarray, model: NgramModel, keep_probability: float):
    """Rule counts of texts laid end to end, which fail the rules, which are kept, and their quality."""
    n = text_counts(data, starts)
    failed = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEATED_PERCENT * n["n_words"])
    good = model.probabilities(data, starts)
    return n, failed, ~failed & (good >= keep_probability), good


def judge_quality(docs: DataFrame, model: NgramModel, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """Rule counts, verdict and probability of good quality for every whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and quality. A null or empty text has no
    words and fails the rules; repeated ids are judged row by row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch):
                n, failed, kept, good = _verdicts(data, starts, shared.value, keep_probability)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(longs(n[x]) for x in names), pa.array(failed), pa.array(kept),
                     pa.array(good)],
                    ["doc_id", *names, "base_failed", "kept", "quality"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {', '.join(f'{x} long' for x in names)}, base_failed boolean, kept boolean, "
               "quality double")


def keep_good_texts(docs: DataFrame, model: NgramModel, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch):
                yield rows.filter(pa.array(_verdicts(data, starts, shared.value, keep_probability)[2]))

    return docs.mapInArrow(keep, docs.schema)
