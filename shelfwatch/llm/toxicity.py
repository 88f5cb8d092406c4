"""Toxicity scores for texts whose insults may be disguised.

Writers hide words by digits and signs that look like letters, by spaces
between letters and by repeated letters. Each such place is read as a noisy
copy of plain writing: its characters span a lattice of possible letters, and
the likeliest path under a character model (Viterbi) replaces it. The restored
text is then scored by a classifier fitted on restored labelled texts. The
character model counts all documents, the classifier learns from a sample.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import longs, text_slices
from shelfwatch.llm.ngram_model import SAMPLE_ROWS, NgramModel, fit, learn_from_sample

TOXIC_PROBABILITY = 0.7

# Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "l", "+": "t"}

# What may be disguised: a word of letters with a look-alike anywhere or a doubled letter, or three letters set apart.
# The character model decides whether such a place is changed.
DISGUISED = re.compile(r"(?<![^\W_])(?=[\d@$!|+]*[^\W\d_])[^\W_]*?[0134579@$!|+8][\w@$!|+]*"
                       r"|(?<![^\W_])(?=[^\W_])[^\W\d_]*?([^\W\d_])\1\w*"
                       r"|(?<!\w)[^\W_](?:[ .\-_*][^\W_](?!\w)){2,}")
SEPARATORS = set(" .-_*")

# Costs (negative log probabilities) of the ways a letter is disguised.
COST_LOOKALIKE = 0.5
COST_LITERAL_SIGN = 4.0
COST_DROP_REPEAT = 1.0
COST_DROP_DOUBLE = 5.0  # many plain words have a doubled letter
COST_DROP_SEPARATOR = 0.1
CACHED_PLACES = 100_000


# Characters below this number are counted in a square table.
TABLE = 1 << 10
# Characters are told apart up to this number, which covers the alphabets from Latin to Arabic. Those beyond share the
# numbers of the upper half, so that the model has a fixed greatest size.
ALPHABET = 1 << 11
BEYOND = chr(ALPHABET)


def _in_alphabet(code):
    """The number that stands for a character's code, or for each of an array of codes, in the character model."""
    return code - (code >= ALPHABET) * (code // TABLE - 1) * TABLE


def _letter_pairs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring characters of the words of a text in lower case, packed into one number, and their counts."""
    low = " " + re.sub(r"[\W\d_]+", " ", text.lower()) + " "
    codes = np.frombuffer(low.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    codes = _in_alphabet(codes)
    first, second = codes[:-1], codes[1:]
    small = (first < TABLE) & (second < TABLE)
    table = np.bincount(first[small] * TABLE + second[small], minlength=TABLE * TABLE)
    found = np.flatnonzero(table)
    others, n = np.unique(first[~small] << 32 | second[~small], return_counts=True)
    return np.append(found // TABLE << 32 | found % TABLE, others), np.append(table[found], n)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, _ in text_slices(batch):
            pairs, n = _letter_pairs(" ".join(x or "" for x in rows.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([longs(pairs), longs(n)], ["pair", "n"])


@dataclass
class Restorer:
    """A character model of plain writing: costs of each letter after another."""
    costs: dict[tuple[str, str], float]
    unseen: float = 9.0
    _cache: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def learn(cls, texts: list[str]) -> Restorer:
        """Count neighbouring characters of the words of ``texts``, in lower case."""
        pairs, n = _letter_pairs(" ".join(texts))
        return cls.from_counts(dict(zip(pairs.tolist(), n.tolist())))

    @classmethod
    def learn_all(cls, docs: DataFrame) -> Restorer:
        """Count neighbouring characters over every document."""
        counts = (docs.select("text").mapInArrow(_count_pairs, "pair long, n long")
                  .groupBy("pair").agg(F.sum("n").alias("n")).collect())
        return cls.from_counts({r["pair"]: r["n"] for r in counts})

    @classmethod
    def from_counts(cls, pairs: dict[int, int]) -> Restorer:
        """Costs from packed pairs and their counts; a pair never seen costs more than any other."""
        totals: dict[int, int] = {}
        for pair, n in pairs.items():
            totals[pair >> 32] = totals.get(pair >> 32, 0) + n
        costs = {(chr(p >> 32), chr(p & 0xFFFFFFFF)): -math.log(n / totals[p >> 32]) for p, n in pairs.items()}
        return cls(costs, max(cls.unseen, 1 + max(costs.values(), default=0.0)))

    def _decode(self, place: str) -> str:
        """The cheapest plain reading of one disguised place."""
        paths = {" ": (0.0, None)}  # last letter: cost, (letter, earlier path)
        before, low = "", place.lower()
        stretched = {m[1] for m in re.finditer(r"(.)\1\1", low)}

        def follows(last, letter):
            if last >= BEYOND or letter >= BEYOND:
                last, letter = chr(_in_alphabet(ord(last))), chr(_in_alphabet(ord(letter)))
            return 0.0 if last == letter == " " else self.costs.get((last, letter), self.unseen)

        for sign in low:
            new: dict = {}

            def offer(last, cost, path):
                if last not in new or cost < new[last][0]:
                    new[last] = (cost, path)

            letters = [(sign, 0.0)] if sign.isalpha() else [(x, COST_LOOKALIKE) for x in LOOKALIKES.get(sign, "")]
            for last, (cost, path) in paths.items():
                if sign in SEPARATORS:
                    offer(last, cost + COST_DROP_SEPARATOR, path)
                    offer(" ", cost + follows(last, " "), (sign, path))
                    continue
                if sign == before:
                    offer(last, cost + (COST_DROP_REPEAT if sign in stretched else COST_DROP_DOUBLE), path)
                if not sign.isalpha():  # a sign that stands for itself ends a word
                    offer(" ", cost + COST_LITERAL_SIGN + follows(last, " "), (sign, path))
                for letter, extra in letters:
                    offer(letter, cost + extra + follows(last, letter), (letter, path))
            paths, before = new, sign if sign not in SEPARATORS else before
        _, path = min(((cost + follows(last, " "), path) for last, (cost, path) in paths.items()),
                      key=lambda x: x[0])
        out = []
        while path:
            out.append(path[0])
            path = path[1]
        plain = "".join(reversed(out))
        return place if plain == low else plain

    def restore(self, text: str) -> str:
        """The text with every disguised place read as plain writing; other characters stay."""
        def read(match: re.Match) -> str:
            place = match[0]
            if place not in self._cache:
                if len(self._cache) > CACHED_PLACES:
                    self._cache.clear()
                self._cache[place] = self._decode(place)
            return self._cache[place]
        return DISGUISED.sub(read, text)


@dataclass
class ToxicityModel:
    """How to restore a text, and how to score it."""
    restorer: Restorer
    scorer: NgramModel


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn plain writing from all texts, and toxicity from at most ``rows`` texts with a ``toxic`` label."""
    restorer = Restorer.learn_all(docs)

    def learn(texts: list[str], toxic: list[int]) -> ToxicityModel:
        model = ToxicityModel(restorer, fit([restorer.restore(t) for t in texts], toxic))
        restorer._cache.clear()
        return model

    return learn_from_sample(docs, labels, "toxic", learn, rows)


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic_probability: float = TOXIC_PROBABILITY) -> DataFrame:
    """The probability that each whole text is toxic.

    Returns doc_id, score (0 to 1) and predicted (1 from ``toxic_probability``
    on). Null and empty texts get the model's base score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, scorer = shared.value.restorer.restore, shared.value.scorer
        for batch in batches:
            for rows, data, starts in text_slices(batch):
                raw, at = data.tobytes(), starts.tolist()
                texts = [restore(raw[a:b].decode("utf-8", "replace")).encode() for a, b in zip(at, at[1:])]
                found = scorer.probabilities(np.frombuffer(b"".join(texts), np.uint8),
                                             np.cumsum([0, *map(len, texts)]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(found), pa.array((found >= toxic_probability).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
