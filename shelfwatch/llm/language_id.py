"""Language identification by compression.

Each language has a raw-content dictionary: plain text in it. A text is
compressed with every dictionary, and the language whose dictionary makes it
smallest is its own. A narrow margin marks the answer as not confident.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import text_slices

UNKNOWN = "und"
DICTIONARY_BYTES = 96 << 10
TEXTS_PER_LANGUAGE = 128
LEVEL = 3
CHUNK_BYTES = 8 << 10
NARROW_MARGIN = 0.02
MARGIN_SCALE = 25.0


def learn_dictionaries(docs: DataFrame, size: int = DICTIONARY_BYTES,
                       texts: int = TEXTS_PER_LANGUAGE) -> dict[str, bytes]:
    """A dictionary of up to ``size`` bytes for each value of ``lang``, from at most ``texts`` of its texts.

    Rows without text or language are left out. One text is drawn per language
    and hash bucket, so the sample has a known bound and is broadcast. A long
    text gives its first ``8 * size // texts`` characters, so that none fills a dictionary alone.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    drawn = (known.groupBy("lang", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(texts)).alias("_bucket"))
             .agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.col("lang").alias("_lang")))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("_lang", "doc_id", F.substring("text", 1, 8 * size // texts).alias("text")).toPandas())
    return {lang: " ".join(part.sort_values("doc_id")["text"].str.lower()).encode()[:size]
            for lang, part in rows.groupby("_lang")}


@lru_cache(2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]):
    out = []
    for _, content in dictionaries:
        made = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        made.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=made, write_content_size=False,
                                            write_checksum=False, write_dict_id=False))
    return out


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The language of every whole text.

    Returns doc_id, lang_pred, score (0 to 1, from the margin to the second
    language) and confident. A null text, one without a letter, or any text
    when no language is known is ``und`` with score 0. Long texts are
    compressed in chunks, so that the dictionary counts throughout.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [lang for lang, _ in shared.value]
        compressors = _compressors(shared.value)
        for batch in batches:
            for rows, data, starts in text_slices(batch):
                raw, at = data.tobytes(), starts.tolist()
                found = []
                for a, b in zip(at, at[1:]):
                    text = raw[a:b].decode("utf-8", "replace").lower()
                    if not names or not any(map(str.isalpha, text)):
                        found.append((UNKNOWN, 0.0, False))
                        continue
                    text = text.encode()
                    chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
                    sizes = np.array([sum(len(c.compress(x)) for x in chunks) for c in compressors])
                    best = int(np.argmin(sizes))
                    margin = float(np.partition(sizes, 1)[1] / sizes[best] - 1) if len(names) > 1 else 1.0
                    found.append((names[best], 1 - np.exp(-MARGIN_SCALE * margin), margin >= NARROW_MARGIN))
                lang, score, sure = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                     pa.array(sure, pa.bool_())], ["doc_id", "lang_pred", "score", "confident"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {kind}, lang_pred string, score double, confident boolean")
