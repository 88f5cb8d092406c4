"""Main text of web pages by a recurrent block labeller.

A page is cut into leaf blocks: runs of text between block-level tags. A
bidirectional LSTM reads the blocks in page order, each as a vector of hashed
tags, classes and words, and decides for each whether it belongs to the article,
in the light of the whole page.

The labeller learns from a bounded sample of pages whose semantic tags say what
each block is. Blocks of further kinds (comments, sidebars, notices, forms) are
put into copies of these pages, so that it knows them too.
"""

from __future__ import annotations

import html
import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 400
# Blocks labelled side by side, padding included, and blocks of a long page that are learned together.
BATCH_BLOCKS = 20_000
LEARNED_BLOCKS = 200
TAG_SIZE, WORD_SIZE, HIDDEN = 32, 8, 16
FEATURES = TAG_SIZE + WORD_SIZE + 4
STEPS = 400
PAGES_AT_ONCE = 256

SKIPPED = {"script", "style", "noscript", "template", "title", "head", "svg", "textarea", "select", "iframe"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An opening tag of the first kind ends an open element of the second.
ENDS_OPEN = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NOT_IN_PARAGRAPH = {"p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section",
                    "aside", "nav", "header", "footer", "form", "pre", "blockquote", "figure", "hr", "main"}

# Tags and class words that name what a block is, for the pages to learn from.
ARTICLE_WORDS = {"article", "main"}
OTHER_WORDS = {"nav", "header", "footer", "aside", "form", "menu", "ad", "ads", "advert", "banner", "sidebar", "comment",
               "comments", "cookie", "notice", "promo", "related", "share", "social", "newsletter", "breadcrumb", "popup"}
# Containers put into copies of sample pages: parts that are not the article, and other names for the article.
OTHER_PARTS = ["aside", "header", "form", "aside.sidebar", "div.sidebar", "section.comments", "div.comments div.comment",
               "div.comment", "ol.comment-list li.comment", "ul.comments li", "div.cookie-notice", "div.notice", "div.promo",
               "div.related", "div.newsletter", "div.share", "div.banner", "div.advert", "div.menu", "div.breadcrumb",
               "div.popup", "section.related", "div.social", "div.cookie", "div.ads"]
ARTICLE_PARTS = ["article", "main", "div.content", "div.post", "div.article-body", "main article", "div.entry-content",
                 "section.article", "div.story"]

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:\-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")


@lru_cache(4096)
def _path_names(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag's name and the words of its class, id and role."""
    words = [w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", "".join(filter(None, m.groups())).lower())]
    return (tag, *(f".{w}" for w in words if w))


def leaf_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's blocks in order: names on the tag path, text, and characters within links."""
    blocks, stack, text, linked = [], [], [], 0
    path: list[tuple[str, ...]] = []
    at, skip, links = 0, "", 0

    def close() -> None:
        nonlocal text, linked
        if text:
            words = SPACE.sub(" ", html.unescape("".join(text))).strip()
            if words:
                blocks.append((tuple(n for names in path for n in names), words, linked))
        text, linked = [], 0

    def pop_to(i: int) -> None:
        del stack[i:], path[i:]

    for m in TOKEN.finditer(page):
        a, b = m.span()
        if skip:
            if not (m[1] and m[2].lower() == skip):
                continue
            skip, at = "", b
            continue
        if a > at:
            text.append(page[at:a])
            linked += (a - at) * (links > 0)
        at = b
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            if tag == "a":
                links = 0 if m[1] else 1
            continue
        close()
        links = 0
        if m[1]:
            if tag in stack:
                pop_to(len(stack) - 1 - stack[::-1].index(tag))
            continue
        if tag in SKIPPED:
            if tag != "head" and not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, b)
                skip = tag if end else ""
            continue
        ends = ENDS_OPEN.get(tag, {"p"} if tag in NOT_IN_PARAGRAPH else ())
        while stack and stack[-1] in ends:
            pop_to(len(stack) - 1)
        if tag not in VOID and not m[3].endswith("/"):
            stack.append(tag)
            path.append(_path_names(tag, m[3]))
    if not skip:
        text.append(page[at:])
        close()
    return blocks


# Fixed vectors of signs that words hash to.
_WORD_SIGNS = np.random.default_rng(3).choice(np.array([-1.0, 1.0], np.float32), (4096, WORD_SIZE))


@lru_cache(100_000)
def _hashed(name: str, size: int) -> np.ndarray:
    """A fixed vector of signs for a name on a tag path."""
    return np.random.default_rng(zlib.crc32(name.encode())).choice(np.array([-1.0, 1.0], np.float32), size)


@lru_cache(10_000)
def _path_vector(names: tuple[str, ...]) -> np.ndarray:
    known = [n for n in names if n not in ("html", "body")]
    return sum((_hashed(n, TAG_SIZE) for n in known), np.zeros(TAG_SIZE, np.float32)) / np.sqrt(max(1, len(known)))


def _vectors(blocks) -> np.ndarray:
    out = np.zeros((len(blocks), FEATURES), np.float32)
    if not blocks:
        return out
    words = [text.lower().encode("utf-8", "replace").split(b" ") for _, text, _ in blocks]
    sizes = np.array([len(w) for w in words])
    signs = _WORD_SIGNS[[zlib.crc32(w) % len(_WORD_SIGNS) for block in words for w in block]]
    out[:, TAG_SIZE:-4] = np.add.reduceat(signs, np.cumsum(sizes) - sizes) / (4 * np.sqrt(sizes))[:, None]
    for row, (names, text, linked) in zip(out, blocks):
        row[:TAG_SIZE] = _path_vector(names)
        row[-4:] = np.log1p(len(text)) / 5, linked / (len(text) + 1), text[-1] in ".!?", 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(x: np.ndarray, w: np.ndarray, live: np.ndarray, learning: bool = False):
    """One LSTM over padded sequences (time, page, feature): outputs, and when learning what the gradient needs."""
    steps, n, _ = x.shape
    h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
    outputs, saved = np.zeros((steps, n, HIDDEN), np.float32), []
    for t in range(steps):
        z = np.concatenate([x[t], h], axis=1)
        g = z @ w
        i, f, o = (_sigmoid(g[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        u = np.tanh(g[:, 3 * HIDDEN:])
        old, c = c, (f * c + i * u) * live[t, :, None]
        squashed = np.tanh(c)
        h = o * squashed * live[t, :, None]
        outputs[t] = h
        if learning:
            saved.append((z, i, f, o, u, old, squashed))
    return outputs, saved


def _gradient(saved, slopes: np.ndarray, w: np.ndarray, live: np.ndarray) -> np.ndarray:
    total, dh, dc = np.zeros_like(w), 0.0, 0.0
    for t in range(len(saved) - 1, -1, -1):
        z, i, f, o, u, old, squashed = saved[t]
        on = live[t, :, None]
        dh = (slopes[t] + dh) * on
        dc = (dh * o * (1 - squashed**2) + dc) * on
        g = np.concatenate([dc * u * i * (1 - i), dc * old * f * (1 - f), dh * squashed * o * (1 - o),
                            dc * i * (1 - u**2)], axis=1)
        total += z.T @ g
        dh, dc = (g @ w.T)[:, -HIDDEN:], dc * f
    return total


def _padded(pages: list[np.ndarray]):
    """Pages side by side, forwards and backwards, and which places are real."""
    steps = max(map(len, pages))
    ahead, back = np.zeros((2, steps, len(pages), FEATURES), np.float32)
    live = np.zeros((steps, len(pages)), np.float32)
    for k, x in enumerate(pages):
        ahead[:len(x), k], back[:len(x), k], live[:len(x), k] = x, x[::-1], 1
    return ahead, back, live


def _turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's places in reverse order, padding left at the end."""
    at = lengths[None, :] - 1 - np.arange(len(x))[:, None]
    return np.where((at >= 0)[..., None], x[np.maximum(at, 0), np.arange(x.shape[1])], 0)


@dataclass
class BlockLabeller:
    """Weights of the two LSTMs and of the final decision."""
    ahead: np.ndarray
    back: np.ndarray
    out: np.ndarray

    def _forward(self, pages: list[np.ndarray], learning: bool = False):
        x, y, live = _padded(pages)
        lengths = np.array([len(p) for p in pages])
        h, saved_h = _run(x, self.ahead, live, learning)
        b, saved_b = _run(y, self.back, live, learning)
        both = np.concatenate([h, _turned(b, lengths), x], axis=2)
        return both @ self.out, both, saved_h, saved_b, live, lengths

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article. Pages of like length run together."""
        found: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: -len(pages[k]))
        while order:
            together = max(1, min(64, BATCH_BLOCKS // len(pages[order[0]])))
            part, order = order[:together], order[together:]
            scores = self._forward([pages[k] for k in part])[0]
            for j, k in enumerate(part):
                found[k] = scores[:len(pages[k]), j] > 0
        return found

    def learn(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = STEPS) -> None:
        """Fit by Adam on small sets of pages."""
        rng = np.random.default_rng(5)
        weights = [self.ahead, self.back, self.out]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            part = rng.choice(len(pages), min(16, len(pages)), replace=False)
            scores, both, saved_h, saved_b, live, lengths = self._forward([pages[k] for k in part], True)
            want = np.zeros_like(scores)
            for j, k in enumerate(part):
                want[:lengths[j], j] = labels[k]
            error = (_sigmoid(scores) - want) * live / live.sum()
            slopes = error[..., None] * self.out
            found = [_gradient(saved_h, slopes[..., :HIDDEN], self.ahead, live),
                     _gradient(saved_b, _turned(slopes[..., HIDDEN:2 * HIDDEN], lengths), self.back, live),
                     np.einsum("tn,tnk->k", error, both)]
            for w, g, m, s in zip(weights, found, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def _known_label(names: tuple[str, ...]) -> int | None:
    words = [n.lstrip(".") for n in names]
    if OTHER_WORDS & set(words):
        return 0
    return 1 if ARTICLE_WORDS & set(words) else None


def _path(parts: str) -> tuple[str, ...]:
    return tuple(n for part in parts.split() for i, w in enumerate(re.split(r"[.\-]", part))
                 for n in [w if i == 0 else f".{w}"])


def fit_block_labeller(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BlockLabeller:
    """Learn from at most ``sample`` pages, drawn by a fixed hash of their id.

    One task learns from them, so only the model reaches the driver. Without a
    page that has semantic tags, only the built-in kinds of blocks with
    made-up text are learned.
    """
    drawn = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            model = _learn(pa.Table.from_batches(parts).sort_by("page_id")["html"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    models = (pages.select("page_id", "html").join(F.broadcast(drawn), "page_id").repartition(1)
              .mapInArrow(fit_all, "model binary").collect())
    return pickle.loads(models[0]["model"]) if models else _learn([])


def _learn(texts: list[str | None]) -> BlockLabeller:
    """A labeller fitted on whole pages."""
    rng = np.random.default_rng(11)
    inputs, labels = [], []
    spare = ["Read more", "Leave a reply to this text.", "All rights reserved", "A few words about the subject."]
    known = [[(b, y) for b in leaf_blocks(p or "") if (y := _known_label(b[0])) is not None] for p in texts]
    known = [k for k in known if k] or [[((("article", "p"), t, 0), 1) for t in spare]]
    for page in known:
        words = [b[1] for b, _ in page] + spare
        for copy in range(3):
            made, article = [], _path(ARTICLE_PARTS[rng.integers(len(ARTICLE_PARTS))])
            for (names, text, linked), y in page:
                if copy and y:
                    names = tuple(x for n in names for x in (article if n == "article" else (n,)))
                made.append(((names, text, linked), y))
            for _ in range(rng.integers(0, 6) if copy else 0):
                part = _path(OTHER_PARTS[rng.integers(len(OTHER_PARTS))])
                inner = ("article",) if rng.random() < 0.3 else ()
                leaf = (("p",), ("li",), (), ("h3",))[rng.integers(4)]
                where = rng.integers(len(made) + 1)
                made[where:where] = [(((*inner, *part, *leaf), words[rng.integers(len(words))], 0), 0)
                                     for _ in range(rng.integers(1, 4))]
            for i in range(0, len(made), LEARNED_BLOCKS):
                inputs.append(_vectors([b for b, _ in made[i:i + LEARNED_BLOCKS]]))
                labels.append(np.array([y for _, y in made[i:i + LEARNED_BLOCKS]], np.float32))
    scale = rng.standard_normal
    model = BlockLabeller((0.15 * scale((FEATURES + HIDDEN, 4 * HIDDEN))).astype(np.float32),
                          (0.15 * scale((FEATURES + HIDDEN, 4 * HIDDEN))).astype(np.float32),
                          (0.1 * scale(2 * HIDDEN + FEATURES)).astype(np.float32))
    model.learn(inputs, labels)
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """The article of every whole page.

    Returns page_id, url, text (blocks joined by an empty line; empty if there
    is none) and n_chars. A null or empty page has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = batch.slice(a, PAGES_AT_ONCE)
                blocks = [leaf_blocks(p or "") for p in rows.column("html").to_pylist()]
                kept = shared.value.label([_vectors(b) for b in blocks])
                texts = ["\n\n".join(b[1] for b, k in zip(x, y) if k) for x, y in zip(blocks, kept)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                     pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")
