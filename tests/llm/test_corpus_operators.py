"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from shelfwatch.llm import html_blocks, near_dedup, substring_dedup, toxicity
from shelfwatch.llm.byte_bpe import Vocabulary, decode_tokens, encode_texts, read_ranks, round_trip_digests
from shelfwatch.llm.decontaminate import find_contamination
from shelfwatch.llm.html_blocks import extract_main_text, fit_block_labeller
from shelfwatch.llm.language_id import identify_language, learn_dictionaries
from shelfwatch.llm.license_scan import scan_licenses
from shelfwatch.llm.near_dedup import group_near_duplicates
from shelfwatch.llm.ngram_model import fit
from shelfwatch.llm.quality import judge_quality, keep_good_texts
from shelfwatch.llm.substring_dedup import remove_repeated_passages
from shelfwatch.llm.surrogates import FIRST_NAMES, replace_personal_data
from shelfwatch.llm.toxicity import Restorer, ToxicityModel, fit_toxicity_model, score_toxicity

KEY = "made up for the tests"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n", "a", "é", "'s", "x" * 3000, "a b " * 2000, "tab\tand space　 end  "]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["stone", "river", "Light", "under", "maple", "seven", "été", "walks", "on", "a", "über",
                                "glass", "never", "tall", "quiet"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Random prose, copies with small edits, shared passages and odd rows, with extra columns."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += texts[:10] + [t + " " + prose(rng, 2) for t in texts[10:30]]
    shared = prose(rng, 40)
    texts += [f"{prose(rng, 20)} {shared} {prose(rng, 20)}" for _ in range(10)] + ODD + ODD
    rng.shuffle(texts)
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, key string, start string").repartition(3)


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("size, given, block", [(4, {"shingle_words": 4}, near_dedup.BLOCK), (5, {}, near_dedup.BLOCK),
                                                (4, {"shingle_words": 4}, 3)])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, size, given, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets = {}
    for i, r in rows(docs).items():
        w = [x for x in re.split("[\x20\x09-\x0d]+", lower(r["text"])) if x]
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = rows(group_near_duplicates(docs, **given))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_large_group_of_two_kinds_is_linked_over_its_blocks(spark, monkeypatch):
    """Chains of edits in one group of many blocks, where unlike texts share most of their words."""
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for kind in range(3):
        base = [f"k{kind}x{i}" if i % 50 < 8 * kind else w for i, w in enumerate(words)]
        for step in range(15):
            texts.append(" ".join(base[:-1 - step] + [f"end{kind}"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows(group_near_duplicates(docs))
    assert [found[i]["component_id"] for i in range(45)] == [0] * 15 + [15] * 15 + [30] * 15


def test_corpus_keeps_texts_that_only_short_shingles_link(spark):
    words = [f"w{i}" for i in range(130)]
    edited = [f"new{i}" if i in (30, 60, 90) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert set(rows(corpus_pipeline.keep_one_of_each_group(spark, docs, ""))) == {1, 2}
    assert not rows(group_near_duplicates(docs, shingle_words=4))[2]["kept"]


def without_repeats(docs):
    """Size, removed bytes, runs and kept bytes of each document, window by window."""
    seen, want = set(), {}
    for i, r in sorted(rows(docs).items()):
        text = (r["text"] or "").encode()
        gone, own = bytearray(len(text)), [text[k:k + 50] for k in range(len(text) - 49)]
        for k, window in enumerate(own):
            if window in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        want[i] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                   bytes(c for c, g in zip(text, gone) if not g))
    return want


def test_repeated_passages_equal_brute_force(docs):
    found = rows(remove_repeated_passages(docs))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in found.items()} == without_repeats(docs)


def test_separator_lines_do_not_fill_one_group(spark, monkeypatch):
    rng = random.Random(5)
    texts = [f"{prose(rng, 9)}\n{'-' * 80}\n{prose(rng, 9)}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    ranked = []
    monkeypatch.setattr(substring_dedup, "_repeated_windows", lambda group, *rest: ranked.append(
        np.bincount(group).max()) or np.zeros((len(group), substring_dedup.CHOICES), bool))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": texts})
    every = np.full(1 << substring_dedup.MAP_BITS - 3, 255, np.uint8)
    counts = pa.Table.from_batches(substring_dedup._frequent_covers(iter([batch]), every)).to_pandas()
    crowded = np.zeros(1 << substring_dedup.CROWDED_BITS, bool)
    crowded[counts[counts.n > 100].cover.to_numpy().view(np.uint64) >> np.uint64(64 - substring_dedup.CROWDED_BITS)] = True
    dealt = pa.Table.from_batches(substring_dedup._cover_texts(iter([batch]), every, crowded))
    list(substring_dedup._repeats(iter(dealt.sort_by([("cover", "ascending"), ("doc_id", "ascending")]).to_batches())))
    assert crowded.any() and max(ranked) <= 100
    monkeypatch.undo()
    found = rows(remove_repeated_passages(docs, group_rows=100))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in found.items()} == without_repeats(docs)


def test_contamination_equals_brute_force(spark, docs):
    texts = {i: r["text"] for i, r in rows(docs).items()}
    long = max((t for t in texts.values() if t), key=lambda t: len(set(t.split())))
    items = [(1, " ".join(long.split()[:14]).upper()), (2, "quiet, river"), (3, ""), (4, None), (10, "no such words here")]

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(item))
    want = {}
    for i, text in texts.items():
        w, hit, names = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= ids
        want[i] = (len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest())
    found = rows(find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert {i: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) for i, r in found.items()} == want


def test_bpe_equals_tiktoken_and_decodes(docs):
    ranks = read_ranks()
    encoder = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=Vocabulary.parse(ranks).ranks, special_tokens={})
    encoded = encode_texts(docs, ranks)
    texts, decoded = rows(docs), rows(decode_tokens(encoded, ranks))
    for i, r in rows(encoded).items():
        text = texts[i]["text"] or ""
        assert r["token_ids"] == encoder.encode_ordinary(text)
        assert decoded[i]["text"] == text
        assert (r["token_ends"] or [0])[-1] == len(text.encode())
    for i, r in rows(round_trip_digests(docs, ranks)).items():
        assert r["decoded_sha256"] == hashlib.sha256((texts[i]["text"] or "").encode()).hexdigest()


def test_quality_counts_and_filter(docs):
    model = fit(["good prose here"] * 10 + ["### $$$ ###"] * 10, [1] * 10 + [0] * 10, keep_case=True)
    found, texts = rows(judge_quality(docs, model)), rows(docs)
    for i, r in found.items():
        w = re.findall("[^\x20\x09-\x0d]+", texts[i]["text"] or "")
        assert (r["n_words"], r["word_chars"]) == (len(w), sum(map(len, w)))
        assert r["base_failed"] or len(w) >= 10
    kept = keep_good_texts(docs, model)
    assert kept.columns == docs.columns
    assert set(rows(kept)) == {i for i, r in found.items() if r["kept"]}


def test_surrogates_keep_form_and_coreference(spark):
    texts = ["Mail ann.lee@example.org or +1 (555) 010-2233, card 4111111111111111.", "From ann.lee@example.org at 10.1.2.3",
             "Mrs. Anna Jones met Mr. Carl Stone.", None, "", "nothing 12 to 34 hide"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts)], "doc_id long, text string")
    found = rows(replace_personal_data(docs, KEY))
    assert len(found) == 12 and found[3]["text"] is None and found[5]["text"] == texts[5]
    assert found[0]["text"] == found[6]["text"] and found[0]["n_replaced"] == 3
    mail = re.search(r"\S+@\S+\.org", found[0]["text"])[0]
    assert mail in found[1]["text"] and mail != "ann.lee@example.org"
    card = [int(c) for c in re.search(r"\d{16}", found[0]["text"])[0]]
    assert sum(c if k % 2 else c * 2 - 9 * (c > 4) for k, c in enumerate(card)) % 10 == 0
    assert not {"Anna Jones", "Carl Stone"} & set(re.findall(r"[A-Z]\w+ [A-Z]\w+", found[2]["text"]))


@pytest.mark.parametrize("value", [
    "212-555-0123", "(212) 555-0123", "030 1234567", "0171/2345678", "01 23 45 67 89", "0612345678", "612 345 678",
    "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "2001:db8::ff00:42:8329", "fe80::1",
    "2001:0DB8:0000:0000:0000:FF00:0042:8329"])
def test_numbers_of_many_countries_are_replaced(spark, value):
    """The numbers are made up or examples from standards."""
    text = rows(replace_personal_data(spark.createDataFrame([(1, f"Write {value}, please.")], "doc_id long, text string"), KEY))[1]["text"]
    made = text[6:-9]
    assert made != value and re.sub(r"\w", "x", made) == re.sub(r"\w", "x", value)
    if value.startswith("DE"):
        plain = made.replace(" ", "")
        assert made[:2] == "DE" and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_names_after_titles_of_many_languages_are_replaced(spark):
    """The names are made up."""
    titled = ["Ms Lee", "Dr. Lee", "Herr Braun", "Frau Dr. Braun", "Mme Dupont", "M. Dupont", "Sra. Lopez", "Prof. Lopez"]
    kept = ["at 12:30:45, std::vector", "in 2024-2025 or 1 000 000", "Version 1.2.3 of 10", "Herr und Frau"]
    found = rows(replace_personal_data(spark.createDataFrame(list(enumerate(titled + kept)), "doc_id long, text string"), KEY))
    for i, text in enumerate(titled):
        title, name = text.rsplit(" ", 1)
        assert found[i]["text"].startswith(title + " ") and name not in found[i]["text"]
    assert [found[i + len(titled)]["text"] for i in range(len(kept))] == kept


def hidden(spark, *texts):
    found = rows(replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), KEY))
    return [found[i]["text"] for i in range(len(texts))]


def test_one_person_keeps_one_name(spark):
    """The names are made up."""
    first, second = hidden(spark, "Mr. Carl Stone came. Mr. Stone spoke. Then Carl Stone left by Stone's car.", "Dr. Stone wrote.")
    given, surname = re.match(r"Mr\. (\S+) (\w+) came", first).groups()
    assert first == f"Mr. {given} {surname} came. Mr. {surname} spoke. Then {given} {surname} left by {surname}'s car."
    assert second == f"Dr. {surname} wrote." and not {given, surname} & {"Carl", "Stone"}


@pytest.mark.parametrize("name", ["Herr Hans Peter Braun", "Frau Meyer-Schmidt", "Mr. McDonald", "Mr. O'Brien", "Frau von der Leyen",
                                  "Mr. J. Stone", "Mme Zoé Dupont"])
def test_whole_names_are_replaced(spark, name):
    """The names are made up or common."""
    text = hidden(spark, f"So {name} said.")[0]
    assert re.fullmatch(r"So (Herr|Frau|Mr\.|Mme) .+ said\.", text)
    assert not set(re.findall(r"\w{3,}", name)[1:]) - {"von", "der"} & set(re.findall(r"\w+", text))


def test_search_for_free_surrogates_ends(spark):
    """Every value of the form is taken: addresses of one digit, and each surrogate that a first round can give. All made up."""
    texts = hidden(spark, *[f"see ::{i} now" for i in range(10)])
    assert len(set(texts)) == 10 and not {f"see ::{i} now" for i in range(10)} & set(texts)
    names = sorted(set(FIRST_NAMES["latin_m"]))
    texts = hidden(spark, *[f"Mr. {n} Stone" for n in names + [f"{a}o" for a in names]])
    made = [t.split()[1] for t in texts]
    assert len(set(made)) == 2 * len(names) and not set(made) & set(names)


def test_licenses(spark, docs):
    texts = ["Some prose.\nReleased under the  MIT license\nmore", "Licensed under the Apache License, Version 2.0.", "MIT", None, ""]
    found = rows(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["license"] for i in range(5)] == ["MIT", "Apache-2.0", None, None, None]
    assert not any(r["licenses"] for r in rows(scan_licenses(docs)).values())


def test_license_within_a_longer_line(spark):
    text = "Copyright 2020 Example Authors. Released under the MIT License. See LICENSE for details."
    within = "see our page where all is released under the MIT license and more is said on other things"
    found = rows(scan_licenses(spark.createDataFrame([(1, text), (2, within)], "doc_id long, text string")))
    assert found[1]["licenses"] == found[2]["licenses"] == ["MIT"]


def test_only_the_best_license_of_a_passage_counts(spark):
    gnu = "This work is licensed under the GNU {} Public License, version {}."
    cases = [(gnu.format("General", 2), "GPL-2.0"), (gnu.format("General", 3), "GPL-3.0"),
             (gnu.format("Lesser General", 3), "LGPL-3.0"), (gnu.format("Affero General", 3), "AGPL-3.0"),
             ("Licensed under the Mozilla Public License, version 2.0.", "MPL-2.0"),
             ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0")]
    found = rows(scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")))
    assert [found[i]["licenses"] for i in range(len(cases))] == [[name] for _, name in cases]


def test_disguised_words_are_restored():
    restorer = Restorer.learn(["you idiot", "what an idiot", "a stupid loser", "the plain text is good"] * 20)
    assert restorer.restore("you 1d1ot") == "you idiot"
    assert restorer.restore("i d i o t") == "idiot"
    assert restorer.restore("stuuuupid") == "stupid"
    assert restorer.restore("The plain text, 2026!") == "The plain text, 2026!"


def test_disguises_at_the_end_doubled_or_short_are_restored():
    """The disguised words are made up for the test."""
    restorer = Restorer.learn(["you idiot", "what an ass", "a stupid loser", "the good book is good", "hello all"] * 20)
    for disguised, plain in [("idio7", "idiot"), ("a$$", "ass"), ("a55", "ass"), ("stuupid", "stupid"), ("a s s", "ass")]:
        assert restorer.restore(f"you {disguised}") == f"you {plain}"
    assert restorer.restore("Hello! The Good book, 2026") == "Hello! The Good book, 2026"


def test_letter_pairs_are_counted_in_all_documents(spark):
    docs = spark.createDataFrame([(1, "good day"), (2, "ты дурак"), (3, None)], "doc_id long, text string").repartition(2)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert ("у", "р") in fit_toxicity_model(docs, labels).restorer.costs


def test_character_model_has_a_greatest_size():
    """Every 50th character, so that all scripts occur: those beyond the alphabets share numbers, and texts stay as they are."""
    text = " ".join(c + "a" + c for c in map(chr, range(65, 0x20000, 50)) if c.isalpha())
    restorer = Restorer.learn([text])
    assert all(ord(x) < toxicity.ALPHABET for pair in restorer.costs for x in pair)
    assert restorer.restore("天气很好 idea") == "天气很好 idea"


def test_toxicity_and_language_on_odd_rows(spark, docs):
    model = ToxicityModel(Restorer.learn(["a b"]), fit(["you idiot"] * 10 + ["good day"] * 10, [1] * 10 + [0] * 10))
    assert all(0 <= r["score"] <= 1 for r in rows(score_toxicity(docs, model)).values())
    known = spark.createDataFrame([(1, "the river and the stone " * 9, "en"), (2, "der Fluss und das Haus " * 9, "de"),
                                   (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    found = rows(identify_language(known.union(spark.createDataFrame([(5, "12 + 3", "en")], known.schema)),
                                   learn_dictionaries(known)))
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 5)] == ["en", "de", "und", "und"]


def test_late_words_of_a_block_count():
    start = "one two three four five six seven eight nine ten eleven twelve "
    first, second = html_blocks._vectors([(("p",), start + "river.", 0), (("p",), start + "reply.", 0)])
    assert (first != second).any()


def test_main_text_leaves_out_the_rest(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/x'>Menu</a></li></ul>"
            "</nav><article><h1>Title {0}</h1><p>First &amp; <b>bold</b>\n text {0}.<p>Second one.</article>"
            "<footer>&copy; someone</footer></body></html>")
    pages = spark.createDataFrame([(i, "u", page.format(i)) for i in range(40)] + [(40, "u", None), (41, None, "")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages, fit_block_labeller(pages)).collect()}
    assert found[7] == "Title 7\n\nFirst & bold text 7.\n\nSecond one."
    assert found[40] == found[41] == ""


def test_empty_tables(spark, docs):
    none, ranks = docs.limit(0), read_ranks()
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (group_near_duplicates(none), remove_repeated_passages(none), find_contamination(none, items),
               encode_texts(none, ranks), replace_personal_data(none, KEY), scan_licenses(none)):
        assert df.count() == 0
    assert not any(r["contaminated"] for r in rows(find_contamination(docs, items)).values())


def test_pipeline_keeps_document_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_long_benchmark_text_is_found_whole(spark):
    words = [f"w{i % 7001}x{i // 7001}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "other words")], "doc_id long, text string")
    found = rows(find_contamination(docs, spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")))
    assert found[1]["n_hit"] == 100_000 and found[2]["n_hit"] == 0


def test_page_of_many_blocks(spark):
    cells = "".join(f"<td>cell {i}</td>" for i in range(20_000))
    html = f"<html><body><nav>menu</nav><article><p>First words of the text.</p><table><tr>{cells}</tr></table></article></body></html>"
    pages = spark.createDataFrame([(1, "u", html), (2, "u", "<article><p>short</p></article><footer>end</footer>")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages, fit_block_labeller(pages)).collect()}
    assert "cell 19999" in found[1] and found[2] == "short"
