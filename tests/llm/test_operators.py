"""Each operator against a plain Python version, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
import time
import tracemalloc
import weakref
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm import bpe, language, near_dedup, packing, toxicity, warc
from shelfscope.llm.line_dedup import dedupe_lines
from shelfscope.llm.pivot_search import top_products
from shelfscope.llm.repetition import repetition_rules
from shelfscope.storage import new_location

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa été über niño".split()
RANDOM = random.Random(3)


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


PASSAGE = prose(40)
LONG = prose(6000)
TEXTS = [
    None, "", " \t\n", "one", prose(60), prose(60) + "\n" + PASSAGE, PASSAGE, PASSAGE + "\n" + prose(50), prose(30) + PASSAGE[5:],
    LONG, LONG, LONG[:-3], "same line of some length\n" * 30, "x" * 700, "a\x00b " * 60, "Same Line of some length \nother",
    "\tsame line of some length\nlast", "é" * 130, "!?" * 40 + " it's we'll <|endoftext|> \U0001f600", PASSAGE.upper(),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with ids out of order, and columns named like those that operators use."""
    rows = [(3 * k if k % 2 else 100 - k, text, "x", 1, 2.0) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, _id int, score double").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_repetition_figures(docs, texts):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in repetition_rules(docs).collect():
        text = texts[row["doc_id"]]
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_archive_keeps_every_payload_once(spark):
    page = "<p>" + "ü" * 60
    rows = [(7, "http://a/\r\nX: 1", page), (2, None, page), (9, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (8, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5)]
    path = new_location(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = warc.read_archive(spark, path)
    assert {r["record_id"]: r["payload"] for r in records.collect()} == {str(i): None if i in (7, 9) else html or "" for i, _, html in rows}
    found = {int(r["record_id"]): r for r in warc.resolve_revisits(records).collect()}
    for id_, _, html in rows:
        data = (html or "").encode()
        assert (found[id_]["payload_bytes"], found[id_]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert found[id_]["intact"] and found[id_]["refers_to"] == ("2" if id_ in (7, 9) else None)


def test_encoding_and_decoding_equal_the_library(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for row in bpe.encode_texts(docs).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_complete(docs):
    pieces = packing.token_pieces(docs, capacity=256)
    packed = packing.pack_pieces(pieces.withColumn("__id", F.lit(1)), capacity=256).cache()
    assert packed.select("doc_id", "piece", "ids").exceptAll(pieces.select("doc_id", "piece", "ids")).count() == 0
    assert packed.count() == pieces.count()
    places = defaultdict(list)
    for row in packed.collect():
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for found in places.values():
        ends = [0]
        for offset, length in sorted(found):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    lengths = {r[0]: len(r[1]) // 4 for r in packing.training_sequences(packed).collect()}
    assert lengths == {k: sum(n for _, n in v) for k, v in places.items()}


@pytest.mark.parametrize("lengths", [[1000, 1048, 700, 700, 648, 2048, 500, 500, 500, 548], [1] * 5000, [2048], [], [1500] * 7 + [300] * 3])
def test_plan_uses_every_piece_once(lengths):
    plan = packing.plan_sequences(Counter(lengths))
    used = Counter()
    for sequence, times in plan:
        assert sum(sequence.elements()) <= 2048
        for length, copies in sequence.items():
            used[length] += copies * times
    assert used == Counter(lengths)
    if 1048 in lengths:  # these fit without a gap
        assert sum(times for _, times in plan) == 4


def test_search_is_exact_with_ties(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (400, 6)).astype(float)
    vectors[50:150] = vectors[0]
    rows = [(int(k), v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1010, [1.0, None]), (1020, [float("nan")] * 6), (1030, [float("inf")] * 6)]
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, pivots=8)
    expected = []
    for query in range(0, 400, 10):
        scores = (vectors @ vectors[query]).astype(int)
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != query][:5]
        expected += [(query, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_dart_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 301, dtype=np.uint64) * np.uint64(7919)
    a, b = np.full(300, 1.5), np.where(np.arange(300) < 150, 1.5, 0.75)
    times = near_dedup.dart_signatures(np.tile(elements, 2), np.concatenate((a, b)), np.repeat([0, 1], 300), 3, 2000)
    assert np.isinf(times[2]).all() if (times[2] == np.inf).any() else False
    assert abs((times[0] == times[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_near_duplicates_share_a_class(spark):
    base = [RANDOM.choice(WORDS) + str(k % 37) for k in range(300)]
    edited = base[:150] + ["edited"] + base[151:]
    half = base[:150] + [f"new{k}" for k in range(150)]
    rows = [(5, " ".join(base)), (3, "  ".join(base)), (9, " ".join(edited)), (1, " ".join(half)), (2, None), (4, ""), (6, "few words"), (7, "few words"), (8, " ")]
    found = dict(map(tuple, near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert found == {5: 3, 3: 3, 9: 3, 1: 1, 2: 2, 4: 4, 6: 6, 7: 6, 8: 8}


def test_edits_of_one_text_share_its_class(spark):
    # Each edit is about 0.85 similar to the text, but only about 0.73 to other edits.
    base = [f"word{k}" for k in range(300)]
    rows = [(500, " ".join(base))]
    for k in range(400):
        edit = list(base)
        for place in range(5):
            edit[place * 60 + RANDOM.randrange(5, 55)] = f"edit{k}"
        rows.append((k, " ".join(edit)))
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["class_id"] for r in found.collect()} == {0}


def test_buckets_are_compared_until_one_component_is_left(spark):
    # One bucket: a chain in which only neighbours are similar, and members similar to none.
    sets = [(k, list(range(10 * k, 10 * k + 100))) for k in range(20)] + [(k, [-k]) for k in range(20, 40)]
    members = spark.createDataFrame([(k, 7, 40) for k, _ in sets], "id long, band long, met long")
    found = near_dedup._bucket_components(members, spark.createDataFrame(sets, "id long, set array<long>"), 0.8)
    assert {r["node"]: r["component"] for r in found.collect()} == {k: 0 for k in range(20)}


def test_likely_documents_hold_all_wanted_ones(spark):
    docs = spark.range(-50_000, 50_000).withColumn("text", F.lit("a"))
    wanted = docs.where("id % 7 = 3").select("id")
    likely = near_dedup._likely_among(docs, wanted.union(wanted))
    assert likely.join(wanted, "id", "left_semi").count() == wanted.count()
    assert likely.count() < 1.01 * wanted.count()


@pytest.mark.parametrize("batches", [1, 4])
def test_shared_lines_stay_in_the_last_document(docs, texts, batches):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    holders = defaultdict(set)
    for id_, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(id_)
    last = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    assert last
    for row in dedupe_lines(docs, batches=batches).collect():
        lines = texts[row["doc_id"]].split("\n")
        kept = [line for line in lines if last.get(key(line), row["doc_id"]) == row["doc_id"]]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_toxic_words_are_learnt_and_located(spark):
    # Made-up insults in made-up prose.
    rows = [(k, prose(40) + (f" {RANDOM.choice(['Blorg', 'snerf'])}, " if k % 4 == 0 else " ") + prose(20), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    tests = spark.createDataFrame([*[(i, t) for i, t, _ in rows[300:]], (900, None), (901, ""), (902, "été BLORG snerf")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(tests, model).collect()}
    assert all(found[i]["predicted"] == label for i, _, label in rows[300:])
    assert found[900]["score"] == found[901]["score"] == 0 and [tuple(s) for s in found[902]["spans"]] == [(4, 15)]
    assert toxicity.drop_toxic(tests, model).count() == sum(r["predicted"] == 0 for r in found.values())


def test_marginals_equal_all_label_sequences(monkeypatch):
    monkeypatch.setattr(toxicity, "CHAIN", 4)
    random_ = np.random.default_rng(4)
    known = np.arange(1, 4, dtype=np.uint64)
    model = toxicity.Chain(known, np.array([3.0, -1.0, 1.5]), -0.7, random_.normal(0, 1, (2, 2)))
    rows = np.repeat(np.arange(6), (1, 4, 5, 8, 11, 3))
    forms = np.zeros((len(rows), 2), np.uint64)
    forms[:, 0] = random_.integers(0, 6, len(rows))
    found = model.marginals(forms, rows)
    for row in range(6):
        word = np.flatnonzero(rows == row)
        score = np.array([model.bias + (model.weights[int(x) - 1] if 1 <= x <= 3 else 0) for x in forms[word, 0]])
        states = (np.arange(2 ** len(word))[:, None] >> np.arange(len(word))) & 1
        weight = np.exp(states @ score + model.moves[states[:, :-1], states[:, 1:]].sum(1))
        assert found[word] == pytest.approx(weight @ states / weight.sum())


def test_language_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ung", "ein", "ber"], "cc": ["ção", "nho", "lé", "ux"]}
    say = lambda lang: " ".join("".join(RANDOM.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(k, say(lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 80)]
    model = language.fit_language(spark.createDataFrame([*rows[:150], (998, None, "aa"), (999, "x", None)], "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([*[(i, t) for i, t, _ in rows[150:]], (900, None), (901, "12 ?!"), (902, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify_language(tests, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[150:])
    assert all(found[i]["lang_pred"] == "und" and not found[i]["accepted"] for i in (900, 901, 902))
    # Of two texts for each, every language is learnt; without any, every text is unknown.
    few = language.fit_language(spark.createDataFrame(rows[:150], "doc_id long, text string, lang string"), sample=6)
    assert few.languages == ["aa", "bb", "cc"]
    none = language.fit_language(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    assert {(r["lang_pred"], r["score"], r["accepted"]) for r in language.identify_language(tests, none).collect()} == {("und", 0.0, False)}


def test_encoder_is_released_when_tasks_no_longer_need_it(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_SECONDS", 0.3)
    definition = bpe.tokenizer_definition()
    with bpe.encoder(definition) as codec:
        codec.encode("some words")
        kept = weakref.ref(codec)
    with bpe.encoder(definition) as codec:
        assert codec is kept()
    del codec
    for _ in range(100):
        if kept() is None:
            break
        time.sleep(0.1)
    assert kept() is None


def test_encoder_memory_is_bounded():
    """Half a million different made-up words."""
    codec = bpe._kept_encoder.__wrapped__(bpe.tokenizer_definition(), True)
    codec.encode("warm up")
    tracemalloc.start()
    try:
        for at in range(0, 500_000, 5_000):
            codec.encode(" ".join("".join(chr(97 + (n // 26 ** k) % 26) for k in range(5)) for n in range(at, at + 5_000)))
        assert tracemalloc.get_traced_memory()[0] < 80e6
    finally:
        tracemalloc.stop()


def test_texts_encoded_together_equal_the_library():
    """Made-up texts of pieces that change how their neighbours are read."""
    library = Tokenizer.from_str(bpe.tokenizer_definition())
    library.no_truncation()
    library.no_padding()
    pieces = ["'s", "'RE", "don't.", "<|endoftext|>", "<|EndOfText|>", "<|", "A", "e\u0301", "É", "ß", "Σ.", "家", "\u0301", " ", "\n", "\x85", "\0", "\x1c", "12", ",", "×", "z" * 60]
    choice = random.Random(3)
    texts = [None, "", *("".join(choice.choices(pieces, k=choice.randrange(12))) for _ in range(3000))]
    expected = [np.array(found.ids, "<u4").tobytes() for found in library.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    for by_library in (True, False):
        codec = bpe._kept_encoder.__wrapped__(bpe.tokenizer_definition(), by_library)
        assert codec.encode_all(pa.array(texts).slice(1)) == expected[1:]
        assert codec.encode_all(pa.array(texts)) == expected and codec.encode_all(pa.array([], pa.string())) == []
