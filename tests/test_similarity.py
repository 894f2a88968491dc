"""Similarity scores: known values, laws, and the numpy and Spark forms agreeing."""

import random
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfscope.functions import similarity
from shelfscope.functions.similarity import METHODS, TIE, Catalogue, cosine_score, jaro_winkler_pairs, score


def brute_jaro_winkler(a, b):
    if not a or not b:
        return 0.0
    w = max(max(len(a), len(b)) // 2 - 1, 0)
    used = [False] * len(b)
    ma = []
    for i, ch in enumerate(a):
        for j in range(max(0, i - w), min(len(b), i + w + 1)):
            if not used[j] and b[j] == ch:
                used[j] = True
                ma.append(ch)
                break
    m = len(ma)
    if m == 0:
        return 0.0
    mb = [b[j] for j in range(len(b)) if used[j]]
    t = sum(x != y for x, y in zip(ma, mb)) / 2
    jaro = (m / len(a) + m / len(b) + (m - t) / m) / 3
    p = 0
    while p < min(4, len(a), len(b)) and a[p] == b[p]:
        p += 1
    return jaro + p * 0.1 * (1 - jaro) if jaro > 0.7 else jaro


def brute_levenshtein(a, b):
    if not a or not b:
        return 0.0
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return 1 - prev[-1] / max(len(a), len(b))


def _grams(x, n):
    return [x] if len(x) < n else [x[i:i + n] for i in range(len(x) - n + 1)]


def brute_trigram(a, b):
    if not a or not b:
        return 0.0
    ga, gb = set(_grams(a, 3)), set(_grams(b, 3))
    return len(ga & gb) / len(ga | gb)


def brute_cosine(a, b):
    if not a or not b:
        return 0.0
    from collections import Counter
    ca, cb = Counter(_grams(a, 2)), Counter(_grams(b, 2))
    dot = sum(c * cb[g] for g, c in ca.items())
    return dot / (np.sqrt(sum(c * c for c in ca.values())) * np.sqrt(sum(c * c for c in cb.values())))


BRUTE = {"jaro_winkler": brute_jaro_winkler, "levenshtein": brute_levenshtein,
         "trigram": brute_trigram, "cosine": brute_cosine}


def _random_pairs(n=300, seed=7):
    rng = random.Random(seed)
    alphabet = "aabcST_1é"
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    words += ["hain_31", "Chain_31", "MARTHA", "MARHTA", "a", "Area_518", "Arae_518", "x" * 40]
    return [(rng.choice(words), rng.choice(words)) for _ in range(n)]


def test_known_values():
    got = jaro_winkler_pairs(pd.Series(["hain_31", "MARTHA", "abcd", "abcdefg"]),
                             pd.Series(["Chain_31", "MARHTA", "abxx", "abxyefz"]))
    assert np.allclose(got, [0.958333, 0.961111, 0.666667, 0.771429], atol=1e-6)
    cat = Catalogue([1], ["Chain"], [1], ["Chain_31"])
    assert cat.scores("hain_31", "trigram")[0] == pytest.approx(5 / 6)
    assert cat.scores("hain_31", "cosine")[0] == pytest.approx(0.925820, abs=1e-6)
    assert cat.scores("hain_31", "levenshtein")[0] == pytest.approx(0.875, abs=1e-6)


@pytest.mark.parametrize("method", METHODS)
def test_numpy_catalogue_matches_brute_force(method):
    pairs = _random_pairs()
    opts = sorted({b for _, b in pairs})
    cat = Catalogue([1] * len(opts), ["F"] * len(opts), list(range(1, len(opts) + 1)), opts)
    for a in sorted({a for a, _ in pairs})[:40]:
        got = cat.scores(a, method)
        want = [BRUTE[method](a, b) for b in opts]
        assert np.allclose(got, want, atol=1e-12), (method, a)


@pytest.mark.parametrize("method", METHODS)
def test_spark_scores_match_brute_force(spark, method):
    pairs = _random_pairs(seed=11)
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(score(method, F.col("a"), F.col("b"))).collect()]
    want = [BRUTE[method](a, b) for a, b in pairs]
    assert np.allclose(got, want, atol=1e-12)
    for (a, b), s in zip(pairs, got):
        assert 0.0 <= s <= 1.0 + 1e-12
        if a and a == b:
            assert s == pytest.approx(1.0)


def test_best_ties_go_to_lowest_position():
    cat = Catalogue([1, 1, 2], ["F", "F", "G"], [5, 2, 1], ["ab", "ab", "ab"])
    best = cat.best("ab", "jaro_winkler")
    assert best[0] == ("F", 1, "ab", 2, 1.0)
    assert best[1] == ("G", 2, "ab", 1, 1.0)


def test_rounding_errors_break_no_tie():
    """Both options score 51/55, which comes out differently for texts of different length."""
    cat = Catalogue([1, 1], ["Chain"] * 2, [1, 2], ["Chain_2", "Chain_90000"])
    assert len(set(cat.scores("Chain_70200", "jaro_winkler"))) == 2
    assert cat.best("Chain_70200", "jaro_winkler")[0][2:4] == ("Chain_2", 1)


@pytest.mark.parametrize("method", METHODS)
def test_pruned_best_equals_full_scan(method):
    rng = random.Random(5)
    opts = ["".join(rng.choice("abcS_12") for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    opts += opts[:50]
    cat = Catalogue([1] * len(opts), ["F"] * len(opts), list(range(1, len(opts) + 1)), opts)
    for value in ["ab_1", "Sabc", "zzz", "a", "S_12ab", "cab_2S1"]:
        s = cat.scores(value, method)
        k = int(np.argmax(s >= s.max() - TIE))
        f, fpos, opt, opos, sc = cat.best(value, method)[0]
        assert (opos, sc) == (int(cat.opt_pos[k]), float(s[k]))


def test_few_options_are_scored_in_full(monkeypatch):
    rng = random.Random(7)
    opts = ["".join(rng.choice("0123456789") for _ in range(9)) for _ in range(5000)]
    cat = Catalogue([1] * len(opts), ["F"] * len(opts), list(range(1, len(opts) + 1)), opts)
    scored, score_all = [], similarity.jaro_winkler_fixed
    monkeypatch.setattr(similarity, "jaro_winkler_fixed", lambda a, B: scored.append(len(B)) or score_all(a, B))
    values = [opts[9], opts[70][:4] + opts[70][5:], "Store_2", "x", "ab" * 40]
    for value in values:
        s = cat.scores(value, "jaro_winkler")
        k = int(np.argmax(s >= s.max() - TIE))
        assert cat.best(value, "jaro_winkler")[0][3:] == (int(cat.opt_pos[k]), float(s[k]))
    assert sum(scored) < len(values) * len(opts) / 5


@pytest.mark.parametrize("method", METHODS)
def test_best_of_many_values_is_that_of_each(method):
    values = [a for a, _ in _random_pairs()] + ["", None, "ab" * 40]
    opts = sorted({b for _, b in _random_pairs(seed=12)})[:90]
    cat = Catalogue([1 + k % 3 for k in range(len(opts))], ["FGH"[k % 3] for k in range(len(opts))], list(range(1, len(opts) + 1)), opts)
    assert cat.best_of_each(values, method) == [cat.best(value, method) for value in values]


def test_cosine_of_columns_is_scored_in_batches(spark):
    texts = ["", "a", "b", "aa", "aaa", "ab", "State_7", "tate_7", "é😀x"]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    scored = pairs.select("a", "b", cosine_score(F.col("a"), F.col("b")).alias("score"))
    assert "ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()
    for a, b, score in scored.collect():
        assert score == pytest.approx(brute_cosine(a, b) if a and b else 0.0)
