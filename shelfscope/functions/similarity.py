"""Text similarity scores in [0, 1] between a value and a catalogue option.

Four methods, all over code points and case-sensitive; a null or empty text
scores 0 and equal texts score 1:

* ``levenshtein``: 1 - edit distance / longer length;
* ``trigram``: |G3(a) & G3(b)| / |G3(a) | G3(b)| over sets of 3-grams;
* ``cosine``: cosine of the 2-gram count vectors;
* ``jaro_winkler``: Jaro similarity (match window floor(max/2) - 1, half
  the out-of-order matches as transpositions) with the Winkler boost of
  0.1 per common prefix character (up to 4), applied when Jaro > 0.7.

A text shorter than n has itself as its only n-gram.

Each method exists twice with the same arithmetic: as a Spark column (native
expressions; Jaro-Winkler and cosine as Arrow-batched pandas UDFs) for scoring pairs
that are already rows, and as numpy code scoring one value against a whole
catalogue at once, used by the best-option search.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

METHODS = ("levenshtein", "trigram", "cosine", "jaro_winkler")
DEFAULT_METHOD = "jaro_winkler"

# ---------------------------------------------------------------- Spark side


def _grams(x: Column, n: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(x) - (n - 1), F.lit(1))),
        lambda i: F.substring(x, i, n),
    )


def _guard(a: Column, b: Column, score: Column) -> Column:
    empty = a.isNull() | b.isNull() | (F.length(a) == 0) | (F.length(b) == 0)
    return F.when(empty, F.lit(0.0)).otherwise(score)


def levenshtein_score(a: Column, b: Column) -> Column:
    d = F.levenshtein(a, b)
    return _guard(a, b, F.lit(1.0) - d / F.greatest(F.length(a), F.length(b)))


def trigram_score(a: Column, b: Column) -> Column:
    ga, gb = _grams(a, 3), _grams(b, 3)
    return _guard(a, b, F.size(F.array_intersect(ga, gb)) / F.size(F.array_union(ga, gb)))


def _encode(texts) -> tuple[np.ndarray, np.ndarray]:
    """Pad texts into an (n, width) array of code points plus their lengths."""
    texts = ["" if t is None else t for t in texts]
    lens = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    width = max(int(lens.max()) if len(texts) else 0, 1)
    codes = np.array(texts, dtype=f"<U{width}").view(np.uint32).reshape(len(texts), width)
    return codes, lens


def jaro_winkler_arrays(A: np.ndarray, la: np.ndarray, B: np.ndarray, lb: np.ndarray) -> np.ndarray:
    """Jaro-Winkler of row i of A against row i of B (code point arrays, lengths).

    Vectorised over rows; the only Python loop runs over the positions of A.
    """
    n = B.shape[0]
    if n == 0:
        return np.zeros(0)
    A = np.broadcast_to(A, (n, A.shape[1])) if A.shape[0] == 1 else A
    la = np.broadcast_to(la, (n,)) if np.ndim(la) == 0 or len(la) == 1 else la
    la = la.astype(np.int64)
    lb = lb.astype(np.int64)
    width_b = B.shape[1]
    jidx = np.arange(width_b)[None, :]
    valid_b = jidx < lb[:, None]
    win = np.maximum(np.maximum(la, lb) // 2 - 1, 0)
    used = np.zeros((n, width_b), dtype=bool)
    match_a = np.zeros(A.shape, dtype=bool)
    rows_all = np.arange(n)
    for i in range(A.shape[1]):
        active = i < la
        if not active.any():
            break
        cand = (B == A[:, i:i + 1]) & ~used & valid_b
        cand &= (jidx >= (i - win)[:, None]) & (jidx <= (i + win)[:, None]) & active[:, None]
        has = cand.any(axis=1)
        j = cand.argmax(axis=1)
        rows = rows_all[has]
        used[rows, j[has]] = True
        match_a[rows, i] = True
    m = match_a.sum(axis=1)
    # Matched characters of each side in order, flattened row by row: both
    # sides hold m[r] entries for row r, so they align element by element.
    rows_b = np.nonzero(used)[0]
    mism = A[match_a] != B[used]
    t = np.bincount(rows_b, weights=mism, minlength=n) / 2.0
    with np.errstate(divide="ignore", invalid="ignore"):
        jaro = np.where(m > 0, (m / la + m / lb + (m - t) / m) / 3.0, 0.0)
    p = min(4, A.shape[1], width_b)
    pidx = np.arange(p)[None, :]
    same = (A[:, :p] == B[:, :p]) & (pidx < la[:, None]) & (pidx < lb[:, None])
    prefix = np.cumprod(same, axis=1).sum(axis=1)
    score = np.where(jaro > 0.7, jaro + prefix * 0.1 * (1.0 - jaro), jaro)
    return np.where((la == 0) | (lb == 0), 0.0, score)


def jaro_winkler_fixed(a: np.ndarray, B: np.ndarray) -> np.ndarray:
    """Jaro-Winkler of one text (code points ``a``) against rows of B, all of length B.shape[1].

    With both lengths fixed the match window is one column slice per
    position of ``a``, so each step touches only the columns it can match.
    """
    n, lb = B.shape
    la = len(a)
    if n == 0 or la == 0 or lb == 0:
        return np.zeros(n)
    w = max(max(la, lb) // 2 - 1, 0)
    used = np.zeros((n, lb), dtype=bool)
    match_a = np.zeros((n, la), dtype=bool)
    for i in range(la):
        lo, hi = max(0, i - w), min(lb, i + w + 1)
        if lo >= hi:
            continue
        cand = B[:, lo:hi] == a[i]
        cand &= ~used[:, lo:hi]
        r = np.nonzero(cand.any(axis=1))[0]
        if len(r) == 0:
            continue
        j = cand[r].argmax(axis=1) + lo
        used[r, j] = True
        match_a[r, i] = True
    m = match_a.sum(axis=1)
    mism = np.broadcast_to(a, (n, la))[match_a] != B[used]
    t = np.bincount(np.nonzero(used)[0], weights=mism, minlength=n) / 2.0
    with np.errstate(divide="ignore", invalid="ignore"):
        jaro = np.where(m > 0, (m / la + m / lb + (m - t) / m) / 3.0, 0.0)
    p = min(4, la, lb)
    prefix = np.cumprod(B[:, :p] == a[:p], axis=1).sum(axis=1)
    return np.where(jaro > 0.7, jaro + prefix * 0.1 * (1.0 - jaro), jaro)


def _bigrams(codes: np.ndarray, lens: np.ndarray) -> np.ndarray:
    """Each text's 2-grams as numbers, 0 after the last; a single character is one of its own."""
    codes = np.pad(codes.astype(np.int64) + 1, ((0, 0), (0, 1)))
    codes[np.arange(codes.shape[1]) >= lens[:, None]] = 0
    grams = codes[:, :-1] << 21 | codes[:, 1:]
    grams[np.arange(grams.shape[1]) >= np.maximum(lens - 1, np.minimum(lens, 1))[:, None]] = 0
    return grams


def _dots(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Dot product of the 2-gram counts of row i of x and row i of y: the number of equal pairs."""
    found = np.zeros(len(x), np.int64)
    for gram in x.T:
        found += ((y == gram[:, None]) & (gram != 0)[:, None]).sum(axis=1)
    return found


def cosine_arrays(A: np.ndarray, la: np.ndarray, B: np.ndarray, lb: np.ndarray) -> np.ndarray:
    """Cosine of row i of A against row i of B (code point arrays, lengths)."""
    x, y = _bigrams(A, la), _bigrams(B, lb)
    norms = np.sqrt((_dots(x, x) * _dots(y, y)).astype(float))  # one root: equal texts score exactly 1
    return np.divide(_dots(x, y), norms, out=np.zeros(len(x)), where=norms > 0)


def scored_pairs(a: pd.Series, b: pd.Series, arrays) -> np.ndarray:
    """Scores of aligned series of texts by ``arrays``; rows are scored in length-sorted chunks."""
    a_list, b_list = a.tolist(), b.tolist()
    out = np.zeros(len(a_list))
    if not a_list:
        return out
    order = np.argsort([len(x or "") + len(y or "") for x, y in zip(a_list, b_list)], kind="stable")
    for start in range(0, len(order), 2048):
        idx = order[start:start + 2048]
        A, la = _encode([a_list[i] for i in idx])
        B, lb = _encode([b_list[i] for i in idx])
        out[idx] = arrays(A, la, B, lb)
    return out


def jaro_winkler_pairs(a: pd.Series, b: pd.Series) -> np.ndarray:
    return scored_pairs(a, b, jaro_winkler_arrays)


@F.pandas_udf(T.DoubleType())
def _jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(jaro_winkler_pairs(a, b))


@F.pandas_udf(T.DoubleType())
def _cosine_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(scored_pairs(a, b, cosine_arrays))


def cosine_score(a: Column, b: Column) -> Column:
    return _cosine_udf(a, b)


def jaro_winkler_score(a: Column, b: Column) -> Column:
    return _jaro_winkler_udf(a, b)


def score(method: str, a: Column, b: Column) -> Column:
    """Similarity column of ``a`` against ``b`` by ``method``."""
    fns = {
        "levenshtein": levenshtein_score,
        "trigram": trigram_score,
        "cosine": cosine_score,
        "jaro_winkler": jaro_winkler_score,
    }
    if method not in fns:
        raise ValueError(f"unknown similarity method {method!r}; use one of {METHODS}")
    return fns[method](a, b)


# ---------------------------------------------------------------- numpy side


def _gram_list(x: str, n: int) -> list[str]:
    if len(x) < n:
        return [x]
    return [x[i:i + n] for i in range(len(x) - n + 1)]


#: Scores that differ by less are equal but for rounding errors.
TIE = 1e-9
#: Options that are scored first, and characters whose places in the options are kept.
FIRST, KEPT_CHARACTERS = 64, 128
#: Up to so many options are scored against many values at once, so many pairs and value characters at most.
FEW, PAIRS, SHORT = 512, 8192, 64


class Catalogue:
    """Options of every field, encoded once, scored against one value at a time.

    Rows are ordered by (field_pos, opt_pos), so each field is one contiguous
    segment and the first maximum of a segment is the lowest opt_pos.
    """

    def __init__(self, field_pos, field, opt_pos, opt):
        order = np.lexsort((np.asarray(opt_pos), np.asarray(field_pos)))
        self.field_pos = np.asarray(field_pos)[order]
        self.field = [field[i] for i in order]
        self.opt_pos = np.asarray(opt_pos)[order]
        self.opt = [opt[i] for i in order]
        self.codes, self.lens = _encode(self.opt) if self.opt else (np.zeros((0, 1), np.uint32), np.zeros(0, np.int64))
        self.segments: dict[str, tuple[int, int, int]] = {}
        for i, f in enumerate(self.field):
            lo, hi, pos = self.segments.get(f, (i, i, int(self.field_pos[i])))
            self.segments[f] = (lo, i + 1, pos)
        self._index: dict[int, dict] = {}
        self._bucket_cache: dict[str, dict] = {}

    def _gram_index(self, n: int):
        if n not in self._index:
            postings: dict[str, tuple[list, list]] = {}
            norms = np.zeros(len(self.opt))
            sizes = np.zeros(len(self.opt))
            for r, text in enumerate(self.opt):
                counts = Counter(_gram_list(text, n)) if text else Counter()
                norms[r] = float(sum(c * c for c in counts.values()))
                sizes[r] = float(len(counts))
                for g, c in counts.items():
                    rows, cnts = postings.setdefault(g, ([], []))
                    rows.append(r)
                    cnts.append(c)
            index = {g: (np.array(rs), np.array(cs, dtype=float)) for g, (rs, cs) in postings.items()}
            self._index[n] = (index, norms, sizes)
        return self._index[n]

    def scores(self, value: str | None, method: str, lo: int = 0, hi: int | None = None) -> np.ndarray:
        """Scores of ``value`` against options lo..hi (default all)."""
        hi = len(self.opt) if hi is None else hi
        size = hi - lo
        if not value or size <= 0:
            return np.zeros(max(size, 0))
        lb = self.lens[lo:hi]
        if method == "jaro_winkler":
            A, la = _encode([value])
            return jaro_winkler_arrays(A, la, self.codes[lo:hi], lb)
        if method == "levenshtein":
            return self._levenshtein(value, lo, hi)
        if method in ("trigram", "cosine"):
            n = 3 if method == "trigram" else 2
            index, norms, sizes = self._gram_index(n)
            counts = Counter(_gram_list(value, n))
            acc = np.zeros(len(self.opt))
            for g, c in counts.items():
                hit = index.get(g)
                if hit is not None:
                    rows, cnts = hit
                    acc[rows] += (1.0 if method == "trigram" else c * cnts)
            acc = acc[lo:hi]
            if method == "trigram":
                denom = len(counts) + sizes[lo:hi] - acc
            else:
                na = float(sum(c * c for c in counts.values()))
                denom = np.sqrt(na * norms[lo:hi])
            # A value or option with no grams shares nothing: score 0.
            safe = (lb > 0) & (denom > 0)
            return np.where(safe, acc / np.where(safe, denom, 1.0), 0.0)
        raise ValueError(f"unknown similarity method {method!r}")

    def _levenshtein(self, value: str, lo: int, hi: int) -> np.ndarray:
        B = self.codes[lo:hi]
        lb = self.lens[lo:hi]
        width = B.shape[1]
        steps = np.arange(width + 1)[None, :]
        prev = np.broadcast_to(steps, (B.shape[0], width + 1)).astype(np.int64)
        for i, ch in enumerate(value, start=1):
            sub = prev[:, :-1] + (B != ord(ch))
            dele = prev[:, 1:] + 1
            c = np.empty_like(prev)
            c[:, 0] = i
            c[:, 1:] = np.minimum(sub, dele)
            prev = np.minimum.accumulate(c - steps, axis=1) + steps
        dist = prev[np.arange(B.shape[0]), lb]
        longest = np.maximum(len(value), lb)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(lb == 0, 0.0, 1.0 - dist / longest)

    def _small_codes(self):
        """Option characters renumbered densely (uint8 when the alphabet allows)."""
        if not hasattr(self, "_dense"):
            alphabet = np.unique(self.codes)
            dtype = np.uint8 if len(alphabet) < 255 else np.uint32
            self._alphabet = {int(c): i for i, c in enumerate(alphabet)}
            self._missing = np.iinfo(dtype).max
            self._dense = np.searchsorted(alphabet, self.codes).astype(dtype)
        return self._dense

    def _encode_value(self, value: str) -> np.ndarray:
        self._small_codes()
        return np.array([self._alphabet.get(ord(ch), self._missing) for ch in value], dtype=self._dense.dtype)

    def _buckets(self, f):
        """Option rows of field ``f`` grouped by text length: {length: (rows, codes, places of characters found so far)}."""
        if f not in self._bucket_cache:
            dense = self._small_codes()
            lo, hi, _ = self.segments[f]
            lens = self.lens[lo:hi]
            out = {}
            for length in np.unique(lens):
                rows = lo + np.nonzero(lens == length)[0]
                out[int(length)] = (rows, np.ascontiguousarray(dense[rows, :max(int(length), 1)]), {})
            self._bucket_cache[f] = out
        return self._bucket_cache[f]

    @staticmethod
    def _jaro_bound(la: int, lb: int) -> float:
        """Highest Jaro-Winkler any text of length lb can reach against one of length la."""
        if la == 0 or lb == 0:
            return 0.0
        m = min(la, lb)
        jaro = (m / la + m / lb + 1.0) / 3.0
        return jaro + min(4, m) * 0.1 * (1.0 - jaro) if jaro > 0.7 else jaro

    @staticmethod
    def _jaro_bounds(a: np.ndarray, codes: np.ndarray, places: dict[int, np.ndarray]) -> np.ndarray:
        """The Jaro-Winkler of options of up to 64 characters, were all their matches in order.

        The places of a character in an option are the bits of one number, so each step
        matches a character of ``a`` in all options at once.
        """
        n, lb = codes.shape
        la, w = len(a), max(max(len(a), lb) // 2 - 1, 0)
        free, m = np.full(n, 2 ** 64 - 1, np.uint64), np.zeros(n, np.int64)
        for i, character in enumerate(a.tolist()):
            found = places.get(character)
            if found is None:
                found = ((codes == character) << np.arange(lb, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                if len(places) < KEPT_CHARACTERS:
                    places[character] = found
            near = (1 << min(lb, i + w + 1)) - (1 << min(lb, max(0, i - w)))
            open_ = found & free & np.uint64(near)
            m += open_ != 0
            free &= ~(open_ & (~open_ + np.uint64(1)))  # the first of them is taken
        jaro = np.where(m > 0, (m / la + m / lb + 1.0) / 3.0, 0.0)
        p = min(4, la, lb)
        prefix = np.cumprod(codes[:, :p] == a[:p], axis=1).sum(axis=1)
        return np.where(jaro > 0.7 - TIE, jaro + prefix * 0.1 * (1.0 - jaro), jaro)

    def _best_jaro_winkler(self, value: str, f: str):
        """Best option of field f by Jaro-Winkler, scanning length buckets by falling bound.

        A bucket or an option whose bound is below the best score found is skipped:
        the answer equals the full scan (highest score, then lowest position).
        """
        la = len(value)
        a = self._encode_value(value)
        buckets = sorted(self._buckets(f).items(), key=lambda kv: -self._jaro_bound(la, kv[0]))
        best_s, best_pos, best_row = -1.0, None, None
        for lb, (rows, codes, places) in buckets:
            if self._jaro_bound(la, lb) + TIE < best_s:
                break
            if 0 < lb <= 64 and len(rows) > FIRST:
                bounds = self._jaro_bounds(a, codes, places)
                first = np.argpartition(bounds, -FIRST)[-FIRST:]
                top = jaro_winkler_fixed(a, codes[first]).max()
                top = max(top, jaro_winkler_fixed(a, codes[bounds > max(top, best_s)]).max(initial=0.0))
                if top < best_s - TIE:
                    continue
                # Only the first of equally good options is wanted, and rows are in order of position.
                equal, at, size = np.flatnonzero(bounds >= top - 2 * TIE), 0, FIRST
                while not (jaro_winkler_fixed(a, codes[equal[at:at + size]]) >= top - TIE).any():
                    at, size = at + size, 2 * size
                rows, codes = rows[equal[at:at + size]], codes[equal[at:at + size]]
            sc = jaro_winkler_fixed(a, codes)
            top = sc.max()
            if top < best_s - TIE:
                continue
            ties = np.flatnonzero(sc >= top - TIE)
            k = ties[np.argmin(self.opt_pos[rows[ties]])]
            pos = int(self.opt_pos[rows[k]])
            if top > best_s + TIE or pos < best_pos:
                best_s, best_pos, best_row = float(sc[k]), pos, int(rows[k])
        return best_row, best_s

    def best(self, value: str | None, method: str, fields=None):
        """(field, field_pos, best_option, opt_pos, score) per field with options.

        Highest score wins, ties to the lowest opt_pos.
        """
        out = []
        names = self.segments.keys() if fields is None else [f for f in fields if f in self.segments]
        for f in names:
            lo, hi, pos = self.segments[f]
            if not value:
                row, sc = lo, 0.0
            elif method == "jaro_winkler":
                row, sc = self._best_jaro_winkler(value, f)
            else:
                s = self.scores(value, method, lo, hi)
                first = int(np.argmax(s >= s.max() - TIE))
                row, sc = lo + first, float(s[first])
            out.append((f, pos, self.opt[row], int(self.opt_pos[row]), sc))
        return out

    def best_of_each(self, values: list[str | None], method: str) -> list[list[tuple]]:
        """What ``best`` finds for each value; few options are scored against many values in one go."""
        found: list = [None] * len(values)
        if method == "jaro_winkler" and 0 < len(self.opt) <= FEW:
            order = sorted((k for k, value in enumerate(values) if value and len(value) <= SHORT), key=lambda k: len(values[k]))
            n, step = len(self.opt), max(1, PAIRS // len(self.opt))
            for at in range(0, len(order), step):
                some = order[at:at + step]
                A, la = _encode([values[k] for k in some])
                scores = jaro_winkler_arrays(np.repeat(A, n, axis=0), np.repeat(la, n), np.tile(self.codes, (len(some), 1)), np.tile(self.lens, len(some))).reshape(len(some), n)
                for k in some:
                    found[k] = []
                for f, (lo, hi, pos) in self.segments.items():
                    part = scores[:, lo:hi]
                    first = np.argmax(part >= part.max(axis=1, keepdims=True) - TIE, axis=1)
                    for k, row, score in zip(some, (lo + first).tolist(), part[np.arange(len(some)), first].tolist()):
                        found[k].append((f, pos, self.opt[row], int(self.opt_pos[row]), score))
        return [self.best(value, method) if best is None else best for value, best in zip(values, found)]
