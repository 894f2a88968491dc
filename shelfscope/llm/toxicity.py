"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only whether a document is toxic. Word labels come from them: words, or
beginnings of words, that explain the toxic documents are picked one after the
other, each time the one that occurs in most toxic documents not explained yet and
hardly in others (``toxic_forms``). A chain with two states per word is then
trained on those word labels by gradient descent. Forward-backward gives each word its probability of
being toxic in context; neighbouring toxic words form a span, and the most toxic
word gives the document's score, which doesn't depend on the text's length.

Words are worked through in blocks of ``CHAIN``, many at once. What a block passes on
to the next one and back is worked out first, so a text is one chain however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm import text as tx

CHAIN = 64
#: Labelled documents taken for training, at most, of each label.
SAMPLE_PER_LABEL = 800
#: Bytes of text taken for training, at most, of each label; a single text may have an eighth of that.
SAMPLE_BYTES = 8 << 20
#: A form counts as toxic from so many toxic texts on, if they are this share of all texts with it.
MIN_SUPPORT = 8
MIN_PRECISION = 0.85
#: Lengths in bytes at which a longer word's beginning is looked at.
STEMS = range(4, 11)
#: Everything but ASCII letters and bytes beyond ASCII separates words.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def _words(data: np.ndarray, offsets: np.ndarray):
    """(start, end, row) of words, and their forms: a hash of each word and of its beginnings, 0 where it isn't longer."""
    starts, ends, rows = tx.word_spans(data, offsets, NO_LETTER)
    data = LOWER[data]
    forms = np.zeros((len(starts), 1 + len(STEMS)), np.uint64)
    forms[:, 0] = tx.span_hashes(data, starts, ends)
    stem = np.zeros(len(starts), np.uint64)
    for length in range(1, STEMS[-1] + 1):
        longer = ends - starts > length
        stem = stem * np.uint64(tx.BASE) + data[np.minimum(starts + length - 1, len(data) - 1)]
        if length in STEMS:
            forms[longer, 1 + length - STEMS[0]] = tx.mixed(stem[longer] + np.uint64(length))
    return starts, ends, rows, forms


def _blocks(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(block, place in it) of each word."""
    first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))[:len(rows)]
    order = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
    place = order % CHAIN
    return np.cumsum(place == 0) - 1, place


@dataclass
class Chain:
    """Two-state chain: log weights of a toxic word against a clean one, and of the moves between them."""

    known: np.ndarray  # hashes of the known forms, sorted
    weights: np.ndarray
    bias: float
    moves: np.ndarray  # 2 x 2, from state to state

    def find(self, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word, known form) of all matches."""
        if not len(self.known):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        words, found = [], []
        for column in forms.T:
            at = np.minimum(np.searchsorted(self.known, column), len(self.known) - 1)
            word = np.flatnonzero(self.known[at] == column)
            words.append(word)
            found.append(at[word])
        return np.concatenate(words), np.concatenate(found)

    def scores(self, n: int, found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.bincount(found[0], self.weights[found[1]], minlength=n) + self.bias

    def odds(self, scores: np.ndarray, rows: np.ndarray, block: np.ndarray, place: np.ndarray):
        """Forward and backward odds of the toxic state, blocks as columns, and the word factors."""
        factor = np.ones((CHAIN, int(block[-1]) + 1))
        factor[place, block] = np.exp(np.clip(scores, -30, 30))
        there = np.zeros(factor.shape, bool)
        there[place, block] = True
        (a, b), (c, d) = np.exp(self.moves)
        ahead, behind = np.empty_like(factor), np.ones_like(factor)
        ahead[0], behind[-1] = self._borders(factor, there, rows[place == 0])
        for t in range(1, CHAIN):
            ahead[t] = factor[t] * (b + ahead[t - 1] * d) / (a + ahead[t - 1] * c)
        for t in range(CHAIN - 2, -1, -1):
            ratio = factor[t + 1] * behind[t + 1]
            behind[t] = np.where(there[t + 1], (c + d * ratio) / (a + b * ratio), 1.0)
        return ahead, behind, factor

    def _borders(self, factor: np.ndarray, there: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward odds of each block's first word and backward odds of its last one; blocks of one text follow each other."""
        forward, backward = factor[0].copy(), np.ones(len(rows))
        first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        number = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
        if not number.any():
            return forward, backward
        moves = np.exp(self.moves)
        # What happens between a block's first and last word, as one 2 x 2 matrix for each block.
        inner = np.repeat(np.eye(2)[:, :, None], len(rows), 2)
        for t in range(1, CHAIN):
            step = np.einsum("ijn,jk->ikn", inner, moves)
            step[:, 1] *= factor[t]
            inner = np.where(there[t], step / step.sum((0, 1)), inner)
        (a, b), (c, d) = moves
        order = np.argsort(number, kind="stable")
        later = np.split(order, np.searchsorted(number[order], np.arange(1, number.max() + 1)))[1:]
        for at in later:
            (p, q), (r, s) = inner[:, :, at - 1]
            odds = (q + forward[at - 1] * s) / (p + forward[at - 1] * r)
            forward[at] = factor[0, at] * (b + odds * d) / (a + odds * c)
        for at in reversed(later):
            (p, q), (r, s) = inner[:, :, at]
            odds = factor[0, at] * (r + s * backward[at]) / (p + q * backward[at])
            backward[at - 1] = (c + d * odds) / (a + b * odds)
        return forward, backward

    def marginals(self, forms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The probability of each word being toxic."""
        if not len(forms):
            return np.empty(0)
        block, place = _blocks(rows)
        ahead, behind, _ = self.odds(self.scores(len(forms), self.find(forms)), rows, block, place)
        odds = (ahead * behind)[place, block]
        return odds / (1 + odds)


def toxic_forms(forms: np.ndarray, rows: np.ndarray, toxic: np.ndarray, clean_weight: float) -> np.ndarray:
    """Hashes of the forms that explain the toxic texts, found greedily; sorted. A clean text stands for ``clean_weight`` of them."""
    candidates = []
    for column in forms.T:  # (form, text) pairs of forms that are toxic enough
        order = np.lexsort((rows, column))
        form, row = column[order], rows[order]
        new = np.concatenate(([True], (form[1:] != form[:-1]) | (row[1:] != row[:-1])))[:len(form)] & (form != 0)
        form, row = form[new], row[new]
        names, at = np.unique(form, return_inverse=True)
        bad = np.bincount(at, toxic[row], minlength=len(names))
        clean = clean_weight * (np.bincount(at, minlength=len(names)) - bad)
        good = (bad >= MIN_SUPPORT) & (bad >= MIN_PRECISION * (bad + clean))
        candidates.append((form[good[at]], row[good[at]]))
    form, row = (np.concatenate(part) for part in zip(*candidates))
    names, at = np.unique(form, return_inverse=True)
    support = np.bincount(at, minlength=len(names))
    unexplained, found = toxic.copy(), []
    while len(names):
        gain = np.bincount(at, unexplained[row], minlength=len(names))
        best = int((gain + support / (support.max() + 1)).argmax())  # ties to the form in most toxic texts
        if not gain[best]:
            break
        found.append(names[best])
        unexplained[row[at == best]] = False
    return np.sort(np.array(found, np.uint64))


def train_chain(texts: pa.Array, toxic: np.ndarray, clean_weight: float = 1.0, steps: int = 100, rate: float = 0.5, decay: float = 0.01) -> Chain:
    """Fits the chain to texts with document labels."""
    texts, kept = _distinct(texts)
    toxic = toxic[kept]
    forms, rows, done = [np.zeros((0, 1 + len(STEMS)), np.uint64)], [np.zeros(0, np.int64)], 0
    for data, offsets in tx.text_blocks(texts):
        _, _, row, found = _words(data, offsets)
        forms.append(found)
        rows.append(row + done)
        done += len(offsets) - 1
    forms, rows = np.concatenate(forms), np.concatenate(rows)
    known = toxic_forms(forms, rows, toxic, clean_weight)
    model = Chain(known, np.zeros(len(known)), -5.0, np.zeros((2, 2)))
    if not len(known):
        return model
    # All blocks with a known form, and about three times as many others; each is a chain of its own here.
    chain, _ = _blocks(rows)
    marked = np.unique(chain[model.find(forms)[0]])
    others = np.setdiff1d(np.arange(chain[-1] + 1), marked)
    used = np.isin(chain, np.concatenate((marked, others[::max(1, len(others) // (3 * len(marked)))])))
    forms, rows, texts_of = forms[used], chain[used], rows[used]
    matches = model.find(forms)
    labels = np.zeros(len(forms))
    labels[matches[0]] = toxic[texts_of[matches[0]]]
    chain, place = _blocks(rows)
    follows = np.flatnonzero(place[1:] > 0)
    state = labels.astype(int)
    seen = np.zeros((2, 2))
    np.add.at(seen, (state[follows], state[follows + 1]), 1)
    total_w, total_b, total_m = np.full(len(known), 1e-8), 1e-8, np.full((2, 2), 1e-8)
    for _ in range(steps):  # gradient ascent with a rate for each weight
        ahead, behind, factor = model.odds(model.scores(len(forms), matches), rows, chain, place)
        odds = (ahead * behind)[place, chain]
        error = labels - odds / (1 + odds)
        slope = np.bincount(matches[1], error[matches[0]], minlength=len(known)) - decay * model.weights
        total_w += slope ** 2
        model.weights += rate * slope / np.sqrt(total_w)
        total_b += error.sum() ** 2
        model.bias += rate * error.sum() / np.sqrt(total_b)
        before, after = ahead[place[follows], chain[follows]], (factor * behind)[place[follows + 1], chain[follows + 1]]
        joint = np.exp(model.moves)[:, :, None] * np.array([[np.ones_like(before), after], [before, before * after]])
        slope = seen - (joint / joint.sum((0, 1))).sum(2) - model.moves
        total_m += slope ** 2
        model.moves += rate * slope / np.sqrt(total_m)
    return model


def _distinct(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text once, as copies of one toxic text would make all its words look toxic."""
    first: dict[str | None, int] = {}
    for at, text in enumerate(texts.to_pylist()):
        first.setdefault(text, at)
    kept = np.array(list(first.values()), np.int64)
    return texts.take(pa.array(kept)), kept


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", per_label: int = SAMPLE_PER_LABEL, sample_bytes: int = SAMPLE_BYTES) -> Chain:
    """Trains on at most ``per_label`` texts of each label (0 and 1), those with the smallest hash of their id.

    They have ``sample_bytes`` together at most, and an eighth of that each.
    Other and null labels are left out. Without any toxic text, the model finds
    none. The sample is chosen among the labels alone, so only its texts move.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    pick = lambda label: rows.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_label)
    chosen = F.broadcast(pick(0).unionByName(pick(1)))  # 2 * per_label rows at most
    size = F.octet_length("text")
    so_far = F.sum(size).over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, 0))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").where(F.coalesce(size, F.lit(0)) <= sample_bytes // 8)
    sample = sample.withColumn("so_far", so_far).where(F.coalesce("so_far", F.lit(0)) <= sample_bytes).orderBy("id").select("text", "label").toArrow()
    toxic = sample["label"].to_numpy() == 1
    weight = rows.where("label = 0").count() / max(int((~toxic).sum()), 1)
    return train_chain(sample["text"].combine_chunks().cast(pa.large_string()), toxic, weight)


def _judge(model: Chain, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """The score and the toxic spans of each text of a block."""
    n = len(offsets) - 1
    starts, ends, rows, forms = _words(data, offsets)
    marginals = model.marginals(forms, rows)
    score = np.zeros(n)
    np.maximum.at(score, rows, marginals)
    bad = np.flatnonzero(marginals >= 0.5)
    new = np.concatenate(([True], (bad[1:] != bad[:-1] + 1) | (rows[bad[1:]] != rows[bad[:-1]])))[:len(bad)]
    first = bad[new]
    last = bad[np.append(np.flatnonzero(new)[1:], len(bad)) - 1] if len(bad) else bad
    chars = tx.counts_before((data & 0xC0) != 0x80)
    begin = chars[offsets[rows[first]]]
    spans = pa.StructArray.from_arrays([pa.array(chars[starts[first]] - begin), pa.array(chars[ends[last]] - begin)], names=["start", "end"])
    sizes = np.bincount(rows[first], minlength=n)
    return score, pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), spans)


def score_toxicity(docs: DataFrame, model: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted, spans) of every whole text.

    ``score`` is the probability of the most toxic word, ``predicted`` is 1 from
    0.5 on. ``spans`` holds the (start, end) of toxic stretches in characters.
    Null texts and texts without words score 0. Other columns don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few kilobytes
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in tx.text_blocks(batch.column(1)):
                score, spans = _judge(shared.value, data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(score)), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), spans], names=[id_col, "score", "predicted", "spans"])
                at += len(score)

    return docs.select(id_col, text_col).mapInArrow(run, tx.output_schema([(id_col, kind), ("score", "double"), ("predicted", "int"), ("spans", "array<struct<start:long,end:long>>")]))


def drop_toxic(docs: DataFrame, model: Chain, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more, in one pass; all columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_judge(shared.value, data, offsets)[0] for data, offsets in tx.text_blocks(batch.column(place))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < 0.5))

    return docs.mapInArrow(run, docs.schema)
