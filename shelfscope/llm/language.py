"""Language identification from averaged subword embeddings.

Subwords are the three-byte sequences of a text, spaces at word ends included,
hashed into ``BUCKETS`` embeddings. A text's embedding is the average over all its
subwords, and a linear softmax turns it into language probabilities. Both are
trained together by stochastic gradient descent.

The average and the softmax's layer are linear, so a trained model is one table of
scores per bucket, and scoring a text sums its rows.

A temperature fitted on texts kept out of training calibrates the probabilities.
The same texts give the score under which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm import text as tx

BUCKETS = 1 << 13
DIMENSIONS = 16
#: Texts taken for training: as many of each language, and at least one.
SAMPLE = 4000
#: Share of accepted predictions that should be right.
ACCEPTED_RIGHT = 0.99
UNKNOWN = "und"
#: ASCII letters in lower case, bytes beyond ASCII as they are, all else a space.
FOLDED = np.full(256, 0x20, np.uint8)
FOLDED[0x80:] = np.arange(0x80, 0x100)
FOLDED[0x61:0x7B] = FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)


def _subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, first position in each text, end last) of all subwords; each text gets a space at both ends."""
    n = len(offsets) - 1
    padded = np.full(len(data) + 2 * n, 0x20, np.uint32)
    padded[np.arange(len(data)) + np.repeat(2 * np.arange(n) + 1, np.diff(offsets))] = FOLDED[data]
    edges = offsets + 2 * np.arange(n + 1)
    triples = np.concatenate((padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:], np.full(2, 0x202020, np.uint32))) if n else padded
    # Three spaces stand for nothing; so do the sequences that reach into the next text.
    triples[edges[1:] - 1] = triples[edges[1:] - 2] = 0x202020
    return np.where(triples == 0x202020, BUCKETS, triples * np.uint32(2654435761) >> np.uint32(19)), edges


@dataclass
class LanguageModel:
    """Languages with their score per bucket, the last bucket scoring nothing."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        buckets, edges = _subwords(data, offsets)
        counts = np.maximum(np.add.reduceat(buckets != BUCKETS, edges[:-1]), 1)
        scores = np.column_stack([np.add.reduceat(column[buckets], edges[:-1]) for column in self.table.T]) / counts[:, None] + self.bias
        return _softmax(scores / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def subword_shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, share of each) of every text; at most ``BUCKETS`` of them, however long it is."""
    for data, offsets in tx.text_blocks(texts):
        buckets, edges = _subwords(data, offsets)
        for start, end in zip(edges, edges[1:]):
            counts = np.bincount(buckets[start:end], minlength=BUCKETS + 1)[:BUCKETS]
            found = np.flatnonzero(counts)
            yield found, (counts[found] / max(counts.sum(), 1)).astype(np.float32)


def train_language(bags: list[tuple[np.ndarray, np.ndarray]], languages: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 5.0, seed: int = 1) -> LanguageModel:
    """Fits embeddings and softmax to ``subword_shares`` and their languages; every fifth text is kept for calibration.

    Without texts to learn from, the model knows no language.
    """
    names, truth = np.unique(languages, return_inverse=True)
    if not len(names):
        return LanguageModel([], np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(1, np.float32))

    def dense(rows: np.ndarray) -> np.ndarray:
        full = np.zeros((len(rows), BUCKETS), np.float32)
        for at, row in enumerate(rows):
            full[at, bags[row][0]] = bags[row][1]
        return full

    random = np.random.default_rng(seed)
    order = random.permutation(len(bags))
    checked, learnt = (order[::5], np.delete(order, np.s_[::5])) if len(order) >= 50 else (order, order)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    layer += random.normal(0, 0.1, layer.shape)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(learnt), batch):
            rows = learnt[at:at + batch]
            shares = dense(rows)
            average = shares @ embedding
            error = _softmax(average @ layer + bias)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= len(rows)
            slope = error @ layer.T
            layer -= step * average.T @ error
            bias -= 0.1 * step * error.sum(0)
            embedding -= step * 20 * (shares.T @ slope)
        random.shuffle(learnt)
    table = np.vstack((embedding @ layer, np.zeros((1, len(names)), np.float32)))
    scores = np.array([shares @ table[buckets] for buckets, shares in map(bags.__getitem__, checked)]) + bias
    right = truth[checked]
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(right)), right], 1e-12)).mean()
    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    chances = _softmax(scores / temperature)
    best, correct = chances.max(1), chances.argmax(1) == right
    ranked = np.argsort(-best)
    enough = np.flatnonzero(np.cumsum(correct[ranked]) >= ACCEPTED_RIGHT * np.arange(1, len(ranked) + 1))
    reject_below = float(best[ranked[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel([str(x) for x in names], table, bias, temperature, reject_below)


def fit_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Trains on about ``sample`` texts, as many of each language; rows with a null text or language are left out.

    All languages are learnt, from fewer texts each the more there are. Tasks turn texts
    into subword shares, so that long ones take no more of the driver's memory.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    each = max(1, sample // max(1, known.select("lang").distinct().count()))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = known.select("id", "lang").withColumn("place", place).where(F.col("place") <= each).select("id", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = zip(*subword_shares(batch.column(0))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["lang", "buckets", "shares"])

    rows = known.join(F.broadcast(chosen), ["id", "lang"]).orderBy("id").select("text", "lang")  # ``sample`` rows, or one of each language
    rows = rows.mapInArrow(run, "lang string, buckets array<int>, shares array<float>").toArrow()
    bags = [(np.array(buckets, np.int64), np.array(shares, np.float32)) for buckets, shares in zip(*(map(lambda x: x.as_py(), rows[name]) for name in ("buckets", "shares")))]
    return train_language(bags, rows["lang"].to_numpy(zero_copy_only=False).astype(str))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, accepted) of every whole text.

    ``score`` is the calibrated probability of ``lang_pred``. ``accepted`` is false
    where it is too low to rely on. Null texts and texts without a letter get
    ``und`` with score 0 and aren't accepted, as all do if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        any_known = len(languages) > 1
        for batch in batches:
            at = 0
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_numpy(zero_copy_only=False)
            for data, offsets in tx.text_blocks(batch.column(1)):
                n = len(offsets) - 1
                chances = shared.value.probabilities(data, offsets)
                there = lettered[at:at + n] & any_known
                score = np.where(there, chances.max(1), 0.0)
                found = languages[np.where(there, chances.argmax(1), len(languages) - 1)]
                accepted = there & (score >= shared.value.reject_below)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), pa.array(found, pa.string()), pa.array(score.astype(float)), pa.array(accepted)], names=[id_col, "lang_pred", "score", "accepted"])
                at += n

    return docs.select(id_col, text_col).mapInArrow(run, tx.output_schema([(id_col, kind), ("lang_pred", "string"), ("score", "double"), ("accepted", "boolean")]))
