"""Quality rules on repetition: how much of a text lies in repeated lines and n-grams.

Words are runs of anything but ASCII white space. Word hashes come from
``text.span_hashes``; the hash of an n-gram rolls on from that of the n-gram one
word shorter, so all lengths share one pass over the text. Shares are measured
in characters (code points inside words).

A text is rejected when its most frequent n-gram, its repeated n-grams or its
repeated lines take more than the allowed share. A short text repeats a pair of
words easily, so an n-gram counts as frequent from ``TOP_AT_LEAST`` occurrences
on, and the limits leave room for one line that a short text holds twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm import text as tx

SYMBOLS = "#*$%&|<>"
#: Largest share of characters in the most frequent n-gram, by n.
TOP_SHARE = {2: 0.20, 3: 0.18, 4: 0.16}
#: Largest share of characters in n-grams that occur twice or more, by n.
REPEATED_SHARE = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
TOP_AT_LEAST = 4
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """When a text counts as too repetitive."""

    top_share: dict[int, float] = field(default_factory=lambda: dict(TOP_SHARE))
    repeated_share: dict[int, float] = field(default_factory=lambda: dict(REPEATED_SHARE))
    repeated_line_share: float = 0.20
    min_words: int = 10
    max_repeat_percent: int = 20


COLUMNS = [
    ("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
    ("n_repeat_words", "long"), ("dup_line_share", "double"), ("top_ngram_excess", "double"),
    ("dup_ngram_excess", "double"), ("base_failed", "boolean"), ("kept", "boolean"),
]


def _among_repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return np.zeros(len(keys), bool)
    return repeated[np.searchsorted(repeated[:-1], keys)] == keys


def _covered(windows: np.ndarray, size: int, n: int) -> np.ndarray:
    """Words inside any of the n-grams that start at ``windows``."""
    depth = np.zeros(n + 1, np.int32)
    np.add.at(depth, windows, 1)
    np.subtract.at(depth, windows + size, 1)
    return np.cumsum(depth[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray, limits: Limits) -> dict[str, np.ndarray]:
    """The columns of ``COLUMNS`` for each text of a block."""
    n = len(offsets) - 1
    starts, ends, rows = tx.word_spans(data, offsets)
    chars = tx.counts_before(~tx.WHITE_SPACE[data] & ((data & 0xC0) != 0x80))
    symbols = tx.counts_before(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)))
    by_text = lambda before: before[offsets[1:]] - before[offsets[:-1]]
    out = {"n_words": np.bincount(rows, minlength=n), "word_chars": by_text(chars), "n_symbols": by_text(symbols)}
    total = np.maximum(out["word_chars"], 1)
    salt = tx.mixed(np.arange(1, n + 1, dtype=np.uint64))

    line_starts, line_ends, line_rows = tx.line_spans(data, offsets)
    line_chars = chars[line_ends] - chars[line_starts]
    filled = line_chars > 0
    keys = tx.span_hashes(data, line_starts, line_ends)[filled] ^ salt[line_rows[filled]]
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(line_rows[filled][again], minlength=n)
    out["dup_line_share"] = np.bincount(line_rows[filled][again], line_chars[filled][again], minlength=n) / total

    words = tx.span_hashes(data, starts, ends)
    length = chars[ends] - chars[starts]
    upto = np.concatenate(([0], np.cumsum(length)))
    rolled, step = words.copy(), np.uint64(tx.BASE)
    out["n_repeat_words"] = np.zeros(n, np.int64)
    top, repeated = np.zeros(n), np.zeros(n)
    alive = None  # n-grams can only repeat where both n-grams one word shorter do
    for size in range(2, max(WINDOW, *limits.top_share, *limits.repeated_share) + 1):
        if size > len(words):
            break
        rolled = rolled[:-1] * step + words[size - 1:]
        inside = rows[:len(rolled)] == rows[size - 1:]
        if alive is not None:
            before = np.zeros(len(rolled) + 1, bool)
            before[alive] = True
            inside &= before[:-1] & before[1:]
        at = np.flatnonzero(inside)
        keys = tx.mixed(rolled[at]) ^ salt[rows[at]]
        alive = at[found := _among_repeated(keys)]
        if size in limits.top_share and len(alive):
            _, first, count = np.unique(keys[found], return_index=True, return_counts=True)
            first, count = alive[first[count >= TOP_AT_LEAST]], count[count >= TOP_AT_LEAST]
            share = count * (upto[first + size] - upto[first]) / total[rows[first]]
            np.maximum.at(top, rows[first], share - limits.top_share[size])
        if size == WINDOW or size in limits.repeated_share:
            covered = _covered(alive, size, len(words))
            if size == WINDOW:
                out["n_repeat_words"] = np.bincount(rows[covered], minlength=n)
            if size in limits.repeated_share:
                share = np.bincount(rows[covered], length[covered], minlength=n) / total
                repeated = np.maximum(repeated, share - limits.repeated_share[size])
    out["top_ngram_excess"], out["dup_ngram_excess"] = top, repeated
    out["base_failed"] = (out["n_words"] < limits.min_words) | (100 * out["n_repeat_words"] > limits.max_repeat_percent * out["n_words"])
    out["kept"] = ~out["base_failed"] & (top <= 0) & (repeated <= 0) & (out["dup_line_share"] <= limits.repeated_line_share)
    return out


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: Limits | None = None) -> DataFrame:
    """Repetition figures and the verdict ``kept`` for every text.

    Only ``id_col`` and ``text_col`` are read; other columns don't matter. A null
    or empty text has no words, so it fails ``min_words``. Repeated rows and ids
    each give a row. ``top_ngram_excess`` and ``dup_ngram_excess`` say by how much
    the worst n-gram length exceeds its limit (0: none does).
    """
    limits = limits or Limits()
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in tx.text_blocks(batch.column(1)):
                figures = measure(data, offsets, limits)
                ids = batch.column(0).slice(at, len(offsets) - 1)
                at += len(ids)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(figures[name]) for name, _ in COLUMNS)], names=[id_col, *(name for name, _ in COLUMNS)])

    return docs.select(id_col, text_col).mapInArrow(run, tx.output_schema([(id_col, kind), *COLUMNS]))
