"""Packing tokenised texts into training sequences of fixed length.

Whether pieces fit together depends on their lengths alone, and there are no
more than ``capacity`` different lengths. So the plan is made from the number of
pieces of each length, however many pieces there are:

1. Exact complements. Longest pieces first, the gap left by a piece is looked up
   among the sums of one, two and three lengths that are still available. A
   combination that fills the gap exactly is used as often as the counts allow.
2. Best fit. What is left goes, longest first, into the sequence with the
   smallest gap that still takes it.

If best fit alone needs fewer sequences, as it may where hardly anything fits
exactly, its plan is taken. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.bpe import encoder, shared_definition
from shelfscope.storage import saved
from shelfscope.llm.text import output_schema

CAPACITY = 2048
#: Columns added to pieces for a while, named so that they clash with none of theirs.
GROUP, RANK = "__group__", "__rank__"
#: Pieces numbered by one task, about.
ROWS_PER_TASK = 2_000_000


class Available:
    """How many pieces of each length are left, with an index of the sums of two lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.there = (counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.there, self.there)[:len(counts)]

    def take(self, lengths: Counter, times: int) -> None:
        for length, copies in lengths.items():
            self.counts[length] -= copies * times
            if not self.counts[length]:
                self.pairs[length:] -= 2 * self.there[:len(self.counts) - length]
                if 2 * length < len(self.pairs):
                    self.pairs[2 * length] += 1
                self.there[length] = 0

    def most(self, lengths: Counter) -> int:
        """How often a combination can be taken."""
        return min(int(self.counts[length]) // copies for length, copies in lengths.items())

    def filling(self, first: int, gap: int) -> tuple[Counter, int]:
        """Lengths that with ``first`` fill ``gap`` exactly, and how often; one, two or three of them, longest first."""
        singles = np.array([gap]) if self.there[gap] else np.empty(0, int)
        for found in (((x,) for x in singles), self._two(gap), self._three(gap)):
            for lengths in found:
                combination = Counter((first, *(int(x) for x in lengths)))
                if times := self.most(combination):
                    return combination, times
        return Counter(), 0

    def _two(self, gap: int) -> Iterator[tuple[int, int]]:
        if self.pairs[gap]:
            for x in np.flatnonzero(self.there[:gap + 1] & self.there[gap::-1])[::-1]:
                if 2 * x < gap:
                    return
                yield x, gap - x

    def _three(self, gap: int) -> Iterator[tuple[int, int, int]]:
        for x in np.flatnonzero(self.there[:gap + 1] * self.pairs[gap::-1])[::-1]:
            if 3 * x < gap:
                return
            for y, z in self._two(gap - x):
                yield x, y, z


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """[(pieces by length, number of such sequences)] that use up ``counts``."""
    left = Available(np.array([counts.get(length, 0) for length in range(capacity + 1)], np.int64))
    plan = []
    if left.counts[capacity]:
        plan.append((Counter({capacity: 1}), int(left.counts[capacity])))
        left.take(Counter({capacity: 1}), int(left.counts[capacity]))
    for length in range(capacity - 1, 0, -1):
        while left.counts[length]:
            lengths, times = left.filling(length, capacity - length)
            if not times:
                break
            plan.append((lengths, times))
            left.take(lengths, times)
    plan += _best_fit(left.counts, capacity)
    plain = _best_fit(np.array([counts.get(length, 0) for length in range(capacity + 1)], np.int64), capacity)
    return min(plan, plain, key=lambda found: sum(times for _, times in found))


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Best fit, longest first; equal sequences are filled together."""
    open_by_gap: dict[int, list[tuple[Counter, int]]] = {}

    def put(lengths: Counter, times: int) -> None:
        if times:
            gap = capacity - sum(length * copies for length, copies in lengths.items())
            open_by_gap.setdefault(gap, []).append((lengths, times))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            gap = min((gap for gap in open_by_gap if gap >= length), default=None)
            if gap is None:
                fit = min(capacity // length, left)
                put(Counter({length: fit}), left // fit)
                left %= fit
                continue
            lengths, times = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                del open_by_gap[gap]
            fit = min(gap // length, left)
            used = min(times, left // fit)
            put(lengths + Counter({length: fit}), used)
            put(lengths, times - used)
            left -= fit * used
    return [entry for entries in open_by_gap.values() for entry in entries]


def _places(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Rows (length, first rank, copies, offset, first sequence), sorted: where the pieces of a length go by rank."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            rows.append((length, ranks[length], copies, offset, sequence))
            ranks[length] += copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """(id, piece, start, length, ids) of every whole text: its token ids and ``end_id``.

    Only texts of more than ``capacity`` tokens are cut, into pieces of
    ``capacity`` tokens and a rest. ``ids`` are little-endian unsigned 32-bit
    integers. Null and empty texts give one piece that holds ``end_id`` alone.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()
    end = end_id.to_bytes(4, "little")
    columns = [("piece", "int"), ("start", "long"), ("length", "long"), ("ids", "binary")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(definition.value, library=True) as codec:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    rows, pieces = [], []
                    for row, ids in enumerate(codec.encode_all(part.column(1))):
                        ids += end
                        for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                            rows.append(row)
                            pieces.append((piece, start // 4, ids[start:start + 4 * capacity]))
                    yield pa.RecordBatch.from_arrays([
                        part.column(0).take(pa.array(rows, pa.int64())), pa.array([x for x, _, _ in pieces], pa.int32()), pa.array([x for _, x, _ in pieces], pa.int64()),
                        pa.array([len(x) // 4 for _, _, x in pieces], pa.int64()), pa.array([x for _, _, x in pieces], pa.binary()),
                    ], names=[id_col, *(name for name, _ in columns)])

    return docs.select(id_col, text_col).mapInArrow(run, output_schema([(id_col, kind), *columns]))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces, which need a column ``length`` from 1 to ``capacity``.

    Every other column is kept. Pieces in a sequence follow each other without a
    gap, from offset 0. The pieces are written to the shared folder first, as the
    plan needs their lengths before the places can be looked up.
    """
    clashes = {"sequence_id", "offset"} & set(pieces.columns)
    pieces = saved(pieces.drop(*clashes), "pieces")
    others = [c for c in pieces.columns if c != "length"]
    groups = max(1, pieces.count() // ROWS_PER_TASK)
    pieces = pieces.withColumn(GROUP, F.pmod(F.xxhash64(*others), F.lit(groups)))
    sizes = pieces.groupBy("length", GROUP).agg(F.count(F.lit(1)).alias("_n"))
    counts = {row[0]: row[1] for row in sizes.groupBy("length").agg(F.sum("_n")).collect()}  # at most ``capacity`` rows
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    places = _places(plan_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy(GROUP).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", GROUP, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", GROUP).orderBy(*others)
    ranked = (
        pieces.withColumn(RANK, F.row_number().over(within).cast("long"))
        .join(sizes, ["length", GROUP]).withColumn(RANK, F.col(RANK) - 1 + F.col("_before"))
        .select(*pieces.columns[:-1], RANK)
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy().astype(np.int64) for name in ("length", RANK))
            _, first, copies, offset, sequence = places[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            added = [pa.array(sequence + (rank - first) // copies), pa.array(offset + (rank - first) % copies * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = [(f.name, f.dataType.simpleString()) for f in ranked.schema.fields[:-1]]
    return ranked.mapInArrow(place, output_schema([*kinds, ("sequence_id", "long"), ("offset", "long")]))


def training_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from packed pieces that still hold their ``ids``; each sequence has at most the capacity."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda whole, piece: F.concat(whole, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
