"""Exact search for the vectors with the largest inner products.

Index. Every vector x gets one more coordinate, sqrt(M - |x|²) with M the largest
squared norm. Then |q - x|² = |q|² + M - 2 q·x, so the largest products are the
smallest distances. Each vector is keyed by its nearest pivot and its distance to
it, and the index is sorted by that key: around each pivot lie *annuli*.

Search. By the triangle inequality, a vector at distance r from a pivot is at
least |d(q, pivot) - r| away from q. A task visits its annuli in the order of
that bound and stops where no query can gain anything.

Queries go through the index in packets of bounded size.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.storage import saved

PIVOTS = 64
SAMPLE = 2048
PACKET = 4096
ANNULUS = 512
NONE = -(1 << 62)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row with their ids, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


class Packet:
    """A bounded set of queries with the best matches found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, largest: float, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = (vectors ** 2).sum(1)
        # |q - pivot|² with a last coordinate of 0 for the query.
        self.to_pivot = np.sqrt(np.maximum(self.norms[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots[:, :-1].T, 0))
        self.largest = largest
        self.scores = np.full((len(ids), k), NONE, np.int64)
        self.found = np.full((len(ids), k), -1, np.int64)
        self.floor = self.scores[:, -1].copy()

    def fresh(self) -> Packet:
        """A copy without matches that keeps the floors they gave."""
        other = copy.copy(self)
        other.scores, other.found, other.floor = np.full_like(self.scores, NONE), np.full_like(self.found, -1), self.floor.copy()
        return other

    def bound(self, pivot: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest product that each query can have with each annulus."""
        centre = self.to_pivot[:, pivot]
        gap = np.maximum(np.maximum(low - centre, centre - high), 0)
        bound = (self.norms[:, None] + self.largest - gap ** 2) / 2
        return bound + 1e-9 * (self.norms[:, None] + self.largest) + 1  # for rounding

    def visit(self, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray) -> None:
        """Compares some queries, by position, with some vectors."""
        scores = self.vectors[queries] @ vectors.T
        if self.largest >= 2 ** 52:  # beyond what doubles add exactly
            scores = self.vectors[queries].astype(np.int64) @ vectors.astype(np.int64).T
        scores = scores.astype(np.int64)
        scores[self.ids[queries][:, None] == ids] = NONE
        gains = (scores >= self.floor[queries][:, None]).any(1)
        queries, scores = queries[gains], scores[gains]
        all_ids = np.concatenate((self.found[queries], np.broadcast_to(ids, scores.shape)), 1)
        self.scores[queries], self.found[queries] = _best(np.concatenate((self.scores[queries], scores), 1), all_ids, self.k)
        self.floor[queries] = np.maximum(self.floor[queries], self.scores[queries, -1])


def _pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Vectors of the sample that lie far from each other."""
    chosen = [0]
    distance = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(n, len(sample)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, id, score): for every row of ``vectors`` that ``is_query``, the ``k`` others with the largest inner products.

    Vectors hold whole numbers. Ties go to the smaller id; a query with fewer than
    ``k`` others gets them all. Shorter vectors count as filled up with zeros;
    rows with a null id or vector, or a null, infinite or NaN component take no
    part. Ids must be unique whole numbers. Other columns don't matter.

    Pivots come from ``SAMPLE`` rows, the smallest by a hash of the id. The same
    rows give each query a first floor under its k-th best score.
    """
    spark = vectors.sparkSession
    numbers = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.forall("vec", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is greater than infinity
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), numbers.alias("vec"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vec").isNotNull()).where(sound)
    norm = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x)
    largest, width, n_queries = rows.agg(F.max(norm), F.max(F.size("vec")), F.count_if("query")).first()
    schema = f"query_id long, rank int, `{id_col}` long, score long"
    if not n_queries:
        return spark.createDataFrame([], schema)
    lift = lambda m: np.column_stack((m, np.sqrt(np.maximum(largest - (m ** 2).sum(1), 0))))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vec").toArrow()
    sample_ids, sample = sample["id"].to_numpy(), _matrix(sample["vec"], width)
    centres = _pivots(lift(sample), pivots)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = lift(_matrix(batch.column(1), width))
            squares = np.maximum((m ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * m @ centres.T, 0)
            nearest = squares.argmin(1)
            distance = np.sqrt(squares[np.arange(len(m)), nearest])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["id", "vec", "query", "pivot", "distance"])

    keyed = rows.mapInArrow(key, "id long, vec array<double>, query boolean, pivot int, distance double")
    index = saved(keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id"), "pivot-index")

    def search(packet):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries: Packet = packet.value.fresh()  # a worker's tasks share the broadcast
            for batch in batches:
                ids, pivot, distance = (batch.column(name).to_numpy() for name in ("id", "pivot", "distance"))
                matrix = _matrix(batch.column(1), width)
                cuts = np.flatnonzero((np.arange(len(ids)) % ANNULUS == 0) | np.concatenate(([True], pivot[1:] != pivot[:-1])))
                ends = np.append(cuts[1:], len(ids))
                low, high = np.minimum.reduceat(distance, cuts), np.maximum.reduceat(distance, cuts)
                bound = queries.bound(pivot[cuts], low, high)
                for at in np.argsort(-bound.max(0)):
                    if bound[:, at].max() < queries.floor.min():
                        break
                    if len(hopeful := np.flatnonzero(bound[:, at] >= queries.floor)):
                        queries.visit(ids[cuts[at]:ends[at]], matrix[cuts[at]:ends[at]], hopeful)
            row, rank = np.nonzero(queries.scores > NONE)
            yield pa.RecordBatch.from_arrays([pa.array(queries.ids[row]), pa.array(queries.found[row, rank]), pa.array(queries.scores[row, rank])], names=["query_id", "id", "score"])

        return run

    packets = -(-n_queries // PACKET)
    found = []
    for number in range(packets):
        mine = index.where(F.col("query") & (F.pmod(F.xxhash64("id"), F.lit(packets)) == number)).select("id", "vec").toArrow()
        if len(mine):
            packet = Packet(mine["id"].to_numpy(), _matrix(mine["vec"], width), centres, largest, k)
            for at in range(0, len(sample), ANNULUS):
                packet.visit(sample_ids[at:at + ANNULUS], sample[at:at + ANNULUS], np.arange(len(packet.ids)))
            found.append(index.select("id", "vec", "pivot", "distance").mapInArrow(search(spark.sparkContext.broadcast(packet)), "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
