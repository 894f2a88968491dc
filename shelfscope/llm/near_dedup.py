"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of elements, here its distinct word shingles. Darts
are thrown at the area above each element's weight: their arrival times follow
from hashes of the element alone, so equal elements of two documents receive the
same darts. Each dart belongs to one coordinate of the signature, which keeps the
earliest dart it got. Two signatures agree in a coordinate with a probability
equal to the documents' weighted Jaccard similarity. A document needs about
k ln k darts for k coordinates, however many elements it has.

Signatures are cut into bands, and documents with an equal band share a bucket.
Classes are the connected components of the pairs in a bucket whose exact shingle
sets are similar enough. Pairs that are connected already need no comparison, so a
bucket is not compared all to all at once: a few members, the hubs, meet all
members of other components and then leave the bucket. This is repeated with more
hubs each time until every bucket is down to one component.

Texts that share a long passage can fill a bucket without being similar enough.
After the first round, what is left is therefore dealt anew by rare shingles: two
sets can't be similar unless they share one of their rarest (prefix filtering).
At the first one they share, enough shingles must be left in both (positional
filtering), or the pair isn't compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm import text as tx
from shelfscope.storage import saved
from shelfscope.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bitmaps of ``_likely_among``: this many of 4 KB each, 8 MB in all.
BITMAPS, BITS = 2048, 32768
#: Each round has this many times the hubs of the round before, which keeps rounds few.
MORE_HUBS = 8


def dart_signatures(elements: np.ndarray, weights: np.ndarray, rows: np.ndarray, n: int, k: int) -> np.ndarray:
    """n x k signatures of weighted sets: element hashes and weights with the set (row) they belong to.

    Coordinates hold the arrival time of their earliest dart, which identifies
    it. A set without elements has infinite times. Repeating an element with the
    same weight changes nothing.
    """
    times = np.full(n * k, np.inf)
    weights = weights.astype(float)
    total = np.bincount(rows, weights, minlength=n)
    # The area above a weight is cut into strips one unit wide.
    strips = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), strips)
    strip = np.arange(len(owner)) - np.repeat(np.cumsum(strips) - strips, strips)
    width = np.minimum(weights[owner] - strip, 1.0)
    seeds = tx.mixed(elements[owner] + tx.mixed(strip.astype(np.uint64)) * STEP)
    rows = rows[owner]
    until = (math.log(k) + 2) * k / np.maximum(total, 1e-300)
    while len(seeds):
        at, clock, hashes = np.arange(len(seeds)), np.zeros(len(seeds)), seeds
        while len(at):
            hashes = tx.mixed(hashes + STEP)
            clock = clock - np.log(((hashes >> np.uint64(11)).astype(float) + 0.5) / 2 ** 53)
            alive = clock <= until[rows[at]]
            at, clock, hashes = at[alive], clock[alive], hashes[alive]
            place = tx.mixed(hashes ^ STEP)
            inside = (place >> np.uint64(40)) / 2 ** 24 < width[at]
            np.minimum.at(times, rows[at[inside]] * k + (place[inside] % np.uint64(k)).astype(np.int64), clock[inside])
        # Sets with an empty coordinate wait longer.
        missing = np.isinf(times.reshape(n, k)).any(1)
        again = missing[rows]
        seeds, rows, width = seeds[again], rows[again], width[again]
        until = until * 4
    return times.reshape(n, k)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row) of every word shingle, and a hash of each text's word sequence; shorter texts are one shingle."""
    starts, ends, rows = tx.word_spans(data, offsets)
    words = tx.span_hashes(data, starts, ends)
    n = len(offsets) - 1
    counts = np.bincount(rows, minlength=n)
    first = np.cumsum(counts) - counts
    sequence = np.zeros(n, np.uint64)
    order = np.arange(len(words)) - first[rows]
    np.add.at(sequence, rows, tx.mixed(words + tx.mixed(order.astype(np.uint64) + np.uint64(1))))
    rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = rolled * STEP + words[k:k + len(rolled)]
    inside = rows[:len(rolled)] == rows[size - 1:]
    short = np.flatnonzero((counts > 0) & (counts < size))
    return (np.concatenate((tx.mixed(rolled[inside]), sequence[short])), np.concatenate((rows[:len(rolled)][inside], short)), sequence)


def _sketches(docs: DataFrame, size: int, bands: int, band_rows: int) -> DataFrame:
    """(id, words, bands): hash of the word sequence and of each band; null and none for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in tx.text_blocks(batch.column(1)):
                n = len(offsets) - 1
                elements, rows, sequence = shingles(data, offsets, size)
                times = dart_signatures(elements, np.ones(len(elements)), rows, n, bands * band_rows)
                filled = np.bincount(rows, minlength=n) > 0
                parts = times.view(np.uint64).reshape(n, bands, band_rows)
                keys = np.broadcast_to(tx.mixed(np.arange(1, bands + 1, dtype=np.uint64)), (n, bands))
                for k in range(band_rows):
                    keys = tx.mixed(keys * STEP + parts[:, :, k])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(filled * bands))).astype(np.int32)), pa.array(keys[filled].view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), pa.array(sequence.view(np.int64), mask=~filled), lists], names=["id", "words", "bands"])
                at += n

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, words long, bands array<long>")


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, set): the distinct shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in tx.text_blocks(batch.column(1)):
                n = len(offsets) - 1
                elements, rows, _ = shingles(data, offsets, size)
                order = np.lexsort((elements, rows))
                elements, rows = elements[order], rows[order]
                new = np.concatenate(([True], (elements[1:] != elements[:-1]) | (rows[1:] != rows[:-1])))[:len(rows)]
                sizes = np.bincount(rows[new], minlength=n)
                sets = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(elements[new].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), sets], names=["id", "set"])
                at += n

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, set array<long>")


def _likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``wanted``, and a few others, without moving any text.

    Ids are looked up by hash in bitmaps of fixed total size, which are broadcast.
    The more ids are wanted, the more others pass; none that is wanted is missed.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(BITMAPS * BITS))
    bitmap, bit = F.floor(place / BITS).cast("int"), place % BITS
    bitmaps = wanted.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = docs.withColumn("bitmap", bitmap).join(F.broadcast(bitmaps), "bitmap")
    return placed.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns)


def _bucket_members(banded: DataFrame) -> DataFrame:
    """(id, band, met) of the buckets with several members; met counts the members an id meets in all its buckets."""
    counts = saved(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    members = saved(banded.join(counts, "band"), "members")
    return members.drop("n").join(members.groupBy("id").agg(F.sum("n").alias("met")), "id")


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """(id, band, size, rest): the rarest shingles of each set, so many that any two sets that are similar enough share one.

    ``rest`` counts the shingle and those of the set that are more frequent.
    """
    elements = saved(sets.select("id", F.explode("set").alias("band")), "elements")
    counts = saved(elements.groupBy("band").agg(F.count(F.lit(1)).alias("n")), "element-counts")
    ranked = elements.join(counts, "band").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "band"))).alias("ranked"))
    # Similar sets share ``similarity`` of the elements of each; the margin is for rounding.
    needed = F.ceil(similarity * F.size("ranked") - 1e-6).cast("int")
    size = F.size("ranked")
    rare = ranked.select("id", size.alias("size"), F.posexplode(F.slice("ranked", F.lit(1), size - needed + 1)).alias("place", "rare"))
    return rare.where("rare.n > 1").select("id", "rare.band", "size", (F.col("size") - F.col("place")).alias("rest"))


def _with_components(members: DataFrame, classes: DataFrame) -> DataFrame:
    found = members.join(classes.withColumnRenamed("node", "id"), "id", "left")
    return found.withColumn("component", F.coalesce("component", "id"))


def _similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The rows (id, other) of ``pairs`` whose shingle sets are similar enough."""
    both = pairs.join(sets, "id").join(sets.select(F.col("id").alias("other"), F.col("set").alias("other_set")), "other")
    shared = F.size(F.array_intersect("set", "other_set"))
    return both.where(shared >= similarity * (F.size("set") + F.size("other_set") - shared)).select("id", "other")


def _bucket_components(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of the ids connected by similar pairs that share a bucket; ids without such a pair may be missing.

    Of two members in different components, one at least is outside the bucket's
    largest component, so hubs are taken from there. Those that meet most others
    come first: a text is met by its edits in more buckets than these meet each other.
    """
    # Signatures tell nothing of sizes: with ones, no pair is ruled out.
    members = members.withColumns({"component": F.col("id"), "size": F.lit(1), "rest": F.lit(1)})
    classes = members.select(F.col("id").alias("node"), "component").where("false")
    count, dealt_anew = 1, False
    while True:
        sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.max("met").alias("met"))
        unsettled = saved(sizes.groupBy("band").agg(F.max_by("component", F.struct("n", -F.col("met"), "component")).alias("largest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "unsettled")
        if unsettled.isEmpty():
            return classes
        if count > 1 and not dealt_anew:
            left = members.join(unsettled, "band", "left_semi").select("id").distinct()
            members = saved(_with_components(_bucket_members(_rare_shingles(sets.join(left, "id", "left_semi"), similarity)), classes), "members")
            count, dealt_anew = 1, True
            continue
        order = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("met"), "id"))
        outside = members.join(unsettled, "band").where("component != largest")
        hubs = saved(outside.withColumn("order", order).where(F.col("order") <= count).select("band", F.col("id").alias("hub"), F.col("component").alias("hub_component"), F.col("size").alias("hub_size"), F.col("rest").alias("hub_rest")), "hubs")
        possible = F.least("rest", "hub_rest") + 1e-6 >= similarity / (1 + similarity) * (F.col("size") + F.col("hub_size"))
        pairs = members.join(hubs, "band").where(possible & (F.col("component") != F.col("hub_component"))).select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("other")).distinct()
        links = saved(_similar_pairs(pairs, sets, similarity), "links")
        members = members.join(unsettled, "band", "left_semi").join(hubs.select("band", F.col("hub").alias("id")), ["band", "id"], "left_anti")
        if not links.isEmpty():
            classes = saved(connected_components(links.union(classes), "id", "other"), "classes")
            members = _with_components(members.drop("component"), classes)
        members = saved(members, "members")
        count *= MORE_HUBS


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """(id, class_id): documents linked by a similarity of ``similarity`` or more share a class, named by its smallest id.

    Similarity is that of the sets of word shingles (Jaccard). Texts with the
    same words in the same order count as copies; one of them stands for all.
    A null text or one without words is in a class of its own. Ids must be unique
    and not null; other columns don't matter. With the default bands, a pair at
    0.8 shares a bucket in all but about one of ten thousand cases, and every pair
    that shares one is compared unless other pairs connect it already.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = saved(_sketches(docs, shingle_words, bands, band_rows), "sketches")
    first = sketches.where("words is not null").groupBy("words").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"))
    members = saved(_bucket_members(first.select(F.col("first").alias("id"), F.explode("bands").alias("band"))), "members")
    sets = saved(_shingle_sets(_likely_among(docs, members.select("id")), shingle_words), "shingle-sets")
    classes = _bucket_components(members, sets, similarity)
    members = sketches.select("id", "words").join(first.select("words", "first"), "words", "left").select("id", F.coalesce("first", "id").alias("first"))
    return members.join(classes, F.col("first") == F.col("node"), "left").select(F.col("id").alias(id_col), F.coalesce("component", "first").alias("class_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate class; all columns stay as they are.

    Texts that are null or have no words all stay.
    """
    classes = near_duplicate_classes(docs, id_col, text_col)
    return docs.join(classes.where(F.col(id_col) == F.col("class_id")).select(id_col), id_col, "left_semi").select(docs.columns)
