"""The filter audit against filters that are really applied one after the other."""

from itertools import permutations

from pyspark.sql import functions as F

from shelfscope.llm.filter_audit import failure_counts, lattice_edges, order_steps, path_counts

DOCS = [
    (1, "short", "a"), (2, "short", "b"), (2, "short", "b"), (9, "short", None), (None, "short", "a"), (4, "a longer text", "a"), (3, "a longer text", "b"),
    (5, None, "b"), (6, "", "b"), (7, "A LONGER TEXT", "a"), (8, "CAPS", "a"), (10, "sound text of its own", "c"), (None, "only without id", ""), (None, "only without id", ""),
]
LABELS = [(1, 1), (2, 1), (2, 0), (2, None), (4, 1), (8, 1), (99, 1)]


def fails(doc, letter):
    id_, text, _ = doc
    text = text or ""
    if letter == "A":
        return len(text) < 6
    if letter == "B":
        return any("A" <= x <= "Z" for x in text)
    return any(other is not None and (id_ is None or other < id_) and (t or "") == text for other, t, _ in DOCS)


def test_equals_applying_the_filters(spark):
    docs = spark.createDataFrame([(*doc, 1, 2) for doc in DOCS], "doc_id long, text string, source string, failed int, n int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int")
    conditions = {"A": F.length("text") < 6, "B": F.col("text").rlike("[A-Z]")}
    counts = failure_counts(docs, conditions, F.coalesce("source", F.lit("")), {"good": F.col("quality") == 1}, labels)
    found = order_steps(lattice_edges(counts, "ABC", ["good"]), "ABC").collect()
    good = {id_ for id_, quality in LABELS if quality == 1}
    expected, sums = {}, {}
    for part in {doc[2] or "" for doc in DOCS}:
        for order in permutations("ABC"):
            left = everything = [doc for doc in DOCS if (doc[2] or "") == part]
            for step, letter in enumerate(order, 1):
                gone = [doc for doc in left if fails(doc, letter)]
                redundant = sum(fails(doc, letter) for doc in everything) - len(gone)
                left = [doc for doc in left if not fails(doc, letter)]
                unique = sum([x for x in "ABC" if fails(doc, x)] == [letter] for doc in everything)
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, unique, sum(doc[0] in good for doc in gone)]
                sums[part, letter] = sums.get((part, letter), 0) + len(gone)
    assert len(found) == len(expected)
    for row in found:
        key = (row["part"], row["filter_order"], row["step"])
        assert [row[x] for x in ("kept", "removed", "redundant", "unique_fails", "good_lost")] == expected[key], key
        assert row["shapley"] == sums[row["part"], row["filter_order"][row["step"] - 1]]
    empty = failure_counts(docs.limit(0), conditions, F.col("source"), {"good": F.col("quality") == 1}, labels.limit(0))
    assert lattice_edges(empty, "ABC", ["good"]).collect() == []


def test_every_order_takes_one_edge_to_each_filter():
    reaching, leaving = path_counts(5)
    for k in range(5):
        assert sum(reaching[s] * leaving[s | 1 << k] for s in range(32) if not s >> k & 1) == 120
