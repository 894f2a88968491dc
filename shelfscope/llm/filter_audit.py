"""How filters of a corpus interact: what each removes, in every order they can be applied.

Which filters have been applied is a state, a set of filters, and applying one more is
an edge to a larger set. What an edge removes depends on the state alone, not on how it
was reached. So documents are only counted by the filters that they fail, and the
counts give the removals of all edges.

The number of orders that reach a state, times those that leave the next one, tells
how many orders take an edge. Removals weighted like that and summed are a filter's
Shapley value (times the number of orders). The steps of a single order are read from
the edges it takes.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For every state of ``n`` filters, as a bit set: orders reaching it, and orders leaving it for the full set."""
    states = 1 << n
    reaching, leaving = [1] + [0] * (states - 1), [0] * (states - 1) + [1]
    for state in range(states):
        for bit in _missing(state, n):
            reaching[state | bit] += reaching[state]
    for state in reversed(range(states)):
        leaving[state] += sum(leaving[state | bit] for bit in _missing(state, n))
    return reaching, leaving


def _missing(state: int, n: int) -> list[int]:
    return [1 << k for k in range(n) if not state >> k & 1]


def failure_counts(docs: DataFrame, conditions: Mapping[str, Column], part: Column, marks: Mapping[str, Column], labels: DataFrame) -> DataFrame:
    """(part, failed, rows, one count per mark): documents by part and by the filters they fail.

    ``docs`` has the columns doc_id and text. ``failed`` holds a bit for each of
    ``conditions``, in order, and one more for texts that a document with a smaller id
    has too. A condition that gives null isn't failed, and a null text counts as empty.
    ``marks`` are conditions on ``labels``, which may cover only some documents; one
    label that fulfils a mark is enough. A document without an id has no smaller one.

    Copies are counted by text and part before they meet, so that thousands of them
    are no more work for one task than a few.
    """
    failed = sum((F.coalesce(condition, F.lit(False)).cast("int") * (1 << k) for k, condition in enumerate(conditions.values())), F.lit(0))
    facts = docs.withColumn("text", F.coalesce("text", F.lit(""))).select(
        F.col("doc_id").alias("id"), F.unhex(F.sha2("text", 256)).alias("digest"), part.alias("part"), failed.alias("failed"))
    marked = labels.groupBy(F.col("doc_id").alias("id")).agg(*(F.max(F.coalesce(mark, F.lit(False))).alias(name) for name, mark in marks.items()))
    facts = facts.join(marked, "id", "left").fillna(False, list(marks))
    kinds = ["digest", "part", "failed", *marks]
    by_id = facts.groupBy("id", *kinds).agg(F.count(F.lit(1)).alias("n"))
    # A text's smallest id, and how many rows of each kind have it: those aren't later copies.
    groups = by_id.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct(F.isnull("id").alias("none"), "id", "n")).alias("first"))
    smallest = F.min(F.struct("first.none", "first.id")).over(Window.partitionBy("digest"))
    groups = groups.withColumn("firsts", F.when(F.struct("first.none", "first.id") == smallest, F.col("first.n")).otherwise(0))
    copy = 1 << len(conditions)
    split = F.inline(F.array(
        F.struct(F.col("failed").alias("failed_all"), F.col("firsts").alias("rows")),
        F.struct((F.col("failed") + copy).alias("failed_all"), (F.col("n") - F.col("firsts")).alias("rows"))))
    return groups.select("part", *marks, split).groupBy("part", F.col("failed_all").alias("failed")).agg(
        F.sum("rows").alias("rows"), *(F.sum(F.when(F.col(name), F.col("rows")).otherwise(0)).alias(name) for name in marks))


def lattice_edges(counts: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """One row for each part, ``state`` and ``filter`` that isn't in the state, from ``failure_counts``.

    ``filters`` holds one letter per bit of ``failed``. The columns count documents:
    kept after the filter, removed by it, redundant (failing it, but removed before),
    unique_fails (failing nothing else), ``<mark>_lost`` (removed and marked), and
    ``shapley``, what the filter removes in all orders together.
    """
    n = len(filters)
    reaching, leaving = path_counts(n)
    state, bit, failed, rows = F.col("state"), F.col("bit"), F.col("failed"), F.col("rows")
    fails, before = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(state) != 0

    def total(condition: Column, of: Column = rows) -> Column:
        return F.sum(F.when(condition, of).otherwise(0))

    edges = (
        counts.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))))
        .withColumn("bit", F.explode(F.array(*(F.lit(1 << k) for k in range(n))))).where(state.bitwiseAND(bit) == 0)
        .groupBy("part", "state", "bit").agg(
            total(~fails & ~before).alias("kept"), total(fails & ~before).alias("removed"), total(fails & before).alias("redundant"),
            total(failed == bit).alias("unique_fails"), *(total(fails & ~before, F.col(mark)).alias(f"{mark}_lost") for mark in marks))
    )
    orders = F.get(F.lit(reaching), state) * F.get(F.lit(leaving), state + bit)
    shapley = F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "bit"))
    letter = F.substring(F.lit(filters), (F.log2("bit") + 1).cast("int"), F.lit(1))
    return edges.withColumn("shapley", shapley).withColumn("filter", letter).drop("bit")


def order_steps(edges: DataFrame, filters: str) -> DataFrame:
    """Every order of ``filters`` step by step: the edges, with ``filter_order`` and ``step`` (from 1) for ``state``.

    There are n! orders of n filters, so this is for a handful of them.
    """
    steps = [
        (sum(1 << filters.index(x) for x in order[:k]), order[k], "".join(order), k + 1)
        for order in permutations(filters) for k in range(len(filters))]
    steps = edges.sparkSession.createDataFrame(steps, "state int, filter string, filter_order string, step int")
    return edges.join(steps, ["state", "filter"]).drop("state", "filter")
