"""Relationship discovery among dimension columns.

Correlations, distinct counts and fan-outs each run as one aggregate over the
scan instead of one job per column pair. Fan-outs use Spark's distinct
aggregation (Expand + partial aggregation), which combines repeated
(parent, child) pairs map-side, so a parent value holding many lines does not
make one hot reduce task.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import digits
from shelfscope.schema import DIMS, UNKNOWNS

UNKNOWN_PAIRS = [("Unknown_1", "Unknown_2"), ("Unknown_1", "Unknown_3"), ("Unknown_2", "Unknown_3")]
FANOUT_REPORT_PAIRS = UNKNOWN_PAIRS


def extract_digits(df: DataFrame) -> DataFrame:
    """The three Unknown columns and their digit readings d1, d2, d3."""
    return df.select(
        *UNKNOWNS,
        *[digits(c).alias(f"d{i + 1}") for i, c in enumerate(UNKNOWNS)],
    )


def corr_pairs(df: DataFrame, nulls: str = "zero") -> DataFrame:
    """Pearson correlation of the digit readings for the three Unknown pairs, one pass.

    ``nulls='zero'`` counts a missing reading as 0; ``'drop'`` skips the pair.
    """
    reading = {c: digits(c) for c in UNKNOWNS}
    if nulls == "zero":
        reading = {c: F.coalesce(v, F.lit(0.0)) for c, v in reading.items()}
    staged = df.select(*[v.alias(f"_{c}") for c, v in reading.items()])
    def corr(a: str, b: str):
        """Null where a side is constant; rounding can't take it beyond 1."""
        r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)

    sums = staged.agg(*[corr(f"_{a}", f"_{b}").alias(f"{a}|{b}") for a, b in UNKNOWN_PAIRS])
    rows = F.array(*[
        F.struct(F.lit(a).alias("left"), F.lit(b).alias("right"), F.col(f"`{a}|{b}`").alias("corr"))
        for a, b in UNKNOWN_PAIRS
    ])
    return sums.select(F.inline(rows))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null digit readings of each Unknown column."""
    staged = df.select(*[digits(c).alias(c) for c in UNKNOWNS])
    counts = staged.agg(*[F.count_distinct(c).alias(c) for c in UNKNOWNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n_distinct")) for c in UNKNOWNS])
    return counts.select(F.inline(rows))


def fanout_pairs(df: DataFrame, columns=None, pairs=None) -> DataFrame:
    """Mean and largest number of distinct non-null child texts per parent text.

    Parents are grouped on raw text with null as one group. One aggregation
    per parent column computes the fan-out towards all of its children.
    """
    columns = list(columns or UNKNOWNS)
    pairs = list(pairs or permutations(columns, 2))
    by_parent: dict[str, list[str]] = {}
    for p, c in pairs:
        by_parent.setdefault(p, []).append(c)
    parts = []
    for parent, children in by_parent.items():
        per_group = df.groupBy(parent).agg(*[F.count_distinct(c).alias(c) for c in children])
        stats = per_group.agg(*[
            x for c in children for x in (F.avg(c).alias(f"avg_{c}"), F.max(c).alias(f"max_{c}"))
        ])
        rows = F.array(*[
            F.struct(
                F.lit(parent).alias("parent"), F.lit(c).alias("child"),
                F.col(f"avg_{c}").cast("double").alias("avg_fanout"),
                F.col(f"max_{c}").cast("long").alias("max_fanout"),
            )
            for c in children
        ])
        parts.append(stats.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pair_stats(df: DataFrame, columns) -> DataFrame:
    """Per ordered pair: parents with a non-null child, mean/max fan-out, violators.

    Lines are first reduced to the distinct tuples of ``columns`` (repeated
    weeks and duplicates collapse). Each tuple then yields one (pair, x, y)
    row per unordered column pair with both values present; after a
    distinct, counting rows per (pair, x) gives the fan-out from the first
    column to the second and per (pair, y) the reverse, so both directions
    of a pair share one set of distinct value pairs. Everything runs as a
    few hash aggregations over one exploded scan, for any number of columns.
    """
    columns = list(columns)
    combos = list(combinations(columns, 2))
    tuples = df.select(*columns).distinct()
    exploded = tuples.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pid"), F.col(a).alias("x"), F.col(b).alias("y"))
        for i, (a, b) in enumerate(combos)
    ]))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    edges = exploded.distinct()

    def direction(key: str, forward: bool) -> DataFrame:
        per = edges.groupBy("pid", key).agg(F.count(F.lit(1)).alias("k"))
        return per.groupBy("pid").agg(
            F.count(F.lit(1)).alias("n_parents"),
            F.avg("k").alias("avg_fanout"),
            F.max("k").alias("max_fanout"),
            F.count_if(F.col("k") > 1).alias("n_violating"),
        ).withColumn("forward", F.lit(forward))

    stats = direction("x", True).unionByName(direction("y", False))
    spark = df.sparkSession
    names = spark.createDataFrame(
        [(i, True, a, b) for i, (a, b) in enumerate(combos)] + [(i, False, b, a) for i, (a, b) in enumerate(combos)],
        "pid int, forward boolean, parent string, child string",
    )
    joined = F.broadcast(names).join(stats, ["pid", "forward"], "left")
    return joined.select(
        "parent", "child",
        F.coalesce(F.col("n_parents"), F.lit(0)).cast("long").alias("n_parents"),
        F.col("avg_fanout").cast("double").alias("avg_fanout"),
        F.col("max_fanout").cast("long").alias("max_fanout"),
        F.coalesce(F.col("n_violating"), F.lit(0)).cast("long").alias("n_violating"),
    )


def functional_dependencies(df: DataFrame, columns=None) -> DataFrame:
    """Dependency and one-to-one verdicts for every ordered pair (both values non-null)."""
    stats = _pair_stats(df, columns or UNKNOWNS)
    stats = stats.withColumn("is_fd", F.col("n_violating") == 0)
    rev = stats.select(F.col("parent").alias("_c"), F.col("child").alias("_p"), F.col("is_fd").alias("_rev_fd"))
    joined = stats.join(rev, (stats["parent"] == rev["_p"]) & (stats["child"] == rev["_c"]), "left")
    return joined.select(
        "parent", "child", "is_fd",
        (F.col("is_fd") & F.col("_rev_fd")).alias("is_one_to_one"),
        "n_parents", "n_violating",
    )


def dimension_hierarchy(df: DataFrame, columns=None) -> DataFrame:
    """Fan-out and dependency for every ordered pair of the 15 dimension columns."""
    stats = _pair_stats(df, columns or DIMS)
    return stats.select(
        "parent", "child", "n_parents", "avg_fanout", "max_fanout",
        (F.col("max_fanout") == 1).alias("is_fd"),
    )


def dependency_violations(df: DataFrame, parent: str = "Unknown_2", child: str = "Supplier") -> DataFrame:
    """Parent values with two or more distinct child values, the children listed in order.

    Lines collapse to (parent, child, lines) pairs first, so the per-parent
    list holds distinct children only, never lines.
    """
    both = df.where(F.col(parent).isNotNull() & F.col(child).isNotNull())
    pairs = both.groupBy(parent, child).agg(F.count(F.lit(1)).alias("_n"))
    per_parent = pairs.groupBy(parent).agg(
        F.count(F.lit(1)).alias("n_children"),
        F.sort_array(F.collect_list(child)).alias("children"),
        F.sum("_n").alias("n_lines"),
    )
    return per_parent.where(F.col("n_children") >= 2).select(
        F.col(parent).alias("parent_value"), "n_children", "children", F.col("n_lines").cast("long")
    )


def relationship_report(df: DataFrame) -> DataFrame:
    """Long (metric, left, right, value) table of correlations, distinct counts, fan-outs."""
    corr = corr_pairs(df).select(F.lit("corr").alias("metric"), "left", "right", F.col("corr").alias("value"))
    dist = distinct_counts(df).select(
        F.lit("distinct").alias("metric"), F.col("column").alias("left"),
        F.lit(None).cast("string").alias("right"), F.col("n_distinct").cast("double").alias("value"),
    )
    fan = fanout_pairs(df, UNKNOWNS, FANOUT_REPORT_PAIRS).select(
        F.lit("avg_fanout").alias("metric"), F.col("parent").alias("left"),
        F.col("child").alias("right"), F.col("avg_fanout").alias("value"),
    )
    return corr.unionByName(dist).unionByName(fan)
