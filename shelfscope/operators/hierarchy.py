"""Filling missing dimension values from the hierarchies of stores and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.storage import saved

#: Parents and the children they determine, in the order in which they are filled.
HIERARCHY = [
    ("Store", ("Chain", "Cluster", "Area")),
    ("Area", ("Region",)),
    ("Region", ("State",)),
    ("Unknown_2", ("Unknown_3", "Supplier", "Pack_Size", "Sub_Category_Name")),
    ("Sub_Category_Name", ("Category_Name",)),
]


def usual_children(lines: DataFrame) -> DataFrame:
    """(parent, child, parent_value, child_value): the child that most lines with a parent value hold.

    Null values aren't counted; ties go to the smallest text. All pairs are counted in
    one pass over the lines, which combines equal values before it moves them.
    """
    pairs = F.array(*(
        F.struct(F.lit(parent).alias("parent"), F.lit(child).alias("child"), F.col(parent).alias("parent_value"), F.col(child).alias("child_value"))
        for parent, children in HIERARCHY for child in children))
    counts = lines.select(F.inline(pairs)).where("parent_value IS NOT NULL AND child_value IS NOT NULL").groupBy(
        "parent", "child", "parent_value", "child_value").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("fewer"), "child_value"))
    return counts.groupBy("parent", "child", "parent_value").agg(best.alias("best")).select("parent", "child", "parent_value", "best.child_value")


def fill_missing_dimensions(lines: DataFrame) -> DataFrame:
    """``lines`` with null children of the hierarchies filled from their parents.

    A filled value can be the parent of the next: a filled Area gives the Region.
    Where the parent is null or nowhere has a child, the child stays null. Values
    that are there never change, even if they contradict the hierarchy. The usual
    children, one row per parent value, are joined once for each parent.
    """
    usual = saved(usual_children(lines), "usual_children")
    columns = lines.columns
    for parent, children in HIERARCHY:
        found = usual.where(F.col("parent") == parent).groupBy(F.col("parent_value").alias(parent)).agg(*(
            F.max(F.when(F.col("child") == child, F.col("child_value"))).alias(f"usual_{child}") for child in children))
        lines = lines.join(found, parent, "left").withColumns({child: F.coalesce(child, f"usual_{child}") for child in children}).select(columns)
    return lines
