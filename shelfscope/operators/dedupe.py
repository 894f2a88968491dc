"""Exact duplicate lines: detection and removal.

Spark's grouping normalises floating point keys, so NaN groups with NaN and
-0.0 with 0.0, which is what "equal by value" asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.storage import spread


def _spread_lines(df: DataFrame) -> DataFrame:
    """Equal lines together, dealt by the columns that hold no floating point values, which can be equal in several forms."""
    exact = [name for name, kind in df.dtypes if kind not in ("float", "double")]
    return spread(df, df.count(), *exact) if exact else df


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of lines equal in every column, with more than one copy."""
    return _spread_lines(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One copy of every distinct line."""
    return _spread_lines(df).dropDuplicates()
