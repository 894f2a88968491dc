"""Cleaning of the Units_Sold and Sales_Excl_Tax measures.

The median that fills missing units is computed once over the whole table as
a one-row aggregate and used as a scalar subquery, so the plan stays lazy and
the value reaches every task without a driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import num, round2, week_code, week_number, week_year
from shelfscope.schema import DIMS
from shelfscope.storage import saved

# Rank accuracy of the approximate median: 1/1000 of the row count, ten times
# tighter than the 1% the cleaning rule allows.
MEDIAN_ACCURACY = 1000


def _finite_or_null(x: Column) -> Column:
    """x with NaN turned into null (infinities kept)."""
    return F.when(~F.isnan(x), x)


def median_frame(df: DataFrame, value: Column, exact: bool = False) -> DataFrame:
    """One row (median, n_values) over the non-null, non-NaN values of ``value``.

    The exact form returns the smallest value with at least half of the values
    at or below it (``percentile_disc``); the approximate form uses
    ``percentile_approx`` with a rank error of 1/MEDIAN_ACCURACY.
    """
    v = df.select(_finite_or_null(value).alias("_v")).where(F.col("_v").isNotNull())
    if exact:
        med = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _v)")
    else:
        med = F.percentile_approx("_v", 0.5, MEDIAN_ACCURACY)
    return v.agg(med.cast("double").alias("median"), F.count(F.lit(1)).alias("n_values"))


def units_median(df: DataFrame, exact: bool = False) -> Column:
    """Scalar subquery holding the median of NUM(Units_Sold) over ``df``."""
    return median_frame(df, num("Units_Sold"), exact).select("median").scalar()


def cleaned_units(x: Column, median: Column) -> Column:
    """Executed cleaning rule: missing or NaN -> median, negative -> 0, zero -> median."""
    return round2(
        F.when(x.isNull() | F.isnan(x), median)
        .when(x < 0, F.lit(0.0))
        .when(x == 0, median)
        .otherwise(x)
    )


def clean_units(df: DataFrame, exact_median: bool = False, median: Column | None = None) -> DataFrame:
    """Clean Units_Sold as the cleaning step executes it; round both measures.

    One output row per input row, same columns; Units_Sold becomes a double.
    ``median`` overrides the fill value (by default the median of ``df``), so
    lines delivered later can be cleaned with the value their table was
    loaded with.
    """
    med = units_median(df, exact_median) if median is None else median
    out = df.withColumn("Units_Sold", cleaned_units(num("Units_Sold"), med))
    return out.withColumn("Sales_Excl_Tax", round2("Sales_Excl_Tax"))


def extracted_units(units_text: Column) -> Column:
    """Number inside mixed text: 'Units_12' -> 12, '12' -> 12, else null.

    Text containing 'Units_' (case-sensitive) is read from the piece between
    its first and second underscore; other text is read as a plain number.
    """
    piece = F.split(units_text, "_", -1).getItem(1)
    return F.when(units_text.contains("Units_"), num(piece)).otherwise(num(units_text))


def extract_units(df: DataFrame) -> DataFrame:
    """All input columns plus ``units``, the number pulled out of Units_Sold."""
    return df.withColumn("units", extracted_units(F.col("Units_Sold")))


def clean_units_extract(df: DataFrame) -> DataFrame:
    """Planned cleaning: extract Units_N numbers, negatives to 0, missing to median, round."""
    u = extracted_units(F.col("Units_Sold"))
    u = F.when(u < 0, F.lit(0.0)).otherwise(u)
    staged = df.withColumn("_u", u)
    med = median_frame(staged, F.col("_u")).select("median").scalar()
    out = staged.withColumn(
        "Units_Sold", round2(F.when(F.col("_u").isNull() | F.isnan("_u"), med).otherwise(F.col("_u")))
    ).drop("_u")
    return out.withColumn("Sales_Excl_Tax", round2("Sales_Excl_Tax"))


def impute_group_mean(df: DataFrame, group: str = "Area") -> DataFrame:
    """Fill missing units with the rounded mean units of the line's group.

    Negatives become 0 and values are rounded before the mean is taken. The
    per-group means are a small aggregate joined back with a left equi-join,
    so a null group never matches and stays null (a window would match it).
    The means are written first, so that the planner knows their size and
    broadcasts them instead of shuffling the lines by group.
    """
    y = _finite_or_null(num("Units_Sold"))
    y = round2(F.when(y < 0, F.lit(0.0)).otherwise(y))
    staged = df.withColumn("_y", y)
    means = (
        staged.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(round2(F.avg("_y")).alias("_group_mean"))
    )
    means = saved(means, "group_means")
    joined = staged.join(means, on=group, how="left")
    out = joined.withColumn("Units_Sold", F.coalesce(F.col("_y"), F.col("_group_mean")))
    return out.select(*df.columns).withColumn("Units_Sold", F.col("Units_Sold").cast("double"))


def clean_sales(df: DataFrame, exact_median: bool = False, median: Column | None = None) -> DataFrame:
    """Full cleaning of raw lines: units, rounded sales, integer week, Year and Week.

    This is the table every year-over-year operator reads. ``median`` is
    passed on to :func:`clean_units`.
    """
    cleaned = clean_units(df, exact_median, median)
    w = week_code("Fiscal_Week")
    return cleaned.select(
        *[F.col(c) for c in DIMS],
        w.alias("Fiscal_Week"),
        F.col("Units_Sold"),
        F.col("Sales_Excl_Tax"),
        week_year(w).alias("Year"),
        week_number(w).alias("Week"),
    )
