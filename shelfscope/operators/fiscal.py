"""Fiscal calendar: integer week codes and their Year / Week parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import is_real_week, week_code, week_number, week_year, whole_int


def fiscal_calendar(df: DataFrame) -> DataFrame:
    """Lines per integer week code, with the code's Year and Week parts."""
    w = week_code("Fiscal_Week")
    per_code = df.groupBy(w.alias("Fiscal_Week")).agg(F.count(F.lit(1)).alias("n"))
    return per_code.select(
        "Fiscal_Week",
        week_year("Fiscal_Week").alias("Year"),
        week_number("Fiscal_Week").alias("Week"),
        "n",
    )


def valid_week_text(c="Fiscal_Week"):
    """True when the text is a whole number naming a real YYYYWW week."""
    w = whole_int(c)
    return F.coalesce(w.isNotNull() & is_real_week(w), F.lit(False))


def invalid_fiscal_weeks(df: DataFrame) -> DataFrame:
    """Distinct raw week texts that name no real week (null included), with line counts."""
    return (
        df.where(~valid_week_text("Fiscal_Week"))
        .groupBy("Fiscal_Week")
        .agg(F.count(F.lit(1)).alias("n"))
    )
