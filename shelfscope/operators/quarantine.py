"""Validation of raw sales lines on load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import num
from shelfscope.operators.fiscal import valid_week_text


def failure_reason():
    """First failing check of a line: invalid week, missing units, non-positive units."""
    x = num("Units_Sold")
    return (
        F.when(~valid_week_text("Fiscal_Week"), F.lit("invalid_week"))
        .when(x.isNull() | F.isnan(x), F.lit("units_missing"))
        .when(x <= 0, F.lit("units_non_positive"))
    )


def tag_lines(raw: DataFrame) -> DataFrame:
    """All raw columns plus ``reason`` (null for a passing line)."""
    return raw.withColumn("reason", failure_reason())


def quarantine_sales_lines(raw: DataFrame) -> DataFrame:
    """Failing lines with their reason."""
    return tag_lines(raw).where(F.col("reason").isNotNull())
