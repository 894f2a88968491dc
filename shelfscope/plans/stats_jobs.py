"""Approximate statistics jobs over the raw sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import stats
from shelfscope.sources.tables import sales_raw


def approx_distinct_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_per_week(sales_raw(spark, data_dir))


def sales_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.sales_quantiles_by_category(sales_raw(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.distinct_counts_approx(sales_raw(spark, data_dir))
