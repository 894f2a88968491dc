"""Approximate statistics that stay cheap on wide and large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import week_code
from shelfscope.schema import DIMS

# Rank accuracy of approximate quantiles: 1/10000 of the row count.
QUANTILE_ACCURACY = 10_000
# Theta sketches hold 2 ** 12 values: counts are exact up to there, and within about 2% beyond.
SKETCH_SIZE = 12
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def latency_quantiles(outputs: DataFrame) -> DataFrame:
    """p50/p95/p99 response time (seconds) per model version, repeats counted once."""
    rows = outputs.where(F.col("received_at").isNotNull()).dropDuplicates()
    lat = (F.unix_micros("received_at") - F.unix_micros("asked_at")) / F.lit(1_000_000.0)
    qs = F.percentile_approx(lat, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per = rows.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return per.select("model_version", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def sales_quantiles_by_category(sales: DataFrame) -> DataFrame:
    """Approximate quartiles of line sales per Category_Name (null one group)."""
    s = F.col("Sales_Excl_Tax")
    rows = sales.where(s.isNotNull() & ~F.isnan(s))
    per = rows.groupBy("Category_Name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(s, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
    )
    return per.select("Category_Name", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def approx_distinct_per_week(sales: DataFrame) -> DataFrame:
    """Exact lines and approximate distinct stores and products per integer week."""
    return sales.groupBy(week_code("Fiscal_Week").alias("Fiscal_Week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("Store", DISTINCT_RSD).alias("stores"),
        F.approx_count_distinct("Unknown_2", DISTINCT_RSD).alias("products"),
    )


def distinct_counts_approx(sales: DataFrame, columns=None) -> DataFrame:
    """Distinct non-null texts per dimension column, exact for a few thousand values.

    The columns are unpivoted to (column, value), and each gets a sketch of its
    own in one pass.
    """
    columns = list(columns or DIMS)
    long = sales.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns])))
    counts = long.groupBy("column").agg(F.theta_sketch_estimate(F.theta_sketch_agg("v", SKETCH_SIZE)).alias("n_distinct"))
    named = sales.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return named.join(counts, "column", "left").select("column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
