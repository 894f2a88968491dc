"""Profiling and data-quality counts of the raw sales table.

Every profile is one aggregate pass over the scan (column-pruned), not one
job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import num
from shelfscope.operators.clean import cleaned_units, units_median
from shelfscope.schema import KEYS
from shelfscope.storage import spread


def profile_columns(df: DataFrame) -> DataFrame:
    """(pos, column, type, n_rows, n_null) for every column, in one pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(f.name).isNull()).alias(f"_null_{i}") for i, f in enumerate(fields)
    ]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("pos"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString().lower()).alias("type"),
            F.col("_n").alias("n_rows"),
            F.col(f"_null_{i}").alias("n_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def preview_topk(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` lines under a full ascending, nulls-first ordering of all columns.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps
    its own top n, so no full sort or shuffle of the table happens.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def describe_units(df: DataFrame) -> DataFrame:
    """Typed summary of NUM(Units_Sold): counts, mean, sample stddev, min, max."""
    x = num("Units_Sold")
    staged = df.select(F.col("Units_Sold").alias("_t"), x.alias("_x"))
    finite = F.when(~F.isnan("_x") & (F.abs("_x") != F.lit(float("inf"))), F.col("_x"))
    staged = staged.withColumn("_f", finite)
    return staged.agg(
        F.count("_t").alias("n_text"),
        F.count_if(F.isnan("_x") | (F.abs("_x") == F.lit(float("inf")))).alias("n_non_finite"),
        F.count("_f").alias("n"),
        F.avg("_f").alias("mean"),
        F.stddev_samp("_f").alias("stddev"),
        F.min("_f").alias("min"),
        F.max("_f").alias("max"),
    )


def invalid_units_predicate(x=None):
    x = num("Units_Sold") if x is None else x
    return x.isNull() | (x <= 0)


def invalid_units(df: DataFrame) -> DataFrame:
    """Lines whose Units_Sold is missing, not a number, zero or negative (NaN is valid)."""
    return df.where(invalid_units_predicate())


def distinct_invalid_units(df: DataFrame) -> DataFrame:
    """Number of distinct raw Units_Sold texts among invalid lines, null counted once."""
    bad = invalid_units(df).select("Units_Sold")
    return bad.agg(
        (F.count_distinct("Units_Sold") + F.max(F.col("Units_Sold").isNull().cast("int")))
        .cast("long").alias("n_distinct")
    ).select(F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def quality_gate(df: DataFrame) -> DataFrame:
    """Non-positive and invalid unit counts before ('raw') and after ('clean') cleaning."""
    x = num("Units_Sold")
    u = cleaned_units(x, units_median(df))
    counts = df.select(x.alias("_x"), u.alias("_u")).agg(
        F.count_if(F.col("_x") <= 0).alias("raw_np"),
        F.count_if(F.col("_x").isNull() | (F.col("_x") <= 0)).alias("raw_inv"),
        F.count_if(F.col("_u") <= 0).alias("clean_np"),
        F.count_if(F.col("_u").isNull() | (F.col("_u") <= 0)).alias("clean_inv"),
    )
    rows = F.array(
        F.struct(F.lit("raw").alias("stage"), F.lit("non_positive").alias("check"), F.col("raw_np").alias("n")),
        F.struct(F.lit("raw").alias("stage"), F.lit("invalid").alias("check"), F.col("raw_inv").alias("n")),
        F.struct(F.lit("clean").alias("stage"), F.lit("non_positive").alias("check"), F.col("clean_np").alias("n")),
        F.struct(F.lit("clean").alias("stage"), F.lit("invalid").alias("check"), F.col("clean_inv").alias("n")),
    )
    return counts.select(F.inline(rows))


def duplicate_groups(df: DataFrame, keys=None) -> DataFrame:
    """Groups of lines sharing all key columns (nulls equal), with more than one line."""
    keys = list(keys or KEYS)
    return spread(df.select(*keys), df.count(), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_count(df: DataFrame, keys=None) -> DataFrame:
    return duplicate_groups(df, keys).agg(F.count(F.lit(1)).alias("n"))


def sales_quality_report(df: DataFrame) -> DataFrame:
    """Long (check, n) report of row count, unit problems before/after cleaning, duplicates."""
    x = num("Units_Sold")
    u = cleaned_units(x, units_median(df))
    invalid = x.isNull() | (x <= 0)
    line_counts = df.select(
        F.col("Units_Sold").alias("_t"), x.alias("_x"), u.alias("_u"), invalid.alias("_bad")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_t").isNull()).alias("units_null"),
        F.count_if("_bad").alias("units_invalid"),
        (F.count_distinct(F.when(F.col("_bad"), F.col("_t")))
         + F.coalesce(F.max((F.col("_bad") & F.col("_t").isNull()).cast("int")), F.lit(0))
         ).cast("long").alias("units_invalid_distinct"),
        F.count_if(F.col("_u") <= 0).alias("clean_non_positive"),
        F.count_if(F.col("_u").isNull() | (F.col("_u") <= 0)).alias("clean_invalid"),
    )
    dups = duplicate_count(df)
    checks = ["rows", "units_null", "units_invalid", "units_invalid_distinct",
              "clean_non_positive", "clean_invalid"]
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n")) for c in checks])
    report = line_counts.select(F.inline(rows))
    dup_row = dups.select(F.lit("duplicate_key_groups").alias("check"), F.col("n").cast("long").alias("n"))
    return report.unionByName(dup_row)
