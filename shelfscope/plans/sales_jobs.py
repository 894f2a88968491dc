"""Jobs over the raw sales table: profiling, cleaning, duplicates, calendar."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import clean, dedupe, fiscal, hierarchy, prices, profile
from shelfscope.sources.tables import sales_raw
from shelfscope.plans.sql_rules import KEY_LIST, extracted_units as _units, num as _num, week as _week, year as _year

log = logging.getLogger(__name__)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(sales_raw(spark, data_dir))


def preview_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_topk(sales_raw(spark, data_dir), 10)


def describe_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_units(sales_raw(spark, data_dir))


def invalid_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.invalid_units(sales_raw(spark, data_dir))


def distinct_invalid_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_invalid_units(sales_raw(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quality_gate(sales_raw(spark, data_dir))


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what is wrong with the raw table; the null count of every column is logged."""
    log.info("nulls by column: %s", {row["column"]: row["n_null"] for row in profile_columns(spark, data_dir).collect()})
    return profile.sales_quality_report(sales_raw(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_groups(sales_raw(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_count(sales_raw(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.exact_duplicate_rows(sales_raw(spark, data_dir))


def dedupe_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_exact_rows(sales_raw(spark, data_dir))


def fill_missing_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with missing dimensions filled, so that questions filtered on them count every line."""
    return hierarchy.fill_missing_dimensions(sales_raw(spark, data_dir))


def correct_sales_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with values that were keyed 100 times too large corrected and marked."""
    return prices.correct_slips(clean.extract_units(sales_raw(spark, data_dir))).drop("units")


def extract_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.extract_units(sales_raw(spark, data_dir))


def median_units_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfscope.functions.numbers import num
    return clean.median_frame(sales_raw(spark, data_dir), num("Units_Sold"), exact=True)


def median_units_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfscope.functions.numbers import num
    return clean.median_frame(sales_raw(spark, data_dir), num("Units_Sold"), exact=False)


def clean_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_units(sales_raw(spark, data_dir))


def clean_units_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_units_extract(sales_raw(spark, data_dir))


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute_group_mean(sales_raw(spark, data_dir))


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.fiscal_calendar(sales_raw(spark, data_dir))


def invalid_fiscal_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.invalid_fiscal_weeks(sales_raw(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with it.

DUPLICATE_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n FROM (
  SELECT {KEY_LIST}, Fiscal_Week FROM retail_sales_raw GROUP BY ALL HAVING count(*) > 1)"""

DUPLICATE_GROUPS_SQL = f"""
SELECT {KEY_LIST}, Fiscal_Week, CAST(count(*) AS BIGINT) AS n
FROM retail_sales_raw GROUP BY ALL HAVING count(*) > 1"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {KEY_LIST}, Fiscal_Week, Units_Sold, Sales_Excl_Tax, CAST(count(*) AS BIGINT) AS n
FROM retail_sales_raw GROUP BY ALL HAVING count(*) > 1"""

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM retail_sales_raw"

INVALID_UNITS_SQL = f"""
SELECT * FROM retail_sales_raw WHERE {_num('Units_Sold')} IS NULL OR {_num('Units_Sold')} <= 0"""

DISTINCT_INVALID_UNITS_SQL = f"""
SELECT CAST(count(DISTINCT Units_Sold) + max(CASE WHEN Units_Sold IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct
FROM retail_sales_raw WHERE {_num('Units_Sold')} IS NULL OR {_num('Units_Sold')} <= 0"""

CORRECT_SALES_SLIPS_SQL = f"""
WITH l AS (SELECT *, Sales_Excl_Tax / nullif({_units('Units_Sold')}, 0) AS price FROM retail_sales_raw),
usual AS (SELECT Unknown_2 AS product, quantile_disc(price, 0.5) AS usual FROM l
  WHERE price > 0 AND price < 'inf'::DOUBLE AND Unknown_2 IS NOT NULL GROUP BY Unknown_2),
s AS (SELECT *, COALESCE(price > 0 AND price < 'inf'::DOUBLE AND price >= 50 * usual, FALSE) AS slip
  FROM l LEFT JOIN usual ON Unknown_2 = product)
SELECT {KEY_LIST}, Fiscal_Week, Units_Sold,
  CASE WHEN slip THEN Sales_Excl_Tax / 100 ELSE Sales_Excl_Tax END AS Sales_Excl_Tax, slip FROM s"""

MEDIAN_UNITS_EXACT_SQL = f"""
SELECT CAST(quantile_disc(x, 0.5) AS DOUBLE) AS median, CAST(count(x) AS BIGINT) AS n_values
FROM (SELECT {_num('Units_Sold')} AS x FROM retail_sales_raw) WHERE x IS NOT NULL AND NOT isnan(x)"""

FISCAL_CALENDAR_SQL = f"""
SELECT W AS Fiscal_Week, {_year('W')} AS Year, CAST(W % 100 AS INTEGER) AS Week, CAST(count(*) AS BIGINT) AS n
FROM (SELECT {_week('Fiscal_Week')} AS W FROM retail_sales_raw) GROUP BY W"""

INVALID_FISCAL_WEEKS_SQL = f"""
SELECT Fiscal_Week, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT Fiscal_Week, {_week('Fiscal_Week')} AS W,
    regexp_matches(regexp_replace(Fiscal_Week, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$') AS whole
  FROM retail_sales_raw)
WHERE NOT (COALESCE(whole, FALSE) AND W <> 0 AND {_year('W')} BETWEEN 1000 AND 9999 AND W % 100 BETWEEN 1 AND 53)
   OR Fiscal_Week IS NULL
GROUP BY Fiscal_Week"""

DESCRIBE_UNITS_SQL = f"""
SELECT CAST(count(t) AS BIGINT) AS n_text,
  CAST(count(*) FILTER (WHERE isnan(x) OR isinf(x)) AS BIGINT) AS n_non_finite,
  CAST(count(f) AS BIGINT) AS n, avg(f) AS mean, stddev_samp(f) AS stddev, min(f) AS min, max(f) AS max
FROM (SELECT Units_Sold AS t, {_num('Units_Sold')} AS x,
  CASE WHEN NOT isnan({_num('Units_Sold')}) AND NOT isinf({_num('Units_Sold')}) THEN {_num('Units_Sold')} END AS f
  FROM retail_sales_raw)"""

QUALITY_GATE_SQL = f"""
WITH m AS (SELECT quantile_disc(x, 0.5) AS m FROM (SELECT {_num('Units_Sold')} AS x FROM retail_sales_raw)
           WHERE x IS NOT NULL AND NOT isnan(x)),
u AS (SELECT {_num('Units_Sold')} AS x FROM retail_sales_raw),
c AS (SELECT x, CASE WHEN x IS NULL OR isnan(x) THEN (SELECT m FROM m) WHEN x < 0 THEN 0.0
                     WHEN x = 0 THEN (SELECT m FROM m) ELSE x END AS u FROM u)
SELECT 'raw' AS stage, 'non_positive' AS "check", CAST(count(*) FILTER (WHERE x <= 0) AS BIGINT) AS n FROM c
UNION ALL SELECT 'raw', 'invalid', CAST(count(*) FILTER (WHERE x IS NULL OR x <= 0) AS BIGINT) FROM c
UNION ALL SELECT 'clean', 'non_positive', CAST(count(*) FILTER (WHERE u <= 0) AS BIGINT) FROM c
UNION ALL SELECT 'clean', 'invalid', CAST(count(*) FILTER (WHERE u IS NULL OR u <= 0) AS BIGINT) FROM c"""
