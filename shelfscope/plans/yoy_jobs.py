"""Year-over-year jobs over the raw sales table, cleaned lazily on the way in.

In production the cleaned table is saved once (``clean_and_save_sales``) and
these operators read it, partitioned by Year and Week, so the week predicates
prune partitions; here the cleaning runs inside the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import questions as Q
from shelfscope.functions.numbers import round2, week_code
from shelfscope.operators import prices, relate, yoy
from shelfscope.operators.clean import clean_sales, extract_units
from shelfscope.sources.tables import sales_raw, yoy_questions
from shelfscope.plans import sql_rules as _S
from shelfscope.sources.versioned import write_version
from shelfscope.storage import table_location

STATE_QUESTION = dict(start=202301, end=202325, filters={"State": "State_3"})
SUBCATEGORY_QUESTION = dict(start=202334, end=202336, filters={"Sub_Category_Name": "Sub_Category_Name_448"})
MULTI_DIM_QUESTION = dict(start=202303, end=202303, filters={
    "Category_Name": "Category_Name_26", "Sales_Channel": "Sales_Channel_1", "State": "State_2",
    "Supplier": "Supplier_1013", "Chain": "Chain_1",
})
EXPLAINED_WEEKS = dict(start=202201, end=202225)
DEFAULT_QUESTION = dict(start=yoy.DEFAULT_START, end=yoy.DEFAULT_END, filters=yoy.DEFAULT_FILTERS)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(sales_raw(spark, data_dir))


def yoy_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level comparison; prints its two totals."""
    print("sales this year and last year:", *yoy_totals(spark, data_dir).drop("matched").first())
    return yoy.yoy_compare(cleaned(spark, data_dir), **DEFAULT_QUESTION)


def yoy_compare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level comparison with both totals on every row."""
    clean = cleaned(spark, data_dir)
    return yoy.with_totals(yoy.yoy_compare(clean, **DEFAULT_QUESTION), yoy.yoy_totals(clean, **DEFAULT_QUESTION))


def yoy_latest_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level comparison of the latest year with the one before; prints its two totals."""
    print("latest year and the year before, with their sales:", *yoy_latest_year(spark, data_dir).first())
    return yoy.yoy_latest_year_rows(cleaned(spark, data_dir))


def yoy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_totals(cleaned(spark, data_dir), **DEFAULT_QUESTION)


def yoy_totals_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_totals_filled(cleaned(spark, data_dir), **DEFAULT_QUESTION)


def yoy_totals_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_totals_dedupe(cleaned(spark, data_dir), **DEFAULT_QUESTION)


def yoy_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_latest_year(cleaned(spark, data_dir), None)


def yoy_unaligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_unaligned(cleaned(spark, data_dir), **DEFAULT_QUESTION)


def yoy_q_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_totals(cleaned(spark, data_dir), **STATE_QUESTION)


def yoy_q_subcat(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_totals(cleaned(spark, data_dir), **SUBCATEGORY_QUESTION)


def yoy_q_multi_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_totals(cleaned(spark, data_dir), **MULTI_DIM_QUESTION)


def yoy_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_by_dimension(cleaned(spark, data_dir), "State", yoy.DEFAULT_START, yoy.DEFAULT_END)


def yoy_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.yoy_top_movers(cleaned(spark, data_dir), yoy.DEFAULT_START, yoy.DEFAULT_END, 10)


def weekly_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.weekly_sales_series(cleaned(spark, data_dir))


def store_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.store_week_sales(cleaned(spark, data_dir))


def yoy_question_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the whole question log and store the answers, one row per question, in place of the last ones."""
    answers = Q.question_batch(cleaned(spark, data_dir), yoy_questions(spark, data_dir))
    return spark.read.schema(answers.schema).parquet(write_version(answers, table_location(spark, "question_answers")))


def save_yoy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the comparison of all weeks per key, in place of the last one, for questions to add up."""
    summary = yoy.yoy_summary(cleaned(spark, data_dir))
    return spark.read.schema(summary.schema).parquet(write_version(summary, table_location(spark, "yoy_summary")))


def check_reworked_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the reworked comparison answers every valid logged question as the row-level one does."""
    return Q.check_reworked(cleaned(spark, data_dir), yoy_questions(spark, data_dir))


def explain_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each category's change in sales comes from volume, prices and the rest."""
    lines = extract_units(sales_raw(spark, data_dir)).withColumns({"Fiscal_Week": week_code("Fiscal_Week"), "Sales_Excl_Tax": round2("Sales_Excl_Tax")})
    return prices.explain_change(lines, **EXPLAINED_WEEKS)


def yoy_question_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.question_reasons(yoy_questions(spark, data_dir))


def extract_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return relate.extract_digits(sales_raw(spark, data_dir))


def corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return relate.corr_pairs(sales_raw(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return relate.distinct_counts(sales_raw(spark, data_dir))


def fanout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return relate.fanout_pairs(sales_raw(spark, data_dir))


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return relate.functional_dependencies(sales_raw(spark, data_dir))


def dimension_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return relate.dimension_hierarchy(sales_raw(spark, data_dir))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return relate.dependency_violations(sales_raw(spark, data_dir))


def unknown_relationships_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return relate.relationship_report(sales_raw(spark, data_dir))


def unknown_code_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfscope.operators.graph import code_components
    from shelfscope.storage import shared_dir
    shared_dir(spark)
    return code_components(sales_raw(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above; the YoY ones use the baseline
# full-outer-join form with filters after the join, so they test the
# pushed-down and join-free plans independently.

YOY_TOTALS_SQL = _S.yoy_totals_sql(202301, 202326, {"State": "State_3"})
YOY_COMPARE_SQL = _S.yoy_compare_sql(202301, 202326, {"State": "State_3"})
YOY_Q_STATE_SQL = _S.yoy_totals_sql(**STATE_QUESTION)
YOY_Q_SUBCAT_SQL = _S.yoy_totals_sql(**SUBCATEGORY_QUESTION)
YOY_Q_MULTI_DIM_SQL = _S.yoy_totals_sql(**MULTI_DIM_QUESTION)
YOY_TOTALS_FILLED_SQL = _S.yoy_join_sql(202301, 202326, {"State": "State_3"}) + f"""
SELECT COALESCE({_S.round2('sum(Sales_This_Year)')}, 0.0) AS Total_Sales_Current_Year,
       COALESCE({_S.round2('sum(Sales_Last_Year)')}, 0.0) AS Total_Sales_Previous_Year FROM j"""

EXTRACT_DIGITS_SQL = f"""
SELECT Unknown_1, Unknown_2, Unknown_3, {_S.digits('Unknown_1')} AS d1, {_S.digits('Unknown_2')} AS d2,
  {_S.digits('Unknown_3')} AS d3 FROM retail_sales_raw"""

CORR_PAIRS_SQL = f"""
WITH d AS (SELECT COALESCE({_S.digits('Unknown_1')}, 0) AS a, COALESCE({_S.digits('Unknown_2')}, 0) AS b,
  COALESCE({_S.digits('Unknown_3')}, 0) AS c FROM retail_sales_raw)
SELECT 'Unknown_1' AS "left", 'Unknown_2' AS "right", corr(a, b) AS corr FROM d
UNION ALL SELECT 'Unknown_1', 'Unknown_3', corr(a, c) FROM d
UNION ALL SELECT 'Unknown_2', 'Unknown_3', corr(b, c) FROM d"""

DISTINCT_COUNTS_SQL = f"""
SELECT 'Unknown_1' AS "column", CAST(count(DISTINCT {_S.digits('Unknown_1')}) AS BIGINT) AS n_distinct FROM retail_sales_raw
UNION ALL SELECT 'Unknown_2', CAST(count(DISTINCT {_S.digits('Unknown_2')}) AS BIGINT) FROM retail_sales_raw
UNION ALL SELECT 'Unknown_3', CAST(count(DISTINCT {_S.digits('Unknown_3')}) AS BIGINT) FROM retail_sales_raw"""

FANOUT_PAIRS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{p}' AS parent, '{c}' AS child, avg(k) AS avg_fanout, CAST(max(k) AS BIGINT) AS max_fanout
FROM (SELECT {p}, count(DISTINCT {c}) AS k FROM retail_sales_raw GROUP BY {p})"""
    for p, c in [("Unknown_1", "Unknown_2"), ("Unknown_1", "Unknown_3"), ("Unknown_2", "Unknown_1"),
                 ("Unknown_2", "Unknown_3"), ("Unknown_3", "Unknown_1"), ("Unknown_3", "Unknown_2")]
)

FUNCTIONAL_DEPENDENCIES_SQL = "WITH s AS (" + "\nUNION ALL ".join(
    f"""SELECT '{p}' AS parent, '{c}' AS child, count(*) AS n_parents, count(*) FILTER (WHERE k > 1) AS n_violating
FROM (SELECT {p}, count(DISTINCT {c}) AS k FROM retail_sales_raw WHERE {p} IS NOT NULL AND {c} IS NOT NULL GROUP BY {p})"""
    for p, c in [("Unknown_1", "Unknown_2"), ("Unknown_1", "Unknown_3"), ("Unknown_2", "Unknown_1"),
                 ("Unknown_2", "Unknown_3"), ("Unknown_3", "Unknown_1"), ("Unknown_3", "Unknown_2")]
) + """)
SELECT a.parent, a.child, a.n_violating = 0 AS is_fd, (a.n_violating = 0 AND b.n_violating = 0) AS is_one_to_one,
  CAST(a.n_parents AS BIGINT) AS n_parents, CAST(a.n_violating AS BIGINT) AS n_violating
FROM s a JOIN s b ON a.parent = b.child AND a.child = b.parent"""

DEPENDENCY_VIOLATIONS_SQL = """
SELECT Unknown_2 AS parent_value, CAST(count(DISTINCT Supplier) AS BIGINT) AS n_children,
  list_sort(list(DISTINCT Supplier)) AS children, CAST(count(*) AS BIGINT) AS n_lines
FROM retail_sales_raw WHERE Unknown_2 IS NOT NULL AND Supplier IS NOT NULL
GROUP BY Unknown_2 HAVING count(DISTINCT Supplier) >= 2"""

WEEKLY_SALES_SERIES_SQL = f"""WITH {_S.clean_lines_cte().strip()},
wk AS (SELECT W AS Fiscal_Week, CAST(count(*) AS BIGINT) AS lines, sum(S) AS sales, sum(U) AS units FROM clean GROUP BY W)
SELECT a.Fiscal_Week, a.lines, a.sales, a.units, b.sales AS sales_last_year
FROM wk a LEFT JOIN wk b ON b.Fiscal_Week = a.Fiscal_Week - 100"""

STORE_WEEK_SALES_SQL = f"""WITH {_S.clean_lines_cte().strip()},
sw AS (SELECT Store, W AS Fiscal_Week, CAST(count(*) AS BIGINT) AS lines, sum(S) AS sales FROM clean GROUP BY Store, W)
SELECT a.Store, a.Fiscal_Week, a.lines, a.sales, b.sales AS sales_last_year
FROM sw a LEFT JOIN sw b ON b.Store IS NOT DISTINCT FROM a.Store AND b.Fiscal_Week = a.Fiscal_Week - 100"""

YOY_BY_DIMENSION_SQL = f"""WITH {_S.clean_lines_cte().strip()},
s AS (SELECT State AS dim_value,
  COALESCE(sum(S) FILTER (WHERE W BETWEEN 202301 AND 202326), 0.0) AS sales_this_year,
  COALESCE(sum(S) FILTER (WHERE W + 100 BETWEEN 202301 AND 202326), 0.0) AS sales_last_year
  FROM clean WHERE W BETWEEN 202301 AND 202326 OR W + 100 BETWEEN 202301 AND 202326 GROUP BY State)
SELECT dim_value, sales_this_year, sales_last_year, sales_this_year - sales_last_year AS change,
  CASE WHEN sales_last_year <> 0 THEN (sales_this_year - sales_last_year) / sales_last_year END AS change_pct FROM s"""

EXPLAIN_YOY_CHANGE_SQL = f"""
WITH l AS (SELECT Category_Name AS c, Unknown_2 AS p, {_S.week('Fiscal_Week')} AS w, {_S.round2('Sales_Excl_Tax')} AS s,
  {_S.extracted_units('Units_Sold')} AS u FROM retail_sales_raw),
sides AS (
  SELECT c, p, s, u, 1 AS y FROM l WHERE w BETWEEN 202201 AND 202225
  UNION ALL SELECT c, p, s, u, 0 FROM l WHERE CAST(w AS BIGINT) + 100 BETWEEN 202201 AND 202225),
used AS (
  SELECT c, p, sum(s) FILTER (WHERE y = 1) AS s1, sum(u) FILTER (WHERE y = 1) AS q1,
    sum(s) FILTER (WHERE y = 0) AS s0, sum(u) FILTER (WHERE y = 0) AS q0
  FROM sides WHERE p IS NOT NULL AND s IS NOT NULL AND isfinite(u) GROUP BY c, p HAVING q1 > 0 AND q0 > 0),
effects AS (SELECT c, sum((q1 - q0) * s0 / q0) AS volume, sum(s1 - q1 * s0 / q0) AS price FROM used GROUP BY c),
totals AS (SELECT c, COALESCE(sum(s) FILTER (WHERE y = 1), 0) AS t, COALESCE(sum(s) FILTER (WHERE y = 0), 0) AS l FROM sides GROUP BY c)
SELECT t.c AS Category_Name, t.t AS sales_this_year, t.l AS sales_last_year, COALESCE(volume, 0) AS volume_effect,
  COALESCE(price, 0) AS price_effect, t.t - t.l - COALESCE(volume, 0) - COALESCE(price, 0) AS other_effect
FROM totals t LEFT JOIN effects e ON t.c IS NOT DISTINCT FROM e.c"""

#: Totals of the reworked comparison, for every question it is asked.
REWORKED_ANSWERS_SQL = f"""
WITH l AS (SELECT {_S.KEY_LIST}, {_S.week('Fiscal_Week')} AS w, {_S.round2('Sales_Excl_Tax')} AS s FROM retail_sales_raw),
q AS (SELECT question_id, start_week // 100 AS y, start_week % 100 AS first, COALESCE(end_week, start_week) % 100 AS last,
  COALESCE(filters, []) AS f FROM yoy_questions),
kept AS (SELECT question_id, y, trunc(w / 100) AS line_year, s FROM q JOIN l ON w % 100 BETWEEN first AND last AND trunc(w / 100) IN (y, y - 1)
  WHERE {' AND '.join(f"len(list_filter(f, lambda e: e.dim = '{d}' AND {d} IS DISTINCT FROM e.value)) = 0" for d in _S.DIM_NAMES)})
SELECT question_id, round(COALESCE(sum(s) FILTER (WHERE line_year = y), 0), 2) AS this_year,
  round(COALESCE(sum(s) FILTER (WHERE line_year = y - 1), 0), 2) AS last_year FROM q LEFT JOIN kept USING (question_id, y) GROUP BY question_id"""

YOY_QUESTION_VALIDATION_SQL = f"""
WITH q AS (SELECT question_id, start_week, end_week, COALESCE(filters, []) AS f FROM yoy_questions),
r AS (
  SELECT question_id, 'end_null' AS reason FROM q WHERE end_week IS NULL
  UNION ALL SELECT question_id, 'start_week_invalid' FROM q WHERE NOT (start_week % 100 BETWEEN 1 AND 53)
  UNION ALL SELECT question_id, 'end_week_invalid' FROM q WHERE end_week IS NOT NULL AND NOT (end_week % 100 BETWEEN 1 AND 53)
  UNION ALL SELECT question_id, 'end_before_start' FROM q WHERE end_week < start_week
  UNION ALL SELECT question_id, 'unknown_dimension' FROM q
    WHERE len(list_filter(f, lambda e: e.dim IS NULL OR NOT list_contains({[*_S.DIM_NAMES]!r}, e.dim))) > 0
  UNION ALL SELECT question_id, 'null_value' FROM q WHERE len(list_filter(f, lambda e: e.value IS NULL)) > 0
  UNION ALL SELECT question_id, 'repeated_dimension' FROM q
    WHERE len(list_transform(f, lambda e: e.dim)) > len(list_distinct(list_transform(f, lambda e: e.dim)))
)
SELECT question_id, reason FROM r"""
