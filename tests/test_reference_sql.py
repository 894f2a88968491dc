"""Each job against its reference SQL run by DuckDB over the same tables."""

import pytest

from helpers import duckdb_over, rows_of
from shelfscope.plans import repair_jobs, sales_jobs, yoy_jobs

CASES = [
    (sales_jobs.duplicate_count, sales_jobs.DUPLICATE_COUNT_SQL),
    (sales_jobs.duplicate_groups, sales_jobs.DUPLICATE_GROUPS_SQL),
    (sales_jobs.exact_duplicate_rows, sales_jobs.EXACT_DUPLICATE_ROWS_SQL),
    (sales_jobs.dedupe_exact_rows, sales_jobs.DEDUPE_EXACT_ROWS_SQL),
    (sales_jobs.correct_sales_slips, sales_jobs.CORRECT_SALES_SLIPS_SQL),
    (yoy_jobs.explain_yoy_change, yoy_jobs.EXPLAIN_YOY_CHANGE_SQL),
    (sales_jobs.invalid_units, sales_jobs.INVALID_UNITS_SQL),
    (sales_jobs.distinct_invalid_units, sales_jobs.DISTINCT_INVALID_UNITS_SQL),
    (sales_jobs.median_units_exact, sales_jobs.MEDIAN_UNITS_EXACT_SQL),
    (sales_jobs.fiscal_calendar, sales_jobs.FISCAL_CALENDAR_SQL),
    (sales_jobs.invalid_fiscal_weeks, sales_jobs.INVALID_FISCAL_WEEKS_SQL),
    (sales_jobs.describe_units, sales_jobs.DESCRIBE_UNITS_SQL),
    (sales_jobs.quality_gate, sales_jobs.QUALITY_GATE_SQL),
    (yoy_jobs.yoy_totals, yoy_jobs.YOY_TOTALS_SQL),
    (yoy_jobs.yoy_compare, yoy_jobs.YOY_COMPARE_SQL),
    (yoy_jobs.yoy_totals_filled, yoy_jobs.YOY_TOTALS_FILLED_SQL),
    (yoy_jobs.yoy_q_state, yoy_jobs.YOY_Q_STATE_SQL),
    (yoy_jobs.yoy_q_subcat, yoy_jobs.YOY_Q_SUBCAT_SQL),
    (yoy_jobs.yoy_q_multi_dim, yoy_jobs.YOY_Q_MULTI_DIM_SQL),
    (yoy_jobs.extract_digits, yoy_jobs.EXTRACT_DIGITS_SQL),
    (yoy_jobs.corr_pairs, yoy_jobs.CORR_PAIRS_SQL),
    (yoy_jobs.distinct_counts, yoy_jobs.DISTINCT_COUNTS_SQL),
    (yoy_jobs.fanout_pairs, yoy_jobs.FANOUT_PAIRS_SQL),
    (yoy_jobs.functional_dependencies, yoy_jobs.FUNCTIONAL_DEPENDENCIES_SQL),
    (yoy_jobs.dependency_violations, yoy_jobs.DEPENDENCY_VIOLATIONS_SQL),
    (yoy_jobs.weekly_sales_series, yoy_jobs.WEEKLY_SALES_SERIES_SQL),
    (yoy_jobs.store_week_sales, yoy_jobs.STORE_WEEK_SALES_SQL),
    (yoy_jobs.yoy_by_dimension, yoy_jobs.YOY_BY_DIMENSION_SQL),
    (yoy_jobs.yoy_question_validation, yoy_jobs.YOY_QUESTION_VALIDATION_SQL),
    (repair_jobs.options_explode, repair_jobs.OPTIONS_EXPLODE_SQL),
    (repair_jobs.latest_output_per_request, repair_jobs.LATEST_OUTPUT_PER_REQUEST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    got = rows_of(job(spark, data_dir).collect())
    want = rows_of(duckdb_over(data_dir).execute(sql).fetchall())
    assert got == want
