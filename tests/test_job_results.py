"""Whole results of jobs over the tables, against SQL run by DuckDB or plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from helpers import duckdb_over, rows_of, sales_rows
from shelfscope.operators.clean import clean_units_extract
from shelfscope.plans import repair_jobs, sales_jobs, sql_rules, stats_jobs, yoy_jobs
from shelfscope.schema import RAW_COLUMNS

CLEAN = f"WITH {sql_rules.clean_lines_cte().strip()}"
UNITS = sql_rules.num("Units_Sold")
YEAR, WEEK = sql_rules.year("W"), "CAST(W % 100 AS INTEGER)"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rounded(rows):
    """Sums are compared to a thousandth, as their order of addition is free."""
    return rows_of([[round(v, 3) + 0.0 if isinstance(v, float) and math.isfinite(v) else v for v in row] for row in rows])


def assert_equals_sql(found, folder, sql):
    assert rounded(found.collect()) == rounded(duckdb_over(folder).execute(sql).fetchall())


def assert_near_rank(value, values, quantile, error=0.01):
    """``value`` is one of ``values``, with a rank near that of the quantile."""
    target, slack = max(math.ceil(quantile * len(values)), 1), error * len(values)
    assert value in values
    assert sum(v < value for v in values) < target + slack and sum(v <= value for v in values) >= target - slack


def test_quality_report(spark, folder):
    con = duckdb_over(folder)
    count = lambda sql: con.execute(sql).fetchone()[0]
    gate = {(stage, check): n for stage, check, n in con.execute(sales_jobs.QUALITY_GATE_SQL).fetchall()}
    assert dict(map(tuple, sales_jobs.sales_quality_report(spark, folder).collect())) == {
        "rows": count("SELECT count(*) FROM retail_sales_raw"),
        "units_null": count("SELECT count(*) FROM retail_sales_raw WHERE Units_Sold IS NULL"),
        "units_invalid": gate["raw", "invalid"],
        "units_invalid_distinct": count(sales_jobs.DISTINCT_INVALID_UNITS_SQL),
        "clean_non_positive": gate["clean", "non_positive"],
        "clean_invalid": gate["clean", "invalid"],
        "duplicate_key_groups": count(sales_jobs.DUPLICATE_COUNT_SQL)}


def test_profile_and_preview(spark, folder):
    con = duckdb_over(folder)
    nulls = con.execute(f"SELECT count(*), {', '.join(f'count(*) - count({c})' for c in RAW_COLUMNS)} FROM retail_sales_raw").fetchone()
    found = sales_jobs.profile_columns(spark, folder).collect()
    assert sorted((row["pos"], row["column"], row["n_rows"], row["n_null"]) for row in found) == [(k, c, nulls[0], nulls[k]) for k, c in enumerate(RAW_COLUMNS, 1)]
    assert {row["column"]: row["type"] for row in found} == {c: "double" if c == "Sales_Excl_Tax" else "string" for c in RAW_COLUMNS}
    order = ", ".join(f"{c} NULLS FIRST" for c in RAW_COLUMNS)
    wanted = con.execute(f"SELECT {', '.join(RAW_COLUMNS)} FROM retail_sales_raw ORDER BY {order} LIMIT 10").fetchall()
    assert list(map(tuple, sales_jobs.preview_topk(spark, folder).collect())) == wanted


def test_planned_cleaning_by_hand(spark):
    # Made-up unit texts.
    cleaned = {"Units_12": 12.0, "12": 12.0, "-3": 0.0, "Na": 12.0, None: 12.0, "Units_7_8": 7.0, "x_Units_9": 12.0, "12.345": 12.35}
    lines = sales_rows(spark, [{"Store": str(text), "Units_Sold": text} for text in cleaned])
    assert {row["Store"]: row["Units_Sold"] for row in clean_units_extract(lines).collect()} == {str(text): units for text, units in cleaned.items()}


def test_estimates_per_week(spark, folder):
    exact = {row[0]: row[1:] for row in duckdb_over(folder).execute(
        f"SELECT {sql_rules.week('Fiscal_Week')}, count(*), count(DISTINCT Store), count(DISTINCT Unknown_2) FROM retail_sales_raw GROUP BY 1").fetchall()}
    found = {row[0]: row[1:] for row in stats_jobs.approx_distinct_per_week(spark, folder).collect()}
    assert {week: row[0] for week, row in found.items()} == {week: row[0] for week, row in exact.items()}
    for week, row in found.items():
        assert all(abs(n - true) <= 0.05 * true + 1 for n, true in zip(row[1:], exact[week][1:]))


@pytest.mark.parametrize("job,quantiles,sql", [
    (stats_jobs.sales_quantiles_by_category, (0.25, 0.5, 0.75), "SELECT Category_Name, Sales_Excl_Tax FROM retail_sales_raw WHERE NOT isnan(Sales_Excl_Tax)"),
    (repair_jobs.output_latency_quantiles, (0.5, 0.95, 0.99), """
SELECT model_version, (epoch_us(received_at) - epoch_us(asked_at)) / 1e6 FROM (SELECT DISTINCT * FROM genai_filter_outputs WHERE received_at IS NOT NULL)"""),
], ids=["sales", "latency"])
def test_quantiles(spark, folder, job, quantiles, sql):
    groups = defaultdict(list)
    for group, value in duckdb_over(folder).execute(sql).fetchall():
        groups[group].append(value)
    found = {row[0]: row[1:] for row in job(spark, folder).collect()}
    assert {group: row[0] for group, row in found.items()} == {group: len(values) for group, values in groups.items()}
    for group, row in found.items():
        for quantile, value in zip(quantiles, row[1:]):
            assert_near_rank(value, groups[group], quantile)


def test_latest_year(spark, folder):
    same_key = " AND ".join(f"t.{c} = l.{c}" for c in [*sql_rules.DIM_NAMES, "k"])
    assert_equals_sql(yoy_jobs.yoy_latest_year(spark, folder), folder, f"""{CLEAN},
v AS (SELECT *, {YEAR} AS y, W % 100 AS k, max({YEAR}) OVER () AS latest FROM clean WHERE {YEAR} BETWEEN 1000 AND 9999 AND W % 100 BETWEEN 1 AND 53),
j AS (SELECT t.S AS ts, l.S AS ls FROM (SELECT * FROM v WHERE y = latest) t FULL JOIN (SELECT * FROM v WHERE y = latest - 1) l ON {same_key})
SELECT (SELECT max(y) FROM v), (SELECT max(y) - 1 FROM v), round(COALESCE(sum(ts), 0), 2), round(COALESCE(sum(ls), 0), 2) FROM j""")


def test_reworked_comparison(spark, folder):
    assert_equals_sql(yoy_jobs.yoy_unaligned(spark, folder), folder, f"""{CLEAN}
SELECT round(COALESCE(sum(S) FILTER (WHERE W BETWEEN 202301 AND 202326), 0), 2), round(COALESCE(sum(S) FILTER (WHERE W BETWEEN 202201 AND 202226), 0), 2)
FROM clean WHERE State = 'State_3'""")


def test_top_movers(spark, folder):
    one_way = lambda name, order: f"""SELECT '{name}', row_number() OVER (ORDER BY change {order}, Store) AS rank, Store, t, l, change FROM s QUALIFY rank <= 10"""
    assert_equals_sql(yoy_jobs.yoy_top_movers(spark, folder), folder, f"""{CLEAN},
s AS (SELECT Store, COALESCE(sum(S) FILTER (WHERE W BETWEEN 202301 AND 202326), 0) AS t, COALESCE(sum(S) FILTER (WHERE W BETWEEN 202201 AND 202226), 0) AS l, t - l AS change
  FROM clean WHERE Store IS NOT NULL AND (W BETWEEN 202301 AND 202326 OR W BETWEEN 202201 AND 202226) GROUP BY Store)
{one_way('up', 'DESC')} UNION ALL {one_way('down', 'ASC')}""")


def test_relationship_report(spark, folder):
    assert_equals_sql(yoy_jobs.unknown_relationships_report(spark, folder), folder, f"""
SELECT 'corr', "left", "right", corr FROM ({yoy_jobs.CORR_PAIRS_SQL})
UNION ALL SELECT 'distinct', "column", NULL, CAST(n_distinct AS DOUBLE) FROM ({yoy_jobs.DISTINCT_COUNTS_SQL})
UNION ALL SELECT 'avg_fanout', parent, child, avg_fanout FROM ({yoy_jobs.FANOUT_PAIRS_SQL}) WHERE parent < child""")


def test_service_reports(spark, folder):
    """Reports on the service, counted in Python from its requests, pairs and their repairs."""
    positions = {row["field"]: row["field_pos"] for row in repair_jobs.field_options(spark, folder).collect()}
    unknown = repair_jobs.resolve_unknown_keys(spark, folder).collect()
    by_key = defaultdict(list)
    for row in unknown:
        by_key[row["key"]].append(row)
    wanted = set()
    for key, rows in by_key.items():
        fields = Counter(row["inferred_field"] for row in rows)
        wanted.add((key, len(rows), len({row["request_id"] for row in rows}), min(fields, key=lambda f: (-fields[f], positions[f]))))
    assert {tuple(row) for row in repair_jobs.unknown_key_report(spark, folder).collect()} == wanted

    options = {(row["field"], row["opt"]) for row in repair_jobs.options_explode(spark, folder).collect()}
    low = Counter(row["request_id"] for row in [*unknown, *repair_jobs.fuzzy_best_option(spark, folder).collect()] if row["score"] < 0.9)
    pairs = defaultdict(list)
    for row in repair_jobs.pairs(spark, folder).collect():
        pairs[row["request_id"]].append((row["key"], row["value"]))
    totals = defaultdict(lambda: [0] * 6)
    for row in repair_jobs.O.latest_output_per_request(repair_jobs.filter_outputs(spark, folder), "model_version").collect():
        held = pairs[row["request_id"]]
        counts = (1, not held, bool(held) and all(pair in options for pair in held), len(held), sum(key not in positions for key, _ in held), low[row["request_id"]])
        totals[row["model_version"]] = [a + b for a, b in zip(totals[row["model_version"]], counts)]
    assert {row[0]: list(row[1:]) for row in repair_jobs.filter_service_quality(spark, folder).collect()} == totals
