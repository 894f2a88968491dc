"""Rare but valid input: odd weeks, nulls in odd places, constant columns, broken characters."""

import math

import pytest
from helpers import sales_rows
from pyspark.sql import functions as F

from shelfscope.functions.similarity import cosine_score
from shelfscope.operators import yoy
from shelfscope.operators.clean import clean_sales, impute_group_mean
from shelfscope.operators.graph import connected_components
from shelfscope.operators.relate import corr_pairs
from shelfscope.operators.resolve import catalogue_coverage
from shelfscope.operators.stats import distinct_counts_approx
from shelfscope.schema import DIMS
from shelfscope.sources.outputs import parse_output_text

FULL = {d: "x" for d in DIMS}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        FULL | {"Fiscal_Week": "202305", "Units_Sold": "2", "Sales_Excl_Tax": 10.0},
        FULL | {"Fiscal_Week": "202205", "Units_Sold": "3", "Sales_Excl_Tax": 4.0},
        FULL | {"Fiscal_Week": "2147483600", "Units_Sold": "1", "Sales_Excl_Tax": 7.0},
    ]
    return clean_sales(sales_rows(spark, rows))


def test_weeks_near_the_largest_number_do_not_overflow(lines):
    assert yoy.yoy_totals(lines, 202301, 202326, {}).first()[:2] == (10.0, 4.0)
    assert yoy.yoy_totals_dedupe(lines, 202301, 202326, {}).first()["matched_keys"] == 1
    assert yoy.yoy_by_dimension(lines).first()["change"] == 6.0
    assert yoy.yoy_top_movers(lines).count() == 2
    assert {r["Fiscal_Week"]: r["sales_last_year"] for r in yoy.weekly_sales_series(lines).collect()}[202305] == 4.0
    assert yoy.store_week_sales(lines).count() == 3


def test_latest_year_rows_and_totals_agree(lines):
    rows = yoy.yoy_latest_year_rows(lines).collect()
    assert [(r["Fiscal_Week"], r["Sales_Current_Year"], r["Sales_Previous_Year"]) for r in rows] == [(202305, 10.0, 4.0)]
    both = yoy.with_totals(yoy.yoy_compare(lines, 202301, 202326, {}), yoy.yoy_totals(lines, 202301, 202326, {})).first()
    assert (both["Total_Sales_This_Year"], both["Total_Sales_Last_Year"]) == (10.0, 4.0)


def test_correlation_of_a_constant_column_is_null(spark):
    rows = sales_rows(spark, [{"Unknown_1": "A1", "Unknown_2": "B1", "Unknown_3": "7"}, {"Unknown_1": "A2", "Unknown_2": "B2", "Unknown_3": "7"}])
    found = {(r["left"], r["right"]): r["corr"] for r in corr_pairs(rows).collect()}
    assert found == {("Unknown_1", "Unknown_2"): 1.0, ("Unknown_1", "Unknown_3"): None, ("Unknown_2", "Unknown_3"): None}


def test_half_a_character_pair_is_quarantined():
    assert parse_output_text('{"State": "\\ud83d"}')[0] == "not_json"  # made up for the test
    assert parse_output_text('{"State": "\\ud83d\\ude00"}') == (None, ["State"], ["\U0001f600"])


def test_equal_texts_have_cosine_one(spark):
    texts = spark.createDataFrame([("abcd",), ("Store_12",), ("aaaa",)], "t string")
    assert {r[0] for r in texts.select(cosine_score(F.col("t"), F.col("t"))).collect()} == {1.0}


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([(900, 901), (None, 5), (7, None), (950, 950)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain.unionByName(more), "a", "b").collect()}
    assert found == {n: 0 for n in range(301)} | {900: 900, 901: 900}


def test_group_means_skip_lines_without_group(spark):
    rows = sales_rows(spark, [{"Area": "a", "Units_Sold": "2"}, {"Area": "a", "Units_Sold": "5"}, {"Area": "a"}, {"Area": None}, {"Area": "b", "Units_Sold": "-3"}])
    found = sorted((str(r["Area"]), r["Units_Sold"]) for r in impute_group_mean(rows).select("Area", "Units_Sold").collect() if r["Units_Sold"] is not None)
    assert found == [("a", 2.0), ("a", 3.5), ("a", 5.0), ("b", 0.0)]


def test_distinct_counts_are_exact_for_few_values_and_close_for_many(spark):
    rows = spark.range(30_000).select(F.col("id").cast("string").alias("many"), (F.col("id") % 99).cast("string").alias("few"), F.lit(None).cast("string").alias("none"))
    found = {r[0]: r[1] for r in distinct_counts_approx(rows, ["many", "few", "none"]).collect()}
    assert found["few"] == 99 and found["none"] == 0 and math.isclose(found["many"], 30_000, rel_tol=0.1)


def test_catalogue_coverage(spark):
    options = spark.createDataFrame([(1, "State", ["s1", "s2", "s2"]), (2, "Store_Format", ["big"])], "field_pos int, field string, choices array<string>")
    sales = sales_rows(spark, [{"State": "s1", "Area": "a"}, {"State": "s1"}, {"State": "s1 "}])
    found = {tuple(r) for r in catalogue_coverage(options, sales).collect()}
    assert found == {("State", "s1", True, 2), ("State", "s2", True, 0), ("State", "s1 ", False, 1), ("Store_Format", "big", True, 0), ("Area", "a", False, 1)}
