"""Usual prices, keying slips, and what a change in sales comes from."""

from statistics import median_low

from pyspark.sql import functions as F

from shelfscope.operators import prices


def test_usual_price_is_the_lower_median(spark):
    # Made-up prices: ties, one line only, close and far values, lines without item or price.
    given = {"a": [1.0, 1.001, 1.002, 1.0015], "b": [5.0], "c": [2.0] * 3 + [900.0] * 3, "d": [0.1 * k for k in range(1, 400)], "e": [1e-300, 1e300]}
    rows = [(item, price) for item, values in given.items() for price in values] + [(None, 3.0), ("f", None)]
    found = prices.usual_prices(spark.createDataFrame(rows, "item string, price double"), "item").collect()
    assert {row["item"]: row["usual"] for row in found} == {item: median_low(values) for item, values in given.items()}


def test_slips_are_divided(spark):
    lines = [("p", 2.0, 20.0), ("p", 1.0, 10.5), ("p", 1.0, 1000.0), ("p", -1.0, -1000.0), ("p", 0.0, 5000.0), ("p", None, 1.0), ("p", 3.0, None), ("p", 1.0, 9.0), ("p", 1.0, 11.0),
             (None, 1.0, 1000.0), ("q", 1.0, 1000.0)]
    found = prices.correct_slips(spark.createDataFrame(lines, "Unknown_2 string, units double, Sales_Excl_Tax double")).collect()
    wanted = [(*line[:2], line[2] / 100, True) if k in (2, 3) else (*line, False) for k, line in enumerate(lines)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_effects_add_up(spark):
    lines = [("c", "p", 202201, 2.0, 20.0), ("c", "p", 202101, 1.0, 8.0), ("c", "new", 202202, 1.0, 5.0), ("c", None, 202103, 1.0, 7.0), ("c", "p", 202203, None, 1.0),
             (None, "p", 202201, 1.0, None), ("c", "p", 202301, 9.0, 99.0)]
    found = {row["Category_Name"]: row[1:] for row in prices.explain_change(
        spark.createDataFrame(lines, "Category_Name string, Unknown_2 string, Fiscal_Week int, units double, Sales_Excl_Tax double"), 202201, 202225).collect()}
    # Twice the units at last year's price of 8, then 4 more for the dearer units.
    assert found == {"c": (26.0, 15.0, 8.0, 4.0, -1.0), None: (0.0, 0.0, 0.0, 0.0, 0.0)}


def test_one_frequent_product_is_split(spark):
    """Only prices near the middle are put in order."""
    lines = spark.range(100_000).select(F.lit("p").alias("item"), (F.col("id") + 1).cast("double").alias("price"))
    assert prices.usual_prices(lines, "item").collect()[0]["usual"] == 50_000.0
