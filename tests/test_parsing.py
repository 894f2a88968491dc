"""Parsing rules for units, weeks and digits on hand-made odd values."""

import math

from pyspark.sql import functions as F

from shelfscope.functions.numbers import digits, num, round2, week_code
from shelfscope.operators.clean import extracted_units


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a):
        return math.isnan(b)
    return a == b


def test_num_reads_decimal_text_only(spark):
    cases = {
        "12.5": 12.5, "Units_7": None, "Na": None, "N/A": None, None: None, "": None,
        "NaN": float("nan"), "inf": float("inf"), "-Inf": float("-inf"), "1_000": None,
        " 5 ": 5.0, "1e3": 1000.0, "1d": 1.0, "0": 0.0, "-0.0": -0.0, "-4": -4.0,
        "12 units": None, "5.": 5.0, ".5": 0.5, "0x10": None, "+7": 7.0,
    }
    got = _one_col(spark, list(cases), num)
    for (text, want), value in zip(cases.items(), got):
        assert _same(value, want), (text, value, want)


def test_extracted_units(spark):
    cases = {
        "Units_12": 12.0, "Units_-3": -3.0, "Units_7_8": 7.0, "x_Units_9": None, "Units_": None,
        "12": 12.0, " 7 ": 7.0, "Na": None, "1_000": None, None: None,
    }
    got = _one_col(spark, list(cases), extracted_units)
    for (text, want), value in zip(cases.items(), got):
        assert _same(value, want), (text, value, want)


def test_week_code(spark):
    cases = {
        "202134": 202134, " 202210": 202210, "202134.0": 0, "2021W34": 0, "FW?": 0, "": 0,
        None: 0, "20213": 20213, "99999999999": 0, "+202101": 202101,
    }
    got = _one_col(spark, list(cases), week_code)
    assert got == list(cases.values())


def test_round_half_away_on_shortest_form(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round2("x")).collect()] == [1.01, 2.68, -1.01, 0.13]


def test_digits(spark):
    cases = {"LQ-0518": 518.0, "P3982396/5": 39823965.0, "GRP 029": 29.0, "abc": None, "": None,
             None: None, "U1_23": 123.0}
    got = _one_col(spark, list(cases), digits)
    assert got == list(cases.values())
