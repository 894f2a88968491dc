"""The saved sales table: what it holds, what later deliveries change, and what a question reads of it."""

import os
import re

import pytest
from pyspark.sql import functions as F
from shelfscope.storage import release_run, saved


def _line(week, units, sales, store="Store_1"):
    return {"Store": store, "State": "State_1", "Fiscal_Week": week, "Units_Sold": units, "Sales_Excl_Tax": sales}


FIRST = [
    _line("202301", "4", 10.0), _line("202301", "Na", 3.0), _line("202302", "6", 12.5), _line("202302", "6", 12.5),
    _line("FW?", "2", 1.0), _line("202252", "-1", -4.0, store=None), _line("-205", "NaN", 1.0),
]
DELIVERY = [_line("202302", "n/a", 7.0, store="Store_2"), _line("202310", "8", 20.0), _line("202310", "Units_3", 5.0), _line("", "1", 2.0)]


def _files(table):
    return {(r["Year"], r["Week"]): r["f"] for r in table.read().select("Year", "Week", F.input_file_name().alias("f")).distinct().collect()}


def test_released_runs_leave_nothing(spark):
    path = saved(spark.range(3), "numbers").inputFiles()[0].removeprefix("file:")
    assert os.path.exists(path)
    release_run(spark)
    assert not os.path.exists(os.path.dirname(os.path.dirname(path)))
    assert saved(spark.range(3), "numbers").count() == 3
