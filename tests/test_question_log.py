"""The saved comparison of all weeks, and the answered question log."""

import os
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfscope.operators import yoy
from shelfscope.plans import repair_jobs, yoy_jobs


@pytest.fixture(scope="module")
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")


def test_questions_can_add_up_the_summary(spark, smallest):
    summary = yoy_jobs.save_yoy_summary(spark, smallest)
    clean = yoy_jobs.cleaned(spark, smallest)
    assert summary.agg(F.sum("lines_this_year"), F.sum("lines_last_year")).first() == (clean.count(),) * 2
    for start, end, filters in [(202301, 202326, {"State": "State_3"}), (202201, 202353, {})]:
        rows = summary.where(F.col("Fiscal_Week").between(start, end) & yoy.dimension_filter(summary, filters))
        times = lambda lines: F.when(F.col("pairs") > 0, F.col(lines)).otherwise(1)
        found = rows.agg(F.sum(F.col("sales_this_year") * times("lines_last_year")), F.sum(F.col("sales_last_year") * times("lines_this_year")), F.sum("pairs")).first()
        assert tuple(found) == pytest.approx(tuple(yoy.yoy_totals(clean, start, end, filters).first()))


def test_log_is_answered_with_repaired_filters(spark, smallest):
    found = {r["question_id"]: r for r in repair_jobs.answer_question_log(spark, smallest).collect()}
    own = {r["question_id"]: r for r in yoy_jobs.yoy_question_batch(spark, smallest).collect()}
    repaired = {r["question_id"]: r for r in repair_jobs.resolved_yoy(spark, smallest).collect()}
    assert found.keys() == own.keys()
    assert {k for k, r in found.items() if r["source"] == "service"} == repaired.keys()
    for key, row in found.items():
        totals = row["Sales_This_Year"], row["Sales_Last_Year"]
        if row["source"] == "log":
            assert (row["status"], *totals) == tuple(own[key][1:])
        elif row["status"] == "ok":
            assert totals == pytest.approx(tuple(repaired[key][2:]))
        assert (row["filters"] is None) == (row["status"] != "ok")
