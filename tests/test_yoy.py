"""Year-over-year operators against brute-force forms on small hand-built lines."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_over, sales_rows
from shelfscope.operators import yoy
from shelfscope.operators.clean import clean_sales
from shelfscope.plans import yoy_jobs
from shelfscope.schema import DIMS


def _lines(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        r = {d: f"{d}_{rng.randint(0, 1)}" for d in DIMS}
        r["Promotion"] = rng.choice([None, "Promotion_1"])
        r["Store"] = rng.choice(["Store_1", "Store_2", None])
        r["Fiscal_Week"] = rng.choice(["202250", "202251", "202301", "202302", "202350", "202401", "0", "FW?"])
        r["Units_Sold"] = rng.choice(["3", "Na", "-2", "0", None, "7"])
        r["Sales_Excl_Tax"] = rng.choice([10.0, 2.5, None, 1.005])
        rows.append(r)
    rows += rows[:20]
    return rows


def _brute_totals(clean_rows, start, end, filters):
    def ok(r):
        return all(r[k] is not None and r[k] == v for k, v in filters.items())
    t = [r for r in clean_rows if start <= r["Fiscal_Week"] <= end and ok(r)]
    l_ = [r for r in clean_rows if start <= r["Fiscal_Week"] + 100 <= end and ok(r)]

    def key(r, shift):
        vals = tuple(r[d] for d in DIMS) + (r["Fiscal_Week"] + shift,)
        return None if any(v is None for v in vals) else vals
    st = sl = None
    matched = 0
    for a in t:
        partners = [b for b in l_ if key(a, 0) is not None and key(a, 0) == key(b, 100)]
        matched += len(partners)
        if a["Sales_Excl_Tax"] is not None:
            st = (st or 0) + a["Sales_Excl_Tax"] * max(len(partners), 1)
    for b in l_:
        partners = [a for a in t if key(b, 100) is not None and key(a, 0) == key(b, 100)]
        if b["Sales_Excl_Tax"] is not None:
            sl = (sl or 0) + b["Sales_Excl_Tax"] * max(len(partners), 1)
    return st, sl, matched


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_join_free_totals_equal_paired_rows(spark):
    clean = clean_sales(sales_rows(spark, _lines(1)))
    rows = [r.asDict() for r in clean.collect()]
    for start, end, filters in [(202301, 202302, {}), (202250, 202401, {"Chain": "Chain_1"}),
                                (202301, 202350, {"Store": "Store_1"}), (202501, 202502, {})]:
        got = yoy.yoy_totals(clean, start, end, filters).first()
        want = _brute_totals(rows, start, end, filters)
        assert _close(got["Sales_This_Year"], want[0])
        assert _close(got["Sales_Last_Year"], want[1])
        assert got["matched"] == want[2]
        cmp = yoy.yoy_compare(clean, start, end, filters).agg(
            F.sum("Sales_This_Year"), F.sum("Sales_Last_Year")).first()
        assert _close(cmp[0], want[0]) and _close(cmp[1], want[1])


def test_totals_plan_has_no_join(spark):
    clean = clean_sales(sales_rows(spark, _lines(4)))
    plan = yoy.yoy_totals(clean, 202301, 202302, {"Chain": "Chain_1"})._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.replace("BroadcastNestedLoopJoin", "").replace("Subquery", "")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reworked_answers_equal_their_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    found = yoy_jobs.check_reworked_answers(spark, data_dir).collect()
    original = {row["question_id"]: row for row in yoy_jobs.yoy_question_batch(spark, data_dir).where("status = 'ok'").collect()}
    reworked = {row[0]: row[1:] for row in duckdb_over(data_dir).execute(yoy_jobs.REWORKED_ANSWERS_SQL).fetchall()}
    assert sorted(row["question_id"] for row in found) == sorted(original)
    for row in found:
        first = original[row["question_id"]]
        assert (row["Sales_This_Year"], row["Sales_Last_Year"]) == (first["Sales_This_Year"], first["Sales_Last_Year"])
        assert (row["Reworked_This_Year"], row["Reworked_Last_Year"]) == pytest.approx(reworked[row["question_id"]], abs=1e-6)
        assert row["same"] == (row[1:3] == row[3:5])
