import pytest
from helpers import sales_rows

from shelfscope import storage
from shelfscope.operators import dedupe, profile, yoy
from shelfscope.operators.clean import clean_sales


@pytest.mark.parametrize("job, rows", [
    (profile.duplicate_groups, 300), (dedupe.exact_duplicate_rows, 300), (dedupe.dedupe_exact_rows, 300),
    (lambda lines: yoy.yoy_summary(clean_sales(lines)), 600),
])
def test_tasks_that_group_lines_grow_in_number_with_the_table(spark, monkeypatch, job, rows):
    monkeypatch.setattr(storage, "TASK_ROWS", 10)
    lines = sales_rows(spark, [{"Store": f"Store_{n}", "Fiscal_Week": "202301", "Sales_Excl_Tax": 1.0} for n in range(300)])
    plan = job(lines)._jdf.queryExecution().executedPlan().toString().split("Subquery")[0]
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and f", {rows // 10}), REPARTITION_BY_NUM" in exchanges[0]


def test_equal_zeros_of_different_signs_are_one_line(spark, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 1)
    lines = sales_rows(spark, [{"Store": "a", "Sales_Excl_Tax": sales} for sales in (0.0, -0.0, float("nan"), float("nan"))] * 20)
    assert dedupe.dedupe_exact_rows(lines).count() == 2
    assert sorted(row["n"] for row in dedupe.exact_duplicate_rows(lines).collect()) == [40, 40]


def test_a_task_groups_few_enough_lines_for_its_memory(spark):
    assert storage.spread(spark.range(1), 2_000_000, "id").rdd.getNumPartitions() == 20
