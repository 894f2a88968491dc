"""Missing dimensions filled from the hierarchies, by hand and against plain Python."""

from collections import Counter

from helpers import rows_of, sales_rows
from shelfscope.operators.hierarchy import HIERARCHY, fill_missing_dimensions
from shelfscope.schema import RAW_COLUMNS
from shelfscope.sources.tables import sales_raw


def plain(rows):
    counts = {}
    for parent, children in HIERARCHY:
        for child in children:
            for row in rows:
                if row[parent] is not None and row[child] is not None:
                    counts.setdefault((parent, child, row[parent]), Counter())[row[child]] += 1
    usual = {key: min(values, key=lambda value: (-values[value], value)) for key, values in counts.items()}
    for row in rows:
        for parent, children in HIERARCHY:
            for child in children:
                if row[child] is None:
                    row[child] = usual.get((parent, child, row[parent]))
    return [tuple(row[name] for name in RAW_COLUMNS) for row in rows]


def test_by_hand(spark):
    lines = [
        {"Store": "s1", "Area": "a1", "Chain": "c"}, {"Store": "s1", "Area": "a2", "Chain": "b"}, {"Store": "s1"}, {"Store": None, "Area": None},
        {"Area": "a1", "Region": "r1 "}, {"Region": "r1 ", "State": "t1"}, {"Store": "s1", "State": "other"}, {"Unknown_2": "p", "Supplier": " x"}, {"Unknown_2": "p"},
    ]
    found = fill_missing_dimensions(sales_rows(spark, lines))
    assert found.columns == RAW_COLUMNS
    rows = found.collect()
    filled = [r for r in rows if r["Store"] == "s1" and r["Area"] == "a1" and r["Chain"] == "b"]
    assert len(filled) == 2 and {(r["Region"], r["State"]) for r in filled} == {("r1 ", "t1"), ("r1 ", "other")}
    assert sorted(r["Supplier"] for r in rows if r["Unknown_2"]) == [" x", " x"]
    assert rows_of(rows) == rows_of(plain([{name: line.get(name) for name in RAW_COLUMNS} for line in lines]))


def test_equals_plain_python(spark, sf001):
    raw = sales_raw(spark, sf001)
    assert rows_of(fill_missing_dimensions(raw).collect()) == rows_of(plain([row.asDict() for row in raw.collect()]))
