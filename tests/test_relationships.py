"""Relationship discovery against brute-force Python on small hand-built lines."""

from collections import defaultdict

from helpers import sales_rows
from shelfscope.operators import relate
from shelfscope.operators.graph import code_components


def _rows():
    pairs = [("a", "X1", "G1"), ("a", "X2", "G1"), ("b", "X2", "G1"), ("c", "X3", "G2"),
             ("d", None, "G2"), (None, "X4", "G3"), ("e", "X5", None), ("e", "X5", "G3"), ("f", "X9 ", "G3"),
             ("g", "X6", "G4"), ("h", "X6", "G4"), ("h", "X7", "G4"), ("i", "X8", "G5")]
    return [{"Unknown_1": a, "Unknown_2": b, "Unknown_3": c} for a, b, c in pairs] * 2


def test_components_match_union_find(spark):
    df = sales_rows(spark, _rows())
    got = {(r["column"], r["value"]): (r["component"], r["size"]) for r in code_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for r in _rows():
        if r["Unknown_1"] is not None and r["Unknown_2"] is not None:
            parent[find(("Unknown_1", r["Unknown_1"]))] = find(("Unknown_2", r["Unknown_2"]))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        label = min(v for c, v in members if c == "Unknown_2")
        for m in members:
            want[m] = (label, len(members))
    assert got == want


def test_hierarchy_matches_brute_force(spark):
    df = sales_rows(spark, _rows())
    cols = ["Unknown_1", "Unknown_2", "Unknown_3"]
    got = {(r["parent"], r["child"]): r for r in relate.dimension_hierarchy(df, cols).collect()}
    for p in cols:
        for c in cols:
            if p == c:
                continue
            kids = defaultdict(set)
            for r in _rows():
                if r[p] is not None and r[c] is not None:
                    kids[r[p]].add(r[c])
            g = got[(p, c)]
            assert g["n_parents"] == len(kids)
            assert g["max_fanout"] == max(len(v) for v in kids.values())
            assert abs(g["avg_fanout"] - sum(len(v) for v in kids.values()) / len(kids)) < 1e-12
            assert g["is_fd"] == all(len(v) == 1 for v in kids.values())
