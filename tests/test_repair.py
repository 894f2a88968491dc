"""Output parsing and request repair on small made-up service outputs."""

import datetime as dt

from pyspark.sql import functions as F

from shelfscope.operators import resolve as R
from shelfscope.schema import FIELD_OPTIONS_SCHEMA, FILTER_OUTPUTS_SCHEMA
from shelfscope.sources import outputs as O
from shelfscope.sources.outputs import parse_output_text


def test_parse_reasons():
    assert parse_output_text(None)[0] == "null"
    assert parse_output_text('{"State": "State_1"')[0] == "not_json"
    assert parse_output_text("sure, here you go")[0] == "not_json"
    assert parse_output_text("[1, 2]")[0] == "not_object"
    assert parse_output_text('{"State": 3}')[0] == "non_string_value"
    assert parse_output_text("{}")[0] == "empty"
    assert parse_output_text('```json\n{"a": "1", "a": "2"}\n```') == (None, ["a", "a"], ["1", "2"])
    assert parse_output_text('  {"b": "x", "a": "y"} ') == (None, ["b", "a"], ["x", "y"])


def _catalogue(spark, rows=None):
    rows = rows if rows is not None else [
        (1, "State", ["State_1", "State_2", "State_1"]),
        (2, "Store", ["Store_10", "Store_11", None]),
        (3, "Loyalty_Tier", []),
    ]
    return spark.createDataFrame(rows, FIELD_OPTIONS_SCHEMA)


def _outputs(spark):
    t = dt.datetime(2024, 7, 1)
    # Made-up service outputs for the test (misspelt keys and values on purpose).
    rows = [
        (1, t, t, "m1", "q", '{"State": "St_2", "Stor": "Store_11"}'),
        (1, t, None, "m1", "q", '{"State": "State_1"}'),
        (2, t, t + dt.timedelta(hours=1), "m1", "q", '{"Store": "Store_10", "store": "Store_11"}'),
        (2, t, t, "m1", "q", '{"Store": "Store_99"}'),
        (3, t, t, "m1", "q", "not json"),
        (4, t, t, "m1", "q", '{"Loyalty_Tier": "Gold"}'),
    ]
    return spark.createDataFrame(rows, FILTER_OUTPUTS_SCHEMA)


def test_latest_output_and_resolution(spark):
    current = O.latest_output_per_request(_outputs(spark))
    got = {r["request_id"]: r["output"] for r in current.collect()}
    assert got[1] == '{"State": "St_2", "Stor": "Store_11"}'
    assert got[2] == '{"Store": "Store_10", "store": "Store_11"}'
    parsed = O.parsed_outputs(current)
    pairs = O.filter_pairs(parsed)
    m = R.Matcher(spark, _catalogue(spark))
    res = {r["request_id"]: r for r in R.resolve_requests(m, parsed, pairs).collect()}
    assert res[1]["status"] == "ok" and res[1]["filters"] == {"State": "State_1", "Store": "Store_11"}
    assert res[1]["low_confidence"] == 1
    assert res[2]["filters"] == {"Store": "Store_11"}
    assert res[3]["status"] == "unparsed" and res[3]["filters"] is None
    assert res[4]["status"] == "no_options" and res[4]["filters"] is None
    msgs = {(r["request_id"], r["pos"], r["seq"]): r["message"] for r in R.resolve_messages(m, pairs).collect()}
    assert msgs[(1, 1, 0)] == "Unrecognized key 'Stor' inferred as 'Store'."
    assert msgs[(1, 0, 0)] == "Inferred key value for 'State' as 'State_1' with low confidence (score: 0.60)."
    q = {r["request_id"]: r["reason"] for r in O.quarantine(parsed).collect()}
    assert q == {3: "not_json"}


def test_empty_catalogue_gives_no_options(spark):
    parsed = O.parsed_outputs(O.latest_output_per_request(_outputs(spark)))
    m = R.Matcher(spark, _catalogue(spark, [(1, "State", [])]))
    res = {r["request_id"]: r["status"] for r in R.resolve_requests(m, parsed, O.filter_pairs(parsed)).collect()}
    assert res[1] == "no_options" and res[3] == "unparsed"


def test_unknown_key_ties_take_first_field(spark):
    cat = _catalogue(spark, [(1, "A", ["x_1"]), (2, "B", ["x_1"])])
    pairs = spark.createDataFrame([(1, 0, "zz", "x_1")], "request_id long, pos int, key string, value string")
    m = R.Matcher(spark, cat)
    row = R.resolve_unknown_keys(m, pairs).first()
    assert row["inferred_field"] == "A" and row["score"] == 1.0


def test_similarity_map_agrees_with_pair_scores(spark, sf001):
    from shelfscope.plans import repair_jobs as J
    m = J.matcher(spark, sf001)
    pairs = J.pairs(spark, sf001)
    best = R.similarity_map(m, pairs)
    scored = R.pair_scores(m, pairs)
    top = scored.groupBy("field", "value").agg(F.max("score").alias("top"))
    joined = top.join(best, ["field", "value"])
    assert joined.count() == top.count()
    assert joined.where(F.abs(F.col("top") - F.col("score")) > 1e-12).count() == 0
