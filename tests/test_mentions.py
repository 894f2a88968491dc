"""Options named in questions, against a search for every option in every question."""

import re

from shelfscope.operators import mentions
from shelfscope.operators import resolve as R
from shelfscope.plans import repair_jobs
from shelfscope.schema import FIELD_OPTIONS_SCHEMA


def names(question, option):
    fold = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    # A word character of Python is a letter, digit or underscore, as here.
    return re.search(rf"(?<!\w){re.escape(fold(option))}(?!\w)", fold(question)) is not None


def test_named_options_match_a_full_search(spark):
    # Made-up questions and options with odd characters.
    options = [("Store", "Store_2"), ("Store", "Store_23"), ("Code", "GRP 200"), ("Code", "P39/5"), ("Code", "a\\E.b"), ("Code", "--"), ("Code", " x "),
               ("City", "Köln"), ("City", "KÖLN"), ("Other", "Store_2"), ("Code", "(200)"), ("Code", "²"), ("Code", ""), ("Code", None), ("Code", "end\\")]
    questions = ["sales of STORE_23?", "store_2, grp 200 or grp  200", "p39/5 and P39/55", "A\\e.B -- x  y", "KöLN köln", "(200)", "", None, "m² ² end\\", "a x b", "---", "Store_2Store_2 Store_2"]
    found = mentions.named_options(spark.createDataFrame(list(enumerate(questions)), "request_id long, question string"), spark.createDataFrame(options, "field string, opt string"))
    wanted = {(k, field, option) for k, question in enumerate(questions) if question for field, option in options if option and names(question, option)}
    assert {tuple(row) for row in found.collect()} == wanted


def test_filters_missed_and_made_up(spark):
    named = spark.createDataFrame([(1, "State", "S_1"), (1, "Store", "T_1"), (2, "State", "S_1")], "request_id long, field string, option string")
    resolved = spark.createDataFrame([(1, {"State": "S_1", "Area": "A_1"}), (2, None), (3, {"State": "S_2"})], "request_id long, filters map<string,string>")
    found = {tuple(row) for row in mentions.compare_with_filters(named, resolved).collect()}
    assert found == {(1, "State", "S_1", True, True), (1, "Store", "T_1", True, False), (1, "Area", "A_1", False, True), (2, "State", "S_1", True, False), (3, "State", "S_2", False, True)}


def test_job_names_what_a_full_search_finds(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = {tuple(row)[:3] for row in repair_jobs.filters_named_in_question(spark, data_dir).where("in_question").collect()}
    questions = [(row["request_id"], row["question"]) for row in repair_jobs.current_outputs(spark, data_dir).collect()]
    options = [(row["field"], row["opt"]) for row in repair_jobs.options_explode(spark, data_dir).collect()]
    tokens = {(field, option): option.lower() for field, option in options if option}
    wanted = {(k, field, option) for k, question in questions for (field, option), text in tokens.items() if text in question.lower() and names(question, option)}
    assert found == wanted and found


def test_review_list(spark):
    catalogue = spark.createDataFrame([(1, "State", ["State_1", "State_2"]), (2, "Store", ["Store_10", "Store_11"]), (3, "Empty", [])], FIELD_OPTIONS_SCHEMA)
    # Made-up filters: right, doubtful, unknown key, without options.
    pairs = [(1, 0, "State", "State_1"), (1, 1, "State", "zz"), (2, 0, "State", "zz"), (2, 1, "State", "zz"), (3, 0, "Stor", "Store_11"), (4, 0, "Empty", "x"), (5, 0, "Store", "11_Store")]
    found = {(row["key"], row["value"]): row for row in R.repair_review_list(catalogue, spark.createDataFrame(pairs, "request_id long, pos int, key string, value string")).collect()}
    assert set(found) == {("State", "zz"), ("Store", "11_Store")}
    assert tuple(found["State", "zz"])[2:] == (2, "State", "State_1", 0.0, 4)
    assert found["Store", "11_Store"]["requests"] == 1
