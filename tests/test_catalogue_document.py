"""The option catalogue from JSON documents, sound and damaged ones, all made up for the test."""

import os

import pytest

from shelfscope.sources.catalogue import catalogue_from_json
from shelfscope.sources.outputs import is_json, parse_output_text


def _load(spark, folder, content):
    path = os.path.join(folder, "options.json")
    with open(path, "wb") as file:
        file.write(content)
    return [tuple(row) for row in catalogue_from_json(spark, path).orderBy("field_pos").collect()]


def test_keeps_everything_in_order(spark, scratch):
    text = '{"State": ["b", "a", null, "a"], " Chain": [], "stäte": ["x\\n\\"y\\""], "State": ["only"], "": [" "]}'
    assert _load(spark, scratch, text.encode()) == [(1, "State", ["only"]), (2, " Chain", []), (3, "stäte", ['x\n"y"']), (4, "", [" "])]


@pytest.mark.parametrize("content, reason", [
    (b"", "empty"), (b" \n", "empty"), (b'{"State": ["a"', "no JSON"), (b"State: a", "no JSON"), (b'["a"]', "no object"), (b"\xff\xfe\xff", "no JSON"),
    (b'{"State": "a"}', "no list of texts"), (b'{"State": [1]}', "no list of texts"), (b'{"State": ["\\ud800"]}', "no JSON"), (b"[" * 200_000, "no JSON"),
])
def test_damaged_documents_give_no_rows_but_a_reason(spark, scratch, caplog, content, reason):
    assert _load(spark, scratch, content) == []
    assert reason in caplog.text


def test_a_missing_document_gives_no_rows(spark, scratch, caplog):
    assert catalogue_from_json(spark, os.path.join(scratch, "none.json")).collect() == []
    assert "missing" in caplog.text


def test_reasons_of_extreme_outputs():
    deep = "[" * 100_000 + "]" * 100_000
    assert parse_output_text('{"State": ' + "9" * 5000 + "}")[0] == "non_string_value"
    assert parse_output_text('{"State": ' + deep + "}")[0] == "non_string_value"
    assert parse_output_text(deep)[0] == "not_object"
    assert parse_output_text(deep[:-1])[0] == "not_json"
    sound = ["1", '"a\\u00e9"', "[]", "{}", ' {"a": [1, {"b": null}], "c": -0.5e3} ', "[[],[true]]"]
    broken = ["", "[1,]", "{,}", '{"a"}', '{"a":}', "[1 2]", "01", "{1:2}", "]", "[}", '"a', "1 2", '{"a":1,}']
    assert [is_json(text) for text in sound + broken] == [True] * len(sound) + [False] * len(broken)
