"""Outputs of the text-to-filter service: choose one per request, parse, quarantine.

Parsing is the one place where per-row Python runs: a JSON object must keep
its members in written order, repeated names included, and each failure must
be named, which Spark's ``from_json`` does not report. The parser is a small
Arrow-batched pandas UDF applied once per request.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_TYPE = T.StructType([
    T.StructField("reason", T.StringType(), True),
    T.StructField("keys", T.ArrayType(T.StringType()), True),
    T.StructField("vals", T.ArrayType(T.StringType()), True),
])

FENCE_OPEN = "```json"
FENCE_CLOSE = "```"


def latest_output_per_request(outputs: DataFrame, *ties: str) -> DataFrame:
    """Each request_id's current output: latest received_at (null earliest), then larger text.

    Rows that still tie go by ``ties``, by default asked_at, model_version and
    question. A max over a struct picks the row in one aggregation with partial
    aggregation before the shuffle; exact repeats collapse on the way.
    """
    ties = dict.fromkeys((*ties, "asked_at", "model_version", "question"))
    order = F.struct("received_at", "output", *ties)
    best = outputs.groupBy("request_id").agg(F.max(order).alias("_b"))
    return best.select(
        "request_id",
        F.col("_b.asked_at").alias("asked_at"),
        F.col("_b.received_at").alias("received_at"),
        F.col("_b.model_version").alias("model_version"),
        F.col("_b.question").alias("question"),
        F.col("_b.output").alias("output"),
    )


class _Members(list):
    """Members of a parsed JSON object, in written order."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


#: A string, another scalar, or a mark of JSON, after white space.
_TOKEN = re.compile(r'[ \t\n\r]*(?:("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)|([\[\]{}:,]))')


def is_json(text: str) -> bool:
    """Whether ``text`` is valid JSON, however deeply it nests."""
    text, at, opened, want = text.rstrip(" \t\n\r"), 0, [], "value"
    while at < len(text):
        found = _TOKEN.match(text, at)
        if not found:
            return False
        string, scalar, mark = found.groups()
        at = found.end()
        if want in ("value", "value or end") and (string or scalar):
            want = "comma"
        elif want in ("value", "value or end") and mark in ("[", "{"):
            opened.append(mark)
            want = "value or end" if mark == "[" else "name or end"
        elif mark and opened and mark == {"[": "]", "{": "}"}[opened[-1]] and want in ("value or end", "name or end", "comma"):
            opened.pop()
            want = "comma"
        elif want in ("name", "name or end") and string:
            want = "colon"
        elif want == "colon" and mark == ":":
            want = "value"
        elif want == "comma" and opened and mark == ",":
            want = "value" if opened[-1] == "[" else "name"
        else:
            return False
    return want == "comma" and not opened


def parse_output_text(text):
    """(reason, keys, values) for one output; reason is None when it is usable."""
    if text is None:
        return ("null", None, None)
    t = text.strip()
    if t.startswith(FENCE_OPEN) and t.endswith(FENCE_CLOSE) and len(t) >= len(FENCE_OPEN) + len(FENCE_CLOSE):
        t = t[len(FENCE_OPEN):len(t) - len(FENCE_CLOSE)].strip()
    try:
        obj = json.loads(t, object_pairs_hook=_Members, parse_constant=_reject_constant, parse_int=lambda digits: 0)
    except ValueError:
        return ("not_json", None, None)
    except RecursionError:  # something nests too deeply for the parser, so not all values are strings
        reason = "not_json" if not is_json(t) else "non_string_value" if t.startswith("{") else "not_object"
        return (reason, None, None)
    if not isinstance(obj, _Members):
        return ("not_object", None, None)
    if any(not isinstance(v, str) for _, v in obj):
        return ("non_string_value", None, None)
    if not obj:
        return ("empty", None, None)
    try:
        "".join(text for member in obj for text in member).encode()
    except UnicodeEncodeError:  # half of an escaped character pair is no text
        return ("not_json", None, None)
    return (None, [k for k, _ in obj], [v for _, v in obj])


@F.pandas_udf(PARSED_TYPE)
def _parse_outputs(texts: pd.Series) -> pd.DataFrame:
    parsed = [parse_output_text(t) for t in texts.tolist()]
    return pd.DataFrame(parsed, columns=["reason", "keys", "vals"])


# Marked non-deterministic only so the optimizer keeps one evaluation per
# row: otherwise a filter on one field of the result is pushed below the
# projection and the parser runs twice.
_parse_once = _parse_outputs.asNondeterministic()


def parsed_outputs(current: DataFrame) -> DataFrame:
    """Current outputs with the parse result: request_id, received_at, output, reason, keys, vals."""
    return current.select(
        "request_id", "received_at", "output", _parse_once(F.col("output")).alias("_p")
    ).select("request_id", "received_at", "output", "_p.reason", "_p.keys", "_p.vals")


def filter_pairs(parsed: DataFrame) -> DataFrame:
    """(request_id, pos, key, value) for every member of every usable output."""
    usable = parsed.where(F.col("reason").isNull())
    return usable.select(
        "request_id", F.posexplode(F.arrays_zip("keys", "vals")).alias("pos", "_kv")
    ).select("request_id", F.col("pos").cast("int"), F.col("_kv.keys").alias("key"), F.col("_kv.vals").alias("value"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """(request_id, reason) for every current output that cannot serve as filters."""
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "reason")
