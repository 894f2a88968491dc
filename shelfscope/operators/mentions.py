"""Which options of the catalogue a question names.

An option is named where its text stands in the question, whatever the case of A-Z,
with no letter, digit or underscore directly before or after it. Every word of the
option is then a whole word of the question. So questions and options meet by one
word, the option's longest, and only those that share it are compared in full.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTER = r"[\p{L}\p{N}_]"
OTHER = r"[^\p{L}\p{N}_]"


def _folded(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _pieces(text: Column) -> Column:
    """The words of a text and the characters between them."""
    return F.regexp_extract_all(text, F.lit(f"({LETTER}+|{OTHER})"), F.lit(1))


def _longest(pieces: Column) -> Column:
    """The longest word, the last of several; of a text without words, one of its characters."""
    return F.array_max(F.transform(pieces, lambda piece, i: F.struct(piece.rlike(LETTER).alias("word"), F.length(piece).alias("length"), i.alias("i"), piece.alias("piece"))))["piece"]


def named_options(questions: DataFrame, options: DataFrame) -> DataFrame:
    """(request_id, field, option) for every option (``field``, ``opt``) that a request's ``question`` names.

    Null and empty options are never named, and null questions name none.
    """
    known = options.where(F.length("opt") > 0).select("field", F.col("opt").alias("option")).distinct()
    known = known.withColumn("_option", _folded(F.col("option"))).withColumn("_piece", _longest(_pieces(F.col("_option"))))
    asked = questions.select("request_id", _folded(F.col("question")).alias("_question"))
    asked = asked.select("request_id", "_question", F.explode(F.array_distinct(_pieces(F.col("_question")))).alias("_piece"))
    # Folded text has no E, so nothing in an option can end its quotation.
    whole = F.concat(F.lit(rf"(?<!{LETTER})\Q"), F.col("_option"), F.lit(rf"\E(?!{LETTER})"))
    return asked.join(known, "_piece").where(F.regexp_like("_question", whole)).select("request_id", "field", "option")


def compare_with_filters(named: DataFrame, resolved: DataFrame) -> DataFrame:
    """(request_id, field, option, in_question, in_filters): options that a question names, its repaired ``filters`` hold, or both."""
    held = resolved.select("request_id", F.explode("filters").alias("field", "option")).withColumn("_held", F.lit(True))
    both = named.distinct().withColumn("_named", F.lit(True)).join(held, ["request_id", "field", "option"], "full")
    return both.select("request_id", "field", "option", F.coalesce("_named", F.lit(False)).alias("in_question"), F.coalesce("_held", F.lit(False)).alias("in_filters"))
