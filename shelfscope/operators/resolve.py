"""Repair of unreliable key/value filter requests against the option catalogue.

A pair whose key is a known field is matched against that field's options; a
pair with an unknown key is matched against every option of every field, and
the field of the best option becomes its key. Scores come from
``functions.similarity``.

Scale. Both sides are Spark tables. The distinct (value, scope) lookups are cut into
parts and the options of a field into blocks, and each part meets each block of its
fields once (``cogroup``). A task scores its values with numpy, skipping options whose
length rules out a better score, and only the best of a block goes on. So no value x
option rows are ever made, no task holds more than one part and one block, and
neither options nor requests pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.similarity import DEFAULT_METHOD, METHODS, Catalogue, score
from shelfscope.sources.catalogue import options_explode
from shelfscope.schema import DIMS
from shelfscope.storage import saved

DEFAULT_THRESHOLD = 0.9
#: Lookups of a part and options of a block, about and at most.
PART_VALUES, BLOCK_OPTIONS = 20_000, 50_000
BEST_SCHEMA = "value string, scope string, field string, field_pos int, best_option string, opt_pos int, score double"
#: Scores are compared to so many places, so that rounding errors don't decide between equal ones.
SCORE_PLACES = 9
BEST_TYPES = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.int32(), pa.float64()]


@dataclass
class Matcher:
    """The option catalogue plus the matching parameters."""

    spark: SparkSession
    catalogue: DataFrame
    method: str = DEFAULT_METHOD
    threshold: float = DEFAULT_THRESHOLD
    fields: list = field(init=False)
    options: DataFrame = field(init=False)

    def __post_init__(self):
        if self.method not in METHODS:
            raise ValueError(f"unknown similarity method {self.method!r}; use one of {METHODS}")
        self.options = options_explode(self.catalogue)
        self.fields = [r["field"] for r in self.catalogue.select("field").collect()]  # names only

    def best_options(self, lookups: DataFrame) -> DataFrame:
        """Best option per (value, searched field) for distinct (value, scope) lookups.

        scope names one field, or is null to search every field; one output
        row per (value, scope, field) with options.
        """
        method = self.method
        asked = saved(lookups.select("value", "scope").distinct(), "lookups")
        parts = max(self.spark.sparkContext.defaultParallelism, asked.count() // PART_VALUES + 1)
        options = saved(self.options.withColumn("block", F.floor((F.col("opt_pos") - 1) / BLOCK_OPTIONS)), "options")
        names = F.when(F.col("scope").isNull(), F.array(*map(F.lit, self.fields)).cast("array<string>")).otherwise(F.array("scope"))
        searched = asked.select("value", "scope", F.explode(names).alias("field"), F.pmod(F.xxhash64("value"), F.lit(parts)).alias("part"))
        searched = searched.join(options.groupBy("field", F.col("block").alias("block")).count().drop("count"), "field")
        copies = options.withColumn("part", F.explode(F.sequence(*(F.lit(x).cast("long") for x in (0, parts - 1)))))

        def best_of_block(values: pa.Table, block: pa.Table) -> pa.Table:
            rows = []
            if values.num_rows and block.num_rows:
                known = Catalogue(*(block[name].to_pylist() for name in ("field_pos", "field", "opt_pos", "opt")))
                asked = values["value"].to_pylist()
                for value, scope, best in zip(asked, values["scope"].to_pylist(), known.best_of_each(asked, method)):
                    rows += [(value, scope, *found) for found in best]
            columns = zip(*rows) if rows else [()] * len(BEST_TYPES)
            return pa.table([pa.array(column, kind) for column, kind in zip(columns, BEST_TYPES)], names=["value", "scope", "field", "field_pos", "best_option", "opt_pos", "score"])

        keys = ["field", "block", "part"]
        # A fixed number of tasks: scoring takes long for the few bytes that adaptive execution would merge tasks by.
        sides = (side.repartition(4 * parts, *keys).groupBy(*keys) for side in (searched, copies))
        found = next(sides).cogroup(next(sides)).applyInArrow(best_of_block, BEST_SCHEMA)
        best = F.max_by(F.struct("field_pos", "best_option", "opt_pos", "score"), F.struct(F.round("score", SCORE_PLACES), -F.col("opt_pos")))
        return found.groupBy("value", "scope", "field").agg(best.alias("best")).select("value", "scope", "field", "best.*")

    def known(self, key_col="key"):
        return F.col(key_col).isin(self.fields) if self.fields else F.lit(False)


def pair_scores(matcher: Matcher, pairs: DataFrame) -> DataFrame:
    """(field, value, opt, score) for every distinct known-field value and each option of it.

    An equi-join of the distinct (field, value) pairs with the catalogue
    options, scored by native expressions or Arrow-batched UDFs.
    """
    values = pairs.where(matcher.known()).select(F.col("key").alias("field"), "value").distinct()
    # Few bytes become very many pairs, so values are dealt out before they meet the options.
    values = values.repartition(4 * matcher.spark.sparkContext.defaultParallelism, "field", "value")
    cand = values.join(matcher.options.select("field", "opt"), "field")
    return cand.select("field", "value", "opt", score(matcher.method, F.col("value"), F.col("opt")).alias("score"))


def similarity_map(matcher: Matcher, pairs: DataFrame) -> DataFrame:
    """Best option of every field for every distinct non-null pair value."""
    lookups = pairs.where(F.col("value").isNotNull()).select("value", F.lit(None).cast("string").alias("scope"))
    best = matcher.best_options(lookups)
    return best.select("value", "field", "field_pos", "best_option", "score")


def _known_best(matcher: Matcher, pairs: DataFrame, best: DataFrame) -> DataFrame:
    known = pairs.where(matcher.known())
    b = best.where(F.col("scope").isNotNull()).select(
        F.col("value").alias("_v"), F.col("scope").alias("_s"), "best_option", "score")
    return known.join(b, (known["value"] == b["_v"]) & (known["key"] == b["_s"])).select(
        "request_id", "pos", "key", "value", "best_option", "score")


def _unknown_best(matcher: Matcher, pairs: DataFrame, best: DataFrame) -> DataFrame:
    unknown = pairs.where(~matcher.known())
    overall = best.where(F.col("scope").isNull()).groupBy("value").agg(
        F.max_by(
            F.struct("field", "best_option", "score", "field_pos"),
            F.struct(F.round("score", SCORE_PLACES), -F.col("field_pos")),
        ).alias("_b")
    ).select(F.col("value").alias("_v"), "_b.*")
    return unknown.join(overall, unknown["value"] == overall["_v"]).select(
        "request_id", "pos", "key", "value", F.col("field").alias("inferred_field"),
        "best_option", "score", "field_pos")


def _lookups(matcher: Matcher, pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "value", F.when(matcher.known(), F.col("key")).otherwise(F.lit(None).cast("string")).alias("scope")
    )


def resolve_pairs(matcher: Matcher, pairs: DataFrame):
    """(known-key matches, unknown-key inferences) sharing one best-option search."""
    best = saved(matcher.best_options(_lookups(matcher, pairs)), "best_options")
    return _known_best(matcher, pairs, best), _unknown_best(matcher, pairs, best)


def repaired_pairs(matcher: Matcher, pairs: DataFrame) -> DataFrame:
    """(request_id, pos, key, value, field, best_option, score) for every pair that maps to an option."""
    known, unknown = resolve_pairs(matcher, pairs)
    return known.withColumn("field", F.col("key")).unionByName(unknown.withColumnRenamed("inferred_field", "field").drop("field_pos"))


def fuzzy_best_option(matcher: Matcher, pairs: DataFrame) -> DataFrame:
    known, _ = resolve_pairs(matcher, pairs.where(matcher.known()))
    return known


def resolve_unknown_keys(matcher: Matcher, pairs: DataFrame) -> DataFrame:
    _, unknown = resolve_pairs(matcher, pairs.where(~matcher.known()))
    return unknown.drop("field_pos")


def resolve_messages(matcher: Matcher, pairs: DataFrame) -> DataFrame:
    """One row per repair message: low-confidence values and unrecognised keys."""
    known, unknown = resolve_pairs(matcher, pairs)
    low = F.col("score") < F.lit(matcher.threshold)
    k_msg = known.where(low).select(
        "request_id", "pos", F.lit(0).alias("seq"),
        F.format_string("Inferred key value for '%s' as '%s' with low confidence (score: %.2f).",
                        "key", "best_option", "score").alias("message"),
    )
    u_key = unknown.select(
        "request_id", "pos", F.lit(0).alias("seq"),
        F.format_string("Unrecognized key '%s' inferred as '%s'.", "key", "inferred_field").alias("message"),
    )
    u_val = unknown.where(low).select(
        "request_id", "pos", F.lit(1).alias("seq"),
        F.format_string("Inferred value for '%s' as '%s' with low confidence (score: %.2f).",
                        "value", "best_option", "score").alias("message"),
    )
    return k_msg.unionByName(u_key).unionByName(u_val)


def resolve_requests(matcher: Matcher, requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per request: status, final field -> option map, low-confidence count.

    ``requests`` holds every request_id; ``pairs`` its usable (request_id,
    pos, key, value) members. When two pairs reach one field the larger pos
    wins.
    """
    mapped = repaired_pairs(matcher, pairs)
    per_field = mapped.groupBy("request_id", "field").agg(F.max_by("best_option", "pos").alias("option"))
    filters = per_field.groupBy("request_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("field", "option")))).alias("filters")
    )
    low = mapped.groupBy("request_id").agg(
        F.count_if(F.col("score") < F.lit(matcher.threshold)).cast("int").alias("low_confidence"))
    n_pairs = pairs.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    status = (
        F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("unparsed"))
        .when(F.col("filters").isNull(), F.lit("no_options"))
        .otherwise(F.lit("ok"))
    )
    out = (
        requests.select("request_id").distinct()
        .join(n_pairs, "request_id", "left")
        .join(filters, "request_id", "left")
        .join(low, "request_id", "left")
    )
    return out.select(
        "request_id", status.alias("status"),
        "filters",
        F.coalesce(F.col("low_confidence"), F.lit(0)).cast("int").alias("low_confidence"),
    )


def unknown_key_report(matcher: Matcher, pairs: DataFrame) -> DataFrame:
    """Per unknown key text: how often, in how many requests, and its usual inferred field."""
    _, unknown = resolve_pairs(matcher, pairs.where(~matcher.known()))
    per_field = unknown.groupBy("key", "inferred_field", "field_pos").agg(F.count(F.lit(1)).alias("_c"))
    top = per_field.groupBy("key").agg(
        F.max_by("inferred_field", F.struct(F.col("_c"), -F.col("field_pos"))).alias("top_field"))
    counts = unknown.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("requests"))
    return counts.join(top, "key").select("key", "n", "requests", "top_field")


def repair_review_list(catalogue: DataFrame, pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Repairs that a person should look at, one row per distinct key and value, with the number of requests they affect.

    Those are the ones that score below ``threshold``, or for which the four
    similarity methods don't all choose the same option.
    """
    spark = pairs.sparkSession
    asked = saved(pairs.groupBy("key", "value").agg(F.count_distinct("request_id").alias("requests")), "asked_pairs")
    once = asked.select(F.lit(0).cast("long").alias("request_id"), F.lit(0).alias("pos"), "key", "value")
    found = reduce(DataFrame.unionByName, (
        repaired_pairs(Matcher(spark, catalogue, method), once).withColumn("method", F.lit(method)) for method in METHODS))
    choice = F.struct("field", "best_option")
    best = found.groupBy("key", "value").agg(
        F.max(F.when(F.col("method") == DEFAULT_METHOD, F.struct("field", F.col("best_option").alias("option"), "score"))).alias("best"), F.collect_list(choice).alias("choices"))
    agreeing = F.size(F.filter("choices", lambda c: (c["field"] == F.col("best.field")) & (c["best_option"] == F.col("best.option"))))
    listed = best.withColumn("methods_agreeing", agreeing).where((F.col("best.score") < threshold) | (F.col("methods_agreeing") < len(METHODS)))
    return asked.join(listed, ["key", "value"]).select("key", "value", "requests", "best.*", "methods_agreeing")


def service_quality(matcher: Matcher, requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per model version: requests, unusable and correct ones, pairs, unknown keys, low-confidence values.

    ``requests`` holds one (request_id, model_version) per request.
    """
    known, unknown = resolve_pairs(matcher, pairs)
    low = known.select("request_id", "score").unionByName(unknown.select("request_id", "score")).groupBy("request_id").agg(
        F.count_if(F.col("score") < matcher.threshold).alias("_low"))
    options = matcher.options.select(F.col("field").alias("key"), F.col("opt").alias("value"), F.lit(True).alias("_right"))
    checked = pairs.join(options, ["key", "value"], "left").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_pairs"), F.count("_right").alias("_right"), F.count_if(~matcher.known()).alias("_unknown"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return requests.join(checked, "request_id", "left").join(low, "request_id", "left").groupBy("model_version").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("_pairs").isNull()).alias("unusable"),
        F.count_if(F.col("_pairs") == F.col("_right")).alias("correct"), total("_pairs").alias("pairs"),
        total("_unknown").alias("unknown_keys"), total("_low").alias("low_confidence"))


def catalogue_coverage(catalogue: DataFrame, sales: DataFrame) -> DataFrame:
    """(field, value, in_catalogue, lines) for every option and every value that a sales line holds."""
    options = options_explode(catalogue).select("field", F.col("opt").alias("value"), F.lit(True).alias("_listed"))
    values = sales.select(F.inline(F.array(*[F.struct(F.lit(d).alias("field"), F.col(d).alias("value")) for d in DIMS])))
    used = values.where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("lines"))
    return options.join(used, ["field", "value"], "full").select(
        "field", "value", F.coalesce("_listed", F.lit(False)).alias("in_catalogue"), F.coalesce("lines", F.lit(0)).alias("lines"))
