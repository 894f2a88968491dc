"""Jobs over the service outputs and the option catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import mentions
from shelfscope.operators import resolve as R
from shelfscope.sources import outputs as O
from shelfscope.sources.catalogue import options_explode as _options_explode
from shelfscope.sources.tables import field_options, filter_outputs, sales_raw
from shelfscope.sources.versioned import write_version
from shelfscope.storage import saved, table_location


def current_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.latest_output_per_request(filter_outputs(spark, data_dir))


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.parsed_outputs(current_outputs(spark, data_dir))


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_pairs(parsed(spark, data_dir))


def matcher(spark: SparkSession, data_dir: str, method: str = R.DEFAULT_METHOD) -> R.Matcher:
    return R.Matcher(spark, field_options(spark, data_dir), method=method)


def latest_output_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_outputs(spark, data_dir)


def stored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current outputs parsed once; those that can't be used go to the quarantine table, which is replaced."""
    found = saved(parsed(spark, data_dir), "parsed_outputs")
    write_version(O.quarantine(found), table_location(spark, "output_quarantine"))
    return found


def parse_filter_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_pairs(stored_outputs(spark, data_dir))


def quarantine_filter_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.quarantine(parsed(spark, data_dir))


def options_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _options_explode(field_options(spark, data_dir))


def _sim(method):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return R.pair_scores(matcher(spark, data_dir, method), pairs(spark, data_dir))
    job.__name__ = f"sim_{method}"
    job.__doc__ = f"Every known-field value scored against each option of its field by {method}."
    return job


sim_levenshtein = _sim("levenshtein")
sim_trigram = _sim("trigram")
sim_cosine = _sim("cosine")
sim_jaro_winkler = _sim("jaro_winkler")


def fuzzy_best_option(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fuzzy_best_option(matcher(spark, data_dir), pairs(spark, data_dir))


def resolve_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resolve_unknown_keys(matcher(spark, data_dir), pairs(spark, data_dir))


def similarity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.similarity_map(matcher(spark, data_dir), pairs(spark, data_dir))


def resolve_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resolve_messages(matcher(spark, data_dir), pairs(spark, data_dir))


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every request and store the result, one row per request, in place of the last one."""
    found = stored_outputs(spark, data_dir)
    resolved = R.resolve_requests(matcher(spark, data_dir), found, O.filter_pairs(found))
    return spark.read.schema(resolved.schema).parquet(write_version(resolved, table_location(spark, "resolved_requests")))


def unknown_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unknown_key_report(matcher(spark, data_dir), pairs(spark, data_dir))


def filter_service_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good the outputs of each model version are, every request counted once."""
    current = O.latest_output_per_request(filter_outputs(spark, data_dir), "model_version")
    found = saved(O.parsed_outputs(current), "parsed_outputs")
    return R.service_quality(matcher(spark, data_dir), current.select("request_id", "model_version"), O.filter_pairs(found))


def repair_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs that a person should review, with the requests they affect."""
    return R.repair_review_list(field_options(spark, data_dir), pairs(spark, data_dir))


def filters_named_in_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options that each request's question names beside those that its repaired filters hold."""
    current = saved(O.latest_output_per_request(filter_outputs(spark, data_dir), "question"), "current_outputs")
    found = saved(O.parsed_outputs(current), "parsed_outputs")
    options = matcher(spark, data_dir)
    resolved = R.resolve_requests(options, found, O.filter_pairs(found))
    return mentions.compare_with_filters(mentions.named_options(current, options.options), resolved)


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options that no line uses, and values of sales lines that are no options."""
    return R.catalogue_coverage(field_options(spark, data_dir), sales_raw(spark, data_dir))


def output_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfscope.operators.stats import latency_quantiles
    return latency_quantiles(filter_outputs(spark, data_dir))


def resolved_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each service question with its repaired filters."""
    from shelfscope.operators.clean import clean_sales
    from shelfscope.operators.questions import resolved_yoy as answer
    from shelfscope.sources.tables import yoy_questions

    resolved = resolve_requests(spark, data_dir)
    return answer(clean_sales(sales_raw(spark, data_dir)), yoy_questions(spark, data_dir), resolved)


def answer_question_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """From service outputs to answers: repair the filters, save the cleaned sales, answer every logged question from them.

    Repaired requests, unusable outputs and answers are stored, each in place of the last ones.
    """
    from shelfscope.operators.questions import answer_log
    from shelfscope.plans.storage_jobs import clean_and_save_sales
    from shelfscope.sources.tables import yoy_questions

    resolved = resolve_requests(spark, data_dir)
    answers = answer_log(clean_and_save_sales(spark, data_dir), yoy_questions(spark, data_dir), resolved)
    return spark.read.schema(answers.schema).parquet(write_version(answers, table_location(spark, "question_log_answers")))


# Reference SQL (DuckDB) for the catalogue and request-selection jobs.
OPTIONS_EXPLODE_SQL = """
SELECT field_pos, field, CAST(min(p) AS INTEGER) AS opt_pos, opt FROM (
  SELECT field_pos, field, unnest(choices) AS opt, generate_subscripts(choices, 1) AS p FROM field_options)
WHERE opt IS NOT NULL GROUP BY field_pos, field, opt"""

LATEST_OUTPUT_PER_REQUEST_SQL = """
SELECT request_id, asked_at, received_at, model_version, question, output FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC NULLS LAST,
    output DESC NULLS LAST, asked_at DESC, model_version DESC, question DESC) AS rn
  FROM genai_filter_outputs) WHERE rn = 1"""
