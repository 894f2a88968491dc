"""The filter option catalogue: one row per field with its list of valid values."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.storage import saved

log = logging.getLogger(__name__)
NAMES = ["reason", "field_pos", "field", "choices"]
KINDS = [pa.string(), pa.int32(), pa.string(), pa.list_(pa.string())]


def options_explode(catalogue: DataFrame) -> DataFrame:
    """(field_pos, field, opt_pos, opt): one row per field and distinct non-null choice.

    opt_pos is the 1-based position of the choice's first occurrence; fields
    with an empty list give no row.
    """
    exploded = catalogue.select(
        "field_pos", "field", F.posexplode("choices").alias("_p", "opt")
    ).where(F.col("opt").isNotNull())
    return exploded.groupBy("field_pos", "field", "opt").agg(
        (F.min("_p") + 1).cast("int").alias("opt_pos")
    ).select("field_pos", "field", "opt_pos", "opt")


def _read_document(content: bytes) -> tuple[str | None, dict[str, list[str | None]]]:
    """(reason, choices by field): why a document is no catalogue, or None."""
    if not content.strip():
        return "it is empty", {}
    try:
        found = json.loads(content)
        json.dumps(found, ensure_ascii=False).encode()  # half of an escaped character pair is no text
    except (ValueError, RecursionError) as error:
        return f"it is no JSON: {error}", {}
    if not isinstance(found, dict):
        return "it is no object", {}
    for field, choices in found.items():
        if not isinstance(choices, list) or any(choice is not None and not isinstance(choice, str) for choice in choices):
            return f"the choices of {field!r} are no list of texts", {}
    return None, found


def catalogue_from_json(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue (field_pos, field, choices) from a JSON document: an object with a list of choices per field.

    Fields keep their written order, and choices everything, nulls and repeats
    included. A field written twice stays at its first place, with its last choices.
    A document that can't be read gives an empty catalogue, and a warning says why.
    """
    try:
        documents = spark.read.format("binaryFile").load(path).select("content")
    except AnalysisException:
        documents = spark.createDataFrame([], "content binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).to_pylist():
                reason, found = _read_document(content)
                rows = [(None, at, field, choices) for at, (field, choices) in enumerate(found.items(), 1)] or [(reason, None, None, None)]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), KINDS)], names=NAMES)

    read = saved(documents.mapInArrow(run, "reason string, field_pos int, field string, choices array<string>"), "catalogue")
    reasons = [row["reason"] for row in read.where(F.col("reason").isNotNull()).select("reason").collect()]  # one per document
    if reasons or documents.isEmpty():
        log.warning("no option catalogue from %s: %s", path, "; ".join(reasons) or "it is missing or empty")
    return read.where(F.col("field").isNotNull()).select("field_pos", "field", "choices")
