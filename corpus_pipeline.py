"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps, with the
columns of ``documents``; the last returns where each piece of text is packed.
``run`` writes every stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import jobs
from shelfscope.llm.line_dedup import dedupe_lines
from shelfscope.llm.near_dedup import keep_one_of_each
from shelfscope.storage import saved
from shelfscope.llm.suffix_dedup import remove_repeated_passages
from shelfscope.llm.toxicity import drop_toxic


def _with_new_text(docs: DataFrame, edit: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the texts that ``edit`` gives, and their ``n_chars``.

    ``edit`` sees no other column under its own name, so none can clash with what it adds.
    """
    others = {f"__{k}__": name for k, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    edited = edit(docs.select("doc_id", "text", *(F.col(f"`{name}`").alias(hidden) for hidden, name in others.items())))
    edited = edited.select("doc_id", "text", *(F.col(hidden).alias(name) for hidden, name in others.items()))
    if "n_chars" in docs.columns:
        edited = edited.withColumn("n_chars", F.char_length("text").cast("long"))
    return edited.select(*(f"`{name}`" for name in docs.columns))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that score 0.5 or more for toxicity; null and empty texts stay."""
    return drop_toxic(docs, jobs.toxicity_model(spark, data_dir))


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops long lines that three or more documents hold, but for one of them; null texts become empty."""
    return _with_new_text(docs, dedupe_lines)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates; texts that are null or have no words all stay."""
    return keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds too; null texts become empty.

    A character that a passage begins or ends within goes with it.
    """
    def cut(texts: DataFrame) -> DataFrame:
        return remove_repeated_passages(texts, whole_characters=True).withColumn("text", F.col("kept").cast("string"))

    return _with_new_text(docs, cut)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicates", without_near_duplicates),
    ("suffix dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
