"""Jobs ``(spark, data_dir) -> DataFrame`` that prepare a text corpus.

They read ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet`` in ``data_dir``, and apply one operator each to all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import language, toxicity, warc
from shelfscope.llm.bpe import encode_texts
from shelfscope.llm.filter_audit import failure_counts, lattice_edges, order_steps
from shelfscope.llm.line_dedup import dedupe_lines
from shelfscope.llm.near_dedup import near_duplicate_classes
from shelfscope.llm.packing import pack_pieces, token_pieces
from shelfscope.llm.pivot_search import top_products
from shelfscope.llm.repetition import repetition_rules
from shelfscope.llm.suffix_dedup import remove_repeated_passages
from shelfscope.llm.token_files import read_token_files, with_checksum, write_token_files
from shelfscope.sources.tables import table_path
from shelfscope.storage import new_location


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(folds: int):
    """The part of the documents, from 0, that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How repetitive each document is, and whether it is kept."""
    return repetition_rules(table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all web pages without repeated payloads, and lists what the archive holds."""
    path = new_location(spark, "warc")
    warc.write_archive(table(spark, data_dir, "pages"), path)
    records = warc.resolve_revisits(warc.read_archive(spark, path))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", F.col("refers_to").cast("long")).alias("refers_to"), "intact",
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into training sequences of 2048 tokens."""
    return packed_pieces(table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = table(spark, data_dir, "embeddings").where(sound).select("vec_id", steps.alias("embedding"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier text holds too, in strings of 100 bytes or more."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because other documents hold them too."""
    kept = dedupe_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded text."""
    encoded = encode_texts(table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Chain:
    """Trained on the labelled documents outside fold 0 of 5."""
    return toxicity.fit_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(fold(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score, a verdict and the offending spans for each document."""
    scores = toxicity.score_toxicity(table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.withColumn("held_out", fold(5) == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the documents outside fold 1 of 3."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_language(docs.where(fold(3) != 1))
    return language.identify_language(docs, model).withColumn("held_out", fold(3) == 1)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the files written for training, with their checksum."""
    path = new_location(spark, "tokens")
    write_token_files(table(spark, data_dir, "documents"), path, end_id=2)
    return with_checksum(read_token_files(spark, path)).select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, step by step in every order.

    A: under 200 words. B: fewer than half of the words are different. C: over 2 % capital
    letters. D: a character of code or markup. E: the text of a document with a smaller id.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    conditions = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.char_length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    part = F.coalesce("source", F.lit(""))
    counts = failure_counts(table(spark, data_dir, "documents"), conditions, part, marks, table(spark, data_dir, "labels"))
    return order_steps(lattice_edges(counts, "ABCDE", list(marks)), "ABCDE").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
