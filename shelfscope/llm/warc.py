"""Deduplicated web archives (WARC 1.1), written and read by Spark's own text files.

A record carries a payload once. Later records with the same payload are
*revisits*: a header that names the record holding it. Which is which depends on
the payload digests, so only headers (id, digest, size) are shuffled by digest.

Every archive has a random id, which each of its records names in its first
header line. That line can't occur in a payload, so the reader splits the files
there, and Spark commits and retries the files as any other output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED_BYTES = 100
LINE = "\r\n"
INFO = "WARC-Warcinfo-ID: "
HTTP = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def find_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """(id, refers_to) of every page whose payload a page with a smaller id holds too.

    Payloads under ``min_bytes`` bytes are never shared. Null counts as empty.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    headers = pages.where(F.octet_length(payload) >= min_bytes).select(id_col, F.sha2(payload, 256).alias("_digest"))
    originals = headers.groupBy("_digest").agg(F.min(id_col).alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return headers.join(originals, "_digest").where(F.col(id_col) != F.col("refers_to")).select(id_col, "refers_to").distinct()


def _headers(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields]
    return F.concat_ws(LINE, *lines)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", min_bytes: int = MIN_SHARED_BYTES) -> None:
    """Writes a record per page to gzipped WARC files below ``path``.

    Record ids are ``<urn:page:ID>``. Control characters in an address are left
    out, as they would end the header line; a null address gives no such header.
    Ids must be unique and not null. Other columns are not written.
    """
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    revisits = find_revisits(pages, id_col, payload_col, min_bytes)
    payload = F.coalesce(F.col("_payload"), F.lit(""))
    record = lambda id_: F.concat(F.lit("<urn:page:"), id_.cast("string"), F.lit(">"))
    is_response = F.col("refers_to").isNull()
    block = F.when(is_response, F.concat(F.lit(HTTP), payload)).otherwise(F.lit(""))
    common = [("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    head = _headers(
        ("WARC-Type", F.when(is_response, "response").otherwise("revisit")),
        ("WARC-Record-ID", record(F.col(id_col))),
        ("WARC-Target-URI", F.regexp_replace("_uri", r"[\x00-\x1f\x7f]", "")),
        *common,
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2(payload, 256))),
        ("WARC-Profile", F.when(~is_response, PROFILE)),
        ("WARC-Refers-To", record(F.col("refers_to"))),
        ("Content-Type", F.when(is_response, "application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    first = F.lit(f"WARC/1.1{LINE}{INFO}{archive}{LINE}")
    records = (
        pages.select(id_col, F.col(uri_col).alias("_uri"), F.col(payload_col).alias("_payload")).join(revisits, id_col, "left")
        .select(F.concat(first, head, F.lit(LINE * 2), block, F.lit(LINE)).alias("value"))
    )
    about = pages.sparkSession.range(1).select(F.concat(first, _headers(("WARC-Type", "warcinfo"), ("WARC-Record-ID", archive), *common, ("Content-Length", "0")), F.lit(LINE * 3)).alias("value"))
    about.unionByName(records).write.option("lineSep", LINE).option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, uri, digest, refers_to, payload, intact) of what ``write_archive`` wrote.

    ``payload`` is null for revisits. ``intact`` says whether a response's
    payload still has the digest and length that its header states.
    """
    lines = spark.read.option("lineSep", LINE).text(path)
    archive = lines.where(F.col("value").startswith(INFO)).head()["value"]
    whole = spark.read.option("lineSep", f"WARC/1.1{LINE}{archive}{LINE}").text(path).where("value != ''")
    head = F.substring_index("value", LINE * 2, 1)
    parts = whole.select(
        F.str_to_map(head, F.lit(LINE), F.lit(": ")).alias("head"),
        # After the headers and the blank line comes the block, then two line ends.
        F.col("value").substr(F.char_length(head) + 5, F.char_length("value") - F.char_length(head) - 8).alias("block"),
    )
    response = F.col("head")["WARC-Type"] == "response"
    named = lambda field: F.regexp_extract(F.col("head")[field], "^<urn:page:(.*)>$", 1)
    digest = F.substring_index(F.col("head")["WARC-Payload-Digest"], ":", -1)
    return parts.where(F.col("head")["WARC-Type"] != "warcinfo").select(
        named("WARC-Record-ID").alias("record_id"), F.col("head")["WARC-Type"].alias("record_type"),
        F.col("head")["WARC-Target-URI"].alias("uri"), digest.alias("digest"), named("WARC-Refers-To").alias("refers_to"),
        F.when(response, F.expr(f"substr(block, {len(HTTP) + 1})")).alias("payload"),
        F.octet_length("block").alias("_length"), F.col("head")["Content-Length"].cast("long").alias("_stated"),
    ).withColumn("intact", (F.col("_length") == F.col("_stated")) & F.coalesce(F.sha2("payload", 256) == F.col("digest"), F.lit(True))).drop("_length", "_stated")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Gives each record the size and the recomputed digest of its full payload, revisits by way of what they refer to.

    (record_id, record_type, uri, refers_to, payload_bytes, payload_digest, intact);
    a revisit whose response is missing has a null size and digest and isn't intact.
    """
    sized = records.select(
        "record_id", "record_type", "uri", "refers_to", "intact",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
    )
    is_revisit = F.col("record_type") == "revisit"
    held = sized.where(~is_revisit).select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest", F.col("intact").alias("_held")).dropDuplicates(["refers_to"])
    revisits = sized.where(is_revisit).drop("payload_bytes", "payload_digest").join(held, "refers_to", "left")
    revisits = revisits.withColumn("intact", F.col("intact") & F.coalesce("_held", F.lit(False))).drop("_held")
    return sized.where(~is_revisit).unionByName(revisits)
