"""Token ids of a corpus in Parquet files, made for reading a part of them.

A row holds a document's ids as a list column, and the files are sorted by document
id. Row groups and pages have a fixed size in bytes, and Parquet keeps the smallest and
largest id of each page. So a reader that wants some documents, or lengths without ids,
skips all other pages. Ids are dictionary-encoded, in as few bits as the tokens of a row
group need, or delta-encoded, which suits ids without many repeats.

Each file says where its own documents start. A small index beside the files holds their
totals, from which readers work out where a document starts in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.bpe import encoder, shared_definition
from shelfscope.llm.text import output_schema

ROW_GROUP_BYTES, PAGE_BYTES = 64 << 20, 256 << 10
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}


def write_token_files(
    docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
    encoding: str = "dictionary", row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES,
) -> None:
    """Encodes every whole text and writes its ids, followed by ``end_id``, below ``path``.

    ``path`` must not exist yet. ``path/tokens`` gets the columns of ``id_col``, ``ids``,
    ``n_tokens``, and the place of a document: ``shard`` and ``start_in_shard``.
    ``path/shards`` gets the first token of each shard in the corpus. Documents go by id,
    null ids first, and those of one id by a hash of their text. Null and empty texts
    give ``end_id`` alone. Other columns are not read.
    """
    spark = docs.sparkSession
    definition = shared_definition(spark, tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = [(id_col, kind), ("ids", "array<int>"), ("n_tokens", "int"), ("shard", "int"), ("start_in_shard", "long")]
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        with encoder(definition.value, library=True) as codec:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    ids = [x + end for x in codec.encode_all(part.column(1))]
                    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), tokens, pa.array(np.diff(ends), pa.int32()), pa.array(np.full(len(ids), shard), pa.int32()), pa.array(start + ends[:-1], pa.int64())],
                        names=[name for name, _ in schema])
                    start += int(ends[-1])

    ordered = docs.select(id_col, text_col).orderBy(id_col, F.xxhash64(text_col))
    options = {"parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes, **ENCODINGS[encoding]}
    ordered.mapInArrow(run, output_schema(schema)).write.options(**options).parquet(f"{path}/tokens")
    shards = spark.read.parquet(f"{path}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, ids, n_tokens, start) of every document; ``start`` counts the tokens before it.

    Only the columns and, after a filter on the id, only the pages in use are read.
    """
    tokens, shards = spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/shards")
    placed = tokens.join(shards, "shard").withColumn("start", F.col("shard_start") + F.col("start_in_shard"))
    return placed.drop("shard", "shard_start", "start_in_shard")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Adds ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers, in place of the ids."""
    others = [(f.name, f.dataType.simpleString()) for f in tokens.schema.fields if f.name != "ids"]
    names = [name for name, _ in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[start:end].tobytes()) for start, end in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(sums, pa.int64())], names=[*names, "ids_crc32"])

    return tokens.select(*names, "ids").mapInArrow(run, output_schema([*others, ("ids_crc32", "long")]))
