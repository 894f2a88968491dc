"""Token files against the ids of the tokenizers library, and what their Parquet metadata says."""

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfscope.llm.token_files import read_token_files, with_checksum, write_token_files
from shelfscope.storage import new_location

TEXTS = [None, "", " \n", "One text.", "one text.", "über ÜBER <|endoftext|> \U0001f600", " ".join(str(k * k) for k in range(900)), "x" * 900, "it's 12 o'clock\x00!"] * 40


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_read_back(spark, encoding):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    rows = [((7 * k) % len(TEXTS), text, 5, "x") for k, text in enumerate(TEXTS)] + [(None, "no id", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, shard string").repartition(5)
    path = new_location(spark, "tokens-test")
    write_token_files(docs, path, end_id=2, encoding=encoding, row_group_bytes=4096, page_bytes=1024)
    found = {row["doc_id"]: row for row in read_token_files(spark, path).collect()}
    sums = {row["doc_id"]: row["ids_crc32"] for row in with_checksum(read_token_files(spark, path)).collect()}
    assert len(found) == len(rows)
    start = 0
    for id_, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[id_]["ids"], found[id_]["n_tokens"], found[id_]["start"]) == (ids, len(ids), start), id_
        assert sums[id_] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    groups = 0
    for file in glob.glob(f"{path}/tokens/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        groups = max(groups, meta.num_row_groups)
        for group in range(meta.num_row_groups):
            column = next(meta.row_group(group).column(k) for k in range(meta.num_columns) if "ids" in meta.row_group(group).column(k).path_in_schema)
            assert column.has_offset_index
            assert ("DELTA_BINARY_PACKED" if encoding == "delta" else "RLE_DICTIONARY") in str(column.encodings).replace("PLAIN_DICTIONARY", "RLE_DICTIONARY")
    assert groups > 1
    plan = read_token_files(spark, path).where("doc_id = 5").select("n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,5)" in plan and "ids" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_documents(spark):
    path = new_location(spark, "tokens-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, end_id=2)
    assert with_checksum(read_token_files(spark, path)).collect() == []
