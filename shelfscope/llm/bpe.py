"""Byte-pair encoding and decoding of whole texts.

Merging keeps a word's symbols in a doubly linked list and the ranks of its
adjacent pairs in a priority queue; an entry whose pair has changed meanwhile
is stale and skipped. A word of n symbols takes O(n log n) steps.

Words don't influence each other, and a corpus repeats most of its words, so each is
worked out once in a block of texts, and a task keeps the ids of short ones. That cache
has a fixed bound.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import struct
import sys
import threading
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shelfscope.llm.text import output_schema, release_unused_memory

CACHED_WORDS, CACHED_BYTES = 250_000, 48
#: What stands between the ids of two chunks; no token has such an id.
BREAK = b"\xff" * 4
#: How long a worker that encodes no more keeps its encoder.
KEPT_SECONDS = 2


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class Merger:
    """Merges the symbols of a word by rank, as the merge list of a tokenizer orders them."""

    def __init__(self, model: dict):
        ids: dict[str, int] = model["vocab"]
        self.characters = {symbol: id_ for symbol, id_ in ids.items() if len(symbol) == 1}
        end = model["end_of_word_suffix"] or ""
        self.last_characters = {symbol: ids[symbol + end] for symbol in self.characters}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {ids[left] << 32 | ids[right]: rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [ids[left + right] for left, right in pairs]

    def ids(self, word: str) -> list[int]:
        """The token ids of ``word``."""
        symbols = [self.characters[x] for x in word[:-1]]
        symbols.append(self.last_characters[word[-1]])
        rank_of, merged, n = self.ranks.get, self.merged, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []  # rank in the upper bits, position of the left symbol in the lower ones
        for at in range(n - 1):
            if (rank := rank_of(symbols[at] << 32 | symbols[at + 1])) is not None:
                queue.append(rank << 32 | at)
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            at, rank = entry & 0xFFFFFFFF, entry >> 32
            right = after[at]
            if right >= n or symbols[at] < 0 or rank_of(symbols[at] << 32 | symbols[right]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[at], symbols[right] = merged[rank], -1
            after[at] = follower = after[right]
            if follower < n:
                before[follower] = at
                if (rank := rank_of(symbols[at] << 32 | symbols[follower])) is not None:
                    heapq.heappush(queue, rank << 32 | at)
            left = before[at]
            if left >= 0 and (rank := rank_of(symbols[left] << 32 | symbols[at])) is not None:
                heapq.heappush(queue, rank << 32 | left)
        return [id_ for id_ in symbols if id_ >= 0]

    def __call__(self, word: str) -> bytes:
        """The same as little-endian unsigned 32-bit integers."""
        ids = self.ids(word)
        return struct.pack(f"<{len(ids)}I", *ids)


class LibraryMerger:
    """The same by the tokenizers library."""

    def __init__(self, library: Tokenizer):
        self.model = library.model

    def __call__(self, word: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)


def _plain_word_ids(merge: Callable[[str], bytes], as_symbols: dict[int, str], word: str) -> bytes:
    """The ids of a lower-case word of ASCII and Latin-1 letters, or ``BREAK`` for a line break."""
    if word == "\n":
        return BREAK
    return merge(word if word.isascii() else word.translate(as_symbols))


class TextEncoder:
    """Encodes texts in blocks, each different chunk of a block once.

    ASCII white space always ends a word, so texts are split there first. Short chunks
    of printable ASCII and Latin-1 letters need no normalising but lower case, and are
    treated together; the library's normaliser and word splitter treat all others.

    The ids of the ``CACHED_WORDS`` words of short chunks that were used last are kept. Chunks
    longer than ``CACHED_BYTES`` are worked out each time, so the cache can't grow beyond some 80 MB.
    """

    PLAIN = "^[!-~À-ÖØ-öø-ÿ]+$"
    #: How the tokenizer splits such chunks into words, once in lower case. A line break stands between two chunks.
    PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\na-zß-öø-ÿ0-9]+|\n")
    #: The settings of a tokenizer for which this holds.
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]

    def __init__(self, definition: str, library: bool = False):
        settings = json.loads(definition)
        steps = [*settings["normalizer"].get("normalizers", ()), *settings["pre_tokenizer"].get("pretokenizers", ())]
        if [step["type"] for step in steps] != self.STEPS or steps[3]["pattern"] != {"Regex": self.WORDS} or settings["decoder"]:
            raise ValueError("this encoder needs a byte-level tokenizer for lower-case words, without a decoder")
        self.library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = self.library.normalizer, self.library.pre_tokenizer
        self.merge = LibraryMerger(self.library) if library else Merger(settings["model"])
        self.special = {token.content: struct.pack("<I", id_) for id_, token in self.library.get_added_tokens_decoder().items()}
        self.special_at = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        letters = [chr(x) for x in (*range(0xDF, 0xF7), *range(0xF8, 0x100))]
        as_symbols = {ord(x): self.splitter.pre_tokenize_str(x)[0][0] for x in letters}
        # without a reference to the encoder, so that its memory goes as soon as it is dropped
        self.word_ids = functools.lru_cache(CACHED_WORDS)(functools.partial(_plain_word_ids, self.merge, as_symbols))

    @functools.cached_property
    def vocabulary(self) -> dict[int, str]:
        return {id_: symbol for symbol, id_ in self.library.get_vocab().items()}

    def words(self, chunk: str) -> list[str]:
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]

    def _plain_ids(self, chunks: pa.Array) -> list[bytes]:
        words = self.PLAIN_WORDS.findall("\n".join(chunks.to_numpy(zero_copy_only=False)).lower())
        return b"".join(map(self.word_ids, words)).split(BREAK) if words else []

    def _other_ids(self, chunk: str) -> bytes:
        parts = self.special_at.split(chunk) if self.special_at else [chunk]
        return b"".join([self.special.get(part) or b"".join(map(self.merge, self.words(part))) for part in parts])

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not len(texts):
            return []
        chunks = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = chunks.flatten().dictionary_encode()
        found = coded.dictionary
        plain = pc.and_(pc.match_substring_regex(found, self.PLAIN), pc.less_equal(pc.binary_length(found), CACHED_BYTES))
        plain = pc.and_not(plain, pc.match_substring(found, "<|"))
        others = map(self._other_ids, found.filter(pc.invert(plain)).to_numpy(zero_copy_only=False))
        ids = pa.array([*self._plain_ids(found.filter(plain)), *others], pa.large_binary())
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        _, ends, data = ids.take(pa.array(place[coded.indices.to_numpy()], pa.int64())).buffers()
        ends, data = np.frombuffer(ends, np.int64)[chunks.offsets.to_numpy()].tolist(), memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in zip(ends[:-1], ends[1:])]

    def encode(self, text: str | None) -> bytes:
        """The same for one text."""
        return self.encode_all(pa.array([text], pa.string()))[0]

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, a space between two."""
        numbers = array("I", ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        return " ".join(map(self.vocabulary.__getitem__, numbers))


@functools.lru_cache(maxsize=2)
def _kept_encoder(definition: str, library: bool) -> TextEncoder:
    release_unused_memory()  # of other work that this process did before
    return TextEncoder(definition, library)


@functools.cache
def _release() -> list[threading.Timer]:
    """The timer that lets go of this process's encoders. Tasks get copies of plain globals, but share what is cached."""
    return []


def _let_go() -> None:
    """Drops the encoders and gives their memory back to the system."""
    _kept_encoder.cache_clear()
    release_unused_memory()


@contextmanager
def encoder(definition: str, library: bool = False) -> Iterator[TextEncoder]:
    """The encoder of a Python worker, kept from task to task.

    A worker outlives the tasks that encode, so the encoder goes when none has
    needed it for ``KEPT_SECONDS``: other work has use for its memory.
    """
    if _release():
        _release().pop().cancel()
    try:
        yield _kept_encoder(definition, library)
    finally:
        _release().append(timer := threading.Timer(KEPT_SECONDS, _let_go))
        timer.daemon = True
        timer.start()


def shared_definition(spark: SparkSession, path: str | None):
    """The tokenizer's definition, a file of fixed size, as a broadcast."""
    return spark.sparkContext.broadcast(tokenizer_definition(path))


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """(id, ids binary, decoded string) of every whole text.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and no
    added special tokens; special tokens written out in a text are encoded as
    such. ``decoded`` concatenates the vocabulary strings of those ids, a space
    between two. Null and empty texts give no ids and an empty string. Other
    columns are not read; repeated rows each give a row.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(definition.value) as codec:
            for batch in batches:
                for at in range(0, max(batch.num_rows, 1), 256):
                    part = batch.slice(at, 256)
                    ids = codec.encode_all(part.column(1))
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())], names=[id_col, "ids", "decoded"])

    return docs.select(id_col, text_col).mapInArrow(run, output_schema([(id_col, kind), ("ids", "binary"), ("decoded", "string")]))
