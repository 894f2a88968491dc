"""Removing lines that many documents share, batch by batch.

What is known about lines lives in *runs*: tables of line hashes, sorted by
hash, with the number of documents that hold a line and the largest id among
them. A new batch is merged against the runs with an anti join, which leaves out
the lines whose fate the batch can't change, and its remaining lines become a run
of their own. When a level holds ``FAN_IN`` runs, they are compacted into one run
of the next level, so a lookup meets few runs however many batches came before.

Everything is a DataFrame operation on hashes; texts move once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.storage import saved

MIN_CHARS = 20
MIN_DOCS = 3
FAN_IN = 2
BATCHES = 3
BLANKS = " \t\n\x0b\x0c\r"
HASHES = ["_h1", "_h2"]
#: Columns added to documents for a while, named so that they clash with none of theirs.
LINES, DROPPED = "__all_lines__", "__dropped_lines__"


def _lines(text_col: str) -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """A line without surrounding ASCII white space, A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, upper, lower))


def _hashed(lines: DataFrame, min_chars: int) -> DataFrame:
    """Lines whose ``_key`` is long enough, with 96 bits of hash in place of it."""
    return lines.where(F.char_length("_key") >= min_chars).select("*", F.xxhash64("_key").alias("_h1"), F.hash("_key").alias("_h2")).drop("_key")


class LineRuns:
    """The levelled runs of all batches added so far."""

    def __init__(self, id_col: str, text_col: str, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, fan_in: int = FAN_IN):
        self.id_col, self.text_col, self.min_chars, self.min_docs, self.fan_in = id_col, text_col, min_chars, min_docs, fan_in
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        return reduce(DataFrame.unionByName, runs).groupBy(*HASHES).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def _write(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(saved(run.sortWithinPartitions(*HASHES), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def add(self, batch: DataFrame) -> None:
        """Adds the lines of a batch of documents. Its ids must be new; batches may come in any order."""
        keys = F.array_distinct(F.transform(_lines(self.text_col), _key))
        lines = _hashed(batch.select(F.col(self.id_col).alias("_id"), F.explode(keys).alias("_key")), self.min_chars)
        run = lines.groupBy(*HASHES).agg(F.count(F.lit(1)).alias("docs"), F.max("_id").alias("last"))
        for known in (known for level in self.levels for known in level):
            # Settled: already in enough documents, the last of which stays the last.
            settled = known.where(F.col("docs") >= self.min_docs).select(*HASHES, F.col("last").alias("_last"))
            same = [run[h] == settled[h] for h in HASHES]
            run = run.join(settled, [*same, settled["_last"] > run["last"]], "left_anti")
        self._write(run, 0)

    def repeated(self) -> DataFrame:
        """(hashes, last) of the lines found in ``min_docs`` documents or more."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("docs") >= self.min_docs).drop("docs")


def drop_repeated_lines(docs: DataFrame, runs: LineRuns) -> DataFrame:
    """``docs`` without the repeated lines of ``runs``, and with ``n_lines`` and ``n_dropped``.

    A repeated line stays in the document with the largest id that holds it.
    """
    id_col, text_col = runs.id_col, runs.text_col
    lines = _hashed(docs.select(F.col(id_col).alias("_id"), F.posexplode(_lines(text_col)).alias("_at", "_line")).select("_id", "_at", _key(F.col("_line")).alias("_key")), runs.min_chars)
    # Written first, so that the join can split a line that very many documents hold.
    dropped = lines.join(saved(runs.repeated(), "repeated-lines"), HASHES).where(F.col("_id") < F.col("last")).groupBy(F.col("_id").alias(id_col)).agg(F.collect_list("_at").alias(DROPPED))
    docs = docs.drop("n_lines", "n_dropped").join(dropped, id_col, "left")
    docs = docs.withColumn(LINES, _lines(text_col)).withColumn("n_lines", F.size(LINES).cast("long"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(LINES) - 1), F.col(DROPPED))
    text = F.when(F.col(DROPPED).isNull(), F.coalesce(text_col, F.lit(""))).otherwise(F.array_join(F.transform(kept, lambda at: F.col(LINES)[at]), "\n"))
    return docs.withColumns({text_col: text, "n_dropped": F.coalesce(F.size(DROPPED), F.lit(0)).cast("long")}).drop(LINES, DROPPED)


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Documents without the lines that ``min_docs`` documents or more share.

    Lines are compared without surrounding white space and without regard to the
    case of A-Z; those under ``min_chars`` characters always stay. Of a shared
    line, the copies in the document with the largest id stay. Null or empty
    texts hold one empty line, and null becomes empty. Ids must be whole numbers,
    unique and not null. All columns are kept, ``n_lines`` (before) and
    ``n_dropped`` are added or replaced.

    Batches are ranges of ids, latest first: most lines of earlier documents are
    then settled already.
    """
    runs = LineRuns(id_col, text_col, min_chars, min_docs)
    low, high = docs.agg(F.min(id_col), F.max(id_col)).first()
    edges = [low + (high - low + 1) * k // batches for k in range(batches + 1)] if low is not None else [0, 1]
    for start, end in reversed(list(zip(edges, edges[1:]))):
        runs.add(docs.where((F.col(id_col) >= start) & (F.col(id_col) < end)))
    return drop_repeated_lines(docs, runs)
