"""Lines repeated across documents, found with an index of line hashes in levelled sorted runs.

Every delivery of documents adds one sorted run: a row per line hash with the number of
documents that hold the line and the newest of them. ``FANOUT`` runs of a level are merged
into one of the next, so that a delivery costs in proportion to itself and a look-up reads
few runs. Lines that are repeated often enough then leave all documents but the newest: the
documents' lines are merge-joined with the runs, and those without a match stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.work import saved, texts_of
from eventide.shipping import ship_with_tasks

FANOUT = 4
WHITE = " \t\n\x0b\x0c\r"
RUN = ["line", "n_docs", "newest"]


def line_key(line: str, min_chars: int) -> bytes | None:
    """Hash of a line without surrounding white space and with A-Z in lower case; None if it is short."""
    stripped = line.strip(WHITE)
    if len(stripped) < min_chars:
        return None
    return hashlib.blake2b(stripped.encode().lower(), digest_size=16).digest()


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Distinct hashed lines of each document: ``doc_id, line``. ``docs`` has ``doc_id`` and ``text``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {line_key(line, min_chars) for line in (text or "").split("\n")} - {None}
                ids.extend([doc_id] * len(found))
                lines.extend(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], ["doc_id", "line"])

    return docs.select("doc_id", "text").mapInArrow(keys, "doc_id bigint, line binary")


class LineIndex:
    """Line hashes of all documents seen, in levels of sorted runs."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def add(self, keys: DataFrame) -> None:
        """Add a delivery's ``doc_id, line`` rows as a run of its own, and compact full levels."""
        run = keys.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("newest"))
        self._put(run, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(run.select(*RUN).sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == FANOUT:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._put(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("newest").alias("newest"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines that at least ``min_docs`` documents hold: ``line, newest``."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n_docs") >= min_docs).select("line", "newest")


def _without_lines(min_chars: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines = (text or "").split("\n")
                gone = set(dropped or ())
                left = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
                texts.append("\n".join(left))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"],
            )

    return kept


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, deliveries: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_dropped, text``, the text without repeated lines.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold stays only in
    the one with the largest id. ``n_lines`` counts the lines before. A null or empty text is
    one empty line. Documents are indexed in ``deliveries`` of rising ids; their number does
    not change the result. Rows without an id are left out, other columns of ``docs`` are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    low, high = texts.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = ((high or 0) - (low or 0)) // deliveries + 1
    delivery = F.floor((F.col("doc_id") - F.lit(low or 0)) / F.lit(width)).cast("int")
    keys = saved(line_keys(texts, min_chars).withColumn("delivery", delivery), "line-keys")

    index = LineIndex()
    for k in range(deliveries):
        index.add(keys.where(F.col("delivery") == k).drop("delivery"))
    repeated = saved(index.repeated(min_docs), "repeated-lines")

    dropped = (
        keys.join(repeated, "line").where("doc_id < newest").groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    )
    return texts.join(dropped, "doc_id", "left").mapInArrow(
        _without_lines(min_chars), "doc_id bigint, n_lines bigint, n_dropped bigint, text string"
    )


ship_with_tasks(__name__)
