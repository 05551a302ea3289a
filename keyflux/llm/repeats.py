"""Ranges of documents that repeat earlier text, for windows of words or of bytes.

Repeats are found level by level. First only anchors, short grams chosen inside the
windows, are counted; an anchor that occurs once can be part of no repeat. The others are
extended to whole blocks of neighbouring windows. Where blocks around one anchor differ,
their text alone goes on to the next level, with longer grams, until a gram is a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm import windowhash
from keyflux.llm.tables import written

#: Window starts hashed together as one array; longer texts are hashed in overlapping pieces.
CHUNK = 1 << 16
BLOCK_COLUMNS = "anchor long, block long, doc_id long, piece int, at int, windows int"


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: runs of ``size`` symbols of a text."""

    symbols: Callable[[bytes | None], np.ndarray]
    #: The text of the symbols from one number to another, of which ``symbols`` makes the same symbols.
    cut: Callable[[bytes, list[tuple[int, int]]], list[bytes]]
    size: int
    #: Lengths of the grams of each level but the last, growing; the last level compares whole windows.
    grams: tuple[int, ...]
    #: Whether an earlier start in the same document counts, or only one in an earlier document.
    within: bool

    def place(self) -> Column:
        """Sorts starts from the earliest; starts with equal places are not earlier than each other."""
        if not self.within:
            return F.col("doc_id")
        number = F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("at")
        return number.cast("decimal(38,0)")


def blocks(pieces: DataFrame, windows: Windows, gram: int) -> DataFrame:
    """The blocks of neighbouring windows of all pieces of text (``BLOCK_COLUMNS``)."""

    def rows(held: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
        ids, starts, offsets, symbols = zip(*held, strict=True)
        lengths = np.array([len(part) for part in symbols])
        found = windowhash.anchors(np.concatenate(symbols).astype(np.uint64), lengths, windows.size, gram)
        columns = (found.gram.view(np.int64), found.block.view(np.int64), np.array(ids, np.int64)[found.owner])
        places = (np.array(starts)[found.owner], found.at + np.array(offsets)[found.owner], found.count)
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), *(pa.array(place, pa.int32()) for place in places)],
            ["anchor", "block", "doc_id", "piece", "at", "windows"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc_id, piece, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2), strict=True):
                symbols = windows.symbols(text.as_py())
                for start in range(0, len(symbols) - windows.size + 1, CHUNK):
                    held.append((doc_id, piece, piece + start, symbols[start : start + CHUNK + windows.size - 1]))
                    size += len(held[-1][3])
                    if size >= CHUNK:
                        yield rows(held)
                        held, size = [], 0
        if held:
            yield rows(held)

    return pieces.select("doc_id", "piece", "text").mapInArrow(run, BLOCK_COLUMNS)


def repeated_ranges(docs: DataFrame, windows: Windows) -> DataFrame:
    """``doc_id, ranges`` of the symbols covered by windows that also start earlier.

    ``docs`` has ``doc_id`` (unique) and ``text`` (bytes).
    """
    pieces = docs.select("doc_id", F.lit(0).alias("piece"), "text")
    found = []
    for gram in windows.grams:
        whole, partial = _compare_blocks(blocks(pieces, windows, gram), windows)
        found.append(whole)
        pieces = written(_cut_out(pieces, partial, windows), "pieces")
    found.append(_compare_windows(blocks(pieces, windows, windows.size), windows))
    return reduce(DataFrame.unionAll, found).groupBy("doc_id").agg(F.collect_list(F.struct("at", "end")).alias("ranges"))


def _compare_blocks(found: DataFrame, windows: Windows) -> tuple[DataFrame, DataFrame]:
    """Ranges of the blocks that also stand earlier, and the other blocks that may share some windows."""
    counted = found.groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n")
    )
    # Written, so that the joins below have plain shuffles on both sides, which Spark splits at hot keys.
    shared = written(counted.where("n > 1" if windows.within else "least < most").select("anchor"), "shared")
    extended = written(found.join(shared, "anchor"), "extended")
    first = written(extended.groupBy("block").agg(F.min(windows.place()).alias("first")), "firsts")
    ranked = extended.join(first, "block")
    end = F.col("at") + F.col("windows") - 1 + windows.size
    whole = ranked.where(F.col("first") < windows.place()).select("doc_id", "at", end.alias("end"))
    new = ranked.where(F.col("first") == windows.place()).select("anchor", "block", "doc_id", "piece", "at", "windows")
    mixed = new.groupBy("anchor").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    return whole, new.join(written(mixed.select("anchor"), "mixed"), "anchor")


def _compare_windows(found: DataFrame, windows: Windows) -> DataFrame:
    """Ranges of the single windows that also start earlier."""
    found = found.select("anchor", "doc_id", "at")
    place = windows.place()
    earlier = found.groupBy("anchor").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    repeats = found.join(written(earlier.drop("last"), "earlier"), "anchor").where(F.col("first") < place)
    return repeats.select("doc_id", "at", (F.col("at") + windows.size).alias("end"))


def _cut_out(pieces: DataFrame, asked: DataFrame, windows: Windows) -> DataFrame:
    """The text of the blocks in ``asked``, as pieces that are named by the number of their first symbol."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, parts = [], [], []
            texts, spans = batch.column(2), batch.column(3).to_pylist()
            for doc_id, piece, text, asked in zip(*(batch.column(i).to_pylist() for i in (0, 1)), texts, spans, strict=True):
                cuts = [(x["at"] - piece, x["at"] - piece + x["windows"] + windows.size - 1) for x in asked]
                ids += [doc_id] * len(asked)
                starts += [x["at"] for x in asked]
                parts += windows.cut(text.as_py(), cuts)
            # One batch out for each batch in: most texts are short pieces, and a batch for each costs more than its work.
            columns = [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "text"])

    spans = asked.groupBy("doc_id", "piece").agg(F.collect_list(F.struct("at", "windows")).alias("spans"))
    joined = pieces.join(spans.hint("shuffle_hash"), ["doc_id", "piece"]).select("doc_id", "piece", "text", "spans")
    return joined.mapInArrow(run, "doc_id long, piece int, text binary")


def merged(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Ranges (``at`` to ``end``, exclusive) as sorted runs that neither overlap nor touch."""
    runs: list[tuple[int, int]] = []
    for at, end in sorted((x["at"], x["end"]) for x in ranges or ()):
        if runs and at <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((at, end))
    return runs


def without(sequence, runs: list[tuple[int, int]]) -> list:
    """The parts of ``sequence`` outside ``runs``."""
    edges = [0, *(edge for run in runs for edge in run), len(sequence)]
    return [sequence[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
