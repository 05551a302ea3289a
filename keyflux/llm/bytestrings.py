"""Removal of byte strings that also start earlier, in the same document or in another one.

Sorting every suffix of a corpus moves many times its size between machines, even with
shared prefixes left out. Anchors chosen by content stand for whole blocks of neighbouring
strings instead, so that only a few rows per hundred bytes are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.repeats import Windows, merged, repeated_ranges, without

#: Lengths of the strings compared before whole ones: chance repeats end at the second.
GRAMS = (24, 88)


def byte_symbols(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)


def cut_bytes(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    return [text[start:end] for start, end in spans]


def drop_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    A UTF-8 byte goes if it lies in a string of ``size`` bytes that also starts earlier: in
    a document with a smaller ``doc_id``, or before in the same one. Strings are judged on
    the texts as they came in and never span documents. ``n_spans`` counts the runs removed
    and ``kept`` is what remains. Null and short texts lose nothing. Ids must be unique and
    not null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    grams = tuple(gram for gram in GRAMS if gram < size)
    ranges = repeated_ranges(texts, Windows(byte_symbols, cut_bytes, size, grams, within=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column(1)]
            gone = [merged(ranges.as_py()) for ranges in batch.column(2)]
            kept = [b"".join(without(text, runs)) for text, runs in zip(texts, gone, strict=True)]
            counts = zip(*((len(a), len(a) - len(b), len(c)) for a, b, c in zip(texts, kept, gone, strict=True)), strict=True)
            columns = [pa.array(column, pa.int64()) for column in counts] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = texts.join(ranges.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
