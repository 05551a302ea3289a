"""Removal of passages that an earlier document already has, by windows of words.

Windows repeated at half the length are extended to twice that, until the length asked
for is reached or none is left; longer repeats would only cover words already covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.repeats import Windows, merged, repeated_ranges, without


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, unchanged; null has none."""
    return (text or b"").split()


def word_hashes(text: bytes | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    words = words_of(text)
    return [b" ".join(words[start:end]) for start, end in spans]


def drop_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    A word goes if it lies in a run of ``size`` words that also starts in a document with
    a smaller ``doc_id``, as the texts came in. ``kept`` is the remaining words joined by
    single spaces. Null and short texts lose nothing. Ids must be unique and not null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    grams = (size // 2,) if size > 1 else ()
    ranges = repeated_ranges(texts, Windows(word_hashes, cut_words, size, grams, within=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, gone in zip(batch.column(1), batch.column(2), strict=True):
                words = words_of(text.as_py())
                left = list(chain.from_iterable(without(words, merged(gone.as_py()))))
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = texts.join(ranges.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")
