"""Benchmark passages inside documents, reworded ones included, short or long.

A document leaks a benchmark item if one stretch of it holds most of the item's words in
order, and the item's answer, its end, too. A leak can lack only so many of the item's
words, so of a few more than that some must be there. The search looks for the rarest of
them and compares the stretches that have enough word by word, which misses no leak.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Benchmark items searched for in one pass.
ITEM_BLOCK = 4096
#: Rare words of an item that a stretch must have to be compared.
HITS = 4
#: Words searched at once.
BATCH_WORDS = 1 << 15
#: Shares of an item's words, and of its last words, that a leak has in their order.
LEAST_SHARE, LEAST_ANSWER, ANSWER_WORDS = 0.7, 0.5, 8
MARKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


class Index(NamedTuple):
    """What the search tasks need to know of a block of benchmark items."""

    ids: list[int]
    words: list[list[bytes]]
    terms: dict[bytes, int]  #: the words looked for
    holders: np.ndarray  #: items that each term is looked for, one term after the other
    borders: np.ndarray  #: where each term's items start in ``holders``
    needed: np.ndarray  #: occurrences of an item's terms without which there is no leak


def words_of(text: bytes | None) -> list[bytes]:
    """Words without ASCII punctuation, A-Z in lower case."""
    return (text or b"").lower().translate(MARKS).split()


def build_index(items: list) -> Index:
    """The words to look for, from ``items`` (``item_id``, ``text``) that have words."""
    words = [words_of(item.text) for item in items]
    common = Counter(word for item in words for word in set(item))
    holders: dict[bytes, list[int]] = {}
    needed = []
    for i, item in enumerate(words):
        lacking = int((1 - LEAST_SHARE) * len(item))
        # Of words that equally many items have, long ones tend to be rarer in documents.
        rare = sorted(set(item), key=lambda word: (common[word], -len(word), word))[: lacking + HITS]
        needed.append(max(1, len(rare) - lacking))
        for word in rare:
            holders.setdefault(word, []).append(i)
    borders = np.cumsum([0, *map(len, holders.values())])
    terms = {word: i for i, word in enumerate(holders)}
    return Index([item.item_id for item in items], words, terms, np.concatenate(list(holders.values())), borders, np.array(needed))


def stretches(texts: list[list[bytes]], index: Index) -> Iterator[tuple[int, int, int]]:
    """``item, start, end`` of the stretches of ``texts``, laid end to end, that have enough of an item's terms.

    A stretch is three times as long as the item and the next one starts an item's length
    later, so whatever is spread over up to twice that length lies within one of them.
    """
    found = np.array([index.terms.get(word, -1) for text in texts for word in text], np.int64)
    at = np.flatnonzero(found >= 0)
    first, counts = index.borders[found[at]], np.diff(index.borders)[found[at]]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    items = index.holders[np.repeat(first, counts) + within]
    sizes = np.array([len(words) for words in index.words])
    # Each item counts its terms in cells of its own length; two empty ones before and after keep items apart.
    cells = len(found) // sizes + 5
    offsets = np.cumsum(cells) - cells
    hits = np.bincount(offsets[items] + 2 + np.repeat(at, counts) // sizes[items], minlength=int(cells.sum()))
    hits = hits[:-2] + hits[1:-1] + hits[2:]
    some = np.flatnonzero(hits)
    owner = np.searchsorted(offsets, some, side="right") - 1
    enough = hits[some] >= index.needed[owner]
    for item, cell in zip(owner[enough].tolist(), (some - offsets[owner] - 2)[enough].tolist(), strict=True):
        size = len(index.words[item])
        yield item, max(0, cell * size), (cell + 3) * size


def common_words(masks: dict[bytes, int], size: int, passage: list[bytes]) -> int:
    """Length of the longest common subsequence of ``passage`` and a text of ``size`` words given by bit masks."""
    full = (1 << size) - 1
    row = full
    for word in passage:
        if match := row & masks.get(word, 0):
            row = ((row + match) | (row - match)) & full
    return size - row.bit_count()


def bit_masks(words: list[bytes]) -> dict[bytes, int]:
    masks: dict[bytes, int] = {}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share`` for every document and benchmark item found in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; more
    columns are ignored. ``share`` is the part of the item's words found in order. Null
    texts and texts without words are never found and hold nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    items = items.where("item_id is not null and text is not null")
    blocks = -(-items.count() // ITEM_BLOCK)
    found = spark.createDataFrame([], "doc_id long, item_id long, share double")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows := [row for row in rows if words_of(row.text)]:
            index = spark.sparkContext.broadcast(build_index(rows))
            leaks = texts.mapInArrow(lambda batches, index=index: _search(batches, index.value), found.schema)
            found = leaks if block == 0 else found.unionAll(leaks)
    return found


def _search(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    answers = [words[-ANSWER_WORDS:] for words in index.words]
    distinct = [frozenset(words) for words in index.words]
    masks = [(bit_masks(words), bit_masks(answer)) for words, answer in zip(index.words, answers, strict=True)]

    def leaks(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        ends = np.cumsum([len(text) for text in texts])
        best: dict[tuple[int, int], float] = {}
        for item, start, end in stretches(texts, index):
            size = len(index.words[item])
            doc = int(np.searchsorted(ends, start, side="right"))
            while doc < len(texts) and (first := int(ends[doc]) - len(texts[doc])) < end:
                passage = texts[doc][max(0, start - first) : end - first]
                doc += 1
                # Each missing word shortens the common subsequence, so most stretches need no comparison in order.
                if len(distinct[item].difference(passage)) > (1 - LEAST_SHARE) * size:
                    continue
                whole, answer = masks[item]
                share = common_words(whole, size, passage) / size
                ending = common_words(answer, len(answers[item]), passage) / len(answers[item])
                if share >= LEAST_SHARE and ending >= LEAST_ANSWER:
                    key = ids[doc - 1], index.ids[item]
                    best[key] = max(share, best.get(key, 0.0))
        columns = [key[0] for key in best], [key[1] for key in best], list(best.values())
        kinds = pa.int64(), pa.int64(), pa.float64()
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["doc_id", "item_id", "share"])

    ids: list[int] = []
    texts: list[list[bytes]] = []
    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(words_of(text.as_py()))
            held += len(texts[-1])
            if held >= BATCH_WORDS:
                yield leaks(ids, texts)
                ids, texts, held = [], [], 0
    if ids:
        yield leaks(ids, texts)
