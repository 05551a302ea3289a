"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Candidate pairs come from a grid over bit counts. A 64-bit fingerprint is mapped to the
numbers of set bits in its 32 two-bit segments. The Manhattan distance between two such
vectors never exceeds the bit distance, so fingerprints within ``d`` bits lie within
Manhattan distance ``d``, and they agree exactly in all but ``d`` of ``d + 3`` groups of
segments. Each fingerprint is placed in one grid cell per choice of three groups; every
pair in range meets in a cell, where the Manhattan bound and then the bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.components import smallest_reachable
from keyflux.session import cut_lineage

SEED = 42
LOW_BITS = 0x5555555555555555
#: Members of one cell compared in one task; larger cells are dealt out as pairs of blocks.
BLOCK = 2048


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: words between ASCII white space, A-Z lower-cased.

    A bit is set if it is set in more than half of the shingle hashes, repeats included.
    A text shorter than one shingle is hashed whole; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (long) of every row of ``docs`` (``doc_id``, ``text``; more columns are ignored)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the
    component is the smallest ``doc_id`` reachable over links. Texts that are null or hold
    no word share fingerprint 0. Rows with a null ``doc_id`` keep a null component unless
    another document shares their fingerprint.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    # One point per distinct fingerprint: exact copies never meet as pairs.
    points = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    components = smallest_reachable(close_links(points.where("first_doc is not null"), max_bits))
    labels = points.join(components, points.first_doc == components.node, "left").select(
        "fingerprint", F.coalesce("component", "first_doc").alias("component_id")
    )
    # The labels are written first so that both sides are plain shuffles, which Spark
    # splits where one fingerprint holds many documents.
    return prints.join(cut_lineage(labels), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their near-duplicate component, columns unchanged."""
    found = near_duplicates(docs, shingle_words, max_bits)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def close_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between first documents that connect all fingerprints within ``max_bits``.

    ``counts`` holds each segment's bit count in unary (00, 01, 11), so that differing bits
    add up to the Manhattan distance. Within a cell only a spanning forest is returned,
    never all pairs.
    """
    right, low = F.shiftrightunsigned("fingerprint", 1), F.lit(LOW_BITS)
    either = F.col("fingerprint").bitwiseOR(right).bitwiseAND(low)
    counts = either.bitwiseOR(F.shiftleft(F.col("fingerprint").bitwiseAND(right).bitwiseAND(low), 1))
    cells = F.array(
        *(
            F.struct(F.lit(number).alias("grid"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
            for number, mask in enumerate(cell_masks(max_bits))
        )
    )
    placed = points.withColumn("counts", counts).select("fingerprint", "first_doc", F.inline(cells))
    shared = placed.groupBy("grid", "cell").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    placed = placed.join(shared.withColumn("blocks", blocks).drop("count"), ["grid", "cell"])
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meets = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("own"))
    )
    dealt = (
        placed.withColumn("own", own)
        .withColumn("other", F.explode(meets))
        .select(
            F.xxhash64("grid", "cell", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
            "fingerprint",
            "first_doc",
        )
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, docs in _meetings(batches):
            low, high = _forest(prints, docs, max_bits)
            if low:
                yield pa.RecordBatch.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["a", "b"])

    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(link, "a long, b long").distinct()


def cell_masks(max_bits: int) -> list[int]:
    """One mask per choice of three among ``max_bits + 3`` groups of two-bit segments, as signed longs."""
    edges = np.linspace(0, 32, max_bits + 4).round().astype(int)
    groups = [sum(3 << (2 * i) for i in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(groups, 3)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and first documents of each meeting, from batches sorted by meeting."""
    held = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        held = np.concatenate([held, rows], axis=1)
        starts = np.flatnonzero(np.diff(held[0], prepend=held[0][0] - 1)) if held.size else []
        for start, end in zip(starts, starts[1:], strict=False):
            yield held[1, start:end].view(np.uint64), held[2, start:end]
        held = held[:, starts[-1] :] if len(starts) else held
    if held.size:
        yield held[1].view(np.uint64), held[2]


def _forest(prints: np.ndarray, docs: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Star links (smallest document, member) of the components among one meeting's fingerprints."""
    low: list[int] = []
    high: list[int] = []
    right, one, low_bits = prints >> np.uint64(1), np.uint64(1), np.uint64(LOW_BITS)
    counts = ((prints | right) & low_bits) | ((prints & right & low_bits) << one)
    open_ = np.arange(len(prints))
    while len(open_) > 1:
        reached, open_ = [open_[:1]], open_[1:]
        at = 0
        while at < len(reached) and len(open_):
            for member in reached[at]:
                near = np.bitwise_count(counts[open_] ^ counts[member]) <= max_bits
                near[near] = np.bitwise_count(prints[open_[near]] ^ prints[member]) <= max_bits
                if near.any():
                    reached.append(open_[near])
                    open_ = open_[~near]
                if not len(open_):
                    break
            at += 1
        members = docs[np.concatenate(reached)]
        if len(members) > 1:
            first = int(members.min())
            others = members[members != first].tolist()
            low += [first] * len(others)
            high += others
    return low, high
