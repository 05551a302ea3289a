"""Duplicate search against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from keyflux.llm import bytestrings, components, simhash, substrings
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, ranges string"


def made_up_texts():
    """Random words with shared passages, near copies, repeats inside a text and odd rows."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    passage = " ".join(draw.choices(words, k=70))
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 160))) for _ in range(30)]
    texts += [f"{text[:90]} {passage}\t{text[90:]}" for text in texts[:8]]
    texts += [text.replace("a", "A", 1) for text in texts[:8]] + texts[:4]
    texts += [None, "", "  \n", "x", "ab " * 900, passage + " " + passage, "Zz" * 400]
    return [(i * 3 - 20, text, "s", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(data):
    return hashlib.sha256(bytes(data)).hexdigest()


def test_word_windows_match_brute_force(spark, rows):
    first, expected = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        words = words_of(text)
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), doc_id) < doc_id:
                gone[at : at + 50] = True
        kept = " ".join(word for word, drop in zip(words, gone) if not drop)
        expected[doc_id] = (len(words), int(gone.sum()), digest(kept.encode()))
    found = substrings.drop_repeats(spark.createDataFrame(rows, SCHEMA), 50).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, digest(row.kept)) for row in found} == expected
    assert sum(row.n_removed for row in found) > 0


def test_byte_strings_match_brute_force(spark, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        data = np.frombuffer((text or "").encode(), np.uint8)
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            string = data[at : at + 100].tobytes()
            gone[at : at + 100] |= string in seen
            seen.add(string)
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected[doc_id] = (len(data), int(gone.sum()), runs, digest(data[~gone]))
    found = bytestrings.drop_repeats(spark.createDataFrame(rows, SCHEMA), 100).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, digest(row.kept)) for row in found} == expected


def test_simhash_groups_match_brute_force(spark, rows):
    prints = {}
    for doc_id, text, *_ in rows:
        words = words_of(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {row.doc_id: (row.fingerprint % (1 << 64), row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert found == {doc_id: (prints[doc_id], group[doc_id]) for doc_id in prints}
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(group.values())


def test_close_fingerprints_meet_in_blocks_of_a_large_cell(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    prints = [0] + [1 << bit for bit in range(20)]
    points = spark.createDataFrame([(value, i) for i, value in enumerate(prints)], "fingerprint long, first_doc long")
    found = components.smallest_reachable(simhash.close_links(points, 3)).collect()
    assert {row.node: row.component for row in found} == dict.fromkeys(range(21), 0)


def test_components_of_chains_hubs_and_empty_links(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    found = components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {i: 10 if i < 100 else 100 for i in [*range(10, 41), *range(100, 130)]}
    assert components.smallest_reachable(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for found in (substrings.drop_repeats(empty), bytestrings.drop_repeats(empty), simhash.near_duplicates(empty)):
        assert found.count() == 0
