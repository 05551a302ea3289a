"""Counts of the filter audit against a count of every document in every order."""

import random
import re
from collections import Counter
from itertools import permutations

from keyflux.llm import filters

DOCS = "doc_id long, text string, source string, fails string, part string"


def expected(rows, labels):
    first, judged, found = {}, [], Counter()
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rules = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        judged.append((source or "", {name for name, fails in rules.items() if fails}, labels.get(doc_id, (None, None))))
    for order in map("".join, permutations("ABCDE")):
        for part, fails, (good, toxic) in judged:
            left = True
            for step, name in enumerate(order, 1):
                key = (part, order, step)
                goes = left and name in fails
                found[key, "redundant"] += not left and name in fails
                found[key, "unique_fails"] += fails == {name}
                found[key, "removed"] += goes
                found[key, "good_lost"] += goes and good == 1
                found[key, "toxic_lost"] += goes and toxic == 1
                found[part, name] += goes
                left = left and not goes
                found[key, "kept"] += left
    return found


def test_every_order_counts_every_document(spark):
    draw = random.Random(6)
    words = [f"word{i}" for i in range(60)] + ["😀", "LOUD", "a|b", "\x1c"]
    texts = [" ".join(draw.choices(words[: draw.choice((5, 60, 64))], k=draw.randint(0, 90))) for _ in range(60)]
    texts += [None, "", " \t\n", "word0\x0b" * 60, "É" * 200, "x" * 300_000, *texts[:20], *texts[:5]]
    rows = [(i, text, draw.choice(["one", "two", "", None]), "own", "own") for i, text in enumerate(texts)]
    draw.shuffle(rows)
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, len(rows), 2)}
    table = spark.createDataFrame([(i, *label) for i, label in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    got = filters.audit(docs, table).collect()
    want = expected(rows, labels)
    assert len(got) == 3 * 600
    for row in got:
        key = (row.part, row.filter_order, row.step)
        assert {count: row[count] for count in filters.COUNTS} == {count: want[key, count] for count in filters.COUNTS}
        assert row.shapley == want[row.part, row.filter_order[row.step - 1]]
    assert filters.audit(docs.limit(0), table).count() == 0
    unlabelled = filters.audit(docs, table.limit(0)).collect()
    assert sum(row.removed for row in unlabelled) == sum(row.removed for row in got)
    assert not any(row.good_lost or row.toxic_lost for row in unlabelled)


def test_rows_without_ids_are_copies(spark):
    docs = spark.createDataFrame([(None, "same", "s"), (7, "same", "s"), (None, "other", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filters.audit(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()[0]
    assert (row.removed, row.kept) == (1, 2)
