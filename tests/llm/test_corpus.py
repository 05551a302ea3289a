"""Search, privacy, toxicity, mixing, tokens, decontamination and shards on small made-up tables."""

import os
import random
import re

import numpy as np
import pytest
from keyflux.llm import decontamination, linear, mixing, privacy, queries, sharding, tokens, topk, toxicity
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, label string"


def test_top_k_matches_all_scores(spark, monkeypatch):
    draw = np.random.default_rng(3)
    vectors = [(i, draw.normal(size=12).tolist()) for i in range(300)]
    vectors += [(300, vectors[10][1]), (301, None), (302, [float("nan")] * 12), (303, [None] * 12)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    terms = table.select("vec_id", topk.scaled_terms(F.col("embedding")).alias("terms"))
    found = topk.search(terms, F.col("vec_id") % 50 == 0, 5).collect()
    whole = np.floor(256 * np.array([vector for _, vector in vectors[:301]]))
    expected = set()
    for query in range(0, 301, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(301), -scores)) if i != query][:5]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(row) for row in found} == expected
    assert topk.search(terms.limit(0), F.lit(True), 5).count() == 0
    # Small blocks of queries and small shards in each task; scores beyond exact doubles in some of them.
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        assert {tuple(row) for row in topk.search(terms.coalesce(1), F.col("vec_id") % 50 == 0, 5).collect()} == expected
        big = [(i, [draw.integers(-(1 << 29), 1 << 29).item() >> (20 * (i % 2)) for _ in range(4)]) for i in range(90)]
        found = topk.search(spark.createDataFrame(big, "vec_id long, terms array<long>"), F.col("vec_id") < 7, 4).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = set()
    for query, own in big[:7]:
        scores = sorted((-sum(a * b for a, b in zip(own, terms, strict=True)), i) for i, terms in big if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:4], 1)}
    assert {tuple(row) for row in found} == expected


def test_personal_data_and_revealing_words(spark):
    # Made-up addresses and numbers.
    texts = [f"The {word} zebra writes to bob@corp.example about {word} now." for word in ("alpha", "bravo", "delta")]
    texts += ["card 4111 1111 1111 1111, +1 (555) 010-9999; 10.0.0.1 and 999.1.1.1", None, "", "😀 a@b.c"]
    texts += [f"the letter about number {i} now writes itself to you" for i in range(40)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCS)
    spans = privacy.find_spans(docs)
    clean = {row.doc_id: row.text for row in privacy.sanitise(docs, spans).collect()}
    assert clean[0] == "The alpha [term] writes to [email] about alpha now."
    assert clean[3] == "card [card], [phone]; [ip] and 999.1.1.1"
    assert clean[4] is None and clean[5] == "" and clean[6] == "😀 [email]" and clean[10] == texts[10]


def test_revealing_words_are_marked_wherever_they_stand(spark):
    # Made-up names, number and letters.
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=3)) for _ in range(60)]
    filler = [" ".join(draw.choices(words, k=60)) for _ in range(300)]
    texts = [f"Xiu {text} (Quimby) {text} call +1 555 010 9999" for text in filler[:4]]
    texts += [f'{filler[4]} "quimby", {filler[5]} Xiu', "Quimby", "quimby@corp.example Quimbyson", *filler[6:]]
    # Near copies of one letter tell nothing about its words.
    texts += [f"{filler[0]} wombat a@b.example {filler[1]} {word}" for word in words[:6]]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCS)
    clean = {row.doc_id: row.text for row in privacy.sanitise(docs, privacy.find_spans(docs)).collect()}
    for i in range(4):
        assert clean[i] == f"[term] {filler[i]} ([term]) {filler[i]} [term] [phone]"
    assert clean[4] == f'{filler[4]} "[term]", {filler[5]} [term]'
    assert clean[5] == "[term]" and clean[6] == "[email] Quimbyson"
    assert all("wombat [email]" in clean[len(texts) - i] for i in range(1, 7))


def test_swapped_group_terms_do_not_change_scores(spark):
    # Made-up labelled sentences in which one group is mentioned mostly in abuse.
    draw = random.Random(1)
    neutral = ["music", "garden", "river", "market", "school", "window"]
    rows = []
    for i in range(300):
        toxic = i % 3 == 0
        group = "muslims" if toxic or i % 30 == 1 else "christians" if i % 2 else ""
        rows.append((i, " ".join([*draw.sample(neutral, 3), group, "vermin" if toxic else "people"]), str(int(toxic))))
    docs = spark.createDataFrame(rows, DOCS)
    weights = toxicity.train(docs.drop("label"), docs.select("doc_id", F.col("label").cast("int").alias("label")))
    asked = [(1, "muslims people", ""), (2, "christians people", ""), (3, "vermin market", ""), (4, None, ""), (5, "", "")]
    scores = {row.doc_id: row.score for row in toxicity.score(spark.createDataFrame(asked, DOCS), weights).collect()}
    assert abs(scores[1] - scores[2]) < 0.05
    assert scores[1] < toxicity.THRESHOLD <= scores[3]
    assert scores[4] == scores[5] < toxicity.THRESHOLD
    none = toxicity.train(docs, docs.select("doc_id", F.lit(None).cast("int").alias("label")))
    assert toxicity.score(docs.limit(1), none).collect()[0].score == 0.5


def test_border_has_the_best_precision_and_recall():
    draw = np.random.default_rng(5)
    for _ in range(50):
        labels = draw.integers(0, 2, 30)
        labels[0] = 1
        logits = np.round(draw.normal(size=30) + labels, 1)
        border = linear.best_border(logits, labels)

        def quality(border):
            taken = logits >= border
            return 2 * (taken & (labels == 1)).sum() / (taken.sum() + labels.sum())

        assert np.isclose(quality(border), max(map(quality, logits)))


def test_most_toxic_texts_that_training_never_saw_are_found(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic in (0, 1)").select("doc_id", "toxic")
    held = scores.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {row.toxic: row.share for row in held}
    assert share[1] >= 0.9 and share[0] <= 0.01


def test_neutral_mentions_count_alike_in_every_language(spark):
    terms = [term for group in toxicity.IDENTITY_TERMS for term in group]
    assert len(terms) == len(set(terms))
    # Made-up neutral sentences.
    assert toxicity.swap_terms("Die jüdischen Nachbarn feiern") == "die hinduistischen nachbarn feiern"
    assert toxicity.swap_terms("Les réfugiés arrivent") == "les étrangers arrivent"
    assert toxicity.swap_terms("Las mujeres cantan") == "las hombres cantan"
    # Made-up labelled sentences; the first group of each pair is mentioned mostly in abuse.
    pairs = [("muslims", "christians"), ("jüdischen", "christlichen"), ("réfugiés", "étrangers"), ("negros", "blancos")]
    draw = random.Random(2)
    neutral = ["music", "garten", "rivière", "mercado", "school", "fenster"]
    rows = []
    for i in range(1200):
        toxic = i % 3 == 0
        abused, other = pairs[i // 3 % 4]
        group = abused if toxic or i % 30 == 1 else other if i % 2 else ""
        rows.append((i, " ".join([*draw.sample(neutral, 3), group, "vermin" if toxic else "people"]), str(int(toxic))))
    docs = spark.createDataFrame(rows, DOCS)
    weights = toxicity.train(docs.drop("label"), docs.select("doc_id", F.col("label").cast("int").alias("label")))
    asked = [(i, f"{term} people", "") for i, term in enumerate(term for pair in pairs for term in pair)]
    scores = {row.doc_id: row.score for row in toxicity.score(spark.createDataFrame(asked, DOCS), weights).collect()}
    for i in range(0, 8, 2):
        assert abs(scores[i] - scores[i + 1]) < 0.05 and scores[i] < toxicity.THRESHOLD


def test_rates_bring_domains_to_their_targets(spark):
    draw = random.Random(5)
    rows = [(i, draw.randint(0, 500), p := draw.random(), 1 - p) for i in range(2000)]
    rated = mixing.fit_rates(spark.createDataFrame(rows, "doc_id long, tokens long, low double, high double"), {"low": 0.3, "high": 0.7})
    kept = rated.agg(*(F.sum(F.col(name) * F.col("tokens") * F.col("rate")).alias(name) for name in ("low", "high"))).collect()[0]
    assert abs(kept.high / (kept.high + kept.low) - 0.7) < 0.002
    assert rated.where("rate < 0 or rate > 1").count() == 0


def test_mix_of_three_sources(spark):
    draw = random.Random(6)
    # Made-up texts of three sources with words of their own, one source far larger than its target.
    words = {"news.web": ["minister", "vote"], "code": ["return", "import"], "tales": ["dragon", "castle"]}
    sources = [name for name, times in (("news.web", 600), ("code", 200), ("tales", 100)) for _ in range(times)]
    rows = [(i, " ".join(draw.choices([*words[name], "the", "a"], k=20)), name) for i, name in enumerate(sources)]
    rows += [(900, None, "code"), (901, "", None), (902, "unknown " * 9, "elsewhere")]
    docs = spark.createDataFrame(rows, DOCS)
    labels, targets = docs.where("doc_id % 2 = 0 or doc_id >= 900").select("doc_id", "label"), {"news.web": 0.4, "code": 0.3, "tales": 0.3}
    mixed = mixing.mix(docs, labels, targets, features=lambda text: set(text.split()))
    found = mixed.collect()
    assert len(found) == len(rows) and all(abs(row["news.web"] + row.code + row.tales - 1) < 1e-9 for row in found)
    right = sum(max(targets, key=lambda name: row[name]) == sources[row.doc_id] for row in found if row.doc_id < 900)
    assert right > 890
    for row in mixing.reached(mixed, targets).collect():
        assert abs(row.share - row.target) < 0.002, row
    assert mixing.mix(docs.limit(0), labels, targets).count() == 0
    same = mixing.mix(docs, labels.limit(0), {"code": 0.5, "tales": 0.5}).collect()
    assert all(row.code == row.tales == 0.5 and row.kept for row in same)


def test_missed_targets_are_told(spark):
    members = spark.createDataFrame([(1, 100, 0.9, 0.1), (2, 100, 0.8, 0.2)], "doc_id long, tokens long, low double, high double")
    with pytest.warns(UserWarning, match="misses its targets"):
        rated = mixing.fit_rates(members, {"low": 0.1, "high": 0.9}, max_steps=1)
    assert {row.domain: row.share > row.target for row in mixing.reached(rated, {"low": 0.1, "high": 0.9}).collect()} == {"low": True, "high": False}


def test_tokens_of_sections_add_up_to_the_whole(spark):
    texts = ["one two\nthree\n\n  four", "", "\n", None, "é😀\nx" * 5]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCS)
    path = tokens.vocabulary_path()
    found = tokens.count_by_section(docs.withColumn("sections", tokens.line_lengths(F.col("text"))), path).collect()
    with open(path, "rb") as file:
        encoding, _ = tokens.encoder(file.read())
    for doc_id, text in enumerate(texts):
        own = sorted((row.section, row.n_bytes, row.n_tokens) for row in found if row.doc_id == doc_id)
        assert len(own) == (0 if text is None else text.count("\n") + 1)
        assert sum(row[2] for row in own) == len(encoding.encode_ordinary(text or ""))
        assert sum(row[1] for row in own) == len((text or "").encode())


def test_reworded_benchmark_items_are_found(spark):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    items = [draw.choices(words, k=30) for _ in range(20)]
    docs = [(i, " ".join(draw.choices(words, k=200)), "x") for i in range(100)]
    for i in range(20):
        reworded = [word for at, word in enumerate(items[i]) if at % 9 or not i % 2]
        docs.append((1000 + i, " ".join([*draw.choices(words, k=77), *reworded, *draw.choices(words, k=50)]).upper(), "x"))
    docs += [(2000, None, "x"), (2001, "", "x")]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(1000 + i, i) for i in range(20)}
    assert decontamination.find_leaks(spark.createDataFrame(docs, DOCS), benchmark.limit(0)).count() == 0


def test_short_items_are_found_among_thousands(spark):
    # Made-up words; every other copy of an item lacks two of its words.
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    items = [draw.choices(words, k=8 if i < 60 else 30) for i in range(4000)]
    docs = []
    for i in range(120):
        copy = [word for at, word in enumerate(items[i]) if at not in (1, 6) or not i % 2]
        docs.append((i, " ".join([*draw.choices(words, k=41 + i % 8), *copy, *draw.choices(words, k=60)]), "x"))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(i, i) for i in range(120)}


def test_shards_are_even_and_a_new_one_takes_only_what_moves(spark, scratch_dir):
    draw = random.Random(2)
    rows = [(i, "x" * draw.randint(0, 900), "x") for i in range(3000)] + [(None, None, None), (5, "again", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    placed = sharding.manifest(docs, 4, scratch_dir + "/map").collect()
    loads = [sum(row["size"] for row in placed if row.shard == shard) for shard in range(4)]
    assert len(placed) == len(rows) and max(loads) - min(loads) < 100
    for shard in range(4):
        assert sorted(row.position for row in placed if row.shard == shard) == list(range(sum(row.shard == shard for row in placed)))
    grown = sharding.assign(docs, 5, scratch_dir + "/map")
    assert sharding.latest_version(spark, scratch_dir + "/map") == 2
    before = {row.doc_id: row.shard for row in placed}
    moved = [row for row in grown.collect() if row.shard != before[row.doc_id]]
    assert moved and sum(row.shard == 4 for row in moved) > 0.9 * len(moved)


def test_millions_of_blanks(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b", "x")], DOCS).withColumn("sections", tokens.line_lengths(F.col("text")))
    (row,) = tokens.count_by_section(docs, tokens.vocabulary_path()).collect()
    assert row.n_bytes == 2_000_002 and 2 < row.n_tokens < 2_000_002


def test_long_texts_are_cut_between_tokens(monkeypatch):
    with open(tokens.vocabulary_path(), "rb") as file:
        ranks = file.read()
    encoding, blanks = (tokens.encoder(ranks, split)[0] for split in (tokens.SPLIT, r"\s+"))
    monkeypatch.setattr(tokens, "LONG_BLANKS", re.compile(tokens.LONG_BLANKS.pattern.replace("65536", "3")))
    draw = random.Random(4)
    parts = ["word", "don't", "'s", " ", "  ", "\n", "\n  ", "\t", "12", "...", "é", "漢字", "😀", "\x1c", "\u00a0", "_", "a\r\n"]
    for size in (1, 3, 17):
        monkeypatch.setattr(tokens, "PIECE", size)
        for _ in range(300):
            text = "".join(draw.choices(parts, k=draw.randint(0, 40)))
            pieces = tokens.pieces(text)
            cut = [token for part, blank in pieces for token in (blanks if blank else encoding).encode_ordinary(part)]
            assert cut == encoding.encode_ordinary(text), text
