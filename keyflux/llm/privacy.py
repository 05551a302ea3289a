"""Personal data in texts, and the words around it that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern and
check. A word in the same text can reveal such a value even after the value is gone. How
much it does is measured over the corpus: the pointwise mutual information of word and
value, as a share of the information in the value itself. Words above a threshold are
marked too, wherever they stand.

Everything here is built from column expressions, without Python code in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.tables import written


class Kind(NamedTuple):
    name: str
    #: Possessive and anchored to where a run of characters starts, so that no text is scanned twice.
    pattern: str
    #: A character without which the pattern cannot match, if there is one.
    needs: str = ""
    digits: tuple[int, int] = (0, 0)


LOCAL, HOST, PART = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]", "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++(?:\.{HOST}++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", digits=(16, 19)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", digits=(8, 15)),
)
TERM = "term"
#: What words are made of; anything else is a border.
LETTER = r"[\p{L}\p{M}]"
#: Share of a value's information that a word may give away, and the distinct texts it takes to tell.
DISCLOSURE, CONTEXTS = 0.8, 3
#: Near copies of a text share one of so many sketches, each of so many least hashes.
SKETCHES, HASHES = 16, 6
SPAN = "struct<start:int,end:int,value:string>"


def located(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern`` in ``text`` with their code point positions (``array<SPAN>``)."""
    parts = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))

    def walk(parts: Column) -> Column:
        steps = F.transform(
            parts["found"], lambda value, i: F.struct(F.char_length(F.get(parts["between"], i)).alias("skip"), value.alias("value"))
        )

        def add(state: Column, step: Column) -> Column:
            start = state["at"] + step["skip"]
            end = start + F.char_length(step["value"])
            span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(steps, start, add, lambda state: state["spans"])

    # Passing the parts through an array evaluates both scans once.
    return F.get(F.transform(F.array(parts), walk), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of ``text`` outside e-mail addresses, the only values with letters; one may be empty."""
    email = KINDS[0]
    outside = F.when(text.contains(email.needs), F.regexp_replace(text, email.pattern, " ")).otherwise(text)
    return F.split(outside, LETTER.replace("[", "[^", 1) + "++")


def _valid(kind: Kind) -> Callable[[Column], Column]:
    return lambda span: valid(kind, span["value"])


def valid(kind: Kind, value: Column) -> Column:
    if kind.name == "email":
        return F.lit(True)
    if kind.name == "ip":
        return value.rlike(rf"^{PART}(\.{PART}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    right = F.length(digits).between(*kind.digits)
    return right & F.call_function("luhn_check", digits) if kind.name == "card" else right


def base_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one ``array<SPAN>`` column per kind, for every row of ``docs`` (``doc_id``, ``text``)."""
    text, none = F.coalesce(F.col("text"), F.lit("")), F.array().cast(f"array<{SPAN}>")
    columns = []
    for kind in KINDS:
        possible = text.contains(kind.needs) if kind.needs else text.rlike(kind.pattern)
        spans = F.when(possible, located(text, F.lit(kind.pattern))).otherwise(none)
        columns.append(F.filter(spans, _valid(kind)).alias(kind.name))
    return docs.select("doc_id", *columns)


def _entities(kind: Kind) -> Column:
    def entity(span: Column) -> Column:
        return F.xxhash64(F.lit(kind.name), F.lower(F.regexp_replace(span["value"], r"[\x20()-]", "")))

    return F.transform(kind.name, entity)


def _sketches(words: Column) -> Column:
    """Hashes that texts have in common if most of their pairs of neighbouring ``words`` are the same."""
    pairs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))

    def sketches(pairs: Column) -> Column:
        numbers = F.sequence(F.lit(1), F.lit(SKETCHES * HASHES))
        least = F.transform(numbers, lambda i: F.array_min(F.transform(pairs, lambda pair: F.xxhash64(pair, i))))
        starts = F.sequence(F.lit(1), F.lit(SKETCHES * HASHES), F.lit(HASHES))
        return F.transform(F.array(least), lambda least: F.transform(starts, lambda i: F.xxhash64(i, F.slice(least, i, HASHES))))[0]

    return F.get(F.transform(F.array(pairs), sketches), F.lit(0))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``term``, the hashed lower-case words that give a value away, from ``base_spans`` of the same ``docs``.

    A word counts if it shares at least ``CONTEXTS`` different texts with the value (near
    copies are one text) and gives away at least ``DISCLOSURE`` of it.
    """
    total = found.count()
    mentions = found.select("doc_id", F.explode(F.array_distinct(F.concat(*map(_entities, KINDS)))).alias("entity"))
    mentions = mentions.where("doc_id is not null")
    values = mentions.groupBy("entity").agg(F.count("*").alias("with_value"))
    # Values in fewer texts have no revealing words, and those in every text nothing to reveal.
    values = written(values.where((F.col("with_value") >= CONTEXTS) & (F.col("with_value") < total)), "repeated_values")
    mentions = written(mentions.join(values.select("entity"), "entity"), "repeated_mentions")
    lowered = F.lower("text")
    held = docs.join(mentions.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", words_of(lowered).alias("words"))
    hashed = F.transform(F.array_distinct("words"), lambda word: F.xxhash64(word))
    held = written(held.select("doc_id", hashed.alias("terms"), _sketches(F.array_remove("words", "")).alias("sketches")), "held_words")
    sketches = held.select("doc_id", F.explode("sketches").alias("sketch"))
    firsts = sketches.groupBy("sketch").agg(F.min("doc_id").alias("first"))
    origins = sketches.join(firsts, "sketch").groupBy("doc_id").agg(F.min("first").alias("origin"))
    together = mentions.join(origins, "doc_id").join(held.select("doc_id", "terms"), "doc_id")
    together = together.select("entity", "origin", F.explode("terms").alias("term"))
    together = together.groupBy("entity", "term", "origin").agg(F.count("*").alias("n"))
    together = together.groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("contexts"))
    together = together.where(F.col("contexts") >= CONTEXTS)
    # Hashed words keep the vocabulary's shuffle narrow; each task adds up its own documents first.
    terms = docs.select(F.explode(F.array_distinct(words_of(lowered))).alias("word")).where("word != ''")
    terms = terms.groupBy(F.xxhash64("word").alias("term")).agg(F.count("*").alias("with_term"))
    shared = F.log2(F.col("both") * F.lit(float(total)) / (F.col("with_term") * F.col("with_value")))
    revealing = together.join(values, "entity").join(terms, "term")
    revealing = revealing.where(shared >= DISCLOSURE * F.log2(F.lit(float(total)) / F.col("with_value")))
    return written(revealing.select("term").distinct(), "revealing")


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id`` and the ``term`` spans of every occurrence of ``terms`` (hashed lower-case words) in ``docs``."""
    words = docs.where("doc_id is not null").select("doc_id", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    words = words.withColumn("term", F.xxhash64(F.lower("word"))).join(terms, "term")
    words = written(words.groupBy("doc_id").agg(F.array_join(F.collect_list("word"), "|").alias("words")), "revealing_words")
    # Addresses are matched too, so that no word is found inside one.
    pattern = F.concat(F.lit(rf"{KINDS[0].pattern}|(?<!{LETTER})(?:"), "words", F.lit(rf")(?!{LETTER})"))
    spans = F.filter(located(F.col("text"), pattern), lambda span: ~span["value"].contains(KINDS[0].needs))
    plain = F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")))
    return docs.join(words, "doc_id").select("doc_id", plain.alias(TERM))


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``email, ip, card, phone, term`` spans (``start``, ``end``) of every row of ``docs``.

    Positions are code points, ends exclusive. Null and empty texts have no spans. Ids must
    be unique; a row without an id keeps its values but gets no terms.
    """
    found = written(base_spans(docs), "personal_data")
    terms = term_spans(docs, revealing_terms(docs, found))
    plain = [F.transform(kind.name, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"))).alias(kind.name) for kind in KINDS]
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.select("doc_id", *plain).join(terms, "doc_id", "left").withColumn(TERM, F.coalesce(TERM, none))


def listed(*names: str) -> Column:
    """``kind:start:end`` of all spans of the named kinds, joined by commas."""

    def written_out(name: str) -> Column:
        return F.transform(name, lambda span: F.concat_ws(":", F.lit(name), span["start"], span["end"]))

    return F.array_join(F.concat(*map(written_out, names)), ",")


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span of ``spans`` (from ``find_spans``) replaced by its kind, such as ``[email]``.

    Of overlapping spans the first one is replaced, the longer one if they start together.
    """

    def marks(name: str) -> Column:
        # Sorted by start, and of equal starts the longest first.
        return F.transform(
            name, lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("minus_end"), F.lit(name).alias("kind"))
        )

    marked = F.sort_array(F.concat(*map(marks, (*(kind.name for kind in KINDS), TERM))))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        more = F.struct(
            (-span["minus_end"]).alias("at"), F.concat(state["parts"], F.array(kept, F.concat(F.lit("["), span["kind"], F.lit("]")))).alias("parts")
        )
        return F.when(span["start"] >= state["at"], more).otherwise(state)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.aggregate("_spans", start, add, lambda x: F.concat(F.array_join(x["parts"], ""), F.substring("text", x["at"] + 1, F.length("text"))))
    joined = docs.join(spans.select("doc_id", marked.alias("_spans")).where("size(_spans) > 0"), "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rest)).select(docs.columns)
