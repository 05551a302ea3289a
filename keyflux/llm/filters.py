"""What each quality filter removes, in every order in which the filters can run.

A filter that runs late gets the blame only for what the ones before it left over. The audit
shows every filter at every place, and its fair share over all orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COPY = "E"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The filters that judge a text by itself: too short, too repetitive, too many capitals, markup."""
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.length(text) * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part, filter_order, step`` and counts of documents, for each order of the five filters.

    Filter E fails for a text that a smaller ``doc_id`` of any part has too. ``docs`` has
    ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1).
    Per part and step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing its
    filter, but removed before), ``unique_fails`` (failing no other filter), removed ones
    labelled good or toxic, and ``shapley``, what the filter removes in all orders together.

    Null texts count as empty and null parts as an empty name. Documents without an id come
    after all others; if several rows share the smallest id of a text, one of each part and
    label is the original. An empty table gives no rows.
    """
    return _by_step(_merged(_failure_counts(docs, labels, part)))


def _failure_counts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """``part, fails, n, good, toxic``: documents by the set of filters they fail, written like ``BD``."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        text.alias("text"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
    )
    failures = text_failures(F.col("text"), F.col("words"))
    fails = F.concat(*(F.when(failed, F.lit(name)).otherwise("") for name, failed in failures.items()))
    judged = split.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text"), fails.alias("fails"))
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    # Copies fail the same filters, so they are counted before any of them meet in one task.
    copies = (
        judged.join(known, "doc_id", "left")
        .fillna(0, ["good", "toxic"])
        .groupBy("text", "fails", "part", "good", "toxic")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    )
    original = F.col("first").eqNullSafe(F.min("first").over(Window.partitionBy("text"))).cast("long")
    both = F.array(
        F.struct(F.concat("fails", F.lit(COPY)).alias("fails"), (F.col("n") - F.col("original")).alias("n")),
        F.struct("fails", F.col("original").alias("n")),
    )
    cells = copies.withColumn("original", original).select("part", "good", "toxic", F.inline(both))
    weighted = [F.sum(F.col("n") * F.col(label)).alias(label) for label in ("good", "toxic")]
    return cells.groupBy("part", "fails").agg(F.sum("n").alias("n"), *weighted)


def _merged(cells: DataFrame) -> DataFrame:
    """``part, steps``: the counts of every step of every order, first for each set of failed filters, then added up."""
    places = F.array(*(F.lit(place) for place in range(1, len(FILTERS) + 1)))
    never = len(FILTERS) + 1

    def letter(order: Column, place: Column) -> Column:
        return F.substr(order, place, F.lit(1))

    def falls(order: Column) -> Column:
        """The step at which a document with these failures goes."""
        fold = F.aggregate(
            places,
            F.lit(never),
            lambda fell, place: F.when(
                (fell == never) & F.contains(F.col("fails"), letter(order, place)), place
            ).otherwise(fell),
        )
        return F.struct(order.alias("order"), fold.alias("fell"))

    def step(order: Column, fell: Column, place: Column) -> Column:
        name = letter(order, place)
        here, before = fell == place, F.contains(F.col("fails"), name) & (fell < place)
        cases = ((fell > place, "n"), (here, "n"), (before, "n"), (F.col("fails") == name, "n"), (here, "good"), (here, "toxic"))
        counts = (F.when(case, F.col(n)).otherwise(F.lit(0)) for case, n in cases)
        return F.struct(name.alias("filter"), *(n.alias(count) for n, count in zip(counts, COUNTS, strict=True)))

    def added(left: Column, right: Column) -> Column:
        return F.struct(left["filter"].alias("filter"), *((left[count] + right[count]).alias(count) for count in COUNTS))

    orders = F.array(*map(F.lit, ORDERS))
    folded = cells.withColumn("falls", F.transform(orders, falls))
    steps = F.transform("falls", lambda x: F.transform(places, lambda place: step(x["order"], x["fell"], place)))
    # At most 32 sets of failures for each part.
    lists = folded.select("part", F.flatten(steps).alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("all"))
    rest = F.slice("all", F.lit(2), F.size("all"))
    return lists.select("part", F.aggregate(rest, F.col("all")[0], lambda a, b: F.zip_with(a, b, added)).alias("steps"))


def _by_step(merged: DataFrame) -> DataFrame:
    def removed(name: str) -> Column:
        own = F.filter("steps", lambda x: x["filter"] == name)
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, x: total + x["removed"])

    shares = merged.select("part", "steps", F.create_map(*(x for f in FILTERS for x in (F.lit(f), removed(f)))).alias("shares"))
    rows = shares.select("part", "shares", F.posexplode("steps").alias("at", "counts"))
    orders = F.array(*map(F.lit, ORDERS))
    return rows.select(
        "part",
        F.get(orders, F.floor(F.col("at") / len(FILTERS)).cast("int")).alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).alias("step"),
        *(F.col("counts")[count].alias(count) for count in COUNTS),
        F.col("shares")[F.col("counts")["filter"]].alias("shapley"),
    )
