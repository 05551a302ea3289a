"""Routing records into named branches by exact key, and merging branch results.

Rules come from a ``route_rules`` table (``route_key, route, merge_label``).
Matching is exact: case-sensitive, byte-wise, no trimming. A key without a
rule is dropped from the branches; there is no default branch.

Rule tables are small configuration, so routing joins them with a
size-checked broadcast (:func:`keyflux.functions.joins.join_small`): the
records never shuffle for routing, and the join drops unrouted records before
any later aggregation shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflux.functions.joins import collect_small, join_small
from keyflux.operators.ingest import PARSED_LINES_CTE

AUDIT_SEPARATOR = " item : "


class RouteRulesError(ValueError):
    """The routing rules are inconsistent; split jobs refuse to run on them."""


def route_rules_check(rules: DataFrame) -> DataFrame:
    """One row per problem: a key in several routes, a route with several labels, or empty text."""
    key_conflicts = (
        rules.groupBy("route_key")
        .agg(F.count_distinct("route").alias("count"))
        .where(F.col("count") > 1)
        .select(F.lit("key_in_many_routes").alias("problem"), F.col("route_key").alias("subject"), "count")
    )
    label_conflicts = (
        rules.groupBy("route")
        .agg(F.count_distinct("merge_label").alias("count"))
        .where(F.col("count") > 1)
        .select(F.lit("label_conflict").alias("problem"), F.col("route").alias("subject"), "count")
    )
    empty = rules.where(
        (F.coalesce(F.col("route_key"), F.lit("")) == "")
        | (F.coalesce(F.col("route"), F.lit("")) == "")
        | (F.coalesce(F.col("merge_label"), F.lit("")) == "")
    ).select(
        F.lit("empty_text").alias("problem"),
        F.col("rule_id").cast("string").alias("subject"),
        F.lit(1).cast("bigint").alias("count"),
    )
    return key_conflicts.unionByName(label_conflicts).unionByName(empty).select(
        "problem", "subject", F.col("count").cast("bigint").alias("count")
    )


def require_clean_rules(rules: DataFrame) -> None:
    """Raise :class:`RouteRulesError` if :func:`route_rules_check` finds any problem."""
    problems = route_rules_check(rules).limit(20).collect()
    if problems:
        listed = ", ".join(f"{r['problem']}:{r['subject']}" for r in problems)
        raise RouteRulesError(f"route rules have problems: {listed}")


def routes(rules: DataFrame) -> DataFrame:
    """Distinct ``(route_key, route)`` pairs; duplicated rules must not duplicate records."""
    return rules.select("route_key", "route").distinct()


def labels(rules: DataFrame) -> DataFrame:
    return rules.select("route", F.col("merge_label").alias("label")).distinct()


def route_records(records: DataFrame, rules: DataFrame, key_col: str = "key") -> DataFrame:
    """Records whose key has a rule, with the rule's ``route``; all other records are dropped."""
    r = routes(rules)
    joined = join_small(records, r, records[key_col] == r["route_key"], "inner")
    return joined.select(*[records[c] for c in records.columns], r["route"])


def with_route(records: DataFrame, rules: DataFrame, key_col: str = "key") -> DataFrame:
    """All records, with ``route`` null for unrouted keys."""
    r = routes(rules)
    joined = join_small(records, r, records[key_col] == r["route_key"], "left")
    return joined.select(*[records[c] for c in records.columns], r["route"])


def select_branch(routed: DataFrame, branch: str) -> DataFrame:
    return routed.where(F.col("route") == F.lit(branch)).drop("route")


def route_audit(routed: DataFrame) -> DataFrame:
    return routed.select("line_id", F.concat(F.col("route"), F.lit(AUDIT_SEPARATOR), F.col("key")).alias("audit"))


def tagged_merge(branch_counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Tag each branch's rows with the branch's merge label (a labelled ``UNION ALL``)."""
    return join_small(branch_counts, labels(rules), "route", "inner")


def merge_tagged(results: dict[str, DataFrame]) -> DataFrame:
    """Union several results, each tagged with its label by position (``{label: df}``)."""
    out = None
    for label, df in results.items():
        tagged = df.withColumn("label", F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("nothing to merge")
    return out


def flatten_merged(tagged: DataFrame) -> DataFrame:
    return tagged.select(
        "window_start",
        "key",
        F.concat(F.col("label"), F.lit(" "), F.col("key_chain")).alias("labelled_chain"),
        "cnt",
    )


def _folded(key: Column | str) -> Column:
    """Lower case, one character for one; ``lower`` alone turns a dotted capital I into two."""
    return F.lower(F.translate(key, "\u0130", "i"))


def unrouted_key_report(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Keys without a rule, with volume, time range and length in characters.

    Records are aggregated per key first; the rule anti-join then runs on one row per key.
    """
    per_key = records.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    r = routes(rules).select("route_key")
    unrouted = join_small(per_key, r, per_key["key"] == r["route_key"], "left_anti")
    return unrouted.select("key", "records", "first_at", "last_at", F.length("key").cast("int").alias("length"))


def route_coverage(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Records and distinct keys per route (null route = unrouted) and their share of all records."""
    per_key = records.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    r = routes(rules)
    keyed = join_small(per_key, r, per_key["key"] == r["route_key"], "left").select(per_key["key"], "n", "route")
    per_route = keyed.groupBy("route").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("keys"))
    total = F.sum("records").over(Window.partitionBy(F.lit(1)))
    return per_route.select(
        "route",
        F.col("records").cast("bigint").alias("records"),
        F.col("keys").cast("bigint").alias("keys"),
        (F.col("records") / total).cast("double").alias("share"),
    )


def key_normalization_audit(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Keys that miss a rule only by letter case (routing itself stays exact)."""
    per_key = records.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    r = routes(rules)
    unmatched = join_small(per_key, r.select("route_key"), per_key["key"] == r["route_key"], "left_anti")
    folded = r.select("route_key", "route", _folded("route_key").alias("folded"))
    hit = join_small(unmatched, folded, _folded(unmatched["key"]) == folded["folded"], "inner")
    return hit.select("key", "route_key", "route", "records")


ROUTE_RULES_CHECK_SQL = """
SELECT 'key_in_many_routes' AS problem, route_key AS subject, count(DISTINCT route) AS count
FROM route_rules GROUP BY route_key HAVING count(DISTINCT route) > 1
UNION ALL
SELECT 'label_conflict', route, count(DISTINCT merge_label)
FROM route_rules GROUP BY route HAVING count(DISTINCT merge_label) > 1
UNION ALL
SELECT 'empty_text', rule_id::VARCHAR, 1 FROM route_rules
WHERE coalesce(route_key, '') = '' OR coalesce(route, '') = '' OR coalesce(merge_label, '') = ''"""

ROUTED_CTE = f"""{PARSED_LINES_CTE},
rules AS (SELECT DISTINCT route_key, route FROM route_rules),
routed AS (SELECT r.*, rules.route FROM records r JOIN rules ON r."key" = rules.route_key)"""

ROUTE_RECORDS_SQL = f"WITH {ROUTED_CTE} SELECT * FROM routed"

SELECT_BRANCH_SQL = f"""WITH {ROUTED_CTE}
SELECT line_id, feed_id, cycle_id, id, "key", created_at, processed_at FROM routed WHERE route = 'Ally'"""

ROUTE_AUDIT_SQL = f"WITH {ROUTED_CTE} SELECT line_id, route || ' item : ' || \"key\" AS audit FROM routed"

UNROUTED_KEY_REPORT_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT "key", count(*) AS records, min(created_at) AS first_at, max(created_at) AS last_at,
       length("key")::INTEGER AS length
FROM records WHERE "key" NOT IN (SELECT route_key FROM route_rules) GROUP BY "key" """

ROUTE_COVERAGE_SQL = f"""WITH {PARSED_LINES_CTE},
rules AS (SELECT DISTINCT route_key, route FROM route_rules),
x AS (SELECT r."key", rules.route FROM records r LEFT JOIN rules ON r."key" = rules.route_key)
SELECT route, count(*) AS records, count(DISTINCT "key") AS keys,
       count(*)::DOUBLE / (SELECT count(*) FROM records) AS share
FROM x GROUP BY route"""

KEY_NORMALIZATION_AUDIT_SQL = f"""WITH {PARSED_LINES_CTE},
rules AS (SELECT DISTINCT route_key, route FROM route_rules),
k AS (SELECT "key", count(*) AS records FROM records GROUP BY "key")
SELECT k."key", rules.route_key, rules.route, k.records
FROM k JOIN rules ON lower(k."key") = lower(rules.route_key)
WHERE k."key" NOT IN (SELECT route_key FROM route_rules)"""
