"""Reading back text lines that earlier runs' sinks left behind.

A sink line is ``(chain,count)`` or ``(label,chain,count)``. Files that were
still being written (``in-progress`` or ``pending``) may end in a cut-off
line, and a chain may disagree with its count. :func:`sink_reload` types every
line and flags it ``ok``, ``bad_chain`` or ``malformed``; the other reports
aggregate that. The key of a chain is recovered from its length and count
(:func:`keyflux.functions.chains.decode_chain`), so keys containing ``-`` are
never split apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.functions.chains import decode_chain
from keyflux.functions.joins import join_small
from keyflux.operators.routing import routes


def parse_sink_value(value: F.Column) -> tuple[F.Column, F.Column, F.Column, F.Column]:
    """``(label, key_chain, cnt, well_formed)`` of a sink line; fields are null unless well formed."""
    framed = value.startswith("(") & value.endswith(")") & (F.length(value) >= 2)
    inner = value.substr(F.lit(2), F.length(value) - F.lit(2))
    parts = F.split(inner, ",", -1)
    n = F.size(parts)
    count_text = F.get(parts, n - F.lit(1))
    count_value = count_text.try_cast("bigint")
    well_formed = (
        framed
        & ((n == 2) | (n == 3))
        & F.coalesce(count_text.rlike(r"^[0-9]+\z"), F.lit(False))
        & count_value.isNotNull()
        & (count_value >= 1)
    )
    label = F.when(well_formed & (n == 3), F.get(parts, 0))
    chain = F.when(well_formed, F.get(parts, n - F.lit(2)))
    cnt = F.when(well_formed, count_value)
    return label, chain, cnt, well_formed


def sink_reload(sink: DataFrame) -> DataFrame:
    """One typed row per sink line with its status: ``ok``, ``bad_chain`` or ``malformed``.

    Both derived stages leave through ``inline`` of a one-element array, so filters on the
    status (written or inferred) are applied to the typed rows instead of being pushed
    below with the parse and the chain check copied into their condition.
    """
    passthrough = ["sink_line_id", "run_id", "bucket", "file_state", "file_name", "line_no"]
    label, chain, cnt, well_formed = parse_sink_value(F.col("value"))
    typed = sink.select(
        *passthrough,
        F.inline(F.array(F.struct(label.alias("label"), chain.alias("key_chain"), cnt.alias("cnt"), well_formed.alias("_ok")))),
    )
    key = F.when(F.col("_ok"), decode_chain(F.col("key_chain"), F.col("cnt")))
    keyed = typed.select(*passthrough, "label", "key_chain", "cnt", "_ok", F.inline(F.array(F.struct(key.alias("key")))))
    status = F.when(~F.col("_ok"), F.lit("malformed")).when(F.col("key").isNull(), F.lit("bad_chain")).otherwise(F.lit("ok"))
    return keyed.withColumn("status", status).drop("_ok")


SINK_RELOAD_COLUMNS = ("sink_line_id", "run_id", "bucket", "file_state", "label", "key_chain", "cnt", "key", "status")


def sink_chain_check(reloaded: DataFrame) -> DataFrame:
    def count_status(s: str) -> F.Column:
        return F.count(F.when(F.col("status") == s, F.lit(1))).cast("bigint")

    return reloaded.groupBy("run_id", "bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        count_status("ok").alias("ok"),
        count_status("bad_chain").alias("bad_chain"),
        count_status("malformed").alias("malformed"),
        F.count(F.when(F.col("file_state") != "finished", F.lit(1))).cast("bigint").alias("unfinished"),
    )


def sink_committed_counts(reloaded: DataFrame) -> DataFrame:
    """Per run, bucket and key: windows and counts from finished files' untagged ``ok`` lines."""
    committed = reloaded.where(
        (F.col("status") == "ok") & (F.col("file_state") == "finished") & F.col("label").isNull()
    )
    return committed.groupBy("run_id", "bucket", "key").agg(
        F.count(F.lit(1)).cast("bigint").alias("windows"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def sink_unfinished_files(reloaded: DataFrame) -> DataFrame:
    """Files left in-progress or pending, and whether their last line was cut off."""
    unfinished = reloaded.where(F.col("file_state") != "finished")
    return unfinished.groupBy("run_id", "bucket", "file_name").agg(
        F.max("file_state").alias("file_state"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.max_by(F.col("status") == "malformed", "line_no").alias("truncated"),
    )


def sink_pair_check(reloaded: DataFrame, rules: DataFrame) -> DataFrame:
    """Runs and buckets where tagged lines and their routed untagged twins do not pair up.

    Both sides are counted per ``(run, bucket, chain, cnt)``; the multiset symmetric
    difference is then the sum of ``|tagged - untagged|`` over those groups.
    """
    ok = reloaded.where(F.col("status") == "ok")
    r = routes(rules).select("route_key").distinct()
    untagged = join_small(
        ok.where(F.col("label").isNull()), r, F.col("key") == r["route_key"], "left_semi"
    ).select("run_id", "bucket", "key_chain", "cnt", F.lit(0).alias("t"), F.lit(1).alias("u"))
    tagged = ok.where(F.col("label").isNotNull()).select(
        "run_id", "bucket", "key_chain", "cnt", F.lit(1).alias("t"), F.lit(0).alias("u")
    )
    per_line = tagged.unionByName(untagged).groupBy("run_id", "bucket", "key_chain", "cnt").agg(
        F.sum("t").alias("t"), F.sum("u").alias("u")
    )
    per_bucket = per_line.groupBy("run_id", "bucket").agg(
        F.sum("t").cast("bigint").alias("tagged"),
        F.sum("u").cast("bigint").alias("untagged"),
        F.sum(F.abs(F.col("t") - F.col("u"))).cast("bigint").alias("unmatched"),
    )
    return per_bucket.where(F.col("unmatched") > 0)


# Reference SQL (DuckDB).
SINK_RELOAD_SQL = r"""
WITH a AS (
  SELECT *, substring(value, 2, length(value) - 2) AS inner_text,
         starts_with(value, '(') AND ends_with(value, ')') AND length(value) >= 2 AS framed
  FROM sink_lines
), b AS (
  SELECT *, string_split(inner_text, ',') AS parts, len(string_split(inner_text, ',')) AS n FROM a
), c AS (
  SELECT *, parts[n] AS count_text, TRY_CAST(parts[n] AS BIGINT) AS count_value FROM b
), d AS (
  SELECT *, framed AND n IN (2, 3) AND coalesce(regexp_full_match(count_text, '[0-9]+'), false)
            AND count_value IS NOT NULL AND count_value >= 1 AS wf FROM c
), e AS (
  SELECT sink_line_id, run_id, bucket, file_state,
         CASE WHEN wf AND n = 3 THEN parts[1] END AS label,
         CASE WHEN wf THEN parts[n - 1] END AS key_chain,
         CASE WHEN wf THEN count_value END AS cnt, wf
  FROM d
), f AS (
  SELECT *, CASE WHEN wf AND (length(key_chain) - cnt + 1) >= 0 AND (length(key_chain) - cnt + 1) % cnt = 0
                 THEN substring(key_chain, 1, ((length(key_chain) - cnt + 1) // cnt)::INTEGER) END AS cand
  FROM e
)
SELECT sink_line_id, run_id, bucket, file_state, label, key_chain, cnt,
       CASE WHEN cand IS NOT NULL AND repeat(cand || '-', cnt - 1) || cand = key_chain
            THEN cand END AS "key",
       CASE WHEN NOT wf THEN 'malformed'
            WHEN cand IS NOT NULL AND repeat(cand || '-', cnt - 1) || cand = key_chain
            THEN 'ok' ELSE 'bad_chain' END AS status
FROM f"""

SINK_CHAIN_CHECK_SQL = f"""WITH r AS ({SINK_RELOAD_SQL})
SELECT run_id, bucket, count(*) AS lines, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'bad_chain') AS bad_chain,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE file_state <> 'finished') AS unfinished
FROM r GROUP BY run_id, bucket"""

SINK_COMMITTED_COUNTS_SQL = f"""WITH r AS ({SINK_RELOAD_SQL})
SELECT run_id, bucket, "key", count(*) AS windows, sum(cnt)::BIGINT AS cnt
FROM r WHERE status = 'ok' AND file_state = 'finished' AND label IS NULL
GROUP BY run_id, bucket, "key" """

SINK_UNFINISHED_FILES_SQL = f"""WITH r AS ({SINK_RELOAD_SQL}),
x AS (SELECT r.*, s.file_name, s.line_no FROM r JOIN sink_lines s USING (sink_line_id))
SELECT run_id, bucket, file_name, any_value(file_state) AS file_state, count(*) AS lines,
       arg_max(status = 'malformed', line_no) AS truncated
FROM x WHERE file_state <> 'finished' GROUP BY run_id, bucket, file_name"""

SINK_PAIR_CHECK_SQL = f"""WITH r AS ({SINK_RELOAD_SQL}),
t AS (SELECT run_id, bucket, key_chain, cnt, count(*) AS t FROM r
      WHERE status = 'ok' AND label IS NOT NULL GROUP BY ALL),
u AS (SELECT run_id, bucket, key_chain, cnt, count(*) AS u FROM r
      WHERE status = 'ok' AND label IS NULL AND "key" IN (SELECT route_key FROM route_rules) GROUP BY ALL),
j AS (SELECT coalesce(t.run_id, u.run_id) AS run_id, coalesce(t.bucket, u.bucket) AS bucket,
             coalesce(t.t, 0) AS t, coalesce(u.u, 0) AS u
      FROM t FULL OUTER JOIN u ON t.run_id = u.run_id AND t.bucket = u.bucket
                               AND t.key_chain = u.key_chain AND t.cnt = u.cnt)
SELECT run_id, bucket, sum(t)::BIGINT AS tagged, sum(u)::BIGINT AS untagged, sum(abs(t - u))::BIGINT AS unmatched
FROM j GROUP BY run_id, bucket HAVING sum(abs(t - u)) > 0"""
