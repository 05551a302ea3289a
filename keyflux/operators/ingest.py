"""Record ingest: raw feed lines to typed records, plus a rejects quarantine.

``parse_lines`` adds ``id``, ``key`` and ``reason`` to every line in one
narrow projection (no shuffle). ``parse_records`` keeps the lines that parse,
``parse_rejects`` the ones that do not, with the first rule they break.
Together they cover every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.functions.joins import join_small
from keyflux.functions.parsing import normalized_text, parse_fields, split_fields

RECORD_COLUMNS = ("line_id", "feed_id", "cycle_id", "id", "key", "created_at", "processed_at")
REJECT_COLUMNS = ("line_id", "feed_id", "cycle_id", "value", "reason")


def parse_lines(lines: DataFrame) -> DataFrame:
    """All input columns plus ``id`` (int), ``key`` (string) and ``reason`` (null when valid).

    The normalized text and its fields are computed once, in their own projections, and the
    result leaves through ``inline`` of a one-element array. That generator is a fence for
    the optimizer: a later filter on ``id``, ``key`` or ``reason`` (written, or inferred from
    a join) is applied to the parsed rows instead of being pushed below the parse with the
    whole parse expression copied into its condition, which would parse every line twice.
    """
    staged = lines.withColumn("_norm", normalized_text(F.col("value")))
    staged = staged.withColumn("_fields", split_fields(F.col("_norm")))
    parsed = parse_fields(F.col("_norm"), F.col("_fields"))
    fields = F.struct(parsed.id.alias("id"), parsed.key.alias("key"), parsed.reason.alias("reason"))
    return staged.select(*lines.columns, F.inline(F.array(fields)))


def as_records(parsed: DataFrame, on_error: str = "reject") -> DataFrame:
    """Typed records of parsed lines: ``created_at`` is the arrival stamp, ``processed_at`` the
    stamp of the metrics step.

    ``on_error="reject"`` drops bad lines (see :func:`as_rejects`); ``"fail"`` stops the job at
    the first bad line, as a strict feed requires.
    """
    if on_error == "fail":
        parsed = parsed.withColumn(
            "id",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("unparseable line ("), F.col("reason"), F.lit("): "), F.col("value"))),
            ).otherwise(F.col("id")),
        )
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    else:
        parsed = parsed.where(F.col("reason").isNull())
    return parsed.select(
        "line_id",
        "feed_id",
        "cycle_id",
        F.col("id").cast("int").alias("id"),
        "key",
        F.col("received_at").alias("created_at"),
        F.col("handled_at").alias("processed_at"),
    )


def as_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_records(lines: DataFrame, on_error: str = "reject") -> DataFrame:
    return as_records(parse_lines(lines), on_error)


def parse_rejects(lines: DataFrame) -> DataFrame:
    return as_rejects(parse_lines(lines))


def rejects_by_reason(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rejected lines per feed and reason, with their share of the feed's lines.

    One aggregation over ``(feed_id, reason)`` (null reason = parsed) yields both the
    reject counts and the per-feed totals; the feed names are joined afterwards to the
    small aggregate instead of to the lines.
    """
    per = (
        parse_lines(lines)
        .groupBy("feed_id", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = F.sum("n").over(Window.partitionBy("feed_id"))
    out = per.withColumn("feed_lines", totals).where(F.col("reason").isNotNull())
    names = feeds.select("feed_id", "feed_name").dropDuplicates(["feed_id"])
    return join_small(out, names, "feed_id", "left").select(
        "feed_id",
        "feed_name",
        "reason",
        F.col("n").alias("rejected"),
        (F.col("n") / F.col("feed_lines")).cast("double").alias("share"),
    )


# Reference SQL (DuckDB) stating what the parse produces, shared by the oracle queries.
PARSED_LINES_CTE = r"""
stripped AS (
  SELECT *, regexp_replace(translate(value, '[] ', ''), ',+$', '') AS nt FROM feed_lines
),
split_lines AS (
  SELECT *,
    string_split(regexp_replace(nt, '^,', ''), ',') AS parts,
    CASE WHEN coalesce(nt, '') = '' THEN 0
         ELSE len(string_split(regexp_replace(nt, '^,', ''), ',')) END AS n_fields
  FROM stripped
),
parsed AS (
  SELECT line_id, feed_id, cycle_id, received_at, handled_at, value,
    CASE WHEN n_fields = 0 THEN 'no_fields'
         WHEN NOT coalesce(regexp_full_match(parts[1], '[+-]?[0-9]+'), false) THEN 'bad_id'
         WHEN TRY_CAST(parts[1] AS INTEGER) IS NULL THEN 'id_overflow'
         WHEN n_fields = 1 THEN 'no_key' END AS reason,
    TRY_CAST(parts[1] AS INTEGER) AS id,
    CASE WHEN n_fields >= 2 THEN parts[2] END AS "key"
  FROM split_lines
),
records AS (
  SELECT line_id, feed_id, cycle_id, id, "key", received_at AS created_at, handled_at AS processed_at
  FROM parsed WHERE reason IS NULL
)
"""

PARSE_RECORDS_SQL = f"WITH {PARSED_LINES_CTE} SELECT * FROM records"

PARSE_REJECTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, feed_id, cycle_id, value, reason FROM parsed WHERE reason IS NOT NULL"""

REJECTS_BY_REASON_SQL = f"""WITH {PARSED_LINES_CTE},
totals AS (SELECT feed_id, count(*) AS n FROM feed_lines GROUP BY feed_id)
SELECT p.feed_id, f.feed_name, p.reason, count(*) AS rejected,
       count(*)::DOUBLE / any_value(t.n) AS share
FROM parsed p JOIN totals t USING (feed_id)
LEFT JOIN (SELECT DISTINCT ON (feed_id) feed_id, feed_name FROM feeds) f USING (feed_id)
WHERE p.reason IS NOT NULL
GROUP BY p.feed_id, f.feed_name, p.reason"""
