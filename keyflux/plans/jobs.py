"""End-to-end batch jobs: count, split, split-and-merge, ingest, and stage reconciliation.

Each ``*_result`` function is a lazy ``DataFrame -> DataFrame`` plan; each
``run_*`` function executes the whole job against an output folder. The feed is
read and parsed once: counts and rejected lines leave the same aggregation
(:func:`counts_and_rejects`) and are written to one staged table, from which

* rejected lines (with their reason) go to ``rejects/``;
* counts per window and key go to ``windows/``;
* text lines go to ``text/`` in hourly ``bucket=`` folders;
* the metrics row goes to ``metrics/``.

Tables hold keys and counts. Chains, which grow with the counts, are rendered by
the text sink, and for whoever reads the result (:func:`with_lines`).

Every output is written in ``overwrite`` mode, so a fresh run replaces what
the previous run wrote to the same folder. Routing is a broadcast join against the
(size-checked) rule table placed *before* the aggregation, so unrouted records are
dropped before anything shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.chains import LONGEST_CHAIN, sink_line
from keyflux.functions.joins import join_small
from keyflux.functions.timecols import floor_time, hour_bucket, latency_ms, size_micros, window_end
from keyflux.operators.ingest import PARSED_LINES_CTE, RECORD_COLUMNS, REJECT_COLUMNS, as_records, parse_lines
from keyflux.operators.metrics import _combine_key_stats
from keyflux.operators.routing import labels, require_clean_rules, route_records, with_route
from keyflux.operators.windows import DEFAULT_SIZE, keyed_window_count, with_sink_columns
from keyflux.session import cut_lineage
from keyflux.sinks.text import cluster_by_folder, write_lines

COUNT_COLUMNS = ("window_start", "window_end", "key", "key_chain", "cnt", "sink_line", "bucket")
SPLIT_COLUMNS = ("route",) + COUNT_COLUMNS
MERGE_COLUMNS = (
    "label",
    "route",
    "window_start",
    "window_end",
    "key",
    "key_chain",
    "cnt",
    "untagged_line",
    "tagged_line",
    "bucket",
)


@dataclass(frozen=True)
class JobPaths:
    """Output folders of one job run under ``root``."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def rejects(self) -> str:
        return self._p("rejects")

    @property
    def records(self) -> str:
        return self._p("records")

    @property
    def parsed(self) -> str:
        return self._p("parsed")

    @property
    def windows(self) -> str:
        return self._p("windows")

    @property
    def text(self) -> str:
        return self._p("text")

    @property
    def metrics(self) -> str:
        return self._p("metrics")


STATS_COLUMNS = ("window_start", "key", "cnt", "n", "lat_sum", "lat_min", "lat_max")


def counts_and_rejects(lines: DataFrame, size: str | int = DEFAULT_SIZE, rules: DataFrame | None = None) -> DataFrame:
    """Window counts of the lines that parse, and the lines that don't, from one pass over the feed.

    Rows with a null ``reason`` hold ``STATS_COLUMNS`` (and ``route`` if ``rules`` are given):
    counts per window and key with the latency statistics of registered records. The others
    are rejected lines, ``cnt`` times each. With ``rules``, unrouted records are dropped.
    """
    parsed, extra = parse_lines(lines), []
    ok = F.col("reason").isNull()
    if rules is not None:
        parsed, extra = with_route(parsed, rules).where("route is not null or reason is not null"), ["route"]
    latency = F.when(ok, latency_ms("received_at", "handled_at"))
    start = F.when(ok, floor_time("received_at", size_micros(size))).alias("window_start")
    rejected = [F.when(~ok, F.col(name)).alias(name) for name in REJECT_COLUMNS]
    return parsed.groupBy(start, *extra, F.when(ok, F.col("key")).alias("key"), *rejected).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(latency).alias("n"),
        F.sum(latency).alias("lat_sum"),
        F.min(latency).alias("lat_min"),
        F.max(latency).alias("lat_max"),
    )


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The window counts and the rejected lines of :func:`counts_and_rejects`."""
    route = [name for name in outcomes.columns if name == "route"]
    rejects = outcomes.where("rejected").select(*REJECT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("cnt"))).alias("_copy"))
    return outcomes.where("not rejected").select(*route, *STATS_COLUMNS), rejects.drop("_copy")


def metrics_from_stats(stats: DataFrame) -> DataFrame:
    """The single job metrics row from :func:`counts_and_rejects`."""
    per_key = stats.groupBy("key").agg(
        F.sum("n").alias("n"),
        F.sum("lat_sum").alias("lat_sum"),
        F.min("lat_min").alias("lat_min"),
        F.max("lat_max").alias("lat_max"),
    )
    return _combine_key_stats(per_key, ())


def count_job_result(lines: DataFrame, size: str | int = DEFAULT_SIZE) -> DataFrame:
    """Lazy count-job rows: every parsed record counted per window and key, with chain and sink line."""
    counts = keyed_window_count(as_records(parse_lines(lines)), size)
    return with_sink_columns(counts).select(*COUNT_COLUMNS)


def split_counts(lines: DataFrame, rules: DataFrame, size: str | int = DEFAULT_SIZE) -> DataFrame:
    routed = route_records(as_records(parse_lines(lines)), rules)
    size_us = size_micros(size)
    counts = routed.groupBy("route", floor_time("created_at", size_us).alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.withColumn("window_end", window_end("window_start", size_us))


def split_job_result(lines: DataFrame, rules: DataFrame, size: str | int = DEFAULT_SIZE) -> DataFrame:
    return with_sink_columns(split_counts(lines, rules, size)).select(*SPLIT_COLUMNS)


def branch_window_join(
    lines: DataFrame, rules: DataFrame, left: str = "Foreign", right: str = "Ally", size: str | int = DEFAULT_SIZE
) -> DataFrame:
    """The counts of two branches side by side: every pair of their keys that share a window."""
    # Both sides read the counts; compute them once.
    counts = cut_lineage(split_counts(lines, rules, size).select("route", "window_start", "window_end", "key", "cnt"))

    def branch(route: str) -> DataFrame:
        name = route.lower()
        rows = counts.where(F.col("route") == route).drop("route")
        return rows.withColumnsRenamed({"key": f"{name}_key", "cnt": f"{name}_cnt"})

    return branch(left).join(branch(right), ["window_start", "window_end"])


def with_lines(rows: DataFrame, longest: int = LONGEST_CHAIN) -> DataFrame:
    """Add the key chain and the text line to counts; rows with a merge label get an untagged and a tagged line."""
    rows = with_sink_columns(rows, longest)
    if "label" not in rows.columns:
        return rows
    tagged = sink_line(F.col("label"), F.col("key_chain"), F.col("cnt"))
    return rows.withColumnRenamed("sink_line", "untagged_line").withColumn("tagged_line", tagged)


def write_text(
    rows: DataFrame, path: str, partition_cols: tuple[str, ...] = ("bucket",), longest: int = LONGEST_CHAIN, replace: str = "static"
) -> None:
    """Write the text lines of counts into their folders. Keys are shuffled, and lines rendered where they are written."""
    render_text(cluster_by_folder(rows, partition_cols, F.xxhash64("window_start", "key")), path, partition_cols, longest, replace)


def render_text(
    rows: DataFrame, path: str, partition_cols: tuple[str, ...] = ("bucket",), longest: int = LONGEST_CHAIN, replace: str = "static"
) -> None:
    """:func:`write_text` for counts that lie together by folder already."""
    lines = with_lines(rows, longest)
    values = F.array("untagged_line", "tagged_line") if "label" in rows.columns else F.array("sink_line")
    write_lines(lines.select(F.explode(values).alias("value"), *partition_cols), path, partition_cols, replace=replace)


def with_labels(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each branch's rows with its merge label."""
    return join_small(rows, labels(rules), "route")


def split_merge_job_result(lines: DataFrame, rules: DataFrame, size: str | int = DEFAULT_SIZE) -> DataFrame:
    return with_lines(with_labels(split_counts(lines, rules, size), rules)).select(*MERGE_COLUMNS)


def _run(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    size: str | int,
    rules: DataFrame | None = None,
    merge: bool = False,
    longest: int = LONGEST_CHAIN,
) -> DataFrame:
    if rules is not None:
        require_clean_rules(rules)
    paths = JobPaths(output_dir)
    outcomes = counts_and_rejects(lines, size, rules).withColumn("rejected", F.col("reason").isNotNull())
    outcomes.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("rejected").parquet(paths.parsed)
    stats, rejects = split_outcomes(spark.read.schema(outcomes.schema).parquet(paths.parsed))
    rejects.write.mode("overwrite").parquet(paths.rejects)
    metrics_from_stats(stats).coalesce(1).write.mode("overwrite").parquet(paths.metrics)
    counts = stats.drop("n", "lat_sum", "lat_min", "lat_max").withColumn("window_end", window_end("window_start", size_micros(size)))
    if merge:
        counts = with_labels(counts, rules)
    counts.withColumn("bucket", hour_bucket("window_end")).write.mode("overwrite").parquet(paths.windows)
    written = spark.read.parquet(paths.windows)
    write_text(written, paths.text, ("bucket",) if merge or rules is None else ("route", "bucket"), longest)
    return with_lines(written, longest).select(*(MERGE_COLUMNS if merge else COUNT_COLUMNS if rules is None else SPLIT_COLUMNS))


def run_count_job(
    spark: SparkSession, lines: DataFrame, output_dir: str, size: str | int = DEFAULT_SIZE, longest: int = LONGEST_CHAIN
) -> DataFrame:
    """Parse, count per window and key, write rejects, typed rows, text lines and metrics.

    Chains of more than ``longest`` bytes are left out of the text lines and the result.
    """
    return _run(spark, lines, output_dir, size, longest=longest)


def run_split_job(
    spark: SparkSession, lines: DataFrame, rules: DataFrame, output_dir: str, size: str | int = DEFAULT_SIZE
) -> DataFrame:
    """Route records by exact key, count each branch per window, write outputs and shared metrics."""
    return _run(spark, lines, output_dir, size, rules)


def run_split_merge_job(
    spark: SparkSession, lines: DataFrame, rules: DataFrame, output_dir: str, size: str | int = DEFAULT_SIZE
) -> DataFrame:
    """The split job, then each branch's rows tagged with its merge label, both forms written."""
    return _run(spark, lines, output_dir, size, rules, merge=True)


def run_ingest_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the typed records table and the rejects table; return the records table.

    Both come from one table of parsed lines, so each line is read and parsed once. That table has
    no folders by outcome, for which every task would sort all its lines.
    """
    paths = JobPaths(output_dir)
    parsed = parse_lines(lines)
    ok = F.col("reason").isNull()
    stamps = {"created_at": "received_at", "processed_at": "handled_at"}
    typed = parsed.select(
        *(F.col(stamps.get(name, name)).alias(name) for name in RECORD_COLUMNS),
        F.when(~ok, F.col("value")).alias("value"),
        "reason",
        (~ok).alias("rejected"),
    )
    typed.write.mode("overwrite").parquet(paths.parsed)
    written = spark.read.schema(typed.schema).parquet(paths.parsed)
    written.where("rejected").select(*REJECT_COLUMNS).write.mode("overwrite").parquet(paths.rejects)
    records = written.where("not rejected").select(*RECORD_COLUMNS)
    records.write.mode("overwrite").parquet(paths.records)
    return spark.read.schema(records.schema).parquet(paths.records)


def read_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(JobPaths(output_dir).metrics)


def stage_reconciliation(lines: DataFrame, rules: DataFrame, size: str | int = DEFAULT_SIZE) -> DataFrame:
    """Row counts of every stage, so a line lost between stages shows as a broken law.

    The lines are read and parsed once into counts per window and key, which all stages use.
    """
    ok = F.col("reason").isNull()
    window = F.when(ok, floor_time("received_at", size_micros(size))).alias("window_start")
    parsed = parse_lines(lines).groupBy(window, F.when(ok, F.col("key")).alias("key"), ok.alias("parsed")).agg(
        F.count(F.lit(1)).alias("n"), F.count("handled_at").alias("registered")
    )
    parsed = cut_lineage(parsed)
    records = with_route(parsed.where("parsed"), rules)
    line_counts = parsed.agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("parsed"), F.col("n"))).alias("records"),
        F.sum(F.when(~F.col("parsed"), F.col("n"))).alias("rejects"),
    )
    routing = records.agg(
        F.sum(F.when(F.col("route").isNotNull(), F.col("n"))).alias("routed"),
        F.sum(F.when(F.col("route").isNull(), F.col("n"))).alias("unrouted"),
        F.sum("registered").alias("registered"),
    )
    windows = records.groupBy("window_start", "key", "route").agg(F.sum("n").alias("cnt"))
    counted = windows.agg(F.sum("cnt").alias("counted"))
    routed_counted = windows.where("route is not null").agg(F.sum("cnt").alias("routed_counted"))

    def stages(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{n}', coalesce(`{n}`, 0)" for n in names)
        return df.selectExpr(f"stack({len(names)}, {pairs}) AS (stage, rows)")

    out = (
        stages(line_counts, ["lines", "records", "rejects"])
        .unionByName(stages(routing, ["routed", "unrouted", "registered"]))
        .unionByName(stages(counted, ["counted"]))
        .unionByName(stages(routed_counted, ["routed_counted"]))
    )
    return out.select("stage", F.col("rows").cast("bigint").alias("rows"))


# Reference SQL (DuckDB).
_COUNT_ROWS_SQL = """
  SELECT make_timestamptz(epoch_us(created_at) // 2000000 * 2000000) AS window_start,
         make_timestamptz(epoch_us(created_at) // 2000000 * 2000000 + 2000000) AS window_end,
         "key", count(*) AS cnt
  FROM {source} GROUP BY ALL"""

_CHAIN_COLUMNS = """window_start, window_end, "key",
       repeat("key" || '-', cnt - 1) || "key" AS key_chain, cnt,
       '(' || repeat("key" || '-', cnt - 1) || "key" || ',' || cnt || ')' AS sink_line,
       strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket"""

COUNT_JOB_SQL = f"""WITH {PARSED_LINES_CTE},
c AS ({_COUNT_ROWS_SQL.format(source="records")})
SELECT {_CHAIN_COLUMNS} FROM c"""

SPLIT_JOB_SQL = f"""WITH {PARSED_LINES_CTE},
rules AS (SELECT DISTINCT route_key, route FROM route_rules),
routed AS (SELECT records.*, rules.route FROM records JOIN rules ON records."key" = rules.route_key),
c AS (
  SELECT route, make_timestamptz(epoch_us(created_at) // 2000000 * 2000000) AS window_start,
         make_timestamptz(epoch_us(created_at) // 2000000 * 2000000 + 2000000) AS window_end,
         "key", count(*) AS cnt
  FROM routed GROUP BY ALL)
SELECT route, {_CHAIN_COLUMNS} FROM c"""

BRANCH_WINDOW_JOIN_SQL = f"""WITH s AS ({SPLIT_JOB_SQL})
SELECT f.window_start, f.window_end, f."key" AS foreign_key, f.cnt AS foreign_cnt, a."key" AS ally_key, a.cnt AS ally_cnt
FROM s f JOIN s a USING (window_start) WHERE f.route = 'Foreign' AND a.route = 'Ally'"""

SPLIT_MERGE_JOB_SQL = f"""WITH s AS ({SPLIT_JOB_SQL}),
l AS (SELECT DISTINCT route, merge_label AS label FROM route_rules)
SELECT l.label, s.route, s.window_start, s.window_end, s."key", s.key_chain, s.cnt,
       s.sink_line AS untagged_line,
       '(' || l.label || ',' || s.key_chain || ',' || s.cnt || ')' AS tagged_line,
       s.bucket
FROM s JOIN l USING (route)"""

TAGGED_MERGE_SQL = f"""WITH m AS ({SPLIT_MERGE_JOB_SQL})
SELECT label, window_start, "key", key_chain, cnt FROM m"""

FLATTEN_MERGED_SQL = f"""WITH m AS ({SPLIT_MERGE_JOB_SQL})
SELECT window_start, "key", label || ' ' || key_chain AS labelled_chain, cnt FROM m"""

BRANCH_WINDOW_COUNT_SQL = f"""WITH {PARSED_LINES_CTE},
rules AS (SELECT DISTINCT route_key, route FROM route_rules),
routed AS (SELECT records.*, rules.route FROM records JOIN rules ON records."key" = rules.route_key)
SELECT route, make_timestamptz(epoch_us(created_at) // 5000000 * 5000000) AS window_start,
       make_timestamptz(epoch_us(created_at) // 5000000 * 5000000 + 5000000) AS window_end,
       count(*) AS cnt
FROM routed GROUP BY ALL"""

INGEST_JOB_SQL = f"WITH {PARSED_LINES_CTE} SELECT * FROM records"

STAGE_RECONCILIATION_SQL = f"""WITH {PARSED_LINES_CTE},
rules AS (SELECT DISTINCT route_key, route FROM route_rules),
routed AS (SELECT records.* FROM records JOIN rules ON records."key" = rules.route_key)
SELECT 'lines' AS stage, (SELECT count(*) FROM feed_lines) AS rows
UNION ALL SELECT 'records', (SELECT count(*) FROM records)
UNION ALL SELECT 'rejects', (SELECT count(*) FROM parsed WHERE reason IS NOT NULL)
UNION ALL SELECT 'routed', (SELECT count(*) FROM routed)
UNION ALL SELECT 'unrouted', (SELECT count(*) FROM records) - (SELECT count(*) FROM routed)
UNION ALL SELECT 'registered', (SELECT count(*) FROM records WHERE processed_at IS NOT NULL)
UNION ALL SELECT 'counted', (SELECT count(*) FROM records)
UNION ALL SELECT 'routed_counted', (SELECT count(*) FROM routed)"""

TEXT_SINK_ROUNDTRIP_SQL = f"""WITH c AS ({COUNT_JOB_SQL})
SELECT bucket, "key", cnt FROM c"""

MERGED_LINES_SQL = f"""WITH m AS ({SPLIT_MERGE_JOB_SQL})
SELECT bucket, unnest([untagged_line, tagged_line]) AS line FROM m"""

MERGED_TEXT_SINK_SQL = f"""WITH m AS ({SPLIT_MERGE_JOB_SQL})
SELECT bucket, untagged_line AS line, false AS tagged FROM m
UNION ALL SELECT bucket, tagged_line, true FROM m"""

FANOUT_SINKS_SQL = f"""WITH c AS ({COUNT_JOB_SQL})
SELECT 'table' AS target, bucket, sink_line FROM c
UNION ALL SELECT 'text', bucket, sink_line FROM c"""
