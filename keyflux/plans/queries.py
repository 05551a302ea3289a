"""Ready-to-run queries over a folder of line-feed tables.

Every function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` (``feed_lines``, ``feed_cycles``, ``feeds``, ``route_rules``,
``sink_lines``, ``hourly_totals``), and returns a DataFrame. Queries that run a
whole job write their outputs to a fresh folder under the session's checkpoint
root (:func:`keyflux.session.run_folder`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.chains import decode_chain
from keyflux.operators import capacity, delivery, drift, ingest, metrics, routing, sinkfiles, sketches, store, windows
from keyflux.plans import backfill, jobs
from keyflux.session import run_folder
from keyflux.sinks.text import fan_out, read_bucketed_text
from keyflux.sources import lines as line_sources
from keyflux.sources import tables
from keyflux.sources.generator import generate_feed_lines as generate_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.feed_lines(spark, base_dir)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.parse_records(_lines(spark, base_dir))


def _rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.route_rules(spark, base_dir)


def _routed(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.route_records(_records(spark, base_dir), _rules(spark, base_dir))


# Source and ingest -------------------------------------------------------------------------


def line_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed line, as stored: offset and raw text."""
    return line_sources.line_source(_lines(spark, base_dir))


def parse_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _records(spark, base_dir)


def parse_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every line that does not parse to an output of its own, and return that."""
    folder = run_folder(spark, "parse_rejects")
    ingest.parse_rejects(_lines(spark, base_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def rejects_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.rejects_by_reason(_lines(spark, base_dir), tables.feeds(spark, base_dir))


def ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write typed records and rejects tables; return the records table."""
    return jobs.run_ingest_job(spark, _lines(spark, base_dir), run_folder(spark, "ingest_job"))


# Delivery quality --------------------------------------------------------------------------


def dedup_replayed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.dedup_replayed_lines(_lines(spark, base_dir))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.duplicate_delivery_report(_lines(spark, base_dir))


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.late_line_report(_lines(spark, base_dir))


def unprocessed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.unprocessed_lines(_lines(spark, base_dir))


def feed_arrival_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.feed_arrival_rate(_lines(spark, base_dir), tables.feeds(spark, base_dir))


def cycle_completeness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.cycle_completeness_check(_lines(spark, base_dir), tables.feed_cycles(spark, base_dir))


def cycle_id_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.cycle_id_gaps(_lines(spark, base_dir), tables.feed_cycles(spark, base_dir))


def cycle_timing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.cycle_timing_report(_lines(spark, base_dir), tables.feed_cycles(spark, base_dir))


def feed_gap_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeds that sent nothing for over ten minutes."""
    return capacity.feed_gap_alerts(_lines(spark, base_dir), tables.feeds(spark, base_dir))


def processing_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.processing_backlog(_records(spark, base_dir))


def feed_key_mix_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unlike its other days each feed's key mix was on each day."""
    return drift.feed_key_mix_drift(_records(spark, base_dir))


def lateness_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.lateness_choice(_lines(spark, base_dir))


def generate_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a test feed for the announced cycles as text lines, and return its rows."""
    lines = generate_lines(tables.feed_cycles(spark, base_dir))
    lines.select("value").write.text(run_folder(spark, "generate_feed_lines"))
    return lines


# Windows -----------------------------------------------------------------------------------


def keyed_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.keyed_window_count(_records(spark, base_dir), "2 seconds")


def keyed_window_count_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.keyed_window_count(_records(spark, base_dir), "1 hour")


def window_key_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.window_key_chain(windows.keyed_window_count(_records(spark, base_dir), "2 seconds"))


def hourly_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.hourly_key_counts(_records(spark, base_dir))


def multi_size_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.multi_size_window_count(_records(spark, base_dir), (2, 60, 3600))


def top_keys_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.top_keys_per_hour(windows.hourly_key_counts(_records(spark, base_dir)), 10)


def branch_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.branch_window_count(_routed(spark, base_dir), "5 seconds")


def branch_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    routing.require_clean_rules(rules)
    return jobs.branch_window_join(_lines(spark, base_dir), rules)


# Routing -----------------------------------------------------------------------------------


def route_rules_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.route_rules_check(_rules(spark, base_dir))


def route_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _routed(spark, base_dir)


def select_branch(spark: SparkSession, base_dir: str, branch: str = "Ally") -> DataFrame:
    return routing.select_branch(_routed(spark, base_dir), branch)


def route_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.route_audit(_routed(spark, base_dir))


def unrouted_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.unrouted_key_report(_records(spark, base_dir), _rules(spark, base_dir))


def route_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.route_coverage(_records(spark, base_dir), _rules(spark, base_dir))


def key_normalization_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.key_normalization_audit(_records(spark, base_dir), _rules(spark, base_dir))


def tagged_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    routing.require_clean_rules(rules)
    rows = jobs.split_merge_job_result(_lines(spark, base_dir), rules)
    return rows.select("label", "window_start", "key", "key_chain", "cnt")


def flatten_merged(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    routing.require_clean_rules(rules)
    rows = jobs.split_merge_job_result(_lines(spark, base_dir), rules)
    return routing.flatten_merged(rows)


# Jobs --------------------------------------------------------------------------------------


def count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole count job: rejects, typed rows, text sink and metrics in a fresh folder."""
    return jobs.run_count_job(spark, _lines(spark, base_dir), run_folder(spark, "count_job"))


def backfill_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The count job, with its last day redone from lines that count once however often they were delivered."""
    return backfill.backfill_day(spark, _lines(spark, base_dir), run_folder(spark, "backfill_day"))


def split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_split_job(spark, _lines(spark, base_dir), _rules(spark, base_dir), run_folder(spark, "split_job"))


def split_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_split_merge_job(
        spark, _lines(spark, base_dir), _rules(spark, base_dir), run_folder(spark, "split_merge_job")
    )


def stage_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.stage_reconciliation(_lines(spark, base_dir), _rules(spark, base_dir))


# Metrics -----------------------------------------------------------------------------------


def record_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.record_latency(_records(spark, base_dir))


def stream_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.stream_summary(_records(spark, base_dir))


def route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.route_summary(_routed(spark, base_dir))


def branch_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.branch_metrics(_routed(spark, base_dir))


def running_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.running_metrics_of_records(_records(spark, base_dir))


def metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.metrics_report(metrics.running_metrics_of_records(_records(spark, base_dir)))


def latency_by_key_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.latency_by_key_hour(_records(spark, base_dir))


def feed_latency_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.feed_latency_summary(_records(spark, base_dir), tables.feeds(spark, base_dir))


def latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.latency_percentiles(_records(spark, base_dir))


def first_seen_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.first_seen_keys(_records(spark, base_dir))


def running_distinct_keys_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.running_distinct_keys_daily(_records(spark, base_dir))


# Estimates ---------------------------------------------------------------------------------


def approx_distinct_keys_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_keys_hourly(_records(spark, base_dir))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_latency_quantiles(_records(spark, base_dir))


def heavy_hitter_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_hitter_keys(_records(spark, base_dir))


# Sinks -------------------------------------------------------------------------------------


def read_back_count_lines(spark: SparkSession, text_path: str) -> DataFrame:
    """Recover ``(bucket, key, cnt)`` from ``(chain,cnt)`` lines in bucket folders."""
    raw = read_bucketed_text(spark, text_path)
    body = F.regexp_extract("value", r"(?s)^\((.*),([0-9]+)\)$", 1)
    cnt = F.regexp_extract("value", r"(?s)^\((.*),([0-9]+)\)$", 2).try_cast("bigint")
    # A chain that was too long to write out is its key.
    return raw.select("bucket", F.coalesce(decode_chain(body, cnt), body).alias("key"), cnt.alias("cnt"))


def text_sink_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the count job, then read its text folders back into (bucket, key, cnt)."""
    folder = run_folder(spark, "text_sink_roundtrip")
    jobs.run_count_job(spark, _lines(spark, base_dir), folder)
    return read_back_count_lines(spark, jobs.JobPaths(folder).text)


def merged_text_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the split-and-merge job and read back its untagged and tagged lines."""
    folder = run_folder(spark, "merged_text_sink")
    rules = _rules(spark, base_dir)
    jobs.run_split_merge_job(spark, _lines(spark, base_dir), rules, folder)
    raw = read_bucketed_text(spark, jobs.JobPaths(folder).text)
    # One row with all labels, as small as the rule table.
    labels = routing.labels(rules).agg(F.collect_set("label").alias("labels"))
    tagged = F.exists("labels", lambda label: F.col("value").startswith(F.concat(F.lit("("), label, F.lit(","))))
    return raw.join(labels, F.lit(True)).select("bucket", F.col("value").alias("line"), tagged.alias("tagged"))


def fanout_sinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute the count job once, deliver it to a text and a table target, read both back."""
    folder = run_folder(spark, "fanout_sinks")
    targets = {"table": f"{folder}/table", "text": f"{folder}/text"}
    result = jobs.count_job_result(_lines(spark, base_dir))
    written = fan_out(result, targets, batch_id=0)
    table_rows = spark.read.parquet(written["table"]).select(
        F.lit("table").alias("target"), "bucket", "sink_line"
    )
    text_rows = read_bucketed_text(spark, written["text"]).select(
        F.lit("text").alias("target"), "bucket", F.col("value").alias("sink_line")
    )
    return table_rows.unionByName(text_rows)


def sink_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinkfiles.sink_reload(tables.sink_lines(spark, base_dir)).select(*sinkfiles.SINK_RELOAD_COLUMNS)


def sink_chain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinkfiles.sink_chain_check(sinkfiles.sink_reload(tables.sink_lines(spark, base_dir)))


def sink_committed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinkfiles.sink_committed_counts(sinkfiles.sink_reload(tables.sink_lines(spark, base_dir)))


def sink_unfinished_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinkfiles.sink_unfinished_files(sinkfiles.sink_reload(tables.sink_lines(spark, base_dir)))


def sink_pair_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinkfiles.sink_pair_check(sinkfiles.sink_reload(tables.sink_lines(spark, base_dir)), _rules(spark, base_dir))


# Published totals --------------------------------------------------------------------------


def hourly_totals_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.hourly_totals_latest(tables.hourly_totals(spark, base_dir))


def hourly_totals_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.hourly_totals_drift(
        store.hourly_totals_latest(tables.hourly_totals(spark, base_dir)),
        windows.hourly_key_counts(_records(spark, base_dir)),
    )


def hourly_totals_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the published totals into a working store, then upsert fresh hourly counts into it."""
    folder = run_folder(spark, "hourly_totals_upsert")
    store_path = f"{folder}/store"
    store.init_store(spark, tables.hourly_totals(spark, base_dir), store_path)
    fresh = windows.hourly_key_counts(_records(spark, base_dir)).withColumnRenamed("key", "route_key")
    return store.upsert_hourly_totals(spark, fresh, store_path, result_path=f"{folder}/merged")
