"""Streaming queries over a folder of line-feed tables.

Each function reads ``feed_lines`` from ``base_dir`` as an unbounded file
stream, runs the streaming job until all available input is processed
(``availableNow``), and returns the job's result table. The outputs and the
Spark checkpoint live in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators.store import init_store
from keyflux.plans.jobs import COUNT_COLUMNS, MERGE_COLUMNS, SPLIT_COLUMNS
from keyflux.session import run_folder
from keyflux.sinks.text import read_bucketed_text
from keyflux.sources import tables
from keyflux.streaming import jobs as sj
from keyflux.streaming import process as sp


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return sj.read_line_stream(spark, tables.table_path(base_dir, "feed_lines"))


def count_job_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "count_job_stream")
    sj.run_to_end(sj.start_window_job(spark, _stream(spark, base_dir), folder))
    return sj.read_windows(spark, folder, COUNT_COLUMNS)


def split_job_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "split_job_stream")
    rules = tables.route_rules(spark, base_dir)
    sj.run_to_end(sj.start_window_job(spark, _stream(spark, base_dir), folder, rules=rules))
    return sj.read_windows(spark, folder, SPLIT_COLUMNS)


def split_merge_job_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "split_merge_job_stream")
    rules = tables.route_rules(spark, base_dir)
    sj.run_to_end(sj.start_window_job(spark, _stream(spark, base_dir), folder, rules=rules, merge=True))
    return sj.read_windows(spark, folder, MERGE_COLUMNS)


def stream_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_window_count")
    sj.run_to_end(sj.start_window_job(spark, _stream(spark, base_dir), folder, text=False))
    return sj.read_windows(spark, folder, ("window_start", "window_end", "key", "cnt"))


def stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_ingest_job")
    sj.run_to_end(sj.start_ingest_job(spark, _stream(spark, base_dir), folder))
    return spark.read.parquet(sj.StreamPaths(folder).records).drop("batch_id")


def stream_running_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_running_metrics")
    sj.run_to_end(sj.start_running_metrics(spark, _stream(spark, base_dir), folder))
    return sj.read_snapshot(spark, folder)


def stream_hourly_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_hourly_upsert")
    store_path = f"{folder}/store"
    init_store(spark, tables.hourly_totals(spark, base_dir), store_path)
    sj.run_to_end(sj.start_hourly_upsert(spark, _stream(spark, base_dir), folder, store_path))
    return sj.store_state(spark, store_path, folder)


def stream_late_drop_count(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_late_drop_count")
    sj.run_to_end(sj.start_late_drop_count(spark, _stream(spark, base_dir), folder))
    return spark.read.parquet(sj.StreamPaths(folder).windows)


def live_processing_time_count(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "live_processing_time_count")
    sj.run_to_end(sj.start_processing_time_count(spark, _stream(spark, base_dir), folder))
    updates = spark.read.parquet(sj.StreamPaths(folder).windows)
    # Every batch that touches a window reports its count so far; the highest is the final one.
    return updates.groupBy("window_start", "window_end", "key").agg(F.max("cnt").alias("cnt"))


def custom_process_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """An inventory of keys per feed, run as a process of the caller's own."""
    folder, keys = run_folder(spark, "custom_process_stream"), ("feed_id", "key")
    for query in sp.start_process(_stream(spark, base_dir), folder, sp.feed_inventory, keys):
        sj.run_to_end(query)
    return sp.read_results(spark, folder, keys)


def fresh_stream_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines at a location where a count job ran before the split-and-merge job started anew."""
    location, rules = run_folder(spark, "fresh_stream_run"), tables.route_rules(spark, base_dir)
    sj.run_to_end(sj.start_window_job(spark, _stream(spark, base_dir), sp.fresh_run(spark, location)))
    fresh = sp.fresh_run(spark, location)
    sj.run_to_end(
        sj.start_window_job(spark, _stream(spark, base_dir), fresh, rules=rules, merge=True, preview_rows=20)
    )
    text = sj.StreamPaths(sp.current_run(spark, location)).text
    return read_bucketed_text(spark, text).select("bucket", F.col("value").alias("line"))
