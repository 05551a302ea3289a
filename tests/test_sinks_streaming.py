"""Sink round trips, replacement, idempotent fan-out, and streams against batch."""

import os
from pathlib import Path

from helpers import feed, shipped_rules
import pytest
from pyspark.errors import AnalysisException
from keyflux.sinks.text import write_bucketed_text
from pyspark.sql import functions as F

from keyflux.functions.chains import key_chain
from keyflux.operators.ingest import parse_records
from keyflux.operators.metrics import stream_summary
from keyflux.plans import jobs
from keyflux.plans.queries import read_back_count_lines
from keyflux.session import checkpoint_root
from keyflux.sinks.text import fan_out, read_bucketed_text
from keyflux.sources.tables import HOURLY_TOTALS_SCHEMA
from keyflux.streaming import jobs as sj
from keyflux.streaming import queries as sq
from keyflux.streaming import totals

# Made-up feed over two hours, with late rows and a key containing '-'.
ROWS = [(i, f"[{i % 7}, {k}]", ms, ms + 3) for i, (k, ms) in enumerate(
    [("USA", 100), ("USA", 900), ("A-B", 1500), ("Russia", 3_600_100), ("USA", 3_600_200),
     ("USA", 300), ("Germany", 3_601_000), ("A-B", 1200), ("usa", 7_200_050), ("Ukraine", 2_000)]
)] + [(100, "[x, bad]", 50, None), (101, "", 60, None)]


def _sorted_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_text_round_trip_recovers_keys(spark, scratch_dir):
    lines = feed(spark, ROWS)
    jobs.run_count_job(spark, lines, scratch_dir)
    back = read_back_count_lines(spark, jobs.JobPaths(scratch_dir).text)
    want = jobs.count_job_result(lines)
    assert _sorted_rows(back, ["bucket", "key", "cnt"]) == _sorted_rows(want, ["bucket", "key", "cnt"])
    rejects = spark.read.parquet(jobs.JobPaths(scratch_dir).rejects)
    assert {r["reason"] for r in rejects.collect()} == {"bad_id", "no_fields"}
    metrics = jobs.read_metrics(spark, scratch_dir).collect()[0]
    assert metrics["msg_count"] == 10 and metrics["uniq"] == 6


def test_fresh_run_replaces_previous_output(spark, scratch_dir):
    first = feed(spark, ROWS)
    second = feed(spark, [(1, "[1, Solo]", 10_000_000, 10_000_001)])
    jobs.run_count_job(spark, first, scratch_dir)
    jobs.run_count_job(spark, second, scratch_dir)
    windows = spark.read.parquet(jobs.JobPaths(scratch_dir).windows).collect()
    assert [(r["key"], r["cnt"]) for r in windows] == [("Solo", 1)]
    folders = [d for d in os.listdir(jobs.JobPaths(scratch_dir).text) if d.startswith("bucket=")]
    assert folders == ["bucket=1970-01-01--02"] or len(folders) == 1


def test_fan_out_replay_adds_nothing(spark, scratch_dir):
    result = jobs.count_job_result(feed(spark, ROWS))
    targets = {"table": f"{scratch_dir}/table", "text": f"{scratch_dir}/text"}
    fan_out(result, targets, batch_id=3, preview_rows=0)
    fan_out(result, targets, batch_id=3, preview_rows=0)
    assert spark.read.parquet(targets["table"]).count() == result.count()
    assert read_bucketed_text(spark, targets["text"], ("batch_id", "bucket")).count() == result.count()


def _land(spark, landing, rows, parts):
    """Write ``rows`` into ``landing`` as ``parts`` files, oldest first."""
    import time

    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step : (i + 1) * step]
        if chunk:
            feed(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
            time.sleep(1.05)


def test_stream_equals_batch_with_late_rows_and_restart(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    out = f"{scratch_dir}/job"
    _land(spark, landing, ROWS[:6], 3)
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing, 1), out))
    _land(spark, landing, ROWS[6:], 2)
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing, 1), out))
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing, 1), out))
    cols = list(jobs.COUNT_COLUMNS)
    assert _sorted_rows(sj.read_windows(spark, out), cols) == _sorted_rows(jobs.count_job_result(feed(spark, ROWS)), cols)
    text = read_bucketed_text(spark, sj.StreamPaths(out).text)
    assert _sorted_rows(text, ["bucket", "value"]) == _sorted_rows(
        jobs.count_job_result(feed(spark, ROWS)).select("bucket", F.col("sink_line").alias("value")), ["bucket", "value"]
    )


def test_stream_split_merge_and_metrics(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    _land(spark, landing, ROWS, 3)
    rules = shipped_rules(spark)
    out = f"{scratch_dir}/merge"
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing, 1), out, rules=rules, merge=True))
    cols = list(jobs.MERGE_COLUMNS)
    want = jobs.split_merge_job_result(feed(spark, ROWS), rules)
    assert _sorted_rows(sj.read_windows(spark, out, jobs.MERGE_COLUMNS), cols) == _sorted_rows(want, cols)
    snap = sj.read_snapshot(spark, out).collect()[0]
    routed = parse_records(feed(spark, ROWS)).where(F.col("key").isin("USA", "Germany", "Ukraine", "Russia"))
    summary = stream_summary(routed).collect()[0]
    assert snap["msg_count"] == summary["msg_count"] and snap["uniq"] == summary["uniq"]

    metrics_out = f"{scratch_dir}/metrics"
    sj.run_to_end(sj.start_running_metrics(spark, sj.read_line_stream(spark, landing, 1), metrics_out))
    snap = sj.read_snapshot(spark, metrics_out).collect()[0]
    full = stream_summary(parse_records(feed(spark, ROWS))).collect()[0]
    assert (snap["msg_count"], snap["uniq"], snap["min_ms"], snap["max_ms"]) == (
        full["msg_count"], full["uniq"], full["min_ms"], full["max_ms"],
    )
    assert snap["batch_rows"] == full["msg_count"]

    ingest_out = f"{scratch_dir}/ingest"
    sj.run_to_end(sj.start_ingest_job(spark, sj.read_line_stream(spark, landing, 1), ingest_out))
    records = spark.read.parquet(sj.StreamPaths(ingest_out).records).drop("batch_id")
    assert records.count() == parse_records(feed(spark, ROWS)).count()


def test_stream_hourly_upsert_over_several_batches(spark, scratch_dir):
    from keyflux.operators import store, windows
    from keyflux.sources.tables import HOURLY_TOTALS_SCHEMA
    from helpers import at_ms

    landing = f"{scratch_dir}/landing"
    _land(spark, landing, ROWS, 3)
    # A made-up published total for an hour the feed also covers, and one it does not.
    published = spark.createDataFrame(
        [(1, 1, at_ms(0), "USA", 99, at_ms(10)), (2, 1, at_ms(36_000_000), "Old", 5, at_ms(20))],
        HOURLY_TOTALS_SCHEMA,
    )
    store_path = f"{scratch_dir}/store"
    store.init_store(spark, published, store_path)
    out = f"{scratch_dir}/upsert"
    sj.run_to_end(sj.start_hourly_upsert(spark, sj.read_line_stream(spark, landing, 1), out, store_path))
    sj.run_to_end(sj.start_hourly_upsert(spark, sj.read_line_stream(spark, landing, 1), out, store_path))
    got = sj.store_state(spark, store_path, out)
    fresh = windows.hourly_key_counts(parse_records(feed(spark, ROWS))).withColumnRenamed("key", "route_key")
    want = store.merge_counts(fresh, store.hourly_totals_latest(published))
    cols = ["hour_start", "route_key", "cnt", "source"]
    assert _sorted_rows(got, cols) == _sorted_rows(want, cols)


def test_native_late_drop_count_drops_rows_behind_the_watermark(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    # Made-up feed: the third file holds a row far behind the rows already read.
    rows = [(1, "[1, USA]", 100, 101), (2, "[2, USA]", 5_000, 5_001), (3, "[3, USA]", 9_000, 9_001),
            (4, "[4, USA]", 20_000, 20_001), (5, "[5, USA]", 200, 201)]
    _land(spark, landing, rows, 5)
    out = f"{scratch_dir}/late"
    sj.run_to_end(sj.start_late_drop_count(spark, sj.read_line_stream(spark, landing, 1), out))
    got = {r["window_start"]: r["cnt"] for r in spark.read.parquet(sj.StreamPaths(out).windows).collect()}
    from helpers import naive_ms

    assert got.get(naive_ms(0)) == 1
    assert sum(got.values()) < len(rows)


def test_processing_time_count_counts_every_record(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    _land(spark, landing, ROWS, 2)
    out = f"{scratch_dir}/live"
    sj.run_to_end(sj.start_processing_time_count(spark, sj.read_line_stream(spark, landing, 1), out))
    counts = spark.read.parquet(sj.StreamPaths(out).windows)
    final = counts.groupBy("window_start", "key").agg(F.max("cnt").alias("cnt"))
    assert final.agg(F.sum("cnt")).collect()[0][0] == parse_records(feed(spark, ROWS)).count()


def test_text_keys_with_line_separators_survive(spark, scratch_dir):
    # Made-up keys with characters that some readers take for line ends.
    keys = ["a\rb", "c\u0085d", "e\u2028f"]
    rows = [(f"({key}-{key},2)", "2026-03-02--00") for key in keys]
    write_bucketed_text(spark.createDataFrame(rows, "value string, bucket string"), scratch_dir + "/text")
    back = read_back_count_lines(spark, scratch_dir + "/text").collect()
    assert sorted((row.key, row.cnt) for row in back) == sorted((key, 2) for key in keys)


def test_jobs_keep_keys_with_line_breaks_and_backslashes(spark, scratch_dir):
    # Made-up keys that would split or change their lines if they were written as they are.
    keys = ["a\nb", "\n", "c\\nd", "e\\", "\\\\n\n\\n", "f\r\ng"]
    lines = feed(spark, [(i, f"[{i}, {key}]", 0, 1) for i, key in enumerate([*keys, "a\nb"])])
    jobs.run_count_job(spark, lines, f"{scratch_dir}/count")
    back = read_back_count_lines(spark, jobs.JobPaths(f"{scratch_dir}/count").text).collect()
    assert sorted((row.key, row.cnt) for row in back) == sorted((key, 1 + (key == "a\nb")) for key in keys)
    rules = spark.createDataFrame([(i, key, "All", "All :") for i, key in enumerate(keys)], shipped_rules(spark).schema)
    merged = jobs.run_split_merge_job(spark, lines, rules, f"{scratch_dir}/merge").collect()
    text = read_bucketed_text(spark, jobs.JobPaths(f"{scratch_dir}/merge").text).collect()
    assert sorted(row.value for row in text) == sorted(line for row in merged for line in (row.untagged_line, row.tagged_line))
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/stream"
    lines.write.parquet(landing)
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing), out, rules=rules, merge=True))
    streamed = read_bucketed_text(spark, sj.StreamPaths(out).text).collect()
    assert sorted(row.value for row in streamed) == sorted(row.value for row in text)


def test_chains_can_be_left_out(spark, scratch_dir):
    lines = feed(spark, [(i, f"[{i}, {key}]", 0, 1) for i, key in enumerate(["USA"] * 5 + ["A-B"] * 2)])
    rows = {row.key: row for row in jobs.run_count_job(spark, lines, scratch_dir, longest=10).collect()}
    assert (rows["USA"].sink_line, rows["A-B"].sink_line) == ("(USA,5)", "(A-B-A-B,2)")
    back = read_back_count_lines(spark, jobs.JobPaths(scratch_dir).text).collect()
    assert sorted((row.key, row.cnt) for row in back) == [("A-B", 2), ("USA", 5)]
    # A count whose chain no string could hold.
    huge = spark.createDataFrame([("USA", 3_000_000_000)], "key string, cnt long")
    assert huge.select(key_chain(F.col("key"), F.col("cnt"))).collect()[0][0] == "USA"


def test_fresh_text_run_replaces_all_folders_in_dynamic_sessions(spark, scratch_dir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for hour in ("2026-03-02--00", "2026-03-02--01"):
            write_bucketed_text(spark.createDataFrame([("(a,1)", hour)], "value string, bucket string"), scratch_dir + "/text")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [row.bucket for row in read_back_count_lines(spark, scratch_dir + "/text").collect()] == ["2026-03-02--01"]


def test_missing_metrics_version_is_an_error(spark, scratch_dir):
    stats = spark.createDataFrame([], "key string, n long, lat_sum long, lat_min long, lat_max long")
    with pytest.raises(AnalysisException):
        totals.add_batch(spark, stats, f"{scratch_dir}/keys", f"{scratch_dir}/totals", batch_id=1)


# Made-up feed in several small files, as a feed leaves them.
@pytest.mark.parametrize("name", [
    "count_job_stream",
    "split_job_stream",
    "split_merge_job_stream",
    "stream_hourly_upsert",
    "stream_window_count",
    "live_processing_time_count",
    "fresh_stream_run",
    "stream_late_drop_count",
    "custom_process_stream",
    "stream_ingest_job",
    "stream_running_metrics",
])
def test_small_files_share_a_batch(spark, scratch_dir, name):
    feed(spark, ROWS).repartition(4).write.parquet(f"{scratch_dir}/feed_lines.parquet")
    shipped_rules(spark).write.parquet(f"{scratch_dir}/route_rules.parquet")
    spark.createDataFrame([], HOURLY_TOTALS_SCHEMA).write.parquet(f"{scratch_dir}/hourly_totals.parquet")
    assert getattr(sq, name)(spark, scratch_dir).count() > 0
    runs = Path(checkpoint_root(spark).removeprefix("file:"), "keyflux", name)
    batches = {path.name for path in runs.glob("**/_checkpoint/**/sources/0/[0-9]*")}
    assert batches == {"0"}
