"""Processes of the caller's own over a stream, fresh runs, and the size of the kept counts."""

import os

import pytest
from helpers import feed
from test_sinks_streaming import ROWS, _land, _sorted_rows

from keyflux.operators.ingest import parse_records, parse_rejects
from keyflux.plans import jobs
from keyflux.sinks.text import read_bucketed_text
from keyflux.streaming import jobs as sj
from keyflux.streaming import process as sp


def _run(spark, landing, out, process, keys=()):
    for query in sp.start_process(sj.read_line_stream(spark, landing, 1), out, process, keys):
        sj.run_to_end(query)


def test_process_counts_across_batches_and_restarts(spark, scratch_dir):
    landing, out, keys = f"{scratch_dir}/landing", f"{scratch_dir}/out", ("feed_id", "key")
    _land(spark, landing, ROWS[:6], 2)
    _run(spark, landing, out, sp.feed_inventory, keys)
    _land(spark, landing, ROWS[6:], 2)
    _run(spark, landing, out, sp.feed_inventory, keys)
    got, want = sp.read_results(spark, out, keys), sp.feed_inventory(parse_records(feed(spark, ROWS)))
    assert _sorted_rows(got, want.columns) == _sorted_rows(want, want.columns)
    rejects, wanted = spark.read.parquet(f"{out}/rejects"), parse_rejects(feed(spark, ROWS))
    assert _sorted_rows(rejects, wanted.columns) == _sorted_rows(wanted, wanted.columns)


def test_process_that_changes_nothing_gives_the_records(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, landing, ROWS, 2)
    _run(spark, landing, out, lambda records: records)
    want = parse_records(feed(spark, ROWS))
    assert _sorted_rows(sp.read_results(spark, out), want.columns) == _sorted_rows(want, want.columns)


@pytest.fixture()
def many_shuffle_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "100")
    yield
    assert spark.conf.get(name) == "100"
    spark.conf.set(name, before)


def _most_state_partitions(spark):
    return max(24, 2 * spark.sparkContext.defaultParallelism)


def _state_folders(checkpoint):
    return [name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]


def test_state_of_a_process_has_few_partitions(spark, scratch_dir, many_shuffle_partitions):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, landing, ROWS, 1)
    _run(spark, landing, out, sp.feed_inventory, ("feed_id", "key"))
    assert 0 < len(_state_folders(f"{out}/_checkpoint/results")) <= _most_state_partitions(spark)


def test_state_of_a_late_drop_count_has_few_partitions(spark, scratch_dir, many_shuffle_partitions):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, landing, ROWS, 1)
    sj.run_to_end(sj.start_late_drop_count(spark, sj.read_line_stream(spark, landing), out))
    assert 0 < len(_state_folders(sj.StreamPaths(out).checkpoint)) <= _most_state_partitions(spark)


def test_only_hours_counted_before_are_merged(spark, scratch_dir):
    landing, out, hour = f"{scratch_dir}/landing", f"{scratch_dir}/out", 3_600_000
    # Made-up feed: the second batch has a late line for the first hour, and the first line of another.
    rows = [(1, "[1, USA]", 0, 1), (2, "[2, USA]", 1, 2), (3, "[3, USA]", 2, 3), (4, "[4, USA]", hour, hour + 1)]
    _land(spark, landing, rows, 2)
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing, 1), out))
    cols = list(jobs.COUNT_COLUMNS)
    assert _sorted_rows(sj.read_windows(spark, out), cols) == _sorted_rows(jobs.count_job_result(feed(spark, rows)), cols)
    staged = [spark.read.parquet(f"{out}/staging/batch_id={n}") for n in (0, 1)]
    assert [[row.cnt for row in batch.collect()] for batch in staged] == [[], [3]]


def test_text_of_a_stream_is_written_without_shuffling_again(spark, scratch_dir, monkeypatch):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, landing, ROWS[:4], 1)
    monkeypatch.setattr(jobs, "cluster_by_folder", None)
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing), out))
    got = read_bucketed_text(spark, sj.StreamPaths(out).text).withColumnRenamed("value", "sink_line")
    cols = ["bucket", "sink_line"]
    assert _sorted_rows(got, cols) == _sorted_rows(jobs.count_job_result(feed(spark, ROWS[:4])), cols)


def test_fresh_run_sees_nothing_of_the_one_before(spark, scratch_dir, capsys):
    landing, location = f"{scratch_dir}/landing", f"{scratch_dir}/location"
    _land(spark, landing, ROWS[:4], 1)
    first = sp.fresh_run(spark, location)
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing), first))
    assert sp.current_run(spark, location) == first
    second = sp.fresh_run(spark, location)
    assert sp.current_run(spark, location) == second != first
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing), second, preview_rows=5))
    cols = list(jobs.COUNT_COLUMNS)
    want = jobs.count_job_result(feed(spark, ROWS[:4]))
    assert _sorted_rows(sj.read_windows(spark, second), cols) == _sorted_rows(want, cols)
    assert "(USA-USA,2)" in capsys.readouterr().out


def test_state_size_counts_partial_rows_of_every_batch(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    # Made-up feed: one window and key in two batches, another key in one of them.
    rows = [(1, "[1, USA]", 0, 1), (2, "[2, USA]", 1, 2), (3, "[3, USA]", 2, 3), (4, "[4, Ukraine]", 3, 4)]
    _land(spark, landing, rows, 2)
    sj.run_to_end(sj.start_window_job(spark, sj.read_line_stream(spark, landing, 1), out, text=False))
    (size,) = sj.window_state_size(spark, out).collect()
    assert (size.bucket, size.records, size.final_rows, size.partial_rows) == ("2024-01-01--00", 4, 2, 3)
    assert size.partial_bytes > 0
