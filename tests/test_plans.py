"""Physical plans: pushdown, pruning, no Python in the hot path, no single-task windows."""

import contextlib
import io
import os
import re

from oracle import data_dir

from keyflux.operators import metrics, windows
from keyflux.operators.ingest import parse_lines, parse_records, parse_rejects
from keyflux.plans import jobs
from keyflux.sources import tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M))


def test_filters_and_columns_reach_the_scan(spark):
    lines = tables.feed_lines(spark, data_dir("sf0.001"))
    text = plan(parse_records(lines.where(lines.feed_id == 3)))
    assert "EqualTo(feed_id,3)" in text
    rejects = plan(parse_rejects(lines))
    assert "ReadSchema: struct<line_id:bigint,feed_id:bigint,cycle_id:bigint,value:string>" in rejects


def test_counting_stays_in_the_jvm_with_one_shuffle(spark):
    lines = tables.feed_lines(spark, data_dir("sf0.001"))
    text = plan(windows.keyed_window_count(parse_records(lines)))
    assert "Python" not in text and "ArrowEval" not in text
    assert exchanges(text) == 1
    assert "partial_count" in text


def test_split_job_broadcasts_rules_before_its_only_shuffle(spark):
    base = data_dir("sf0.001")
    text = plan(jobs.split_job_result(tables.feed_lines(spark, base), tables.route_rules(spark, base)))
    assert "BroadcastHashJoin" in text
    # One shuffle of the records (the count); the other exchange only dedupes the rule table.
    assert len(re.findall(r"Arguments: hashpartitioning\(route#\d+, _groupingexpression", text)) == 1
    assert exchanges(text) == 2


def test_running_metrics_windows_are_partitioned(spark):
    lines = tables.feed_lines(spark, data_dir("sf0.001"))
    text = plan(metrics.running_metrics_of_records(parse_records(lines)))
    for line in text.splitlines():
        if line.strip().startswith("Arguments:") and "windowspecdefinition(_ok" in line:
            raise AssertionError("row-level window without a partition")
    assert "windowspecdefinition(_bucket" in text


def test_multi_size_counts_shuffle_raw_rows_once(spark):
    lines = tables.feed_lines(spark, data_dir("sf0.001"))
    df = windows.multi_size_window_count(parse_records(lines))
    df.collect()
    text = plan(df)
    final = text.split("== Initial Plan ==")[0] if "== Initial Plan ==" in text else text
    assert "ReusedExchange" in final
    assert final.count("Scan parquet") == 1


def test_jobs_read_and_parse_the_feed_once(spark, scratch_dir, monkeypatch):
    base = data_dir("sf0.001")
    lines, rules = tables.feed_lines(spark, base), tables.route_rules(spark, base)
    for outcomes in (jobs.counts_and_rejects(lines), jobs.counts_and_rejects(lines, rules=rules)):
        assert plan(outcomes).count("value:string") == 1
    reads = []
    monkeypatch.setattr(jobs, "parse_lines", lambda df: reads.append(df) or parse_lines(df))
    jobs.run_count_job(spark, lines, f"{scratch_dir}/count")
    jobs.run_split_merge_job(spark, lines, rules, f"{scratch_dir}/merge")
    jobs.run_ingest_job(spark, lines, f"{scratch_dir}/ingest")
    assert len(reads) == 3


def test_only_lines_with_outer_commas_pay_for_a_regular_expression(spark):
    text = plan(parse_lines(tables.feed_lines(spark, data_dir("sf0.001"))))
    assert "THEN regexp_replace" in text
    assert not re.search(r"(?<!THEN )regexp_replace", text)


def test_ingest_writes_records_without_sorting_them_into_folders(spark, scratch_dir):
    lines = tables.feed_lines(spark, data_dir("sf0.001"))
    records = jobs.run_ingest_job(spark, lines, scratch_dir)
    paths = jobs.JobPaths(scratch_dir)
    assert not [name for name in os.listdir(paths.parsed) if "=" in name]
    assert spark.read.parquet(paths.records).count() == records.count() == parse_records(lines).count()
    assert spark.read.parquet(paths.rejects).count() == parse_rejects(lines).count()
