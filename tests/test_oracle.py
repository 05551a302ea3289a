"""Each query against its DuckDB reference SQL over the same tables."""

import os

import pytest
from oracle import compare, data_dir

from keyflux.operators import capacity, delivery, drift, ingest, metrics, routing, sinkfiles, store, windows
from keyflux.plans import jobs
from keyflux.plans import queries as q
from keyflux.sources import lines as line_sources

CASES = {
    "line_source": (q.line_source, line_sources.LINE_SOURCE_SQL),
    "parse_records": (q.parse_records, ingest.PARSE_RECORDS_SQL),
    "parse_rejects": (q.parse_rejects, ingest.PARSE_REJECTS_SQL),
    "rejects_by_reason": (q.rejects_by_reason, ingest.REJECTS_BY_REASON_SQL),
    "dedup_replayed_lines": (q.dedup_replayed_lines, delivery.DEDUP_REPLAYED_LINES_SQL),
    "duplicate_delivery_report": (q.duplicate_delivery_report, delivery.DUPLICATE_DELIVERY_REPORT_SQL),
    "late_line_report": (q.late_line_report, delivery.LATE_LINE_REPORT_SQL),
    "unprocessed_lines": (q.unprocessed_lines, delivery.UNPROCESSED_LINES_SQL),
    "feed_arrival_rate": (q.feed_arrival_rate, delivery.FEED_ARRIVAL_RATE_SQL),
    "cycle_completeness_check": (q.cycle_completeness_check, delivery.CYCLE_COMPLETENESS_CHECK_SQL),
    "cycle_id_gaps": (q.cycle_id_gaps, delivery.CYCLE_ID_GAPS_SQL),
    "cycle_timing_report": (q.cycle_timing_report, delivery.CYCLE_TIMING_REPORT_SQL),
    "feed_gap_alerts": (q.feed_gap_alerts, capacity.FEED_GAP_ALERTS_SQL),
    "processing_backlog": (q.processing_backlog, capacity.PROCESSING_BACKLOG_SQL),
    "lateness_choice": (q.lateness_choice, capacity.LATENESS_CHOICE_SQL),
    "feed_key_mix_drift": (q.feed_key_mix_drift, drift.FEED_KEY_MIX_DRIFT_SQL),
    "branch_window_join": (q.branch_window_join, jobs.BRANCH_WINDOW_JOIN_SQL),
    "keyed_window_count": (q.keyed_window_count, windows.KEYED_WINDOW_COUNT_SQL),
    "keyed_window_count_hourly": (q.keyed_window_count_hourly, windows.KEYED_WINDOW_COUNT_HOURLY_SQL),
    "window_key_chain": (q.window_key_chain, windows.WINDOW_KEY_CHAIN_SQL),
    "hourly_key_counts": (q.hourly_key_counts, windows.HOURLY_KEY_COUNTS_SQL),
    "multi_size_window_count": (q.multi_size_window_count, windows.MULTI_SIZE_WINDOW_COUNT_SQL),
    "top_keys_per_hour": (q.top_keys_per_hour, windows.TOP_KEYS_PER_HOUR_SQL),
    "branch_window_count": (q.branch_window_count, jobs.BRANCH_WINDOW_COUNT_SQL),
    "route_rules_check": (q.route_rules_check, routing.ROUTE_RULES_CHECK_SQL),
    "route_records": (q.route_records, routing.ROUTE_RECORDS_SQL),
    "select_branch": (q.select_branch, routing.SELECT_BRANCH_SQL),
    "route_audit": (q.route_audit, routing.ROUTE_AUDIT_SQL),
    "unrouted_key_report": (q.unrouted_key_report, routing.UNROUTED_KEY_REPORT_SQL),
    "route_coverage": (q.route_coverage, routing.ROUTE_COVERAGE_SQL),
    "key_normalization_audit": (q.key_normalization_audit, routing.KEY_NORMALIZATION_AUDIT_SQL),
    "tagged_merge": (q.tagged_merge, jobs.TAGGED_MERGE_SQL),
    "flatten_merged": (q.flatten_merged, jobs.FLATTEN_MERGED_SQL),
    "count_job": (q.count_job, jobs.COUNT_JOB_SQL),
    "split_job": (q.split_job, jobs.SPLIT_JOB_SQL),
    "split_merge_job": (q.split_merge_job, jobs.SPLIT_MERGE_JOB_SQL),
    "ingest_job": (q.ingest_job, jobs.INGEST_JOB_SQL),
    "stage_reconciliation": (q.stage_reconciliation, jobs.STAGE_RECONCILIATION_SQL),
    "record_latency": (q.record_latency, metrics.RECORD_LATENCY_SQL),
    "stream_summary": (q.stream_summary, metrics.STREAM_SUMMARY_SQL),
    "route_summary": (q.route_summary, metrics.ROUTE_SUMMARY_SQL),
    "branch_metrics": (q.branch_metrics, metrics.BRANCH_METRICS_SQL),
    "running_metrics": (q.running_metrics, metrics.RUNNING_METRICS_SQL),
    "metrics_report": (q.metrics_report, metrics.METRICS_REPORT_SQL),
    "latency_by_key_hour": (q.latency_by_key_hour, metrics.LATENCY_BY_KEY_HOUR_SQL),
    "feed_latency_summary": (q.feed_latency_summary, metrics.FEED_LATENCY_SUMMARY_SQL),
    "latency_percentiles": (q.latency_percentiles, metrics.LATENCY_PERCENTILES_SQL),
    "first_seen_keys": (q.first_seen_keys, metrics.FIRST_SEEN_KEYS_SQL),
    "running_distinct_keys_daily": (q.running_distinct_keys_daily, metrics.RUNNING_DISTINCT_KEYS_DAILY_SQL),
    "text_sink_roundtrip": (q.text_sink_roundtrip, jobs.TEXT_SINK_ROUNDTRIP_SQL),
    "merged_text_sink": (q.merged_text_sink, jobs.MERGED_TEXT_SINK_SQL),
    "fanout_sinks": (q.fanout_sinks, jobs.FANOUT_SINKS_SQL),
    "sink_reload": (q.sink_reload, sinkfiles.SINK_RELOAD_SQL),
    "sink_chain_check": (q.sink_chain_check, sinkfiles.SINK_CHAIN_CHECK_SQL),
    "sink_committed_counts": (q.sink_committed_counts, sinkfiles.SINK_COMMITTED_COUNTS_SQL),
    "sink_unfinished_files": (q.sink_unfinished_files, sinkfiles.SINK_UNFINISHED_FILES_SQL),
    "sink_pair_check": (q.sink_pair_check, sinkfiles.SINK_PAIR_CHECK_SQL),
    "hourly_totals_latest": (q.hourly_totals_latest, store.HOURLY_TOTALS_LATEST_SQL),
    "hourly_totals_drift": (q.hourly_totals_drift, store.HOURLY_TOTALS_DRIFT_SQL),
    "hourly_totals_upsert": (q.hourly_totals_upsert, store.HOURLY_TOTALS_UPSERT_SQL),
}

SCALES = os.environ.get("ORACLE_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    base = data_dir(scale)
    ok, msg = compare(fn(spark, base), sql, base)
    assert ok, msg
