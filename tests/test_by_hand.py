"""Reports, routing and sink checks on a made-up feed of seven lines, against rows worked out by hand."""

import datetime as dt

import pytest
from helpers import at_ms, feed, naive_ms, shipped_rules

from keyflux.operators import delivery, drift, ingest, metrics, routing, sinkfiles, store, windows
from keyflux.plans import jobs
from keyflux.sources import lines as line_sources
from keyflux.sources.tables import FEED_CYCLES_SCHEMA, FEEDS_SCHEMA, HOURLY_TOTALS_SCHEMA, SINK_LINES_SCHEMA

HOUR, DAY = 3_600_000, 86_400_000
ROWS = [
    (1, "[1, USA]", 0, 10),
    (2, "[2, usa]", 1000, 1000),
    (3, "[3, Ukraine]", 4999, 7000),
    (4, "[4, USA]", 5000, None),
    (5, "[5, Germany]", HOUR, HOUR + 5),
    (6, "bad", HOUR, None),
    (7, "[7, Fiji]", DAY, DAY + 1),
]
FIRST, SECOND = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


@pytest.fixture()
def lines(spark):
    return feed(spark, ROWS)


@pytest.fixture()
def routed(spark, lines):
    return routing.route_records(ingest.parse_records(lines), shipped_rules(spark))


def rows(df):
    return {tuple(row) for row in df.collect()}


def test_branches(spark, lines, routed):
    rules, records = shipped_rules(spark), ingest.parse_records(lines)
    assert rows(windows.branch_window_count(routed)) == {
        ("Foreign", naive_ms(0), naive_ms(5000), 1),
        ("Ally", naive_ms(0), naive_ms(5000), 1),
        ("Foreign", naive_ms(5000), naive_ms(10_000), 1),
        ("Foreign", naive_ms(HOUR), naive_ms(HOUR + 5000), 1),
    }
    assert rows(jobs.branch_window_join(lines, rules)) == {(naive_ms(4000), naive_ms(6000), "USA", 1, "Ukraine", 1)}
    assert rows(routing.unrouted_key_report(records, rules)) == {
        ("usa", 1, naive_ms(1000), naive_ms(1000), 3),
        ("Fiji", 1, naive_ms(DAY), naive_ms(DAY), 4),
    }
    assert rows(routing.route_coverage(records, rules)) == {("Foreign", 3, 2, 3 / 6), ("Ally", 1, 1, 1 / 6), (None, 2, 2, 2 / 6)}
    assert rows(routing.key_normalization_audit(records, rules)) == {("usa", "USA", "Foreign", 1)}
    assert rows(jobs.stage_reconciliation(lines, rules)) == {
        ("lines", 7), ("records", 6), ("rejects", 1), ("routed", 4), ("unrouted", 2), ("registered", 5), ("counted", 6), ("routed_counted", 4),
    }


def test_latencies(spark, lines, routed):
    assert rows(metrics.route_summary(routed)) == {("Foreign", 2, 5, 10, 7.5, 2), ("Ally", 1, 2001, 2001, 2001.0, 1)}
    assert rows(metrics.branch_metrics(routed)) == {(3, 5, 2001, 672.0, 3)}
    records = ingest.parse_records(lines)
    assert rows(metrics.latency_by_key_hour(records)) == {
        ("USA", naive_ms(0), 1, 10, 10, 10.0, 0),
        ("usa", naive_ms(0), 1, 0, 0, 0.0, 0),
        ("Ukraine", naive_ms(0), 1, 2001, 2001, 2001.0, 1),
        ("Germany", naive_ms(HOUR), 1, 5, 5, 5.0, 0),
        ("Fiji", naive_ms(DAY), 1, 1, 1, 1.0, 0),
    }
    feeds = spark.createDataFrame([(1, "north", None, 1, 1000)], FEEDS_SCHEMA)
    assert rows(metrics.feed_latency_summary(records, feeds)) == {(1, "north", None, 5, 0, 2001, 2017 / 5, 5, 1)}


def test_keys_over_time(lines):
    records = ingest.parse_records(lines)
    assert ("USA", naive_ms(0), 1, 2, 1) in rows(metrics.first_seen_keys(records))
    assert rows(metrics.running_distinct_keys_daily(records)) == {(FIRST, 5, 4, 4), (SECOND, 1, 1, 5)}
    assert rows(drift.feed_key_mix_drift(records)) == {(1, FIRST, 5, 1.0, "USA"), (1, SECOND, 1, 1.0, "Fiji")}
    one_day = records.where("created_at < '2024-01-02'")
    assert rows(drift.feed_key_mix_drift(one_day)) == {(1, FIRST, 5, None, None)}


def test_drift_of_partly_shared_keys(spark):
    # Shares of a and b: 3/4 and 1/4, then 1/2 and 1/2; equal gains go to the first key.
    day = [(i, f"[1, {key}]", 0, None) for i, key in enumerate("aaab")] + [(9 + i, f"[1, {key}]", DAY, None) for i, key in enumerate("ab")]
    found = rows(drift.feed_key_mix_drift(ingest.parse_records(feed(spark, day))))
    assert found == {(1, FIRST, 4, 0.25, "a"), (1, SECOND, 2, 0.25, "b")}
    twice = ingest.parse_records(feed(spark, day[:4] * 2 + day[4:] * 2))
    assert {row[3:] for row in rows(drift.feed_key_mix_drift(twice))} == {(0.25, "a"), (0.25, "b")}
    same = [(i, f"[1, {key}]", DAY * (i // 2), None) for i, key in enumerate("abab")]
    assert rows(drift.feed_key_mix_drift(ingest.parse_records(feed(spark, same)))) == {(1, FIRST, 2, 0.0, None), (1, SECOND, 2, 0.0, None)}


def test_delivery(spark, lines):
    feeds = spark.createDataFrame([(1, "north", None, 1, 1000)], FEEDS_SCHEMA)
    assert rows(delivery.feed_arrival_rate(lines, feeds)) == {
        (1, "north", naive_ms(0), 4, 4), (1, "north", naive_ms(HOUR), 2, 1), (1, "north", naive_ms(DAY), 1, 1),
    }
    assert rows(delivery.unprocessed_lines(lines)) == {
        (1, naive_ms(0), 4, 1, 0.25), (1, naive_ms(HOUR), 2, 1, 0.5), (1, naive_ms(DAY), 1, 0, 0.0),
    }
    assert rows(ingest.rejects_by_reason(lines, feeds)) == {(1, "north", "bad_id", 1, 1 / 7)}
    assert rows(line_sources.line_source(lines)) == {(line_id, value) for line_id, value, _, _ in ROWS}
    cycles = spark.createDataFrame([(1, 1, at_ms(-5), None, 9), (2, 1, at_ms(0), None, 9)], FEED_CYCLES_SCHEMA)
    assert rows(delivery.cycle_timing_report(lines, cycles)) == {(1, 1, 7, naive_ms(0), naive_ms(DAY), DAY, 5, 7 / (DAY / 1000))}


def test_sink_lines(spark):
    values = ["(USA-USA,2)", "(Foreign merged stream :,USA-USA,2)", "(Russia,1)", "(A-B-A-B,2)", "(x-x,3)"]
    found = [(i, 1, "b", "part-0-0", "finished", i, value) for i, value in enumerate(values, 1)]
    found.append((9, 1, "b", ".part-0-1.inprogress.a", "in-progress", 1, "(Fra"))
    reloaded = sinkfiles.sink_reload(spark.createDataFrame(found, SINK_LINES_SCHEMA))
    status = {row.sink_line_id: (row.key, row.status) for row in reloaded.collect()}
    assert status == {1: ("USA", "ok"), 2: ("USA", "ok"), 3: ("Russia", "ok"), 4: ("A-B", "ok"), 5: (None, "bad_chain"), 9: (None, "malformed")}
    assert rows(sinkfiles.sink_chain_check(reloaded)) == {(1, "b", 6, 4, 1, 1, 1)}
    assert rows(sinkfiles.sink_committed_counts(reloaded)) == {(1, "b", "USA", 1, 2), (1, "b", "Russia", 1, 1), (1, "b", "A-B", 1, 2)}
    assert rows(sinkfiles.sink_unfinished_files(reloaded)) == {(1, "b", ".part-0-1.inprogress.a", "in-progress", 1, True)}
    assert rows(sinkfiles.sink_pair_check(reloaded, shipped_rules(spark))) == {(1, "b", 1, 2, 1)}


def test_published_totals(spark, lines):
    published = [
        (1, 1, at_ms(0), "USA", 5, at_ms(10)),
        (2, 2, at_ms(0), "USA", 7, at_ms(20)),
        (3, 2, at_ms(0), "USA", None, at_ms(30)),
        (4, 1, at_ms(0), "Old", 3, at_ms(10)),
    ]
    latest = store.hourly_totals_latest(spark.createDataFrame(published, HOURLY_TOTALS_SCHEMA))
    assert rows(latest) == {(naive_ms(0), "USA", 7, naive_ms(20), 2, 2), (naive_ms(0), "Old", 3, naive_ms(10), 4, 1)}
    recomputed = windows.hourly_key_counts(ingest.parse_records(lines))
    assert rows(store.hourly_totals_drift(latest, recomputed)) == {
        (naive_ms(0), "USA", 7, 2, -5),
        (naive_ms(0), "Old", 3, None, -3),
        (naive_ms(0), "usa", None, 1, 1),
        (naive_ms(0), "Ukraine", None, 1, 1),
        (naive_ms(HOUR), "Germany", None, 1, 1),
        (naive_ms(DAY), "Fiji", None, 1, 1),
    }
