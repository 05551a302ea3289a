"""Silences, waiting records, allowed lateness and generated feeds, against values worked out by hand."""

import datetime as dt

from helpers import feed, naive_ms

from keyflux.operators.capacity import feed_gap_alerts, lateness_choice, processing_backlog
from keyflux.operators.ingest import parse_records
from keyflux.sources.generator import BLOCK, generate_feed_lines
from keyflux.sources.tables import FEED_LINES_SCHEMA

MINUTE = 60_000


def test_gaps_cover_late_starts_early_ends_and_silent_feeds(spark):
    # Made-up feed 1 pauses for exactly 10 minutes (no gap), then for 11, over an hour's end.
    lines = feed(spark, [(1, "x", 0, None), (2, "x", 10 * MINUTE, None), (3, "x", 21 * MINUTE, None), (4, "x", 70 * MINUTE, None)])
    feeds = spark.createDataFrame([(1, "one"), (2, "silent")], "feed_id bigint, feed_name string")
    got = {tuple(row) for row in feed_gap_alerts(lines, feeds).collect()}
    minutes = 60_000_000
    assert got == {(1, "one", naive_ms(0), 2, 49 * minutes), (2, "silent", naive_ms(0), 1, 70 * minutes)}
    assert feed_gap_alerts(lines.limit(0), feeds).collect() == []


def test_backlog_peaks_and_carries_over(spark):
    rows = [
        (1, "[1, a]", 0, 90_000),
        (2, "[2, a]", 10, 20),
        (3, "[3, a]", 20, 30),  # arrives as the one before leaves
        (4, "[4, a]", 5, 5),  # never waits
        (5, "[5, a]", 50_000, 60_000),  # leaves at the very start of the next minute
        (6, "[6, a]", 7, None),
    ]
    got = sorted(map(tuple, processing_backlog(parse_records(feed(spark, rows))).collect()))
    assert got == [(naive_ms(0), 4, 2, 2, 2), (naive_ms(MINUTE), 0, 2, 1, 0)]


def test_lateness_choice_by_hand(spark):
    # Made-up feed of 1,000 lines: three come 5, 7 and 7 ms after a later stamp.
    late = {100: 5, 200: 7, 300: 7}
    rows = [(i, "x", i * 10 - (10 + late[i] if i in late else 0), None) for i in range(1000)]
    got = {row.max_loss_ppm: (row.lines, row.lateness_us, row.lost) for row in lateness_choice(feed(spark, rows)).collect()}
    assert got == {0: (1000, 7000, 0), 100: (1000, 7000, 0), 1000: (1000, 7000, 0), 10000: (1000, 0, 3)}
    assert {tuple(row)[1:] for row in lateness_choice(feed(spark, rows).limit(0)).collect()} == {(0, 0, 0)}


def test_lateness_choice_counts_beyond_an_int(spark):
    # Made-up feed: its lines times the allowed share are more than an int can hold.
    lines = feed(spark, [(i, "x", i, None) for i in range(3000)])
    assert [tuple(row) for row in lateness_choice(lines, (1_000_000,)).collect()] == [(1_000_000, 3000, 0, 0)]


def test_generated_feed_is_repeatable_and_parses(spark):
    size = BLOCK + 5
    cycles = spark.createDataFrame([(1, 1, size), (2, 1, 0), (3, 2, -4), (4, 2, 3)], "cycle_id bigint, feed_id bigint, declared_lines int")
    made = generate_feed_lines(cycles, seed=7).cache()
    assert made.count() == size + 3 and made.select("cycle_id", "id").distinct().count() == size + 3
    again = generate_feed_lines(cycles.repartition(3), seed=7)
    assert made.exceptAll(again).count() == 0 and made.exceptAll(generate_feed_lines(cycles, seed=8)).count() > 0
    stamp = dt.datetime(2026, 1, 1)
    lines = made.selectExpr("cast(id as bigint) line_id", "feed_id", "cycle_id", f"timestamp'{stamp}' received_at",
                            "cast(null as timestamp) handled_at", "value")
    counts = {row.key: row["count"] for row in parse_records(lines.to(FEED_LINES_SCHEMA)).groupBy("key").count().collect()}
    assert sum(counts.values()) == size + 3
    assert len(counts) == 4 and all(abs(n - (size + 3) / 4) < 3 * size**0.5 for n in counts.values())
