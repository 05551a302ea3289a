"""Estimates against exact brute-force answers, and delivery reports on built inputs."""

import math

from helpers import feed
from oracle import data_dir
from pyspark.sql import functions as F

from keyflux.operators import delivery, sketches, windows
from keyflux.operators.ingest import parse_records
from keyflux.operators.metrics import record_latency
from keyflux.sources import tables
from keyflux.sources.tables import FEED_CYCLES_SCHEMA


def test_approx_distinct_within_five_percent(spark):
    records = parse_records(tables.feed_lines(spark, data_dir("sf0.01")))
    est = {r["hour_start"]: r for r in sketches.approx_distinct_keys_hourly(records).collect()}
    exact = records.groupBy(F.date_trunc("hour", "created_at").alias("h")).agg(
        F.count_distinct("key").alias("k"), F.count(F.lit(1)).alias("n")
    )
    for r in exact.collect():
        assert est[r["h"]]["records"] == r["n"]
        assert abs(est[r["h"]]["approx_keys"] - r["k"]) <= 0.05 * r["k"]


def test_approx_quantiles_rank_error(spark):
    records = parse_records(tables.feed_lines(spark, data_dir("sf0.01")))
    est = {r["key"]: r for r in sketches.approx_latency_quantiles(records).collect()}
    values = {}
    for r in record_latency(records).collect():
        values.setdefault(r["key"], []).append(r["latency_ms"])
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[key]["n"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            slack = 0 if n < 100 else math.ceil(0.01 * n)
            allowed = set(vals[max(target - slack, 1) - 1 : min(target + slack, n)])
            assert est[key][col] in allowed, (key, col)


def test_heavy_hitters_against_exact_counts(spark):
    records = parse_records(tables.feed_lines(spark, data_dir("sf0.01")))
    got = {(r["hour_start"], r["key"]): r for r in sketches.heavy_hitter_keys(records, k=199).collect()}
    hourly = windows.hourly_key_counts(records)
    totals = {r["hour_start"]: r["n"] for r in hourly.groupBy("hour_start").agg(F.sum("cnt").alias("n")).collect()}
    for r in hourly.collect():
        n = totals[r["hour_start"]]
        hit = got.get((r["hour_start"], r["key"]))
        if r["cnt"] >= 0.01 * n:
            assert hit is not None
        if r["cnt"] < 0.005 * n:
            assert hit is None
        if hit is not None:
            assert hit["hour_records"] == n
            assert abs(hit["est_cnt"] - r["cnt"]) <= 0.005 * n + 1e-9


def test_cycle_gaps_match_brute_force_across_id_ranges(spark):
    # Made-up cycles: one with gaps spanning several id ranges, one empty, one complete.
    present = [0, 1, 2, 5, 6, 30, 31, 33, 70, 99]
    rows = [(i, f"[{v}, K]", i, i + 1) for i, v in enumerate(present)]
    rows += [(100 + v, f"[{v}, K]", 200 + v, 201 + v) for v in range(5)]
    lines = feed(spark, rows)
    lines = lines.withColumn("cycle_id", F.when(F.col("line_id") >= 100, F.lit(3)).otherwise(F.lit(1)))
    cycles = spark.createDataFrame(
        [(1, 1, None, None, 105), (2, 1, None, None, 4), (3, 1, None, None, 5)],
        FEED_CYCLES_SCHEMA,
    ).withColumn("opened_at", F.current_timestamp())
    got = sorted(
        (r["cycle_id"], r["gap_from"], r["gap_to"])
        for r in delivery.cycle_id_gaps(lines, cycles, bucket_ids=8).collect()
    )
    want = []
    missing = [i for i in range(105) if i not in set(present)]
    start = prev = None
    for m in missing:
        if start is None:
            start = prev = m
        elif m == prev + 1:
            prev = m
        else:
            want.append((1, start, prev))
            start = prev = m
    want.append((1, start, prev))
    want.append((2, 0, 3))
    assert got == sorted(want)
    status = {r["cycle_id"]: r for r in delivery.cycle_completeness_check(lines, cycles).collect()}
    assert status[3]["status"] == "stopped" and status[3]["missing"] == 0
    assert status[1]["delivered"] == len(present) and status[2]["delivered"] == 0


def test_late_lines_across_ranges(spark):
    # Made-up arrivals: line 3 and line 9 arrive before lines written earlier.
    arrivals = [0, 10, 20, 5, 30, 40, 50, 60, 70, 35, 80]
    lines = feed(spark, [(i, f"[{i}, K]", ms, None) for i, ms in enumerate(arrivals)])
    late = delivery.late_line_report(lines, bucket_lines=4).collect()
    assert sorted((r["line_id"], r["lateness_us"]) for r in late) == [(3, 15_000), (9, 35_000)]


def test_dedup_keeps_first_arrival(spark):
    rows = [(5, "[1, A]", 50, 51), (2, "[1, A]", 20, None), (9, "[2, B]", 10, 11), (9, "[2, B]", 10, 11)]
    out = {r["value"]: r for r in delivery.dedup_replayed_lines(feed(spark, rows)).collect()}
    assert out["[1, A]"]["line_id"] == 2 and out["[1, A]"]["copies"] == 2 and out["[1, A]"]["handled_at"] is None
    assert out["[2, B]"]["copies"] == 2
    dups = {r["value"]: r for r in delivery.duplicate_delivery_report(feed(spark, rows)).collect()}
    assert dups["[1, A]"]["offsets"] == 2 and dups["[2, B]"]["offsets"] == 1 and dups["[1, A]"]["spread_ms"] == 30


def test_estimates_run_on_odd_tables(spark):
    records = parse_records(tables.feed_lines(spark, data_dir("odd")))
    exact = records.count()
    per_hour = sketches.approx_distinct_keys_hourly(records)
    assert per_hour.agg(F.sum("records")).collect()[0][0] == exact
    quantiles = sketches.approx_latency_quantiles(records)
    assert quantiles.agg(F.sum("n")).collect()[0][0] == record_latency(records).count()
    hitters = sketches.heavy_hitter_keys(records).collect()
    assert all(h["est_cnt"] <= h["hour_records"] for h in hitters)


def test_neighbouring_ids_of_a_cycle_share_a_row(spark):
    # Made-up cycle of 255 announced ids, with one repeated, two not announced and one line that does not parse.
    ids = [*range(255), 7, 255, -1]
    lines = feed(spark, [(i, f"[{id_}, USA]", 0, None) for i, id_ in enumerate(ids)] + [(999, "bad", 0, None)])
    assert delivery._ids_per_cycle(lines).count() == 6
    cycles = spark.createDataFrame([(1, 1, None, None, 255)], FEED_CYCLES_SCHEMA)
    row = delivery.cycle_completeness_check(lines, cycles).collect()[0]
    assert (row.delivered, row.missing, row.out_of_range, row.repeated, row.rejected) == (255, 0, 2, 1, 1)
