"""Helper functions: size-checked broadcast, bounded collects, chains, ranges, order keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflux.functions import joins
from keyflux.functions.chains import decode_chain, key_chain
from keyflux.functions.joins import balanced_ranges, collect_small, fits, join_small, maybe_broadcast
from keyflux.functions.ordering import order_key


def test_broadcast_only_when_small(spark):
    small = spark.range(3)
    big = spark.range(50)
    assert fits(small, 3) and not fits(big, 10)
    assert maybe_broadcast(big, max_rows=10) is big
    joined = join_small(spark.range(100), big, "id", max_rows=10)
    assert joined.count() == 50


def test_collect_small_refuses_large_results(spark):
    assert len(collect_small(spark.range(5), 5)) == 5
    with pytest.raises(ValueError):
        collect_small(spark.range(6), 5)


def test_chain_round_trip(spark):
    df = spark.createDataFrame(
        [("USA", 3), ("A-B", 2), ("", 3), ("x", 1)], "key string, cnt bigint"
    ).withColumn("chain", key_chain(F.col("key"), F.col("cnt")))
    rows = df.withColumn("back", decode_chain(F.col("chain"), F.col("cnt"))).collect()
    assert [(r["chain"], r["back"]) for r in rows] == [("USA-USA-USA", "USA"), ("A-B-A-B", "A-B"), ("--", ""), ("x", "x")]
    bad = spark.createDataFrame([("USA-US", 2), ("USA", 5)], "chain string, cnt bigint")
    assert [r[0] for r in bad.select(decode_chain(F.col("chain"), F.col("cnt"))).collect()] == [None, None]


def test_ranges_stay_balanced_with_far_off_values(spark):
    rows = spark.range(0, 10_000).unionAll(spark.range(10**15, 10**15 + 1))
    cut = balanced_ranges(rows, "id", name="part").groupBy("part").agg(F.count("*").alias("n"), F.min("id"), F.max("id"))
    parts = sorted(tuple(row) for row in cut.collect())
    assert sum(part[1] for part in parts) == 10_001
    assert max(part[1] for part in parts) <= max(2 * 10_001 // len(parts), 1)
    assert all(low[3] < high[2] for low, high in zip(parts, parts[1:]))


def test_order_key_orders_by_time_then_id(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(t0, 5), (t0, -3), (t0 + dt.timedelta(microseconds=1), -9), (t0 - dt.timedelta(days=1), 2**62)]
    df = spark.createDataFrame(rows, "ts timestamp, id bigint").withColumn("k", order_key(F.col("ts"), F.col("id")))
    ordered = [r["id"] for r in df.orderBy("k").collect()]
    assert ordered == [2**62, -3, 5, -9]


def test_few_long_rows_are_not_broadcast(spark):
    long_keys = spark.range(100).select(F.repeat(F.lit("x"), 1 << 20).alias("key"))
    assert not fits(long_keys, 1000) and fits(long_keys.limit(3), 1000)


def test_ranges_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "RANGE_ROWS", 500)
    rows = spark.range(20_000)
    cut = balanced_ranges(rows, "id", name="part", ranges=joins.range_count(rows)).groupBy("part").count()
    assert max(row["count"] for row in cut.collect()) < 1500
