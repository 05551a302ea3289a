import datetime as dt

from helpers import feed

from keyflux.operators import metrics
from keyflux.operators.ingest import parse_records


def latencies(spark):
    # Made-up records: (order, key, latency ms), processed in this order.
    rows = [(1, "USA", 4), (2, "Russia", 0), (3, "USA", 10), (4, "Germany", 1)]
    data = [(lid, f"[{lid}, {k}]", 1000 * lid, 1000 * lid + lat) for lid, k, lat in rows]
    return parse_records(feed(spark, data))


def test_running_metrics_fixture(spark):
    out = metrics.running_metrics_of_records(latencies(spark)).orderBy("msg_count").collect()
    got = [(r["uniq"], r["min_ms"], r["max_ms"], round(r["avg_ms"], 5), r["msg_count"]) for r in out]
    assert got == [(1, 4, 4, 4.0, 1), (2, 0, 4, 2.0, 2), (2, 0, 10, 4.66667, 3), (3, 0, 10, 3.75, 4)]


def test_last_running_row_equals_summary(spark):
    recs = latencies(spark)
    last = metrics.running_metrics_of_records(recs).orderBy("msg_count").collect()[-1]
    summary = metrics.stream_summary(recs).collect()[0]
    for c in metrics.METRIC_COLUMNS:
        assert last[c] == summary[c]


def test_running_metrics_across_buckets_with_copies(spark):
    # Made-up records spread over several one-second buckets, with a stored copy.
    data = [(i, f"[{i}, k{i % 3}]", 700 * i, 700 * i + (i % 5)) for i in range(20)]
    data.append(data[7])
    recs = parse_records(feed(spark, data))
    out = metrics.running_metrics_of_records(recs, bucket_us=1_000_000).orderBy("msg_count").collect()
    assert [r["msg_count"] for r in out] == list(range(1, 22))
    assert [r["uniq"] for r in out][-1] == 3
    assert all(a["uniq"] <= b["uniq"] for a, b in zip(out, out[1:]))
    lat = [r["latency_ms"] for r in out]
    for i, r in enumerate(out):
        assert r["max_ms"] == max(lat[: i + 1]) and r["min_ms"] == min(lat[: i + 1])


def test_report_rounds_half_up(spark):
    row = spark.createDataFrame(
        [(1, 2, 3, 1 / 64, 5, 7), (1, 2, 3, 2.000005, 6, -1)],
        "uniq bigint, min_ms bigint, max_ms bigint, avg_ms double, msg_count bigint, latency_ms bigint",
    )
    reports = {r["msg_count"]: r["report"] for r in metrics.metrics_report(row).collect()}
    assert reports[5] == (
        "AdditionalInfo{uniq=1, min processingTime=2, max processingTime=3, avg processingTime=0.01563, "
        "msgCount=5} currentProcessTime=7"
    )
    assert "avg processingTime=2.00001" in reports[6] and reports[6].endswith("currentProcessTime=-1")


def test_empty_summary(spark):
    recs = parse_records(feed(spark, [(1, "[1, USA]", 0, None)]))
    row = metrics.stream_summary(recs).collect()[0]
    assert (row["uniq"], row["min_ms"], row["max_ms"], row["avg_ms"], row["msg_count"]) == (0, None, None, 0.0, 0)


def test_exact_percentiles_nearest_rank(spark):
    df = spark.createDataFrame([(1, v) for v in range(1, 101)] + [(2, 5)], "feed_id bigint, latency_ms bigint")
    got = {r["feed_id"]: r for r in metrics.exact_percentiles(df, "feed_id", "latency_ms").collect()}
    assert (got[1]["p50_ms"], got[1]["p95_ms"], got[1]["p99_ms"], got[1]["n"]) == (50, 95, 99, 100)
    assert (got[2]["p50_ms"], got[2]["p99_ms"]) == (5, 5)


def test_latency_uses_floored_milliseconds(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(1, "k", base + dt.timedelta(microseconds=999), base + dt.timedelta(microseconds=1000))],
        "line_id bigint, key string, created_at timestamp, processed_at timestamp",
    )
    assert metrics.record_latency(df).collect()[0]["latency_ms"] == 1


def test_keys_that_start_at_the_same_stamp_and_line_all_count(spark):
    # Made-up lines that share number and stamps, one of them stored twice.
    data = [(1, "[1, a]", 0, 5), (1, "[1, b]", 0, 5), (1, "[1, a]", 0, 5), (2, "[2, a]", 0, 6)]
    out = metrics.running_metrics_of_records(parse_records(feed(spark, data))).orderBy("msg_count").collect()
    assert [r["msg_count"] for r in out] == [1, 2, 3, 4]
    assert [r["uniq"] for r in out] == [1, 1, 2, 2]
