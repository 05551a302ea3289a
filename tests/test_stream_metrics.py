"""Metrics logged after every record of a stream, and live windows that are given out once."""

import random

from helpers import feed
from pyspark.sql import functions as F

from keyflux.operators.ingest import parse_lines, parse_records
from keyflux.operators.metrics import key_stats, record_latency, stream_summary
from keyflux.streaming import jobs as sj
from keyflux.streaming import live, totals


def _made_up_feed():
    draw = random.Random(7)
    keys = ["USA", "USA", "USA", "usa", "A-B", ",x", "Ukraine", "new\\key", *map(str, range(30))]
    rows = []
    for i in range(400):
        handled = None if i % 17 == 0 else i // 5 * 10
        rows.append((i // 2, f"[{i}, {draw.choice(keys[: 6 + i // 12])}]", draw.randint(0, 4000), handled))
    return rows + [(900, "bad", 1, 2), *rows[-3:]]


def _expected(rows):
    seen, latencies, found = set(), [], []
    usable = [row for row in rows if row[3] is not None and row[1] != "bad"]
    for line_id, value, received, handled in sorted(usable, key=lambda row: (row[3], row[0], row[2], row[1].encode())):
        key = value.strip("[]").split(",")[1].strip()
        seen.add(key)
        latencies.append(handled - received)
        found.append((line_id, key, latencies[-1], len(seen), min(latencies), max(latencies), len(latencies)))
    return found


def test_log_goes_on_over_batches_restarts_and_replays(spark, scratch_dir):
    rows = _made_up_feed()
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    seen = sorted((row for row in rows if row[3] is not None), key=lambda row: row[3])
    for low, high in ((0, 150), (150, 160), (160, 800)):
        feed(spark, [row for row in seen if low <= row[3] < high]).repartition(3).write.mode("append").parquet(landing)
        sj.run_to_end(sj.start_metrics_log(spark, sj.read_line_stream(spark, landing), out))

    def log():
        columns = ("line_id", "key", "latency_ms", "uniq", "min_ms", "max_ms", "msg_count")
        return sorted((tuple(row[c] for c in columns) for row in sj.read_metrics_log(spark, out).collect()), key=lambda row: row[-1])

    assert log() == _expected(rows)
    # The last batch again, as after a stop before it was recorded as complete.
    paths = sj.StreamPaths(out)
    again = parse_lines(feed(spark, [row for row in seen if row[3] >= 160]))
    totals.log_batch(spark, again, {"keys": paths.keys, "totals": paths.totals, "log": paths.log}, 2)
    assert log() == _expected(rows)
    want = stream_summary(parse_records(feed(spark, rows))).collect()[0]
    assert sj.read_snapshot(spark, out).drop("batch_rows").collect()[0] == want


def test_batches_write_only_the_keys_they_saw(spark, scratch_dir):
    folders = f"{scratch_dir}/keys", f"{scratch_dir}/totals"
    for batch_id, keys in enumerate((["a", "b", "a"], ["b", "c"], [])):
        rows = feed(spark, [(i, f"[1, {key}]", 0, 5) for i, key in enumerate(keys)])
        totals.add_batch(spark, key_stats(record_latency(parse_records(rows)), ()), *folders, batch_id)
    written = spark.read.parquet(folders[0])
    own = {(row.batch_id, row.key, row.first) for row in written.select("batch_id", "key", "first").collect()}
    assert own == {(0, "a", "true"), (0, "b", "true"), (1, "b", "false"), (1, "c", "true")}
    last = totals.read_totals(spark, folders[1]).collect()[0]
    assert (last.uniq, last.msg_count, last.min_ms, last.avg_ms) == (3, 5, 5, 5.0)


def test_silent_feed_still_gives_its_last_windows_once(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    rows = _made_up_feed()
    for part in (rows[:200], rows[200:]):
        feed(spark, part).repartition(2).write.mode("append").parquet(landing)
        query = live.start_live_windows(spark, sj.read_line_stream(spark, landing, 1), out)
        live.stop_when_silent(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 5
    found = {row.key: row for row in live.emission_report(live.read_emissions(spark, out)).collect()}
    want = {row.key: row["count"] for row in parse_records(feed(spark, rows)).groupBy("key").count().collect()}
    assert {key: row.records for key, row in found.items()} == want
    assert all((row.repeated, row.early) == (0, 0) and 1 <= row.windows <= row.records for row in found.values())
    emitted = live.read_emissions(spark, out)
    assert emitted.where(F.col("given_at") < F.col("window_end")).count() == 0
