import pytest
from helpers import feed, naive_ms, shipped_rules
from pyspark.sql import functions as F

from keyflux.operators import routing, windows
from keyflux.operators.ingest import parse_records
from keyflux.plans import jobs
from keyflux.sources.tables import ROUTE_RULES_SCHEMA

# Made-up feed: (line_id, line, received ms after 2024-01-01, handled ms).
WINDOW_ROWS = [
    (1, "[1, USA]", 100, 101),
    (2, "[2, Russia]", 500, 500),
    (3, "[3, USA]", 1999, 2000),
    (4, "[4, USA]", 2000, 2003),
    (5, "[5, Germany]", 4500, 4501),
    (6, "[6, USA]", 300, 300),
]


def test_two_second_windows_count_late_rows(spark):
    counts = windows.keyed_window_count(parse_records(feed(spark, WINDOW_ROWS)))
    got = {(r["window_start"], r["key"]): r["cnt"] for r in counts.collect()}
    assert got == {
        (naive_ms(0), "Russia"): 1,
        (naive_ms(0), "USA"): 3,
        (naive_ms(2000), "USA"): 1,
        (naive_ms(4000), "Germany"): 1,
    }


def test_chain_and_sink_line(spark):
    counts = windows.keyed_window_count(parse_records(feed(spark, WINDOW_ROWS)))
    rows = {r["key_chain"]: r for r in windows.with_sink_columns(counts).collect()}
    assert rows["USA-USA-USA"]["sink_line"] == "(USA-USA-USA,3)"
    assert rows["USA"]["cnt"] == 1
    assert rows["Russia"]["bucket"] == "2024-01-01--00"


def test_chain_keeps_dashes_and_empty_key(spark):
    rows = [(i, "[1, A-B]", 10, 11) for i in range(3)] + [(10 + i, "[8,,x]", 10, 11) for i in range(3)]
    counts = windows.with_sink_columns(windows.keyed_window_count(parse_records(feed(spark, rows))))
    chains = {r["key"]: r["key_chain"] for r in counts.collect()}
    assert chains == {"A-B": "A-B-A-B-A-B", "": "--"}


def test_hour_equals_sum_of_two_seconds(spark):
    records = parse_records(feed(spark, WINDOW_ROWS))
    hour = windows.keyed_window_count(records, "1 hour")
    rolled = (
        windows.keyed_window_count(records)
        .groupBy(F.date_trunc("hour", "window_start").alias("window_start"), "key")
        .agg(F.sum("cnt").alias("cnt"))
    )
    assert sorted(map(tuple, hour.select("window_start", "key", "cnt").collect())) == sorted(
        map(tuple, rolled.collect())
    )


def test_multi_size_sums(spark):
    records = parse_records(feed(spark, WINDOW_ROWS))
    out = windows.multi_size_window_count(records)
    sums = {r["size_seconds"]: r["s"] for r in out.groupBy("size_seconds").agg(F.sum("cnt").alias("s")).collect()}
    assert sums == {2: 6, 60: 6, 3600: 6}


# Seven made-up records in one window.
SEVEN = [
    (i, f"[{i}, {k}]", 10 * i, 10 * i + 1)
    for i, k in enumerate(["USA", "USA", "Germany", "Ukraine", "Russia", "France", "usa"])
]


def test_routing_and_merge(spark):
    lines = feed(spark, SEVEN)
    rules = shipped_rules(spark)
    routed = routing.route_records(parse_records(lines), rules)
    per_route = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    assert per_route == {"Foreign": 3, "Ally": 2}
    count_rows = jobs.count_job_result(lines).collect()
    assert len(count_rows) == 6 and sum(r["cnt"] for r in count_rows) == 7
    merged = jobs.split_merge_job_result(lines, rules)
    assert sorted(r["tagged_line"] for r in merged.collect()) == sorted(
        [
            "(Foreign merged stream :,USA-USA,2)",
            "(Foreign merged stream :,Germany,1)",
            "(Ally merged stream:,Ukraine,1)",
            "(Ally merged stream:,Russia,1)",
        ]
    )
    audit = {r["audit"] for r in routing.route_audit(routed).collect()}
    assert "Foreign item : USA" in audit and "Ally item : Russia" in audit
    flat = {r["labelled_chain"] for r in routing.flatten_merged(merged).collect()}
    assert "Foreign merged stream : USA-USA" in flat


def test_branches_partition_routed_records(spark):
    lines = feed(spark, SEVEN)
    routed = routing.route_records(parse_records(lines), shipped_rules(spark))
    ally = routing.select_branch(routed, "Ally").count()
    foreign = routing.select_branch(routed, "Foreign").count()
    assert ally + foreign == routed.count()


def test_duplicated_rules_do_not_duplicate_records(spark):
    rules = shipped_rules(spark).unionByName(
        spark.createDataFrame([(9, "USA", "Foreign", "Foreign merged stream :")], ROUTE_RULES_SCHEMA)
    )
    routed = routing.route_records(parse_records(feed(spark, SEVEN)), rules)
    assert routed.count() == 5


def test_conflicting_rules_are_refused(spark, scratch_dir):
    bad = shipped_rules(spark).unionByName(
        spark.createDataFrame([(5, "USA", "Ally", "Ally merged stream:"), (6, "", "Ally", "x")], ROUTE_RULES_SCHEMA)
    )
    problems = {(r["problem"], r["subject"]) for r in routing.route_rules_check(bad).collect()}
    assert ("key_in_many_routes", "USA") in problems
    assert ("label_conflict", "Ally") in problems
    assert ("empty_text", "6") in problems
    with pytest.raises(routing.RouteRulesError):
        jobs.run_split_job(spark, feed(spark, SEVEN), bad, scratch_dir)


def test_top_keys_ties_break_by_key(spark):
    rows = [(i, f"[{i}, {k}]", 10, 11) for i, k in enumerate(["b", "a", "c", "c"])]
    hourly = windows.hourly_key_counts(parse_records(feed(spark, rows)))
    top = windows.top_keys_per_hour(hourly, k=2).orderBy("rank").collect()
    assert [(r["rank"], r["key"]) for r in top] == [(1, "c"), (2, "a")]


def test_results_do_not_depend_on_session_time_zone(spark):
    # Made-up line received at 23:30 UTC: its window and bucket must stay in UTC terms.
    lines = feed(spark, [(1, "[1, USA]", 23 * 3_600_000 + 1_800_000, None)])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = jobs.count_job_result(lines).collect()[0]
        hourly = windows.hourly_key_counts(parse_records(lines)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["bucket"] == "2024-01-01--23"
    assert row["window_start"] == naive_ms(23 * 3_600_000 + 1_800_000)
    assert hourly["hour_start"] == naive_ms(23 * 3_600_000)
