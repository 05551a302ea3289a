"""Processing-latency metrics: per record, summarised, per group, and running.

A record is *registered* when it reached the metrics step (``processed_at``
not null). Its latency is ``floor(processed_at ms) - floor(created_at ms)``.
The job-level metrics are distinct keys, min / max / mean latency and the
message count.

All summaries aggregate twice: first per ``(group, key)`` with map-side
partial aggregation, then per group over those few rows. Distinct keys thus
never need a ``collect_set`` and a hot key never lands in one task.

:func:`running_metrics` reports the metrics after every record in processing
order. A single ``Window.orderBy`` would pull every row into one task; instead
rows are cut into fixed time buckets (which increase with the order), every
bucket is summarised, the summaries of all *earlier* buckets are combined on
the small bucket table, and the in-bucket running values are added on top.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from keyflux.functions.joins import balanced_ranges, join_small, range_count
from keyflux.functions.ordering import order_key
from keyflux.functions.timecols import MICROS_PER_SECOND, floor_div, hour_start, latency_ms, utc_day
from keyflux.operators.ingest import PARSED_LINES_CTE
from keyflux.session import cut_lineage

# The one-line text report, word for word as the metrics step prints it.
REPORT_FORMAT = (
    "AdditionalInfo{uniq=%d, min processingTime=%d, max processingTime=%d, "
    "avg processingTime=%.5f, msgCount=%d} currentProcessTime=%d"
)

METRIC_COLUMNS = ("uniq", "min_ms", "max_ms", "avg_ms", "msg_count")


def record_latency(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Registered records with ``latency_ms``; rows with null ``processed_at`` are dropped."""
    return records.where(F.col("processed_at").isNotNull()).select(
        "line_id", "key", latency_ms("created_at", "processed_at").alias("latency_ms"), *keep
    )


def key_stats(latencies: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count, sum, least and greatest latency per group and key."""
    return latencies.groupBy(*group_cols, "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("latency_ms").alias("lat_sum"),
        F.min("latency_ms").alias("lat_min"),
        F.max("latency_ms").alias("lat_max"),
    )


def _combine_key_stats(stats: DataFrame, group_cols: Sequence[str], *more: Column) -> DataFrame:
    """Job metrics, and the aggregates in ``more``, from per-key statistics (``n, lat_sum, lat_min, lat_max``)."""
    msg_count = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return stats.groupBy(*group_cols).agg(
        F.count(F.when(F.col("n") > 0, F.lit(1))).cast("bigint").alias("uniq"),
        F.min("lat_min").cast("bigint").alias("min_ms"),
        F.max("lat_max").cast("bigint").alias("max_ms"),
        F.coalesce(F.sum("lat_sum") / F.sum("n"), F.lit(0.0)).cast("double").alias("avg_ms"),
        msg_count.alias("msg_count"),
        *more,
    )


def summarize(latencies: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Metrics (``uniq, min_ms, max_ms, avg_ms, msg_count``) over latency rows, per group."""
    return _combine_key_stats(key_stats(latencies, group_cols), group_cols)


def stream_summary(records: DataFrame) -> DataFrame:
    return summarize(record_latency(records))


def route_summary(routed: DataFrame) -> DataFrame:
    """Metrics kept separately for each branch."""
    return summarize(record_latency(routed, keep=("route",)), ("route",)).select("route", *METRIC_COLUMNS)


def branch_metrics(routed: DataFrame) -> DataFrame:
    """One metrics row shared by all branches, over routed registered records."""
    return summarize(record_latency(routed))


def latency_by_key_hour(records: DataFrame) -> DataFrame:
    lat = record_latency(records, keep=("created_at",))
    return lat.groupBy("key", hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"),
        F.avg("latency_ms").cast("double").alias("avg_ms"),
        F.count(F.when(F.col("latency_ms") > 1000, F.lit(1))).cast("bigint").alias("over_1s"),
    )


def feed_latency_summary(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Job metrics per feed, plus records of the feed that never reached the metrics step."""
    registered = F.col("processed_at").isNotNull()
    lat = latency_ms("created_at", "processed_at")
    stats = records.groupBy("feed_id", "key").agg(
        F.count(F.when(registered, F.lit(1))).alias("n"),
        F.sum(F.when(registered, lat)).alias("lat_sum"),
        F.min(F.when(registered, lat)).alias("lat_min"),
        F.max(F.when(registered, lat)).alias("lat_max"),
        F.count(F.when(~registered, F.lit(1))).alias("unhandled"),
    )
    unhandled = F.sum("unhandled").cast("bigint").alias("unhandled")
    per_feed = _combine_key_stats(stats, ("feed_id",), unhandled).where(F.col("msg_count") > 0)
    names = feeds.select("feed_id", "feed_name", "host").dropDuplicates(["feed_id"])
    return join_small(per_feed, names, "feed_id", "left").select(
        "feed_id", "feed_name", "host", *METRIC_COLUMNS, "unhandled"
    )


def _ceil_rank(n: Column, q: int) -> Column:
    """``ceil(n * q / 100)`` in exact integer arithmetic (nearest-rank position)."""
    return floor_div(n * F.lit(q) + F.lit(99), 100)


def exact_percentiles(
    values: DataFrame, group_col: str, value_col: str, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Exact nearest-rank percentiles per group from a value histogram.

    Rows are first counted per ``(group, value)``; the running count then runs over the
    distinct values of each group, whose number is bounded by the value range rather than
    by the row count, so a group holding a third of all rows stays cheap.
    """
    hist = values.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.partitionBy(group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group_col)
    hist = hist.withColumn("cum", F.sum("c").over(ordered)).withColumn("n", F.sum("c").over(whole))
    aggs = [F.max("n").cast("bigint").alias("n")]
    for q in percents:
        aggs.append(F.min(F.when(F.col("cum") >= _ceil_rank(F.col("n"), q), F.col(value_col))).alias(f"p{q}_ms"))
    return hist.groupBy(group_col).agg(*aggs)


def latency_percentiles(records: DataFrame) -> DataFrame:
    lat = record_latency(records, keep=("feed_id",))
    return exact_percentiles(lat, "feed_id", "latency_ms").select("feed_id", "n", "p50_ms", "p95_ms", "p99_ms")


def first_seen_keys(records: DataFrame) -> DataFrame:
    """Per key: first record in (created_at, line_id) order, total records and distinct feeds."""
    ok = order_key(F.col("created_at"), F.col("line_id"))
    per_feed = records.groupBy("key", "feed_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(ok).alias("ok"), F.min("created_at").alias("first_at")
    )
    per_key = per_feed.groupBy("key").agg(
        F.min("first_at").alias("first_seen_at"),
        F.min("ok").alias("ok"),
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("feeds"),
    )
    first_line_id = (F.pmod(F.col("ok"), F.lit(str(2**64)).cast("decimal(38,0)")) - F.lit(str(2**63)).cast("decimal(38,0)"))
    return per_key.select("key", "first_seen_at", first_line_id.cast("bigint").alias("first_line_id"), "records", "feeds")


def running_distinct_keys_daily(records: DataFrame) -> DataFrame:
    per_key = records.groupBy("key", utc_day("created_at").alias("day")).agg(F.count(F.lit(1)).alias("records"))
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("key"))
    days = per_key.withColumn("_new", is_new.cast("int")).groupBy("day").agg(
        F.sum("records").alias("records"), F.sum("_new").alias("new_keys")
    )
    w = Window.partitionBy(F.lit(1)).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "day",
        F.col("records").cast("bigint").alias("records"),
        F.col("new_keys").cast("bigint").alias("new_keys"),
        F.sum("new_keys").over(w).cast("bigint").alias("distinct_so_far"),
    )


def running_metrics(
    latencies: DataFrame,
    order_time: str = "processed_at",
    order_id: str = "line_id",
    bucket_us: int | None = None,
    ties: Sequence[str] = (),
    new_keys: DataFrame | None = None,
    before: Row | None = None,
) -> DataFrame:
    """Metrics after every row, including it, in ``(order_time, order_id, *ties)`` order.

    ``latencies`` needs ``key, latency_ms`` and the order columns. Rows equal in all order
    columns must be identical copies (they then get consecutive positions). The rows are read
    several times; write those that are dear to compute before.

    Rows that go on from earlier ones take the totals of those as ``before`` (``uniq``,
    ``msg_count``, ``lat_sum``, ``lat_min``, ``lat_max``), and the keys that those did not have
    as ``new_keys``.
    """
    place = (order_time, order_id, *ties, "key")
    rows = latencies.select(*place, "latency_ms")
    if bucket_us is None:
        rows = balanced_ranges(rows, order_time, order_id, name="_bucket", ranges=range_count(rows))
    else:
        rows = cut_lineage(rows.withColumn("_bucket", floor_div(F.unix_micros(order_time), bucket_us)))
    # The first row of each key in the order: by its stamp, then among the few rows that share key and stamp.
    stamps = cut_lineage(rows.groupBy(F.col("key").alias("_key")).agg(F.min(order_time).alias("_stamp")))
    earliest = join_small(rows, stamps, (F.col("key") == F.col("_key")) & (F.col(order_time) == F.col("_stamp")))
    firsts = earliest.groupBy("key").agg(F.min(F.struct(*place)).alias("_place"), F.min("_bucket").alias("_first_bucket"))
    if new_keys is not None:
        firsts = firsts.join(new_keys, "key", "left_semi")
    firsts = cut_lineage(firsts)
    new_per_bucket = firsts.groupBy(F.col("_first_bucket").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("b_new")
    )
    flags = firsts.select(*(F.col(f"_place.{name}").alias(f"_first_{name}") for name in place))
    same_place = reduce(and_, (F.col(name) == F.col(f"_first_{name}") for name in place))
    marked = join_small(rows, flags, same_place, "left").select(*rows.columns, F.col("_first_key").isNotNull().alias("_first"))

    per_bucket = rows.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("b_n"),
        F.sum("latency_ms").alias("b_sum"),
        F.min("latency_ms").alias("b_min"),
        F.max("latency_ms").alias("b_max"),
    ).join(new_per_bucket, "_bucket", "left").fillna(0, ["b_new"])
    earlier = Window.partitionBy(F.lit(1)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    start = before.asDict() if before else {"msg_count": 0, "lat_sum": 0, "lat_min": None, "lat_max": None, "uniq": 0}
    prefix = per_bucket.select(
        "_bucket",
        (F.coalesce(F.sum("b_n").over(earlier), F.lit(0)) + start["msg_count"]).alias("p_n"),
        (F.coalesce(F.sum("b_sum").over(earlier), F.lit(0)) + start["lat_sum"]).alias("p_sum"),
        F.least(F.min("b_min").over(earlier), F.lit(start["lat_min"])).alias("p_min"),
        F.greatest(F.max("b_max").over(earlier), F.lit(start["lat_max"])).alias("p_max"),
        (F.coalesce(F.sum("b_new").over(earlier), F.lit(0)) + start["uniq"]).alias("p_new"),
    )

    in_bucket = Window.partitionBy("_bucket").orderBy(*place)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A stored copy follows its twin directly; only the first of them introduces the key.
    first = F.when(F.col("_first"), F.struct(*place))
    is_new = F.col("_first") & ~first.eqNullSafe(F.lag(first).over(in_bucket))
    running = marked.select(
        order_id,
        "key",
        "latency_ms",
        "_bucket",
        F.count(F.lit(1)).over(upto).alias("r_n"),
        F.sum("latency_ms").over(upto).alias("r_sum"),
        F.min("latency_ms").over(upto).alias("r_min"),
        F.max("latency_ms").over(upto).alias("r_max"),
        F.sum(is_new.cast("int")).over(upto).alias("r_new"),
    )
    out = running.join(F.broadcast(prefix), "_bucket")
    msg_count = (F.col("p_n") + F.col("r_n")).cast("bigint")
    return out.select(
        order_id,
        "key",
        "latency_ms",
        (F.col("p_new") + F.col("r_new")).cast("bigint").alias("uniq"),
        F.least("p_min", "r_min").cast("bigint").alias("min_ms"),
        F.greatest("p_max", "r_max").cast("bigint").alias("max_ms"),
        ((F.col("p_sum") + F.col("r_sum")) / msg_count).cast("double").alias("avg_ms"),
        msg_count.alias("msg_count"),
    )


def running_metrics_of_records(records: DataFrame, bucket_us: int | None = None) -> DataFrame:
    return running_metrics(cut_lineage(record_latency(records, keep=("processed_at",))), bucket_us=bucket_us)


def metrics_report(running: DataFrame) -> DataFrame:
    """The one-line text report per running-metrics row (``%.5f`` rounds half up, as Java does)."""
    return running.select(
        "msg_count",
        F.format_string(
            REPORT_FORMAT, "uniq", "min_ms", "max_ms", "avg_ms", "msg_count", "latency_ms"
        ).alias("report"),
    )


# Reference SQL (DuckDB).
LATENCY_CTE = f"""{PARSED_LINES_CTE},
lat AS (
  SELECT r.*, (epoch_us(processed_at) // 1000) - (epoch_us(created_at) // 1000) AS latency_ms
  FROM records r WHERE processed_at IS NOT NULL
)"""

RECORD_LATENCY_SQL = f"WITH {LATENCY_CTE} SELECT line_id, \"key\", latency_ms FROM lat"

_SUMMARY_COLUMNS = """count(DISTINCT "key") AS uniq, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       coalesce(avg(latency_ms), 0)::DOUBLE AS avg_ms, count(*) AS msg_count"""

STREAM_SUMMARY_SQL = f"WITH {LATENCY_CTE} SELECT {_SUMMARY_COLUMNS} FROM lat"

STREAM_RUNNING_METRICS_SQL = f"WITH {LATENCY_CTE} SELECT {_SUMMARY_COLUMNS}, count(*) AS batch_rows FROM lat"

ROUTED_LATENCY_CTE = f"""{LATENCY_CTE},
rules AS (SELECT DISTINCT route_key, route FROM route_rules),
rlat AS (SELECT lat.*, rules.route FROM lat JOIN rules ON lat."key" = rules.route_key)"""

ROUTE_SUMMARY_SQL = f"WITH {ROUTED_LATENCY_CTE} SELECT route, {_SUMMARY_COLUMNS} FROM rlat GROUP BY route"

BRANCH_METRICS_SQL = f"WITH {ROUTED_LATENCY_CTE} SELECT {_SUMMARY_COLUMNS} FROM rlat"

LATENCY_BY_KEY_HOUR_SQL = f"""WITH {LATENCY_CTE}
SELECT "key", make_timestamptz(epoch_us(created_at) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS records, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       avg(latency_ms)::DOUBLE AS avg_ms, count(*) FILTER (WHERE latency_ms > 1000) AS over_1s
FROM lat GROUP BY ALL"""

FEED_LATENCY_SUMMARY_SQL = f"""WITH {LATENCY_CTE},
un AS (SELECT feed_id, count(*) AS unhandled FROM records WHERE processed_at IS NULL GROUP BY feed_id),
s AS (SELECT feed_id, {_SUMMARY_COLUMNS} FROM lat GROUP BY feed_id)
SELECT s.feed_id, f.feed_name, f.host, s.uniq, s.min_ms, s.max_ms, s.avg_ms, s.msg_count,
       coalesce(un.unhandled, 0) AS unhandled
FROM s LEFT JOIN un USING (feed_id)
LEFT JOIN (SELECT DISTINCT ON (feed_id) feed_id, feed_name, host FROM feeds) f USING (feed_id)"""

LATENCY_PERCENTILES_SQL = f"""WITH {LATENCY_CTE},
o AS (SELECT feed_id, latency_ms,
             row_number() OVER (PARTITION BY feed_id ORDER BY latency_ms) AS pos,
             count(*) OVER (PARTITION BY feed_id) AS n FROM lat)
SELECT feed_id, any_value(n) AS n,
       min(latency_ms) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50_ms,
       min(latency_ms) FILTER (WHERE pos = (n * 95 + 99) // 100) AS p95_ms,
       min(latency_ms) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99_ms
FROM o GROUP BY feed_id"""

FIRST_SEEN_KEYS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT "key", arg_min(created_at, (created_at, line_id)) AS first_seen_at,
       arg_min(line_id, (created_at, line_id)) AS first_line_id,
       count(*) AS records, count(DISTINCT feed_id) AS feeds
FROM records GROUP BY "key" """

RUNNING_DISTINCT_KEYS_DAILY_SQL = f"""WITH {PARSED_LINES_CTE},
d AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, "key" FROM records),
f AS (SELECT "key", min(day) AS day FROM d GROUP BY "key"),
per_day AS (SELECT day, count(*) AS records FROM d GROUP BY day),
nk AS (SELECT day, count(*) AS new_keys FROM f GROUP BY day)
SELECT per_day.day, records, coalesce(new_keys, 0) AS new_keys,
       sum(coalesce(new_keys, 0)) OVER (ORDER BY per_day.day)::BIGINT AS distinct_so_far
FROM per_day LEFT JOIN nk USING (day)"""

RUNNING_METRICS_SQL = f"""WITH {LATENCY_CTE},
o AS (
  SELECT line_id, "key", latency_ms, processed_at,
         row_number() OVER (ORDER BY processed_at, line_id) AS pos
  FROM lat
),
firsts AS (SELECT "key", min(pos) AS pos FROM o GROUP BY "key")
SELECT o.line_id, o."key", o.latency_ms,
       count(firsts.pos) OVER w AS uniq,
       min(o.latency_ms) OVER w AS min_ms,
       max(o.latency_ms) OVER w AS max_ms,
       (sum(o.latency_ms) OVER w)::DOUBLE / o.pos AS avg_ms,
       o.pos AS msg_count
FROM o LEFT JOIN firsts ON firsts.pos = o.pos
WINDOW w AS (ORDER BY o.pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Java's %.5f rounds half up from the shortest decimal text of the double.
METRICS_REPORT_SQL = f"""WITH m AS ({RUNNING_METRICS_SQL})
SELECT msg_count,
  'AdditionalInfo{{uniq=' || uniq || ', min processingTime=' || min_ms || ', max processingTime=' || max_ms
  || ', avg processingTime=' || printf('%.5f', round(avg_ms::VARCHAR::DECIMAL(38,18), 5))
  || ', msgCount=' || msg_count || '}} currentProcessTime=' || latency_ms AS report
FROM m"""
