"""Feed delivery quality: repeats, late lines, unhandled lines, arrival rates and send cycles.

These reports look at the raw ``feed_lines`` rows (repeats and malformed lines
included unless stated) and at the ``feed_cycles`` a feed announced.

Scale notes:

* Picking "the first row" of a group uses ``min`` over a packed order key
  (:mod:`keyflux.functions.ordering`), a hash aggregate with map-side
  combining, never a sort of the group.
* Prefix questions over the whole feed ("the latest arrival among all earlier
  lines") use a two-level scan: fixed ``line_id`` ranges are summarised, the
  small summary table is scanned in order, and the in-range running values
  are added on top. No step moves the whole feed into one task.
* Gaps inside a cycle are found per ``(cycle, id range)`` first and then
  stitched across ranges, so a cycle holding a third of all lines still spreads
  over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.functions.joins import balanced_ranges, join_small, range_count
from keyflux.functions.ordering import order_key
from keyflux.functions.timecols import floor_div, hour_start, minute_start, whole_millis_between
from keyflux.operators.ingest import PARSED_LINES_CTE, parse_lines
from keyflux.session import cut_lineage

_DEC = "decimal(38,0)"


def _id_from_order_key(ok: F.Column) -> F.Column:
    return (F.pmod(ok, F.lit(str(2**64)).cast(_DEC)) - F.lit(str(2**63)).cast(_DEC)).cast("bigint")


def dedup_replayed_lines(lines: DataFrame) -> DataFrame:
    """One row per sent line (feed, cycle, exact text): its first arrival, plus the number of copies.

    The first arrival is the row with the smallest ``(received_at, line_id)``. Rows that tie
    on both are collapsed first, keeping the earliest non-null ``handled_at``, so the
    choice is deterministic even when such rows differ. Both levels are hash aggregates
    with map-side combining.
    """
    ties = lines.groupBy("feed_id", "cycle_id", "value", "line_id", "received_at").agg(
        F.min("handled_at").alias("handled_at"), F.count(F.lit(1)).alias("n")
    )
    ok = order_key(F.col("received_at"), F.col("line_id"))
    firsts = ties.groupBy("feed_id", "cycle_id", "value").agg(
        F.min(ok).alias("_ok"),
        F.min("received_at").alias("received_at"),
        F.min_by("handled_at", ok).alias("handled_at"),
        F.sum("n").cast("bigint").alias("copies"),
    )
    return firsts.select(
        _id_from_order_key(F.col("_ok")).alias("line_id"),
        "feed_id",
        "cycle_id",
        "received_at",
        "handled_at",
        "value",
        "copies",
    )


def duplicate_delivery_report(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once: copies, distinct offsets and the arrival spread.

    Distinct offsets are counted in two aggregation levels (per offset, then per line)
    instead of ``count(DISTINCT)``, which Spark would expand into duplicated rows.
    """
    per_offset = lines.groupBy("feed_id", "cycle_id", "value", "line_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.min("received_at").alias("lo"),
        F.max("received_at").alias("hi"),
    )
    per_line = per_offset.groupBy("feed_id", "cycle_id", "value").agg(
        F.sum("c").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("offsets"),
        F.min("lo").alias("first_received_at"),
        F.max("hi").alias("last_received_at"),
    )
    return per_line.where(F.col("copies") > 1).select(
        "feed_id",
        "cycle_id",
        "value",
        "copies",
        "offsets",
        "first_received_at",
        "last_received_at",
        whole_millis_between("first_received_at", "last_received_at").alias("spread_ms"),
    )


def late_line_report(lines: DataFrame, allowed_lateness_us: int = 0, bucket_lines: int | None = None) -> DataFrame:
    """Lines written after a line with a later arrival stamp (late for a zero-lateness stream).

    ``max_before`` is the latest ``received_at`` over all rows with a smaller ``line_id``.
    Rows sharing a ``line_id`` give one row: the earliest of them (then the smallest feed).

    Lines are cut into ``line_id`` ranges of a bounded number of rows, in which the running
    maximum is taken; the maxima of earlier ranges come from the small per-range table.
    """
    rows = lines.select("line_id", "feed_id", "received_at")
    if bucket_lines is None:
        ranges = range_count(rows)
        rows = balanced_ranges(rows, "line_id", name="_b", ranges=ranges)
        spread = rows.repartition(ranges, "_b")
    else:
        rows = spread = rows.withColumn("_b", floor_div(F.col("line_id"), bucket_lines))
    per_bucket = rows.groupBy("_b").agg(F.max("received_at").alias("_bmax"))
    earlier = Window.partitionBy(F.lit(1)).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_b", F.max("_bmax").over(earlier).alias("_pmax"))

    copies = Window.partitionBy("_b", "line_id").orderBy("received_at", "feed_id")
    smaller_offsets = Window.partitionBy("_b").orderBy("line_id").rangeBetween(Window.unboundedPreceding, -1)
    scanned = spread.withColumn("_copy", F.row_number().over(copies)).withColumn(
        "_inmax", F.max("received_at").over(smaller_offsets)
    )
    joined = scanned.where(F.col("_copy") == 1).join(F.broadcast(prefix), "_b")
    max_before = F.greatest("_pmax", "_inmax")
    threshold = F.timestamp_micros(F.unix_micros(max_before) - F.lit(allowed_lateness_us))
    return (
        joined.withColumn("max_before", max_before)
        .where(F.col("received_at") < threshold)
        .select(
            "line_id",
            "feed_id",
            "received_at",
            "max_before",
            (F.unix_micros("max_before") - F.unix_micros("received_at")).alias("lateness_us"),
        )
    )


def unprocessed_lines(lines: DataFrame) -> DataFrame:
    """Per feed and UTC hour: lines received and lines that never reached the metrics step."""
    per = lines.groupBy("feed_id", hour_start("received_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("handled_at").isNull(), F.lit(1))).alias("unhandled"),
    )
    return per.select(
        "feed_id",
        "hour_start",
        "received",
        "unhandled",
        (F.col("unhandled") / F.col("received")).cast("double").alias("unhandled_share"),
    )


def feed_arrival_rate(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed and UTC minute: arriving lines and how many of them parse."""
    per = parse_lines(lines).groupBy("feed_id", minute_start("received_at").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("records"),
    )
    names = feeds.select("feed_id", "feed_name").dropDuplicates(["feed_id"])
    return join_small(per, names, "feed_id", "left").select("feed_id", "feed_name", "minute_start", "lines", "records")


def _ids_per_cycle(lines: DataFrame) -> DataFrame:
    """``(cycle_id, word, ids, n)``: the parsed ids of a cycle, 64 neighbouring ones to a row, and their number of records.

    Bit ``b`` of ``ids`` stands for the id ``64 * word + b``. Rejected lines have a null ``word``.
    """
    id_ = F.when(F.col("reason").isNull(), F.col("id"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), id_.bitwiseAND(63))
    return parse_lines(lines).groupBy("cycle_id", F.shiftright(id_, 6).alias("word")).agg(
        F.bit_or(bit).alias("ids"), F.count(F.lit(1)).alias("n")
    )


def cycle_completeness_check(lines: DataFrame, cycles: DataFrame) -> DataFrame:
    """Did every announced id arrive, once, and did the cycle close?"""
    declared = cycles.select("cycle_id", "declared_lines")
    joined = join_small(_ids_per_cycle(lines), declared, "cycle_id", "inner")
    # How many ids of the row, counted from its first, were announced.
    announced = F.when(F.col("word") >= 0, F.col("declared_lines") - F.col("word").cast("bigint") * 64).otherwise(0)
    low_bits = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), F.greatest(announced, F.lit(0)).cast("int")))
    in_range = F.when(announced >= 64, F.col("ids")).otherwise(F.col("ids").bitwiseAND(low_bits))
    per_cycle = joined.select(
        "cycle_id", "word", "n", F.bit_count("ids").alias("_ids"), F.bit_count(in_range).alias("_in_range")
    ).groupBy("cycle_id").agg(
        F.sum("_in_range").alias("delivered"),
        F.sum(F.col("_ids") - F.col("_in_range")).alias("out_of_range"),
        F.sum(F.when(F.col("word").isNotNull(), F.col("n") - F.col("_ids"))).alias("repeated"),
        F.sum(F.when(F.col("word").isNull(), F.col("n"))).alias("rejected"),
    )
    out = cycles.join(per_cycle, "cycle_id", "left").fillna(0, ["delivered", "out_of_range", "repeated", "rejected"])
    missing = F.col("declared_lines").cast("bigint") - F.col("delivered")
    status = (
        F.when(F.col("closed_at").isNull(), F.lit("stopped"))
        .when(missing == 0, F.lit("complete"))
        .otherwise(F.lit("incomplete"))
    )
    return out.select(
        "cycle_id",
        "feed_id",
        "declared_lines",
        F.col("delivered").cast("bigint").alias("delivered"),
        missing.cast("bigint").alias("missing"),
        F.col("out_of_range").cast("bigint").alias("out_of_range"),
        F.col("repeated").cast("bigint").alias("repeated"),
        F.col("rejected").cast("bigint").alias("rejected"),
        status.alias("status"),
    )


def cycle_id_gaps(lines: DataFrame, cycles: DataFrame, bucket_ids: int = 4096) -> DataFrame:
    """Maximal runs of announced ids (0..declared_lines-1) that never arrived, per cycle."""
    declared = cycles.select("cycle_id", "feed_id", "declared_lines")
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("ids", bit) == 1)
    per_id = _ids_per_cycle(lines).select("cycle_id", "word", F.explode(bits).alias("_bit"))
    per_id = per_id.select("cycle_id", (F.col("word") * 64 + F.col("_bit")).alias("id"))
    present = join_small(per_id, declared.select("cycle_id", "declared_lines"), "cycle_id", "inner").where(
        (F.col("id") >= 0) & (F.col("id") < F.col("declared_lines"))
    ).select("cycle_id", F.col("id").cast("bigint").alias("id"), floor_div(F.col("id").cast("bigint"), bucket_ids).alias("_b"))

    # Gaps between neighbouring ids inside one id range of a cycle, and the range's first and last id.
    before = F.lag("id").over(Window.partitionBy("cycle_id", "_b").orderBy("id"))
    gap = F.struct((F.col("_prev") + 1).alias("gap_from"), (F.col("id") - 1).alias("gap_to"))
    ranges = present.withColumn("_prev", before).groupBy("cycle_id", "_b").agg(
        F.min("id").alias("_lo"), F.max("id").alias("_hi"), F.collect_list(F.when(F.col("id") - F.col("_prev") > 1, gap)).alias("gaps")
    )
    # Three branches read the ranges; compute them once.
    ranges = cut_lineage(ranges)
    inner = ranges.select("cycle_id", F.inline("gaps"))
    # Gaps that cross id ranges, and the gap before the first present id.
    by_range = Window.partitionBy("cycle_id").orderBy("_b")
    crossing = (
        ranges.withColumn("_prev_hi", F.lag("_hi").over(by_range))
        .withColumn("gap_from", F.coalesce(F.col("_prev_hi") + 1, F.lit(0).cast("bigint")))
        .where(F.col("_lo") > F.col("gap_from"))
        .select("cycle_id", "gap_from", (F.col("_lo") - 1).alias("gap_to"))
    )
    # The gap after the last present id, and cycles with no present id at all.
    last = ranges.groupBy("cycle_id").agg(F.max("_hi").alias("_last"))
    tails = (
        declared.join(last, "cycle_id", "left")
        .select(
            "cycle_id",
            F.coalesce(F.col("_last") + 1, F.lit(0).cast("bigint")).alias("gap_from"),
            (F.col("declared_lines").cast("bigint") - 1).alias("gap_to"),
        )
        .where(F.col("gap_from") <= F.col("gap_to"))
    )
    gaps = inner.unionByName(crossing).unionByName(tails)
    return join_small(gaps, declared.select("cycle_id", "feed_id"), "cycle_id", "inner").select(
        "cycle_id",
        "feed_id",
        F.col("gap_from").cast("bigint").alias("gap_from"),
        F.col("gap_to").cast("bigint").alias("gap_to"),
        (F.col("gap_to") - F.col("gap_from") + 1).cast("bigint").alias("gap_size"),
    )


def cycle_timing_report(lines: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per cycle with lines: arrival span, delay after opening and lines per second."""
    per = lines.groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    joined = join_small(per, cycles.select("cycle_id", "feed_id", "opened_at"), "cycle_id", "inner")
    span_us = F.unix_micros("last_at") - F.unix_micros("first_at")
    return joined.select(
        "cycle_id",
        "feed_id",
        "lines",
        "first_at",
        "last_at",
        whole_millis_between("first_at", "last_at").alias("span_ms"),
        whole_millis_between("opened_at", "first_at").alias("open_to_first_ms"),
        F.when(span_us > 0, F.col("lines") / (span_us / F.lit(1_000_000.0))).cast("double").alias("lines_per_s"),
    )


# Reference SQL (DuckDB).
DEDUP_REPLAYED_LINES_SQL = """
WITH t AS (SELECT feed_id, cycle_id, value, line_id, received_at, min(handled_at) AS handled_at, count(*) AS n
           FROM feed_lines GROUP BY ALL)
SELECT arg_min(line_id, (received_at, line_id)) AS line_id, feed_id, cycle_id,
       min(received_at) AS received_at, arg_min_null(handled_at, (received_at, line_id)) AS handled_at,
       value, sum(n)::BIGINT AS copies
FROM t GROUP BY feed_id, cycle_id, value"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT feed_id, cycle_id, value, count(*) AS copies, count(DISTINCT line_id) AS offsets,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       trunc((epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1000)::BIGINT AS spread_ms
FROM feed_lines GROUP BY feed_id, cycle_id, value HAVING count(*) > 1"""

LATE_LINE_REPORT_SQL = """
WITH d AS (SELECT line_id, arg_min(feed_id, (received_at, feed_id)) AS feed_id, min(received_at) AS received_at,
                  max(received_at) AS hi FROM feed_lines GROUP BY line_id),
m AS (SELECT *, max(hi) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM d)
SELECT line_id, feed_id, received_at, max_before, epoch_us(max_before) - epoch_us(received_at) AS lateness_us
FROM m WHERE received_at < max_before"""

UNPROCESSED_LINES_SQL = """
SELECT feed_id, make_timestamptz(epoch_us(received_at) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS received, count(*) FILTER (WHERE handled_at IS NULL) AS unhandled,
       (count(*) FILTER (WHERE handled_at IS NULL))::DOUBLE / count(*) AS unhandled_share
FROM feed_lines GROUP BY ALL"""

FEED_ARRIVAL_RATE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT p.feed_id, f.feed_name, make_timestamptz(epoch_us(received_at) // 60000000 * 60000000) AS minute_start,
       count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS records
FROM parsed p LEFT JOIN (SELECT DISTINCT ON (feed_id) feed_id, feed_name FROM feeds) f USING (feed_id)
GROUP BY ALL"""

CYCLE_COMPLETENESS_CHECK_SQL = f"""WITH {PARSED_LINES_CTE},
r AS (SELECT c.cycle_id, c.declared_lines, rec.id FROM records rec JOIN feed_cycles c USING (cycle_id)),
s AS (SELECT cycle_id,
        count(DISTINCT id) FILTER (WHERE id >= 0 AND id < declared_lines) AS delivered,
        count(DISTINCT id) FILTER (WHERE NOT (id >= 0 AND id < declared_lines)) AS out_of_range,
        count(*) - count(DISTINCT id) AS repeated
      FROM r GROUP BY cycle_id),
rj AS (SELECT cycle_id, count(*) AS rejected FROM parsed WHERE reason IS NOT NULL GROUP BY cycle_id)
SELECT c.cycle_id, c.feed_id, c.declared_lines, coalesce(s.delivered, 0) AS delivered,
       c.declared_lines - coalesce(s.delivered, 0) AS missing,
       coalesce(s.out_of_range, 0) AS out_of_range, coalesce(s.repeated, 0) AS repeated,
       coalesce(rj.rejected, 0) AS rejected,
       CASE WHEN c.closed_at IS NULL THEN 'stopped'
            WHEN c.declared_lines - coalesce(s.delivered, 0) = 0 THEN 'complete' ELSE 'incomplete' END AS status
FROM feed_cycles c LEFT JOIN s USING (cycle_id) LEFT JOIN rj USING (cycle_id)"""

CYCLE_ID_GAPS_SQL = f"""WITH {PARSED_LINES_CTE},
p AS (SELECT DISTINCT rec.cycle_id, rec.id::BIGINT AS id FROM records rec JOIN feed_cycles c USING (cycle_id)
      WHERE rec.id >= 0 AND rec.id < c.declared_lines),
b AS (SELECT c.cycle_id, c.feed_id, c.declared_lines::BIGINT AS d, p.id,
             lag(p.id) OVER (PARTITION BY c.cycle_id ORDER BY p.id) AS prev
      FROM feed_cycles c JOIN p USING (cycle_id)),
g AS (
  SELECT cycle_id, feed_id, coalesce(prev + 1, 0) AS gap_from, id - 1 AS gap_to FROM b
  WHERE id > coalesce(prev + 1, 0)
  UNION ALL
  SELECT cycle_id, any_value(feed_id), max(id) + 1, any_value(d) - 1 FROM b GROUP BY cycle_id
  HAVING max(id) + 1 <= any_value(d) - 1
  UNION ALL
  SELECT cycle_id, feed_id, 0, declared_lines - 1 FROM feed_cycles
  WHERE cycle_id NOT IN (SELECT cycle_id FROM p) AND declared_lines > 0
)
SELECT cycle_id, feed_id, gap_from::BIGINT AS gap_from, gap_to::BIGINT AS gap_to,
       (gap_to - gap_from + 1)::BIGINT AS gap_size FROM g"""

CYCLE_TIMING_REPORT_SQL = """
WITH per AS (SELECT cycle_id, count(*) AS lines, min(received_at) AS first_at, max(received_at) AS last_at
             FROM feed_lines GROUP BY cycle_id)
SELECT per.cycle_id, c.feed_id, lines, first_at, last_at,
       trunc((epoch_us(last_at) - epoch_us(first_at)) / 1000)::BIGINT AS span_ms,
       trunc((epoch_us(first_at) - epoch_us(c.opened_at)) / 1000)::BIGINT AS open_to_first_ms,
       CASE WHEN epoch_us(last_at) > epoch_us(first_at)
            THEN lines / ((epoch_us(last_at) - epoch_us(first_at)) / 1000000.0) END::DOUBLE AS lines_per_s
FROM per JOIN feed_cycles c USING (cycle_id)"""
