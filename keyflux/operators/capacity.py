"""How a feed behaves over time: silences, lines waiting to be processed, and lateness to allow for.

Running values over the whole feed are taken in levels (instants within a second, seconds
within a minute, minutes), so that no task holds more than one level's rows and a busy
minute is spread over its seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.functions.joins import balanced_ranges, join_small
from keyflux.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div, size_micros
from keyflux.operators.delivery import LATE_LINE_REPORT_SQL, late_line_report
from keyflux.operators.ingest import PARSED_LINES_CTE
from keyflux.session import cut_lineage

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def feed_gap_alerts(lines: DataFrame, feeds: DataFrame, threshold: str | int = "10 minutes") -> DataFrame:
    """Silences longer than ``threshold`` per feed and UTC hour in which they begin.

    Feeds are watched from the first to the last line of all feeds, so one that starts late,
    stops early or never sends has a silence too. Two lines in the same threshold-long slot
    are never further apart than the threshold: the first and last line of each slot are
    enough, and a busy feed costs no more than a quiet one after the first aggregation.
    """
    longest = size_micros(threshold)
    at = F.unix_micros("received_at")
    slots = cut_lineage(
        lines.groupBy("feed_id", floor_div(at, longest).alias("_slot")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    )
    start, end = slots.agg(F.min("first"), F.max("last")).collect()[0]
    names = feeds.select("feed_id", "feed_name").dropDuplicates(["feed_id"])
    watched = slots.select("feed_id").union(names.select("feed_id")).distinct()
    edge = F.explode(F.array(F.lit(start).cast("bigint"), F.lit(end).cast("bigint")))
    edges = watched.select("feed_id", edge.alias("first")).withColumn("last", F.col("first"))
    seen = slots.select("feed_id", "first", "last").union(edges)
    before = F.lag("last").over(Window.partitionBy("feed_id").orderBy("first", "last"))
    silences = seen.withColumn("since", before).withColumn("length", F.col("first") - F.col("since"))
    hour = F.timestamp_micros(floor_div(F.col("since"), MICROS_PER_HOUR) * MICROS_PER_HOUR)
    gaps = silences.where(F.col("length") > longest).groupBy("feed_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("gaps"), F.max("length").alias("longest_gap_us")
    )
    return join_small(gaps, names, "feed_id", "left").select("feed_id", "feed_name", "hour_start", "gaps", "longest_gap_us")


def processing_backlog(records: DataFrame) -> DataFrame:
    """Per UTC minute: records that arrived and were processed, and the most that waited at once.

    A record waits from ``created_at`` up to, but not including, ``processed_at``; records
    without a later ``processed_at`` never wait. Minutes without an arrival or a processed
    record give no row.
    """
    event = F.explode(
        F.array(
            F.struct(F.unix_micros("created_at").alias("at"), F.lit(1).alias("arrived"), F.lit(0).alias("processed")),
            F.struct(F.unix_micros("processed_at").alias("at"), F.lit(0).alias("arrived"), F.lit(1).alias("processed")),
        )
    )
    events = records.where(F.col("processed_at") > F.col("created_at")).select(event.alias("e")).select("e.*")
    both = (F.sum("arrived").alias("arrived"), F.sum("processed").alias("processed"))
    instants = events.groupBy("at").agg(*both).withColumn("second", floor_div(F.col("at"), MICROS_PER_SECOND))

    change = F.col("arrived") - F.col("processed")
    upto = Window.partitionBy("second").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = instants.withColumn("peak", F.sum(change).over(upto))
    first, peak = F.min("at").alias("at"), F.max("peak").alias("peak")
    seconds = levels.groupBy("second").agg(*both, first, peak).withColumn("minute", floor_div(F.col("second"), 60))

    def waiting_before(window):
        return F.coalesce(F.sum(change).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    levels = seconds.withColumn("peak", F.col("peak") + waiting_before(Window.partitionBy("minute").orderBy("second")))
    # One row per minute is left, few enough to be scanned in order by one task.
    minutes = levels.groupBy("minute").agg(*both, first, peak)
    minutes = minutes.withColumn("before", waiting_before(Window.partitionBy(F.lit(1)).orderBy("minute")))
    start = F.col("minute") * MICROS_PER_MINUTE
    # Those left from earlier minutes all wait at the start, unless something happens at that very instant.
    carried = F.when(F.col("at") > start, F.col("before"))
    return minutes.select(
        F.timestamp_micros(start).alias("minute_start"),
        "arrived",
        "processed",
        F.greatest(F.col("before") + F.col("peak"), carried).alias("peak"),
        (F.col("before") + change).alias("waiting_at_end"),
    )


def lateness_choice(lines: DataFrame, max_loss_ppm: Sequence[int] = (0, 100, 1000, 10000)) -> DataFrame:
    """The least lateness to allow so that at most so many of a million lines are dropped as late.

    One row per entry of ``max_loss_ppm``. ``lost`` counts the lines that are later still.
    """
    late = late_line_report(lines).groupBy("lateness_us").agg(F.count(F.lit(1)).alias("n"))
    none = lines.sparkSession.createDataFrame([(0, 0)], "lateness_us bigint, n bigint")
    ranged = balanced_ranges(late.union(none), "lateness_us", name="_range")
    later_ranges = Window.partitionBy(F.lit(1)).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum("n").alias("_n"))
    totals = totals.select("_range", F.coalesce(F.sum("_n").over(later_ranges), F.lit(0)).alias("_later"))
    later = Window.partitionBy("_range").orderBy(F.desc("lateness_us")).rowsBetween(Window.unboundedPreceding, -1)
    choices = ranged.withColumn("_within", F.coalesce(F.sum("n").over(later), F.lit(0))).join(totals, "_range")
    choices = choices.select("lateness_us", (F.col("_later") + F.col("_within")).alias("lost"))

    # As an int, the count times the share would overflow from a few hundred thousand lines on.
    count = F.lit(lines.select("line_id").distinct().count()).cast("bigint")
    allowed = F.explode(F.array(*map(F.lit, max_loss_ppm))).alias("max_loss_ppm")
    fitting = choices.select("*", allowed).where(F.col("lost") * 1_000_000 <= count * F.col("max_loss_ppm"))
    return fitting.groupBy("max_loss_ppm").agg(
        count.alias("lines"), F.min("lateness_us").alias("lateness_us"), F.max("lost").alias("lost")
    )


# Reference SQL (DuckDB).
FEED_GAP_ALERTS_SQL = """
WITH span AS (SELECT min(received_at) AS lo, max(received_at) AS hi FROM feed_lines HAVING count(*) > 0),
ids AS (SELECT feed_id FROM feeds UNION SELECT feed_id FROM feed_lines),
points AS (SELECT feed_id, received_at AS t FROM feed_lines
           UNION SELECT feed_id, lo FROM ids, span UNION SELECT feed_id, hi FROM ids, span),
g AS (SELECT feed_id, epoch_us(lag(t) OVER (PARTITION BY feed_id ORDER BY t)) AS since, epoch_us(t) AS t FROM points)
SELECT g.feed_id, f.feed_name, make_timestamptz(since // 3600000000 * 3600000000) AS hour_start,
       count(*) AS gaps, max(t - since) AS longest_gap_us
FROM g LEFT JOIN (SELECT DISTINCT ON (feed_id) feed_id, feed_name FROM feeds) f USING (feed_id)
WHERE t - since > 600000000 GROUP BY ALL"""

PROCESSING_BACKLOG_SQL = f"""WITH {PARSED_LINES_CTE},
r AS (SELECT epoch_us(created_at) AS a, epoch_us(processed_at) AS b FROM records WHERE processed_at > created_at),
i AS (SELECT t, sum(up) AS up, sum(down) AS down
      FROM (SELECT a AS t, 1 AS up, 0 AS down FROM r UNION ALL SELECT b, 0, 1 FROM r) GROUP BY t),
w AS (SELECT *, t // 60000000 * 60000000 AS m, sum(up - down) OVER (ORDER BY t) AS level FROM i)
SELECT make_timestamptz(m) AS minute_start, sum(up)::BIGINT AS arrived, sum(down)::BIGINT AS processed,
       greatest(max(level), CASE WHEN min(t) > m THEN arg_min(level - up + down, t) END)::BIGINT AS peak,
       arg_max(level, t)::BIGINT AS waiting_at_end
FROM w GROUP BY m"""

LATENESS_CHOICE_SQL = f"""
WITH late AS ({LATE_LINE_REPORT_SQL}),
x AS (SELECT lateness_us AS d, 1 AS n FROM late UNION ALL SELECT 0, 0),
k AS (SELECT d, sum(sum(n)) OVER () - sum(sum(n)) OVER (ORDER BY d) AS lost FROM x GROUP BY d),
c AS (SELECT count(DISTINCT line_id) AS lines FROM feed_lines)
SELECT max_loss_ppm, lines, min(d)::BIGINT AS lateness_us, max(lost)::BIGINT AS lost
FROM k, c, (VALUES (0), (100), (1000), (10000)) p(max_loss_ppm)
WHERE lost * 1000000 <= lines * max_loss_ppm GROUP BY ALL"""
