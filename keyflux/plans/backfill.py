"""One day of the count job done again, once repeated deliveries are removed.

A day is redone in a folder of its own beside the job's output. When all its files are
written, an entry in ``redone`` makes them the day's results, in place of the earlier ones;
a run that stops before that changes nothing. The results of other days are not touched, and
superseded files stay on storage until whoever owns the output removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.timecols import floor_time, size_micros, utc_day, window_end
from keyflux.operators.delivery import dedup_replayed_lines
from keyflux.operators.ingest import PARSED_LINES_CTE
from keyflux.operators.windows import DEFAULT_SIZE
from keyflux.plans import jobs
from keyflux.session import existing
from keyflux.sinks.text import read_bucketed_text


def day_lines(lines: DataFrame, day: dt.date, size: str | int = DEFAULT_SIZE) -> DataFrame:
    """The lines whose windows end on ``day`` (UTC), each sent line once, at its first arrival.

    Of the earlier lines, only those of cycles that still delivered on the day are compared.
    """
    midnight = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    width = dt.timedelta(microseconds=size_micros(size))
    on_day = utc_day(window_end(floor_time("received_at", size_micros(size)), size_micros(size))) == F.lit(day)
    until = lines.where(F.col("received_at") < F.lit(midnight + dt.timedelta(days=1)))
    cycles = until.where((F.col("received_at") >= F.lit(midnight - width)) & on_day)
    cycles = cycles.select(F.col("feed_id").alias("_feed"), F.col("cycle_id").alias("_cycle")).distinct()
    same = F.col("feed_id").eqNullSafe(F.col("_feed")) & F.col("cycle_id").eqNullSafe(F.col("_cycle"))
    return dedup_replayed_lines(until.join(cycles, same, "left_semi")).drop("copies").where(on_day)


def redo_day(spark: SparkSession, lines: DataFrame, output_dir: str, day: dt.date, size: str | int = DEFAULT_SIZE) -> None:
    """Replace the results of one day of a count job that wrote to ``output_dir``.

    ``lines`` is the feed, repeats included. Redo days of one output one after another.
    """
    name = f"day-{uuid.uuid4().hex}"
    jobs.run_count_job(spark, day_lines(lines, day, size), f"{output_dir}/{name}", size)
    earlier = existing(lambda: _entries(spark, output_dir))
    number = 1 + (earlier.count() if earlier else 0)
    entry = spark.range(1).select(F.lit(day).alias("day"), F.lit(number).alias("number"), F.lit(name).alias("name"))
    entry.coalesce(1).write.mode("append").parquet(f"{output_dir}/redone")


def _entries(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("day date, number int, name string").parquet(f"{output_dir}/redone")


def _redone(spark: SparkSession, output_dir: str) -> dict[dt.date, str]:
    """The folder that holds the results of each redone day; one small row for each such day."""
    entries = existing(lambda: _entries(spark, output_dir))
    return dict(entries.groupBy("day").agg(F.max_by("name", "number")).collect()) if entries else {}


def _bucket_day() -> Column:
    return F.to_date(F.substring("bucket", 1, 10))


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The count job's rows with every redone day in its latest form."""
    redone = _redone(spark, output_dir)
    first = spark.read.parquet(jobs.JobPaths(output_dir).windows)
    if redone:
        # The windows of a redone day that held only repeats are gone, so days are replaced as a whole.
        first = first.where(_bucket_day().isNull() | ~_bucket_day().isin(list(redone)))
        folders = [jobs.JobPaths(f"{output_dir}/{name}").windows for name in redone.values()]
        first = first.unionByName(spark.read.schema(first.schema).parquet(*folders))
    return jobs.with_lines(first).select(*jobs.COUNT_COLUMNS)


def current_text(spark: SparkSession, output_dir: str) -> DataFrame:
    """``value, bucket`` of the count job's text lines with every redone day in its latest form."""
    redone = _redone(spark, output_dir)
    lines = read_bucketed_text(spark, jobs.JobPaths(output_dir).text)
    lines = lines.where(_bucket_day().isNull() | ~_bucket_day().isin(list(redone))) if redone else lines
    for name in redone.values():
        lines = lines.unionByName(read_bucketed_text(spark, jobs.JobPaths(f"{output_dir}/{name}").text))
    return lines


def backfill_day(spark: SparkSession, lines: DataFrame, output_dir: str, day: dt.date | None = None) -> DataFrame:
    """Run the count job over ``lines``, redo one day (by default the last) without repeats, and read all days back."""
    jobs.run_count_job(spark, lines, output_dir)
    day = day or lines.agg(utc_day(F.max("received_at"))).collect()[0][0]
    if day:
        redo_day(spark, lines, output_dir, day)
    return current_counts(spark, output_dir)


# Reference SQL (DuckDB).
_ONCE_CTE = PARSED_LINES_CTE.replace(
    "FROM feed_lines",
    "FROM (SELECT min(line_id) AS line_id, feed_id, cycle_id, min(received_at) AS received_at,"
    " min(handled_at) AS handled_at, value FROM feed_lines GROUP BY feed_id, cycle_id, value)",
)
BACKFILL_DAY_SQL = f"""
WITH every AS ({jobs.COUNT_JOB_SQL}),
once AS (WITH {_ONCE_CTE}, c AS (
  SELECT make_timestamptz(epoch_us(created_at) // 2000000 * 2000000) AS window_start,
         make_timestamptz(epoch_us(created_at) // 2000000 * 2000000 + 2000000) AS window_end, "key", count(*) AS cnt
  FROM records GROUP BY ALL)
  SELECT window_start, window_end, "key", repeat("key" || '-', cnt - 1) || "key" AS key_chain, cnt,
         '(' || repeat("key" || '-', cnt - 1) || "key" || ',' || cnt || ')' AS sink_line,
         strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket FROM c),
last AS (SELECT strftime(max(received_at) AT TIME ZONE 'UTC', '%Y-%m-%d') AS day FROM feed_lines)
SELECT every.* FROM every, last WHERE left(bucket, 10) IS DISTINCT FROM day
UNION ALL SELECT once.* FROM once, last WHERE left(bucket, 10) = day"""
