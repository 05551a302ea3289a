"""Keyed tumbling-window counts and their key-chain rendering.

Counts are plain ``groupBy(window_start, key).count()``: Spark aggregates
partially on the map side, so a hot key costs one row per task before the
shuffle, not one row per record. Window starts are epoch-aligned integer
arithmetic on microseconds (see :mod:`keyflux.functions.timecols`), which keeps
the plan free of ``Expand`` and independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.functions.chains import LONGEST_CHAIN, key_chain, sink_line
from keyflux.functions.timecols import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_time,
    hour_bucket,
    hour_start,
    size_micros,
    window_end,
)
from keyflux.operators.ingest import PARSED_LINES_CTE

DEFAULT_SIZE = "2 seconds"


def keyed_window_count(
    records: DataFrame,
    size: str | int = DEFAULT_SIZE,
    time_col: str = "created_at",
    key_col: str = "key",
) -> DataFrame:
    """One row per (window, key) with at least one record: ``window_start, window_end, key, cnt``."""
    size_us = size_micros(size)
    counts = records.groupBy(
        floor_time(time_col, size_us).alias("window_start"), F.col(key_col).alias("key")
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("window_start", window_end("window_start", size_us).alias("window_end"), "key", "cnt")


def with_key_chain(
    df: DataFrame, key_col: str = "key", cnt_col: str = "cnt", longest: int = LONGEST_CHAIN
) -> DataFrame:
    return df.withColumn("key_chain", key_chain(F.col(key_col), F.col(cnt_col), longest=longest))


def window_key_chain(counts: DataFrame) -> DataFrame:
    return with_key_chain(counts).select("window_start", "key", "key_chain", "cnt")


def with_sink_columns(counts: DataFrame, longest: int = LONGEST_CHAIN) -> DataFrame:
    """Add ``key_chain``, the text sink line ``(chain,cnt)`` and the hourly ``bucket`` of window_end."""
    return (
        with_key_chain(counts, longest=longest)
        .withColumn("sink_line", sink_line(F.col("key_chain"), F.col("cnt")))
        .withColumn("bucket", hour_bucket("window_end"))
    )


def hourly_key_counts(records: DataFrame, time_col: str = "created_at") -> DataFrame:
    return records.groupBy(hour_start(time_col).alias("hour_start"), "key").agg(F.count(F.lit(1)).alias("cnt"))


def multi_size_window_count(records: DataFrame, sizes_seconds: Sequence[int] = (2, 60, 3600)) -> DataFrame:
    """Keyed counts at several sizes from one pass over the records.

    Only the smallest size is counted from the records; every larger size is a roll-up of
    that aggregate (each size must be a multiple of the smallest), so the raw rows are
    shuffled once however many sizes are asked for (adaptive execution reuses the shared
    finest aggregation for every branch).
    """
    sizes = sorted(int(s) for s in sizes_seconds)
    base = sizes[0]
    if any(s % base for s in sizes):
        raise ValueError("every window size must be a multiple of the smallest one")
    finest = keyed_window_count(records, base).select("window_start", "key", "cnt")
    parts = [finest.select(F.lit(base).alias("size_seconds"), "window_start", "key", "cnt")]
    for s in sizes[1:]:
        rolled = finest.groupBy(floor_time("window_start", s * MICROS_PER_SECOND).alias("window_start"), "key").agg(
            F.sum("cnt").alias("cnt")
        )
        parts.append(rolled.select(F.lit(s).alias("size_seconds"), "window_start", "key", "cnt"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_keys_per_hour(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most records per hour; ties go to the smaller key in byte order.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so each task forwards at most ``k`` rows per hour.
    """
    w = Window.partitionBy("hour_start").orderBy(F.col("cnt").desc(), F.col("key").asc())
    return (
        hourly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("hour_start", F.col("rank").cast("int").alias("rank"), "key", "cnt")
    )


def branch_window_count(routed: DataFrame, size: str | int = "5 seconds", time_col: str = "created_at") -> DataFrame:
    """Routed records per branch and window, regardless of key."""
    size_us = size_micros(size)
    counts = routed.groupBy("route", floor_time(time_col, size_us).alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.select("route", "window_start", window_end("window_start", size_us).alias("window_end"), "cnt")


# Reference SQL (DuckDB). Window starts use integer microseconds: DuckDB's epoch_ms rounds.
def _window_sql(size_us: int) -> str:
    return f"""WITH {PARSED_LINES_CTE}
SELECT make_timestamptz(epoch_us(created_at) // {size_us} * {size_us}) AS window_start,
       make_timestamptz(epoch_us(created_at) // {size_us} * {size_us} + {size_us}) AS window_end,
       "key", count(*) AS cnt
FROM records GROUP BY ALL"""


KEYED_WINDOW_COUNT_SQL = _window_sql(2 * MICROS_PER_SECOND)
KEYED_WINDOW_COUNT_HOURLY_SQL = _window_sql(MICROS_PER_HOUR)

WINDOW_KEY_CHAIN_SQL = f"""WITH {PARSED_LINES_CTE},
c AS (SELECT make_timestamptz(epoch_us(created_at) // 2000000 * 2000000) AS window_start, "key", count(*) AS cnt
      FROM records GROUP BY ALL)
SELECT window_start, "key", repeat("key" || '-', cnt - 1) || "key" AS key_chain, cnt FROM c"""

HOURLY_KEY_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT make_timestamptz(epoch_us(created_at) // 3600000000 * 3600000000) AS hour_start, "key", count(*) AS cnt
FROM records GROUP BY ALL"""

MULTI_SIZE_WINDOW_COUNT_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT s.size_seconds::INTEGER AS size_seconds,
       make_timestamptz(epoch_us(created_at) // (s.size_seconds * 1000000) * (s.size_seconds * 1000000)) AS window_start,
       "key", count(*) AS cnt
FROM records, (VALUES (2::BIGINT), (60::BIGINT), (3600::BIGINT)) s(size_seconds) GROUP BY ALL"""

TOP_KEYS_PER_HOUR_SQL = f"""WITH {PARSED_LINES_CTE},
h AS (SELECT make_timestamptz(epoch_us(created_at) // 3600000000 * 3600000000) AS hour_start, "key", count(*) AS cnt
      FROM records GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY cnt DESC, "key" ASC) AS rank FROM h)
SELECT hour_start, rank::INTEGER AS rank, "key", cnt FROM r WHERE rank <= 10"""
