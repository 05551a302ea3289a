"""The raw line source: one row per delivered text line, in batch or as a stream.

Lines are kept exactly as received: no trimming, re-encoding or filtering of
empty or malformed lines happens here. Parsing is a separate, pure column
transformation (:mod:`keyflux.functions.parsing`).

Supported inputs:

* the ``feed_lines`` Parquet table (``format="parquet"``, fixed schema),
* plain text files or folders (``format="text"``, one row per line),
* any other Spark source via ``format`` and ``options``; Spark's own
  ``socket`` source is the literal equivalent of a TCP line feed, but it is
  driver-only and not replayable, so it is only suitable for live demos.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.sources.tables import FEED_LINES_SCHEMA


def read_lines(
    spark: SparkSession,
    path: str | None,
    *,
    streaming: bool = False,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a line feed.

    ``parquet`` inputs must carry the ``feed_lines`` columns and are read with
    that fixed schema. ``text`` inputs yield ``value`` only; the other feed
    columns are added as nulls (``received_at`` is stamped by the caller with
    :func:`keyflux.functions.timecols.stamp_arrival` when needed).
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(format)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if format == "parquet":
        df = reader.schema(FEED_LINES_SCHEMA).load(path)
        return df
    df = reader.load(path) if path is not None else reader.load()
    return df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("bigint").alias("feed_id"),
        F.lit(None).cast("bigint").alias("cycle_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("timestamp").alias("handled_at"),
        F.col("value").cast("string").alias("value"),
    )


def line_source(lines: DataFrame) -> DataFrame:
    """Project a feed to its offset and raw text, every row kept as stored."""
    return lines.select("line_id", "value")


LINE_SOURCE_SQL = "SELECT line_id, value FROM feed_lines"
