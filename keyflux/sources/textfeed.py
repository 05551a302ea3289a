"""Feeds saved as plain text files, which carry no columns: lines are numbered by where they stand.

Spark reads large files in blocks, on many machines. A line's number is its place in its block
plus the lines of all blocks before, which are counted from what was read, so every file is
read once and the way it was cut changes no number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflux.functions.joins import join_small
from keyflux.operators.ingest import parse_lines
from keyflux.sources.tables import FEED_LINES_SCHEMA

FEED_COLUMNS = ("file_name", "line_no", "line_offset", "value", "id", "key", "reason")


def placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value`` of every line of the files in ``path``, with file, block and a number that rises within the block.

    Lines end at a line feed and nowhere else. ``modified_at`` is when the file was last written.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        "value",
    )


def numbered(placed: DataFrame) -> DataFrame:
    """Replace block and place by ``line_no``, from 1 in each file, and ``line_offset``, from 1 over all files by name.

    ``placed`` must be a written table: another reading of the files could be cut differently.
    """
    blocks = placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    # One row for each block of a hundred megabytes or so.
    in_file = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    overall = Window.partitionBy(F.lit(1)).orderBy("file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "file_name",
        "block",
        "first",
        F.coalesce(F.sum("lines").over(in_file), F.lit(0)).alias("before_in_file"),
        F.coalesce(F.sum("lines").over(overall), F.lit(0)).alias("before"),
    )
    place = F.col("place") - F.col("first") + 1
    return join_small(placed, starts, ["file_name", "block"]).select(
        *(name for name in placed.columns if name not in ("block", "place")),
        (F.col("before_in_file") + place).alias("line_no"),
        (F.col("before") + place).alias("line_offset"),
    )


def run_text_ingest(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Number and parse every line of the text files in ``path`` (``FEED_COLUMNS``).

    Lines that do not parse have a ``reason`` and go to ``rejects/`` too. An empty line counts
    as a line. File names must be unique.
    """
    parsed = parse_lines(placed_lines(spark, path))
    # Folders by outcome would make every task sort all its lines.
    parsed.write.mode("overwrite").parquet(f"{output_dir}/lines")
    ok = F.col("reason").isNull()
    lines = numbered(spark.read.schema(parsed.schema).parquet(f"{output_dir}/lines")).select(
        "file_name", "line_no", "line_offset", "value", F.when(ok, F.col("id")).alias("id"), F.when(ok, F.col("key")).alias("key"), "reason"
    )
    lines.where("reason is not null").write.mode("overwrite").parquet(f"{output_dir}/rejects")
    return lines


def text_feed_lines(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """The text files in ``path`` as feed lines, for jobs and reports that need numbers and times.

    ``line_id`` is the line's place over all files. A line counts as received and handled when
    its file was last written. Files have no feeds and cycles, so their numbers are 0.
    """
    placed_lines(spark, path).write.mode("overwrite").parquet(f"{output_dir}/lines")
    lines = numbered(spark.read.parquet(f"{output_dir}/lines"))
    known = {
        "line_id": F.col("line_offset"),
        "received_at": F.col("modified_at"),
        "handled_at": F.col("modified_at"),
        "value": F.col("value"),
    }
    return lines.select(*(known.get(x.name, F.lit(0)).cast(x.dataType).alias(x.name) for x in FEED_LINES_SCHEMA))
