"""Text sinks in hourly bucket folders, their read-back, and multi-target fan-out.

Lines are written with Spark's text writer, one UTF-8 line per row, under
``<path>/bucket=<yyyy-MM-dd--HH>/`` (and any other partition columns first). A line feed
within a row is written as ``\\n`` and a backslash as two, which the reader turns back.
Writes use ``overwrite`` so that a fresh run replaces everything the previous
run left at the same location; per-batch outputs overwrite only their own
batch folder, which makes a replayed batch idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def escaped(line: Column) -> Column:
    """``line`` without line feeds."""
    return F.replace(F.replace(line, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescaped(line: Column) -> Column:
    """The line that :func:`escaped` was given."""
    # Between pairs of backslashes, a single one stands only before an n.
    parts = F.transform(F.split(line, r"\\\\", -1), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.when(F.contains(line, F.lit("\\")), F.array_join(parts, "\\")).otherwise(line)


def write_bucketed_text(
    lines: DataFrame,
    path: str,
    value_col: str = "value",
    partition_cols: Sequence[str] = ("bucket",),
    mode: str = "overwrite",
) -> None:
    """Write ``value_col`` as text lines into one folder per partition value.

    Rows are range-partitioned by the folder columns (then by a hash of the line,
    which stays short however long the line is) first, so each task
    writes a few neighbouring folders instead of one small file in every folder, while a
    large folder is still split over several tasks.
    """
    rows = lines.select(F.col(value_col).alias("value"), *partition_cols)
    write_lines(cluster_by_folder(rows, partition_cols, F.xxhash64("value")), path, partition_cols, mode)


def write_lines(
    lines: DataFrame, path: str, partition_cols: Sequence[str] = ("bucket",), mode: str = "overwrite", replace: str = "static"
) -> None:
    """Write the column ``value`` of rows that are already clustered by folder.

    The mode ``static`` also removes folders that the previous run left and this one does
    not write; ``dynamic`` replaces only those that it writes.
    """
    rows = lines.select(escaped(F.col("value")).alias("value"), *partition_cols)
    rows.write.mode(mode).option("partitionOverwriteMode", replace).partitionBy(*partition_cols).text(path)


def cluster_by_folder(df: DataFrame, partition_cols: Sequence[str], *then: str | Column) -> DataFrame:
    """Range-partition ``df`` by its output folder columns (then ``then``) before a partitioned write."""
    return df.repartitionByRange(*partition_cols, *then)


def read_bucketed_text(spark: SparkSession, path: str, partition_cols: Sequence[str] = ("bucket",)) -> DataFrame:
    """Read text folders back: one row per line with the partition values taken from the folders.

    The partition columns are declared as strings so folder names such as
    ``2026-03-02--00`` are never re-typed by partition inference.
    """
    schema = StructType(
        [StructField("value", StringType())] + [StructField(c, StringType()) for c in partition_cols]
    )
    return spark.read.schema(schema).option("lineSep", "\n").text(path).withColumn("value", unescaped(F.col("value")))


def console_preview(df: DataFrame, rows: int = 20) -> None:
    """A bounded preview on stdout; it reads at most ``rows`` rows and is not part of any result."""
    df.show(rows, truncate=120)


def fan_out(
    result: DataFrame,
    targets: Mapping[str, str],
    batch_id: int | None = None,
    preview_rows: int = 20,
) -> dict[str, str]:
    """Deliver one window result to several durable targets, computed once.

    ``targets`` maps a target kind (``"table"`` for typed Parquet rows, ``"text"`` for
    sink lines in bucket folders) to its location. The result is written once as the
    typed table, and the text target is rendered from that written table, so the
    aggregation behind ``result`` runs a single time. With ``batch_id`` every target is
    written to its own ``batch_id=N`` folder in overwrite mode: replaying a batch after a
    failure replaces that batch's files instead of adding rows.
    """
    unknown = set(targets) - {"table", "text"}
    if unknown:
        raise ValueError(f"unknown fan-out targets: {sorted(unknown)}")
    written: dict[str, str] = {}
    spark = result.sparkSession
    table_path = targets.get("table")
    staged = result
    if table_path is not None:
        dest = table_path if batch_id is None else f"{table_path}/batch_id={batch_id}"
        result.write.mode("overwrite").parquet(dest)
        staged = spark.read.parquet(dest)
        written["table"] = dest
    if "text" in targets:
        dest = targets["text"] if batch_id is None else f"{targets['text']}/batch_id={batch_id}"
        write_bucketed_text(staged, dest, value_col="sink_line")
        written["text"] = dest
        if table_path is None:
            staged = read_bucketed_text(spark, dest).withColumnRenamed("value", "sink_line")
    if preview_rows:
        console_preview(staged.select("bucket", "sink_line"), preview_rows)
    return written
