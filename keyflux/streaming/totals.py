"""Metrics of a stream that carry on from batch to batch, over stops and restarts.

A batch writes under its number only what it adds: statistics of the keys it saw, those seen
for the first time apart, and one row of totals. It reads only what lower numbers wrote, so a
batch that is run again writes the same. Its cost grows with its own keys and with the number
of distinct keys so far, of which it reads the names alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.timecols import latency_ms
from keyflux.operators.metrics import METRIC_COLUMNS, key_stats, running_metrics
from keyflux.session import cut_lineage

#: What the rows of the metrics log are ordered by, after the stamp of the metrics step and the line's number.
TIES = ("received_at", "value")


def add_batch(spark: SparkSession, stats: DataFrame, keys: str, totals: str, batch_id: int) -> None:
    """Add a batch's latency statistics (``key, n, lat_sum, lat_min, lat_max``) to the keys and totals in two folders."""
    seen = None
    if batch_id > 0:
        # A batch that is run again must not find its own keys.
        earlier = spark.read.schema("key string, batch_id long").option("basePath", keys).parquet(f"{keys}/batch_id=*/first=true")
        seen = earlier.where(F.col("batch_id") < batch_id).select("key", F.lit(True).alias("_seen"))
    known = stats.withColumn("_seen", F.lit(None).cast("boolean")) if seen is None else stats.join(seen, "key", "left")
    marked = known.withColumn("first", F.col("_seen").isNull()).drop("_seen")
    written = f"{keys}/batch_id={batch_id}"
    # Both folders stand even for a batch without such keys, so that later ones can read them.
    for first in (True, False):
        marked.where(F.col("first") == first).drop("first").write.mode("overwrite").parquet(f"{written}/first={str(first).lower()}")
    added = spark.read.parquet(written).select(
        F.col("first").cast("boolean").cast("long").alias("uniq"), F.col("n").alias("msg_count"), "lat_sum", "lat_min", "lat_max"
    )
    if batch_id > 0:
        added = added.unionByName(previous_totals(spark, totals, batch_id).select(added.columns))
    summed = [F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in ("uniq", "msg_count", "lat_sum")]
    row = added.agg(*summed, F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max"))
    row.coalesce(1).write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")


def previous_totals(spark: SparkSession, totals: str, batch_id: int) -> DataFrame:
    """The totals before a batch. It starts only after the one before it is complete, so a missing version is an error."""
    return spark.read.parquet(f"{totals}/batch_id={batch_id - 1}")


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The metrics after the last batch, and ``batch_rows``, the number of records they cover."""
    versions = spark.read.parquet(totals)
    last = versions.join(versions.agg(F.max("batch_id").alias("batch_id")), "batch_id")
    return last.select(
        "uniq",
        F.col("lat_min").alias("min_ms"),
        F.col("lat_max").alias("max_ms"),
        F.when(F.col("msg_count") > 0, F.col("lat_sum") / F.col("msg_count")).otherwise(0.0).alias("avg_ms"),
        "msg_count",
    ).select(*METRIC_COLUMNS, F.col("msg_count").alias("batch_rows"))


def log_batch(spark: SparkSession, parsed: DataFrame, folders: dict[str, str], batch_id: int) -> None:
    """Add one row to the metrics log for every parsed line of a batch that reached the metrics step."""
    registered = parsed.where("reason is null and handled_at is not null")
    latency = latency_ms("received_at", "handled_at").alias("latency_ms")
    rows = cut_lineage(registered.select("line_id", "key", "handled_at", *TIES, latency))
    add_batch(spark, key_stats(rows, ()), folders["keys"], folders["totals"], batch_id)
    new = spark.read.schema("key string").parquet(f"{folders['keys']}/batch_id={batch_id}/first=true")
    before: Row | None = previous_totals(spark, folders["totals"], batch_id).collect()[0] if batch_id > 0 else None
    log = running_metrics(rows, "handled_at", ties=TIES, new_keys=new, before=before)
    log.write.mode("overwrite").parquet(f"{folders['log']}/batch_id={batch_id}")
