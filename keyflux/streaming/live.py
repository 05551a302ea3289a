"""Counts per key and window of the real clock, each given out once, after its window has closed.

Spark closes a window when a later record moves the watermark past its end, so the last
windows of a feed that falls silent would stay open. A heartbeat, one empty record a second,
keeps the clock going. Closed windows leave the state, which the checkpoint keeps.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflux.functions.timecols import MICROS_PER_SECOND, size_micros
from keyflux.operators.ingest import as_records, parse_lines
from keyflux.operators.windows import DEFAULT_SIZE
from keyflux.session import state_partitions


def start_live_windows(
    spark: SparkSession, lines: DataFrame, output_dir: str, size: str = DEFAULT_SIZE, every: str = "1 second"
) -> StreamingQuery:
    """Stamp each record with the clock when it is read, and count per key and window of that clock.

    The query runs until it is stopped, and goes on from its checkpoint when started again.
    """
    beats = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    records = as_records(parse_lines(lines)).select("key", F.lit(1).alias("weight"))
    both = records.unionByName(beats.select(F.lit(None).cast("string").alias("key"), F.lit(0).alias("weight")))
    stamped = both.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", "0 seconds")
    counts = stamped.groupBy(F.window("read_at", size).alias("window"), "key").agg(F.sum("weight").alias("cnt"))
    # Heartbeats must reach the aggregate: a filter before it would stop the clock.
    closed = counts.where("cnt > 0").select("window.start", "window.end", "key", "cnt")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        given_at = F.timestamp_micros(F.lit(time.time_ns() // 1000))
        rows = batch.toDF("window_start", "window_end", "key", "cnt").withColumn("given_at", given_at)
        rows.write.mode("overwrite").parquet(f"{output_dir}/emitted/batch_id={batch_id}")

    writer = closed.writeStream.outputMode("append").foreachBatch(deliver)
    with state_partitions(spark):
        return writer.option("checkpointLocation", f"{output_dir}/_checkpoint").trigger(processingTime=every).start()


def read_emissions(spark: SparkSession, output_dir: str) -> DataFrame:
    """``window_start, window_end, key, cnt, given_at`` of every count given out so far."""
    return spark.read.parquet(f"{output_dir}/emitted").drop("batch_id")


def stop_when_silent(query: StreamingQuery, size: str = DEFAULT_SIZE, silence: float = 3, patience: float = 3600) -> None:
    """Stop a live count once no line has come for ``silence`` seconds and the window of the last one has been given out."""
    heard, seen = None, -1
    length = timedelta(seconds=size_micros(size) / MICROS_PER_SECOND)
    deadline = time.monotonic() + patience
    while query.isActive and time.monotonic() < deadline:
        for progress in query.recentProgress:
            if progress["batchId"] <= seen:
                continue
            seen, now = progress["batchId"], datetime.fromisoformat(progress["timestamp"])
            feed = [source for source in progress["sources"] if "RateStream" not in source["description"]]
            if heard is None or any(source["numInputRows"] for source in feed):
                heard = now + timedelta(milliseconds=progress["durationMs"]["triggerExecution"])
            closed = progress["eventTime"].get("watermark")
            waited = (now - heard).total_seconds() >= silence
            if waited and closed and datetime.fromisoformat(closed) >= heard + length:
                query.stop()
                return
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    raise TimeoutError("the feed did not fall silent")


def emission_report(emitted: DataFrame) -> DataFrame:
    """Per key: records given out, windows, counts that repeat a window, and counts given before their window's end."""
    windows = emitted.groupBy("key", "window_start").agg(
        F.sum("cnt").alias("records"),
        F.count("*").alias("counts"),
        F.count(F.when(F.col("given_at") < F.col("window_end"), 1)).alias("early"),
    )
    return windows.groupBy("key").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("windows"),
        F.sum(F.col("counts") - 1).alias("repeated"),
        F.sum("early").alias("early"),
    )
