"""Streaming forms of the jobs, restartable from their checkpoint, exactly once per batch.

The jobs count on arrival time: a line whose ``received_at`` lies behind
lines already read must still be counted, so Spark's watermark (which drops
such rows) cannot decide when a window is final. Instead every micro-batch,
inside ``foreachBatch``:

1. parses its lines once and writes its rejects and its per-(window, key) partial
   counts to folders named after the batch id (partial counts under
   ``bucket=/batch_id=``), in overwrite mode, so a replayed batch replaces its own
   files and never adds rows;
2. finds the hourly buckets it touched (bounded by the time span of the batch,
   not by its size) and brings only those up to date. A bucket published before
   gets its published rows (which already hold every earlier batch) plus this
   batch's partial counts, staged under the batch id; for a new bucket the partial
   counts are the result already. Both then replace their bucket folders in the
   typed table and the text sink (dynamic partition overwrite), so every window
   appears once with its current count and late rows update their old bucket;
3. adds its latencies to the metrics (see :mod:`keyflux.streaming.totals`).

Each step reads what the batch touched plus one earlier version, never the
whole history, so the cost of a batch does not grow with the age of the
stream. The Spark checkpoint records which batches committed; a stop at any
point, including mid-write, is repaired on restart by replaying the unfinished
batch (a staged result is reused, a published bucket knows which batch last
rewrote it). When the input goes idle nothing is withheld: each batch already
published the windows it touched.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.timecols import (
    floor_time,
    hour_bucket,
    hour_start,
    size_micros,
    stamp_arrival,
    window_end,
)
from keyflux.operators.ingest import as_records, as_rejects, parse_lines
from keyflux.operators.metrics import key_stats, record_latency
from keyflux.operators.routing import require_clean_rules
from keyflux.operators.store import hourly_totals_latest, read_store, upsert_hourly_totals
from keyflux.operators.windows import DEFAULT_SIZE
from keyflux.plans.jobs import COUNT_COLUMNS, counts_and_rejects, render_text, split_outcomes, with_labels, with_lines
from keyflux.session import existing, state_partitions
from keyflux.sinks.text import console_preview
from keyflux.sources.lines import read_lines
from keyflux.streaming import totals


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job under ``root``; ``checkpoint`` is Spark's own."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    checkpoint = property(lambda self: self._p("_checkpoint"))
    partials = property(lambda self: self._p("partials"))
    keys = property(lambda self: self._p("metrics_keys"))
    totals = property(lambda self: self._p("metrics_totals"))
    log = property(lambda self: self._p("metrics_log"))
    parsed = property(lambda self: self._p("parsed"))
    rejects = property(lambda self: self._p("rejects"))
    records = property(lambda self: self._p("records"))
    windows = property(lambda self: self._p("windows"))
    text = property(lambda self: self._p("text"))


#: Bytes of files that one batch takes. Every batch has a fixed cost, and writes the hours it touches anew.
BATCH_BYTES = 1 << 30


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as an unbounded stream of Parquet files (fixed schema), oldest files first.

    ``path`` is a folder that new files land in. A single local file is streamed by
    watching its folder with a file-name filter. A batch takes files up to ``BATCH_BYTES``,
    however many those are, unless their number is given.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    options = dict([limit])
    if os.path.isfile(path):
        options["pathGlobFilter"] = os.path.basename(path)
        path = os.path.dirname(path)
    return read_lines(spark, path, streaming=True, format="parquet", options=options)


#: Codec of the tables that a job keeps. Spark writes stamps in twelve bytes, of which this leaves about half.
CODEC = "zstd"


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path, compression=CODEC)


def _by_bucket(df: DataFrame) -> DataFrame:
    """Bring the rows of a bucket together; Spark splits large buckets and joins small ones by their size."""
    return df.hint("rebalance", F.col("bucket"))


def _replace_buckets(df: DataFrame, path: str) -> None:
    """Replace the bucket folders that ``df``, whose rows lie together by bucket, has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
        path, compression=CODEC
    )


def _write_partials(partial: DataFrame, partials_path: str, batch_id: int) -> None:
    """Write one batch's partial counts under ``bucket=<b>/batch_id=<n>`` folders.

    Dynamic partition overwrite replaces exactly this batch's folders on a replay.
    """
    staged = _by_bucket(partial).withColumn("batch_id", F.lit(batch_id))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket", "batch_id"
    ).parquet(partials_path, compression=CODEC)


def _read_partials(spark: SparkSession, partials_path: str, batch_id: int) -> DataFrame | None:
    """The partial counts of one batch, or None if it has none."""
    return existing(
        lambda: spark.read.option("basePath", partials_path).parquet(f"{partials_path}/bucket=*/batch_id={batch_id}")
    )


def _committed(spark: SparkSession, path: str) -> bool:
    """True when the one-row table that is written after the rows of ``path`` is there."""
    marker = existing(lambda: spark.read.schema("batch_id long").parquet(f"{path}-complete"))
    return marker is not None and marker.count() == 1


def _read_buckets(spark: SparkSession, table: str, buckets: list) -> DataFrame | None:
    """Rows of the given bucket folders of ``table`` that exist, or None if there are none."""
    rows = existing(lambda: spark.read.option("basePath", table).parquet(f"{table}/bucket=*"))
    return None if rows is None else rows.where(F.col("bucket").isin(buckets))


def _merged_counts(
    spark: SparkSession, partial: DataFrame, table: str, batch_id: int, buckets: list, keys: list[str]
) -> DataFrame:
    """Current counts of the touched buckets: their last published rows plus this batch's counts.

    Every published row carries ``upto_batch``, the batch that last rewrote its bucket. A
    bucket is rewritten by every batch that touches it, so its published rows already hold
    all earlier batches and only this batch's partial counts are added, and none when the
    bucket was already rewritten by this very batch before a restart. The work per batch
    is bounded by the touched buckets, however long the stream has run.
    """
    partial = partial.select(*keys, "cnt", "bucket")
    base = _read_buckets(spark, table, buckets)
    if base is None:
        combined = partial.select(*keys, "cnt")
    else:
        upto = base.groupBy("bucket").agg(F.max("upto_batch").alias("_upto"))
        fresh = partial.join(upto, "bucket", "left").where(
            F.col("_upto").isNull() | (F.col("_upto") < F.lit(batch_id))
        )
        combined = base.select(*keys, "cnt").unionByName(fresh.select(*keys, "cnt"))
    return combined.groupBy(*keys).agg(F.sum("cnt").cast("bigint").alias("cnt"))


def _current_buckets(
    spark: SparkSession, paths: StreamPaths, batch_id: int, size_us: int, extra: tuple[str, ...]
) -> DataFrame | None:
    """Window rows of the buckets that a batch touched, after this batch; None if it touched none.

    Only buckets with earlier rows are merged and staged, since they are read from the table that
    they then replace. The staged rows tell after a restart which buckets those were.
    """
    partial = _read_partials(spark, paths.partials, batch_id)
    if partial is None:
        return None
    keys, staging = ["window_start", *extra, "key"], f"{paths.root}/staging/batch_id={batch_id}"
    if not _committed(spark, staging):
        buckets = _touched(partial, "bucket")
        published = _read_buckets(spark, paths.windows, buckets)
        again = [] if published is None else _touched(published, "bucket")
        late = partial.where(F.col("bucket").isin(again))
        merged = _merged_counts(spark, late, paths.windows, batch_id, again, keys)
        _overwrite(_by_bucket(merged.withColumn("bucket", hour_bucket(window_end("window_start", size_us)))), staging)
        _overwrite(spark.range(batch_id, batch_id + 1).toDF("batch_id").coalesce(1), f"{staging}-complete")
    staged = spark.read.parquet(staging).select(*keys, "cnt", "bucket")
    new = partial.where(~F.col("bucket").isin(_touched(staged, "bucket"))).select(staged.columns)
    rows = new.unionByName(staged).withColumn("window_end", window_end("window_start", size_us))
    return rows.withColumn("upto_batch", F.lit(batch_id).cast("bigint"))


def _touched(df: DataFrame, col: str) -> list:
    """Distinct hours in ``df``: as many as one batch spans, never as many as it has rows."""
    return [r[col] for r in df.select(col).distinct().collect()]


def read_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """The metrics after the last committed batch."""
    return totals.read_totals(spark, StreamPaths(output_dir).totals)


def _window_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    paths: StreamPaths,
    size: str | int,
    rules: DataFrame | None,
    merge: bool,
    text: bool,
    preview_rows: int,
) -> None:
    extra, size_us = () if rules is None else ("route",), size_micros(size)
    # The batch is read and parsed once; all else comes from what this writes.
    parsed = f"{paths.parsed}/batch_id={batch_id}"
    outcomes = counts_and_rejects(batch, size, rules).withColumn("rejected", F.col("reason").isNotNull())
    _overwrite(outcomes, parsed)
    stats, rejects = split_outcomes(spark.read.parquet(parsed))
    _overwrite(rejects, f"{paths.rejects}/batch_id={batch_id}")
    partial = stats.select("window_start", *extra, "key", "cnt")
    partial = partial.withColumn("bucket", hour_bucket(window_end("window_start", size_us)))
    # Partials live under bucket=/batch_id= folders, so recomputing a bucket lists and
    # reads only that bucket's folders, however many batches the stream has run.
    _write_partials(partial, paths.partials, batch_id)
    per_key = stats.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("lat_sum").alias("lat_sum"), F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max")
    )
    totals.add_batch(spark, per_key.where("n > 0"), paths.keys, paths.totals, batch_id)

    rows = _current_buckets(spark, paths, batch_id, size_us, extra)
    if rows is None:
        return
    if merge:
        rows = with_labels(rows, rules)
    _replace_buckets(rows, paths.windows)
    if text:
        if preview_rows:
            console_preview(with_lines(rows.limit(preview_rows)).drop("upto_batch"), preview_rows)
        render_text(rows, paths.text, replace="dynamic")


def start_window_job(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    rules: DataFrame | None = None,
    merge: bool = False,
    size: str | int = DEFAULT_SIZE,
    text: bool = True,
    trigger: dict | None = None,
    preview_rows: int = 0,
):
    """Start the streaming count job (``rules`` given: split job; ``merge``: split-and-merge).

    With ``preview_rows`` up to so many text lines of each batch are shown on the console too.

    Returns the running ``StreamingQuery``; the default trigger reads all available input
    and stops (``availableNow``).
    """
    if rules is not None:
        require_clean_rules(rules)
    paths = StreamPaths(output_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        _window_batch(batch.sparkSession, batch, batch_id, paths, size, rules, merge, text, preview_rows)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_windows(spark: SparkSession, output_dir: str, columns: tuple[str, ...] = COUNT_COLUMNS) -> DataFrame:
    """The current window table of a streaming job (one row per window and key)."""
    return with_lines(spark.read.parquet(StreamPaths(output_dir).windows)).select(*columns)


def window_state_size(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per hourly bucket, the partial counts that a window job keeps: their rows and bytes, and what they add up to.

    ``final_rows`` is the number of rows left if the counts of all batches were added up.
    """
    path = StreamPaths(output_dir).partials
    kept = spark.read.option("basePath", path).parquet(f"{path}/bucket=*")
    counts = kept.select("*", "_metadata.file_path", "_metadata.file_size")
    files = counts.groupBy("bucket", "file_path").agg(
        F.sum("cnt").alias("records"), F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes")
    )
    sizes = files.groupBy("bucket").agg(
        F.sum("records").alias("records"), F.sum("rows").alias("partial_rows"), F.sum("bytes").alias("partial_bytes")
    )
    groups = [name for name in kept.columns if name not in ("cnt", "batch_id")]
    final = kept.select(groups).distinct().groupBy("bucket").agg(F.count(F.lit(1)).alias("final_rows"))
    return sizes.join(final, "bucket").select(
        F.col("bucket").cast("string").alias("bucket"), "records", "final_rows", "partial_rows", "partial_bytes"
    )


def start_ingest_job(spark: SparkSession, lines: DataFrame, output_dir: str, trigger: dict | None = None):
    """Streaming ingest: typed records and rejects per batch, idempotent by batch id."""
    paths = StreamPaths(output_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Parsed once and written, as a batch can be larger than the memory for caches.
        written = f"{paths.parsed}/batch_id={batch_id}"
        _overwrite(parse_lines(batch), written)
        parsed = batch.sparkSession.read.parquet(written)
        _overwrite(as_records(parsed), f"{paths.records}/batch_id={batch_id}")
        _overwrite(as_rejects(parsed), f"{paths.rejects}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_running_metrics(spark: SparkSession, lines: DataFrame, output_dir: str, trigger: dict | None = None):
    """Cumulative metrics across batches and restarts: one snapshot row per batch."""
    paths = StreamPaths(output_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        stats = key_stats(record_latency(as_records(parse_lines(batch))), ())
        totals.add_batch(batch.sparkSession, stats, paths.keys, paths.totals, batch_id)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_metrics_log(spark: SparkSession, lines: DataFrame, output_dir: str, trigger: dict | None = None):
    """Log the metrics after every single record, in the order in which the metrics step saw them.

    A batch must hold no record that the metrics step saw before those of an earlier batch;
    within a batch the records may come in any order. Read the log with :func:`read_metrics_log`.
    """
    paths = StreamPaths(output_dir)
    folders = {"keys": paths.keys, "totals": paths.totals, "log": paths.log}

    def process(batch: DataFrame, batch_id: int) -> None:
        totals.log_batch(batch.sparkSession, parse_lines(batch), folders, batch_id)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_metrics_log(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(StreamPaths(output_dir).log).drop("batch_id")


def start_hourly_upsert(
    spark: SparkSession, lines: DataFrame, output_dir: str, store_path: str, trigger: dict | None = None
):
    """After each batch, upsert the hourly key counts it touched into the totals store.

    Hourly partial counts are logged per batch id; the running counts of the touched hours
    (kept in ``windows/`` by hour bucket, see :func:`_merged_counts`) are brought up to date
    and merged into the store, which appends nothing when a replayed batch brings no change.
    """
    paths = StreamPaths(output_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        records = as_records(parse_lines(batch))
        partial = records.groupBy(hour_start("created_at").alias("hour_start"), F.col("key").alias("route_key")).agg(
            F.count(F.lit(1)).alias("cnt")
        )
        _write_partials(partial.withColumn("bucket", hour_bucket("hour_start")), paths.partials, batch_id)
        staging = f"{paths.root}/staging/batch_id={batch_id}"
        if not _committed(s, staging):
            written = _read_partials(s, paths.partials, batch_id)
            if written is None:
                return
            hours = _touched(written, "bucket")
            counts = _merged_counts(s, written, paths.windows, batch_id, hours, ["hour_start", "route_key"])
            counts = counts.withColumn("bucket", hour_bucket("hour_start"))
            _overwrite(counts.withColumn("upto_batch", F.lit(batch_id).cast("bigint")), staging)
            _overwrite(s.range(batch_id, batch_id + 1).toDF("batch_id").coalesce(1), f"{staging}-complete")
        staged = s.read.parquet(staging)
        upsert_hourly_totals(
            s, staged.select("hour_start", "route_key", "cnt"), store_path,
            result_path=f"{paths.root}/merged/batch_id={batch_id}",
        )
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
            paths.windows
        )

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def store_state(spark: SparkSession, store_path: str, output_dir: str) -> DataFrame:
    """The store's current state merged with the hours this stream counted: new or store."""
    latest = hourly_totals_latest(read_store(spark, store_path))
    counted = spark.read.parquet(StreamPaths(output_dir).windows).select("hour_start", "route_key").distinct()
    tagged = latest.join(counted.withColumn("_new", F.lit(True)), ["hour_start", "route_key"], "left")
    return tagged.select(
        "hour_start",
        "route_key",
        "cnt",
        F.when(F.col("_new"), F.lit("new")).otherwise(F.lit("store")).alias("source"),
    )


def start_late_drop_count(
    spark: SparkSession, lines: DataFrame, output_dir: str, size: str = DEFAULT_SIZE, lateness: str = "0 seconds"
):
    """Spark's native windowed count in append mode: a window is emitted once the watermark
    passes its end, its state is dropped, and rows behind the watermark are discarded.

    This is the bounded-state alternative to :func:`start_window_job` for feeds whose
    lateness is known; rows later than ``lateness`` are lost by design.
    """
    paths = StreamPaths(output_dir)
    records = as_records(parse_lines(lines)).withWatermark("created_at", lateness)
    counts = records.groupBy(F.window("created_at", size).alias("w"), "key").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "cnt"
    )
    writer = out.writeStream.outputMode("append").format("parquet").option("path", paths.windows)
    with state_partitions(spark):
        return writer.option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()


def start_processing_time_count(
    spark: SparkSession, lines: DataFrame, output_dir: str, size: str = DEFAULT_SIZE, trigger: dict | None = None
):
    """Count per key in processing-time windows: records are stamped with the engine clock
    when read, as a socket-fed job does. Results depend on when rows are read.
    """
    paths = StreamPaths(output_dir)
    stamped = stamp_arrival(lines, "received_at")
    # Arrival stamps only move forward, so a closed window's state can go soon after its end.
    records = as_records(parse_lines(stamped)).withWatermark("created_at", "1 minute")
    counts = records.groupBy(F.window("created_at", size).alias("w"), "key").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "cnt")

    def process(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch, f"{paths.windows}/batch_id={batch_id}")

    writer = out.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    with state_partitions(spark):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
