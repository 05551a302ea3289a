"""Any process over streamed records, and runs that start anew at a location already in use."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflux.operators.ingest import PARSED_LINES_CTE, as_records, as_rejects, parse_lines
from keyflux.session import existing, state_partitions
from keyflux.sinks.text import console_preview


def start_process(
    lines: DataFrame,
    output_dir: str,
    process: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = (),
    preview_rows: int = 20,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Run ``process`` over the records of a stream of lines; rejected lines go to an output of their own.

    ``process`` turns a streaming DataFrame of records into one of result rows. If it groups
    records, ``keys`` names the columns that tell its rows apart: Spark then keeps the groups'
    state in the checkpoint, late records count, and each batch writes the rows it changed.
    Without ``keys`` rows are final once written. Up to ``preview_rows`` rows of each batch are
    shown on the console. Read the results with :func:`read_results`.

    Returns the queries of the results and of the rejects. Each resumes from its own checkpoint.
    """
    trigger = trigger or {"availableNow": True}

    def deliver(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output_dir}/results/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if preview_rows:
            console_preview(batch.sparkSession.read.parquet(folder), preview_rows)

    parsed = parse_lines(lines)
    results = process(as_records(parsed)).writeStream.outputMode("update" if keys else "append").foreachBatch(deliver)
    rejects = as_rejects(parsed).writeStream.format("parquet").option("path", f"{output_dir}/rejects")
    with state_partitions(lines.sparkSession):
        return [
            writer.option("checkpointLocation", f"{output_dir}/_checkpoint/{name}").trigger(**trigger).start()
            for name, writer in (("results", results), ("rejects", rejects))
        ]


def read_results(spark: SparkSession, output_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """The rows that :func:`start_process` has written; with ``keys``, the latest row of each key."""
    rows = spark.read.parquet(f"{output_dir}/results")
    columns = [name for name in rows.columns if name != "batch_id"]
    if not keys:
        return rows.select(columns)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
    return latest.select("_row.*")


def fresh_run(spark: SparkSession, location: str) -> str:
    """A new, empty folder under ``location`` for a job that starts anew; from now on it is the current one.

    Nothing of an earlier run, its checkpoint included, is seen by the new one. The folders of
    earlier runs stay on storage until whoever owns the location removes them.
    """
    name = f"run-{uuid.uuid4().hex}"
    earlier = existing(lambda: spark.read.parquet(f"{location}/runs"))
    number = 1 + (earlier.count() if earlier else 0)
    started = spark.range(1).select(F.lit(number).alias("number"), F.lit(name).alias("name"))
    started.coalesce(1).write.mode("append").parquet(f"{location}/runs")
    return f"{location}/{name}"


def current_run(spark: SparkSession, location: str) -> str:
    """The folder of the run started last at ``location``, to resume it or to read what it wrote."""
    return f"{location}/{spark.read.parquet(f'{location}/runs').agg(F.max_by('name', 'number')).collect()[0][0]}"


def feed_inventory(records: DataFrame) -> DataFrame:
    """Records of every feed and key, with the first and last arrival; a process for :func:`start_process`."""
    return records.groupBy("feed_id", "key").agg(
        F.count(F.lit(1)).alias("records"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )


# Reference SQL (DuckDB).
FEED_INVENTORY_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT feed_id, "key", count(*) AS records, min(created_at) AS first_at, max(created_at) AS last_at
FROM records GROUP BY ALL"""
