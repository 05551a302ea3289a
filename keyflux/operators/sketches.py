"""Bounded-memory estimates: distinct keys, latency quantiles and heavy-hitter keys.

* Distinct keys per hour use Spark's HyperLogLog++ (``approx_count_distinct``);
  its relative standard deviation is set well inside the allowed error.
* Latency quantiles use Spark's mergeable quantile summary
  (``percentile_approx``). With ``accuracy`` A the rank error is at most n/A,
  and a group smaller than A is answered exactly.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``): each task
  keeps a bounded number of counters per hour, and the sketches of different
  tasks are merged, so memory and shuffles do not grow with the distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.functions.timecols import hour_start
from keyflux.operators.metrics import record_latency

#: Counters of a sketch; its estimates are off by less than a thousandth of the rows.
COUNTERS = 4096


def approx_distinct_keys_hourly(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    per_hour = records.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"),
    )
    return per_hour


def approx_latency_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th latency percentile per key from mergeable quantile summaries."""
    lat = record_latency(records)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    per_key = lat.groupBy("key").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_key.select(
        "key",
        "n",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p95_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def heavy_hitter_keys(records: DataFrame, support: float = 0.01, k: int = 399) -> DataFrame:
    """Keys holding at least ``support`` of an hour's records, with estimated counts.

    The per-hour record count N is exact. A key is reported when its estimate reaches three
    quarters of ``support``: every key with at least 1% of N is, and none below 0.5%. At most
    ``k`` keys are looked at per hour, more than can have that share.
    """
    least = 0.75 * support
    if k * least < 1 or least < 4 / COUNTERS:
        raise ValueError(f"a support of {support} needs more than {k} keys or {COUNTERS} counters")
    hours = records.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("hour_records"), F.expr(f"approx_top_k(key, {k}, {COUNTERS})").alias("top")
    )
    found = hours.select("hour_start", "hour_records", F.inline("top").alias("key", "est_cnt"))
    return found.where(F.col("est_cnt") >= least * F.col("hour_records")).select(
        "hour_start", "key", F.col("est_cnt").cast("double").alias("est_cnt"), "hour_records"
    )
