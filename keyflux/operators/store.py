"""The published hourly totals store: latest versions, upserts and drift against the raw feed.

The store is append-only: every publication is a new row ``(total_id, run_id,
hour_start, route_key, cnt, written_at)``. The current state is the latest
valid version per ``(hour_start, route_key)``; rows with null ``cnt`` are
failed publications and are ignored. An upsert appends new versions only
where the fresh count differs from the current state, so running it again with
the same input appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.ordering import order_key
from keyflux.operators.ingest import PARSED_LINES_CTE
from keyflux.sources.tables import HOURLY_TOTALS_SCHEMA

STORE_KEY = ("hour_start", "route_key")


def hourly_totals_latest(store: DataFrame) -> DataFrame:
    """Latest valid version per hour and key (greatest ``written_at``, then greatest ``total_id``)."""
    valid = store.where(F.col("cnt").isNotNull())
    ok = order_key(F.col("written_at"), F.col("total_id"))
    return valid.groupBy(*STORE_KEY).agg(
        F.max_by("cnt", ok).alias("cnt"),
        F.max("written_at").alias("written_at"),
        F.max_by("total_id", ok).alias("total_id"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )


def merge_counts(fresh: DataFrame, latest: DataFrame) -> DataFrame:
    """Every key in either side: the fresh count (``source='new'``) or the stored one (``'store'``)."""
    return _compared(fresh, latest).drop("changed")


def _compared(fresh: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows of :func:`merge_counts`, and whether each holds a fresh count that the store lacks."""
    f = fresh.select(*STORE_KEY, F.col("cnt").alias("_new"))
    o = latest.select(*STORE_KEY, F.col("cnt").alias("_old"))
    joined = f.join(o, list(STORE_KEY), "full_outer")
    return joined.select(
        *STORE_KEY,
        F.coalesce("_new", "_old").cast("bigint").alias("cnt"),
        F.when(F.col("_new").isNotNull(), F.lit("new")).otherwise(F.lit("store")).alias("source"),
        (F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed"),
    )


def init_store(spark: SparkSession, published: DataFrame, store_path: str) -> None:
    """Start a store at ``store_path`` from already published rows."""
    published.select(*[f.name for f in HOURLY_TOTALS_SCHEMA.fields]).write.mode("overwrite").parquet(store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(HOURLY_TOTALS_SCHEMA).parquet(store_path)


def upsert_hourly_totals(
    spark: SparkSession,
    fresh: DataFrame,
    store_path: str,
    run_id: int | None = None,
    result_path: str | None = None,
) -> DataFrame:
    """Append new versions for changed keys and return the merged view (new or store).

    New versions get ``written_at`` one microsecond after the store's latest row (or now,
    if later) and ``total_id`` values above the store's largest, so they always win.
    Nothing is appended when every fresh count already is the current one.
    """
    store = read_store(spark, store_path)
    latest = hourly_totals_latest(store)
    bounds = store.agg(
        F.max("total_id").alias("max_id"), F.max(F.unix_micros("written_at")).alias("max_at"), F.max("run_id").alias("max_run")
    ).collect()[0]
    # Written before anything is appended, so the result does not see the new versions; they come from it too.
    merged = _materialise(spark, _compared(fresh, latest), result_path or f"{store_path.rstrip('/')}_merged")
    changes = merged.where("changed")
    max_id = bounds["max_id"] or 0
    stamp = F.greatest(
        F.current_timestamp(),
        F.timestamp_micros(F.lit((bounds["max_at"] or 0) + 1)),
    )
    new_run = run_id if run_id is not None else (bounds["max_run"] or 0) + 1
    versions = changes.select(
        (F.lit(max_id + 1) + F.monotonically_increasing_id()).alias("total_id"),
        F.lit(new_run).cast("bigint").alias("run_id"),
        "hour_start",
        "route_key",
        F.col("cnt").cast("bigint").alias("cnt"),
        stamp.alias("written_at"),
    )
    versions.write.mode("append").parquet(store_path)
    return merged.drop("changed")


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def hourly_totals_drift(latest: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every (hour, key) where the published and recomputed counts differ; an absent side is null."""
    p = latest.select(*STORE_KEY, F.col("cnt").alias("published"))
    r = recomputed.select("hour_start", F.col("key").alias("route_key"), F.col("cnt").alias("recomputed"))
    j = p.join(r, list(STORE_KEY), "full_outer")
    return j.where(~F.col("published").eqNullSafe(F.col("recomputed"))).select(
        *STORE_KEY,
        "published",
        "recomputed",
        (F.coalesce("recomputed", F.lit(0)) - F.coalesce("published", F.lit(0))).cast("bigint").alias("diff"),
    )


# Reference SQL (DuckDB).
HOURLY_TOTALS_LATEST_SQL = """
SELECT hour_start, route_key, arg_max(cnt, (written_at, total_id)) AS cnt, max(written_at) AS written_at,
       arg_max(total_id, (written_at, total_id)) AS total_id, count(*) AS versions
FROM hourly_totals WHERE cnt IS NOT NULL GROUP BY hour_start, route_key"""

_RECOMPUTED_CTE = f"""{PARSED_LINES_CTE},
rec AS (SELECT make_timestamptz(epoch_us(created_at) // 3600000000 * 3600000000) AS hour_start,
               "key" AS route_key, count(*) AS cnt FROM records GROUP BY ALL),
lat AS ({HOURLY_TOTALS_LATEST_SQL})"""

HOURLY_TOTALS_UPSERT_SQL = f"""WITH {_RECOMPUTED_CTE}
SELECT coalesce(rec.hour_start, lat.hour_start) AS hour_start, coalesce(rec.route_key, lat.route_key) AS route_key,
       coalesce(rec.cnt, lat.cnt) AS cnt, CASE WHEN rec.cnt IS NOT NULL THEN 'new' ELSE 'store' END AS source
FROM rec FULL OUTER JOIN lat ON rec.hour_start = lat.hour_start AND rec.route_key = lat.route_key"""

HOURLY_TOTALS_DRIFT_SQL = f"""WITH {_RECOMPUTED_CTE}
SELECT coalesce(lat.hour_start, rec.hour_start) AS hour_start, coalesce(lat.route_key, rec.route_key) AS route_key,
       lat.cnt AS published, rec.cnt AS recomputed, coalesce(rec.cnt, 0) - coalesce(lat.cnt, 0) AS diff
FROM lat FULL OUTER JOIN rec ON rec.hour_start = lat.hour_start AND rec.route_key = lat.route_key
WHERE lat.cnt IS DISTINCT FROM rec.cnt"""
