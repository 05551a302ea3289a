"""Days on which a feed's mix of keys was unlike its mix on all other days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.functions.joins import join_small
from keyflux.functions.timecols import utc_day
from keyflux.operators.ingest import PARSED_LINES_CTE
from keyflux.session import cut_lineage


def feed_key_mix_drift(records: DataFrame) -> DataFrame:
    """``feed_id, day, records, drift, risen_key``: how far each day's key shares are from those of the other days.

    ``drift`` is half the sum of all changes in share, from 0 (the same mix) to 1 (no key in
    common), and null if the feed has no other day. ``risen_key`` gained the most.
    """
    # A few rows for each feed, day and key; all sums below come from them.
    counts = cut_lineage(records.groupBy("feed_id", utc_day("created_at").alias("day"), "key").agg(F.count(F.lit(1)).alias("n")))
    days = counts.groupBy("feed_id", "day").agg(F.sum("n").alias("records"))
    feeds = days.groupBy("feed_id").agg(F.sum("records").alias("feed_records"))
    keys = counts.groupBy("feed_id", "key").agg(F.sum("n").alias("key_records"))
    shares = join_small(counts.join(keys, ["feed_id", "key"]), join_small(days, feeds, "feed_id"), ["feed_id", "day"])
    here, rest = F.col("records").cast("decimal(19,0)"), (F.col("feed_records") - F.col("records")).cast("decimal(19,0)")
    # The change in share times records and rest, which are the same for all keys of the day: whole numbers compare exactly.
    gain = F.col("n") * rest - (F.col("key_records") - F.col("n")) * here
    mixes = shares.withColumn("gain", gain).groupBy("feed_id", "day", "records", "feed_records").agg(
        F.sum(F.abs("gain")).alias("changes"),
        F.sum("key_records").alias("present"),
        F.min_by("key", F.struct(-F.col("gain"), "key")).alias("risen"),
    )
    # Keys that the day lacks lost their whole share.
    changes = F.col("changes") + (F.col("feed_records") - F.col("present")) * here
    drift = F.when(rest > 0, changes.cast("double") / (2 * here.cast("double") * rest.cast("double")))
    return mixes.select("feed_id", "day", "records", drift.alias("drift"), F.when(drift > 0, F.col("risen")).alias("risen_key"))


# Reference SQL (DuckDB).
FEED_KEY_MIX_DRIFT_SQL = f"""WITH {PARSED_LINES_CTE},
c AS (SELECT feed_id, (created_at AT TIME ZONE 'UTC')::DATE AS day, "key", count(*) AS n FROM records GROUP BY ALL),
d AS (SELECT feed_id, day, sum(n)::HUGEINT AS records FROM c GROUP BY ALL),
f AS (SELECT feed_id, sum(records)::HUGEINT AS total FROM d GROUP BY ALL),
k AS (SELECT feed_id, "key", sum(n)::HUGEINT AS total FROM c GROUP BY ALL),
x AS (
  SELECT d.feed_id, d.day, d.records, f.total - d.records AS others, k."key",
         coalesce(c.n, 0) * (f.total - d.records) - (k.total - coalesce(c.n, 0)) * d.records AS gain
  FROM d JOIN f USING (feed_id) JOIN k USING (feed_id) LEFT JOIN c ON c.feed_id = d.feed_id AND c.day = d.day AND c."key" = k."key")
SELECT feed_id, day, any_value(records)::BIGINT AS records,
       CASE WHEN any_value(others) > 0 THEN sum(abs(gain))::DOUBLE / 2 / any_value(records) / any_value(others) END AS drift,
       CASE WHEN any_value(others) > 0 AND sum(abs(gain)) > 0 THEN arg_min("key", (-gain, "key")) END AS risen_key
FROM x GROUP BY feed_id, day"""
