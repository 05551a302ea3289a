"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two long columns ``a``, ``b``).

    The component is the smallest node reachable, the node itself included. Each round
    re-hangs every node's neighbours under the smallest one it knows, first the larger
    neighbours and then the smaller ones, until the links form stars around their
    smallest member. The link count never grows, and a hub is aggregated before the
    shuffle and joined as a splittable join, so no neighbourhood is gathered in one task.
    Null ends and self-links carry no information and are ignored.
    """
    spark = links.sparkSession
    edges = cut_lineage(_directed(links.select("a", "b")))
    mark = _fingerprint(edges)
    while True:
        if mark[0] == 0:
            return spark.createDataFrame([], "node long, component long")
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least"))
        nearest = cut_lineage(nearest.select("high", F.least("high", "least").alias("least")))
        larger = both.where("low > high").join(nearest, "high").select(F.col("low").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(_directed(larger))
        nearest = cut_lineage(edges.groupBy("high").agg(F.min("low").alias("least")))
        smaller = edges.join(nearest, "high").select(F.col("low").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(_directed(smaller.unionAll(nearest.toDF("a", "b"))))
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            return members.unionAll(members.select("component", "component").distinct())


def _directed(links: DataFrame) -> DataFrame:
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    return ends.distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).collect()[0]
    return row[0], row[1]
