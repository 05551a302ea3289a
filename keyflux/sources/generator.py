"""Repeatable test feeds of any size, to try and load-test the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = ("Russia", "Ukraine", "USA", "Germany")
#: Lines made from one row; a longer cycle is spread over several tasks.
BLOCK = 1 << 16


def generate_feed_lines(cycles: DataFrame, seed: int = 0, names: Sequence[str] = NAMES) -> DataFrame:
    """One ``[id, name]`` line for every id that ``cycles`` (``cycle_id, feed_id, declared_lines``) announce.

    Each name is drawn by a hash of the seed, the cycle and the id: the same seed gives the
    same lines however the work is divided or repeated.
    """
    size = F.col("declared_lines").cast("bigint")
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), size - 1, F.lit(BLOCK).cast("bigint")))
    blocks = cycles.where(size > 0).select("feed_id", "cycle_id", size.alias("size"), starts.alias("start"))
    last = F.least(F.col("start") + BLOCK, F.col("size")) - 1
    ids = F.explode(F.sequence(F.col("start").cast("int"), last.cast("int")))
    lines = blocks.repartition("cycle_id", "start").select("feed_id", "cycle_id", ids.alias("id"))
    draw = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), "cycle_id", "id"), F.lit(len(names)))
    name = F.element_at(F.array(*map(F.lit, names)), (draw + 1).cast("int"))
    return lines.withColumn("value", F.concat(F.lit("["), F.col("id").cast("string"), F.lit(", "), name, F.lit("]")))
