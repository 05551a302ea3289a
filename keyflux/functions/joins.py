"""Joins against small side tables, broadcast only behind a checked size bound.

Rule tables, feed lists and per-bucket summaries are usually tiny, and
broadcasting them keeps the large side from shuffling (and keeps hot keys such
as a key holding a third of all rows from landing in one task). Their size is
not promised, though, so :func:`join_small` measures at most ``max_rows + 1``
rows of the small side first and only adds the broadcast hint when the bounds
on rows and bytes hold; otherwise the join is left to the planner (sort-merge join, with AQE
splitting skewed partitions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.session import cut_lineage

DEFAULT_BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20

#: Rows that one range of :func:`balanced_ranges` holds at most, about.
RANGE_ROWS = 250_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``BROADCAST_BYTES`` as text (reads at most ``max_rows + 1``)."""
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("bigint"))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).collect()[0]
    return rows <= max_rows and (size or 0) <= BROADCAST_BYTES


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven to be small (see :func:`fits`)."""
    return F.broadcast(df) if fits(df, max_rows) else df


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is proven to be small."""
    return big.join(maybe_broadcast(small, max_rows), on=on, how=how)


def collect_small(df: DataFrame, max_rows: int = 10_000) -> list:
    """Collect a configuration-sized result, failing if it is larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, found more")
    return rows


def range_count(df: DataFrame) -> int:
    """Ranges to cut ``df`` into, so that a range does not grow with the table. Counts the rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // RANGE_ROWS))


def balanced_ranges(df: DataFrame, *order: str, name: str, ranges: int | None = None) -> DataFrame:
    """``df`` with the number of the range each row falls in, as ``name``; higher ranges hold higher rows.

    Ranges are cut by row count, so a few rows with far-off values never stretch the others
    into one range. Rows equal in ``order`` share a range. The rows are written once, as a
    second run of the same cut could number them differently. The cut samples ``df`` first,
    so rows that are dear to compute should be written before. Without ``ranges`` (see
    :func:`range_count`) Spark chooses their number.
    """
    cut = df.repartitionByRange(*order) if ranges is None else df.repartitionByRange(ranges, *order)
    return cut_lineage(cut.withColumn(name, F.spark_partition_id().cast("bigint")))
