"""Exact top-k search by inner product over sharded vectors, with MaxScore pruning.

Each vector component is a query term. Per shard, the range of a component bounds what it
can add to a score. Terms with wide bounds are essential and are scored for every row;
the others, whose bounds together cannot lift a row over the k-th best score, are probed
only for rows that are still competitive. The shards' best rows are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyflux.session import cut_lineage, run_folder

#: Queries sent to the shards at once; more are searched in further passes.
QUERY_BLOCK = 4096
FOUND = "query_id long, rank int, vec_id long, score long"
#: Terms probed at once before rows out of reach are dropped.
PROBE_TERMS = 8
#: Doubles hold every integer up to this one.
EXACT = 1 << 53


def scaled_terms(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as longs; null if any component is null, NaN or infinite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when(~unusable, scaled)


def search(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows of every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``terms`` (array of longs; more columns are ignored). Ties
    go to the smaller ``vec_id``. Rows with a null id or null terms take no part; of rows
    that share a ``vec_id`` the one with the smallest terms counts; missing trailing terms
    count as 0. Scores must fit a long.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id is not null and terms is not null").groupBy("vec_id").agg(F.min("terms").alias("terms"))
    rows = cut_lineage(rows)
    queries = rows.where(is_query)
    blocks = -(-queries.count() // QUERY_BLOCK)
    folder = run_folder(spark, "nearest")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # One block after another, so that the driver and the tasks never hold more than one.
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        ranked = _search_block(rows, asked, k).withColumn("rank", F.row_number().over(best))
        ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    if not blocks:
        return spark.createDataFrame([], FOUND)
    return spark.read.schema(FOUND).parquet(folder)


def _search_block(rows: DataFrame, queries: list, k: int) -> DataFrame:
    """The ``k`` best rows of every task for every query, as ``query_id, vec_id, score``."""
    ids = np.array([row.vec_id for row in queries], np.int64)
    wanted = _matrix([row.terms for row in queries])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        held = [(none, none)] * len(ids)
        for batch in batches:
            shard, shard_ids = _matrix(batch.column(1).to_pylist()), batch.column(0).to_numpy()
            if not len(shard_ids):
                continue
            shard, asked = comparable(shard, wanted)
            postings, bounds = np.ascontiguousarray(shard.T), np.stack([shard.max(axis=0), shard.min(axis=0)])
            for at, (own, query) in enumerate(zip(ids, asked, strict=True)):
                found, scores = held[at]
                # Later shards have to beat what earlier ones gave.
                least = scores[-1] if len(scores) == k else -np.inf
                more, gained = best_rows(shard_ids, postings, bounds, query, own, k, least)
                found, scores = np.append(found, more), np.append(scores, gained.astype(np.int64))
                order = np.lexsort((found, -scores))[:k]
                held[at] = found[order], scores[order]
        if held:
            found, scores = zip(*held, strict=True)
            columns = [np.repeat(ids, [len(part) for part in found]), np.concatenate(found), np.concatenate(scores)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, "query_id long, vec_id long, score long")


def _matrix(vectors: list[list[int]]) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    return np.array([terms + [0] * (width - len(terms)) for terms in vectors], np.int64).reshape(len(vectors), width)


def comparable(shard: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides cut to their common width, as doubles where these hold every score exactly, else as Python integers."""
    width = min(shard.shape[1], queries.shape[1])
    shard, queries = shard[:, :width], queries[:, :width]
    largest = (np.abs(side.astype(np.float64)).max(axis=0, initial=0) for side in (shard, queries))
    kind = np.float64 if float(np.dot(*largest)) < EXACT else object
    return shard.astype(kind), queries.astype(kind)


def best_rows(
    ids: np.ndarray, postings: np.ndarray, bounds: np.ndarray, query: np.ndarray, own: int, k: int, least: float = -np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of one shard for one query, without the row ``own``.

    ``postings`` has a line per term, and ``bounds`` each term's largest and smallest value.
    Rows that score under ``least`` are left out.
    """
    width = len(query)
    ends = bounds * query
    upper, lower = ends.max(axis=0), ends.min(axis=0)
    order = np.argsort(lower - upper, kind="stable")
    if least == -np.inf:
        # A first threshold from a few rows.
        first = (query @ postings[:, : 64 * k])[ids[: 64 * k] != own]
        least = np.sort(first)[-k] if len(first) >= k else least
    # Non-essential terms: the longest tail that cannot carry a row from the bottom to the threshold.
    tail = np.cumsum((upper - lower)[order][::-1])[::-1]
    essential = int(np.count_nonzero(tail >= least - lower.sum())) if width else 0
    scores = query[order[:essential]] @ postings[order[:essential]]
    rows = np.flatnonzero((scores + upper[order[essential:]].sum() >= least) & (ids != own))
    scores = scores[rows]
    for start in range(essential, width, PROBE_TERMS):
        terms, rest = order[start : start + PROBE_TERMS], order[start + PROBE_TERMS :]
        # Picking rows out of the postings costs more than their products, unless few rows are left.
        few = len(rows) * PROBE_TERMS < len(ids)
        scores = scores + (query[terms] @ postings[np.ix_(terms, rows)] if few else (query[terms] @ postings[terms])[rows])
        alive = scores + upper[rest].sum() >= least
        rows, scores = rows[alive], scores[alive]
    best = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows[best]], scores[best]
