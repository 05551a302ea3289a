"""Linear text classifiers over the distinct words of a document, trained on bounded samples.

Feature selection counts run as a Spark job over the labelled sample; only the selected
features of the sample reach the fit, and only their weights are sent to the scoring tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.tables import written

Features = Callable[[str], set[str]]
#: Labelled rows used for a fit; which ones depends on their ids alone.
SAMPLE_ROWS = 20_000
#: Features kept by their association with the label. Fits use fewer unless the vocabulary is very telling.
FEATURES = 1024
#: Log-likelihood ratio that a feature must reach; chance alone gives it to one in two thousand.
#: Rarer or weaker features are left out of a fit.
LEAST_RATIO = 12.0


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, known: Sequence = (0, 1)) -> DataFrame:
    """``text, label`` of at most ``rows`` documents whose ``label`` in ``labels`` is one of the ``known`` ones.

    Written once: every step of a fit reads the sample, not the corpus.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(*known)).select("doc_id", "label")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` narrow rows, so the texts never shuffle.
    return written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled_sample")


def associated(sample: DataFrame, features: Features, count: int = FEATURES) -> list[str]:
    """The ``count`` features that depend most clearly on the label, by their log-likelihood ratio."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(*batch.columns, strict=True):
                seen[label.as_py()].update(features(text.as_py() or ""))
        for label, counts in seen.items():
            names = list(counts)
            columns = [pa.array(names, pa.string()), pa.array([label] * len(names), pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(counts.values()), pa.int64())], ["name", "label", "n"])

    sizes = dict(sample.groupBy("label").count().collect())
    counts = sample.select("text", F.col("label").cast("int")).mapInArrow(run, "name string, label int, n long")
    rows = [F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(f"n{label}") for label in (0, 1)]
    counted = counts.groupBy("name").agg(*rows)
    share = (F.col("n0") + F.col("n1")) / sum(sizes.values())
    ratio = F.lit(0.0)
    for label in (0, 1):
        size, with_it = F.lit(sizes.get(label, 0)), F.col(f"n{label}")
        for seen, expected in ((with_it, size * share), (size - with_it, size * (1 - share))):
            ratio += F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)
    best = counted.withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
    best = best.orderBy(F.desc("ratio"), "name").limit(count)
    return [row.name for row in best.select("name").collect()]


def design(sample: DataFrame, features: Features, names: list[str], also: Callable[[str], str] | None = None):
    """``labels, rows, swapped``: the sample's selected features as lists of positions in ``names``.

    ``swapped`` holds the features of ``also(text)`` where that differs from the text, else ``None``.
    """
    place = {name: i for i, name in enumerate(names)}

    def positions(text: str) -> list[int]:
        return sorted(place[name] for name in features(text) if name in place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(0)]
            others = [also(text) if also else text for text in texts]
            changed = [positions(b) if a != b else None for a, b in zip(texts, others, strict=True)]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(map(positions, texts), kind), pa.array(changed, kind)], ["label", "own", "swapped"]
            )

    rows = sample.select("text", F.col("label").cast("int")).mapInArrow(run, "label int, own array<int>, swapped array<int>")
    found = rows.toArrow()
    return found["label"].to_numpy(), found["own"].to_pylist(), found["swapped"].to_pylist()


def presence(rows: list[list[int]], width: int) -> np.ndarray:
    """Positions as a dense 0/1 matrix with a last column of ones."""
    matrix = np.zeros((len(rows), width + 1), np.float32)
    matrix[:, -1] = 1
    for row, positions in zip(matrix, rows, strict=True):
        row[positions] = 1
    return matrix


def fit(
    own: np.ndarray, labels: np.ndarray, differences: np.ndarray, ridge: float = 0.1, evenness: float = 10.0, steps: int = 300
) -> np.ndarray:
    """Weights of a logistic model of ``labels`` on the 0/1 matrix ``own``, the last one the intercept.

    Minimises the log loss, plus ``evenness`` times the squared score changes over the rows
    of ``differences``, plus a ridge; accelerated gradient steps on the whole sample.
    """
    labels = labels.astype(np.float32)
    penalty = np.full(own.shape[1], ridge, np.float32)
    penalty[-1] = 1e-3
    norm = np.float32(_norm(own) / 4 + evenness * _norm(differences) + ridge)
    weights = ahead = np.zeros(own.shape[1], np.float32)
    for step in range(steps):
        errors = 1 / (1 + np.exp(-np.clip(own @ ahead, -30, 30))) - labels
        slope = own.T @ errors + penalty * ahead + evenness * (differences.T @ (differences @ ahead))
        before, weights = weights, ahead - slope / norm
        ahead = weights + np.float32(step / (step + 3)) * (weights - before)
    return weights


def best_border(logits: np.ndarray, labels: np.ndarray) -> float:
    """The logit from which on to count rows as label 1, so that precision and recall are best together (F1)."""
    order = np.argsort(-logits, kind="stable")
    found = np.cumsum(labels[order])
    quality = 2 * found / (labels.sum() + np.arange(1, len(order) + 1))
    ends = np.append(np.diff(logits[order]) != 0, True)
    last = int(np.flatnonzero(ends & (quality >= quality[ends].max()))[-1])
    return float(logits[order[last : last + 2]].mean())


def _norm(matrix: np.ndarray, rounds: int = 20) -> float:
    """The largest eigenvalue of ``matrix.T @ matrix``, slightly overestimated."""
    # A random start: rows of differences may add up to zero.
    vector, size = np.random.default_rng(0).normal(size=matrix.shape[1]).astype(np.float32), 0.0
    for _ in range(rounds if len(matrix) else 0):
        vector = matrix.T @ (matrix @ vector)
        size = float(np.linalg.norm(vector))
        if not size:
            break
        vector /= np.float32(size)
    return 1.1 * size
