"""Document sampling rates that bring soft domains to target token shares.

A classifier trained on a labelled table gives every document a probability of belonging
to each domain, so a document counts towards several domains in part. Rates between 0
and 1 are then fitted by projected gradient descent: the tokens each domain can expect
under the rates are brought to its target by least squares. Each step is one sum over all
documents; no rate or document passes through the driver.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Iterator, Sequence
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from keyflux.llm import linear
from keyflux.llm.tables import written

MARKS = re.compile(r"[^\w\s]+")
#: Largest gap between a domain's expected and target tokens, as a share of the target.
TOLERANCE = 1e-3
#: Steps taken before the rates so far are written out, which keeps the expression short.
STEPS_HELD = 16


def style(text: str) -> set[str]:
    """Signs of how a text is written: runs of marks, capitals and repeated words, whatever its language."""
    words = text.split()
    signs = set(MARKS.findall(text))
    size = max(1, len(words))
    signs.add(f"capitals {10 * sum(map(str.isupper, words)) // size}")
    signs.add(f"repeats {10 * sum(map(eq, words, words[1:])) // size}")
    signs.add(f"length {size.bit_length()}")
    return signs


def memberships(docs: DataFrame, labels: DataFrame, domains: Sequence[str], features: linear.Features = style) -> DataFrame:
    """``doc_id, tokens`` and a probability per domain, adding up to 1, of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``label``, the name of a domain; other names are ignored. At
    most ``linear.SAMPLE_ROWS`` of them train one classifier per domain on ``features`` of the
    texts: signs of style, unless the domains differ in something else. A domain without a label
    gets nothing; without any label, all get the same.
    """
    sample = linear.labelled_sample(docs, labels, known=domains)
    weights = [_weights(sample.select("text", (F.col("label") == name).cast("int").alias("label")), features) for name in domains]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            signs = [features(text) for text in texts]
            logits = [[known[""] + sum(known.get(sign, 0.0) for sign in own) for own in signs] for known in weights]
            odds = 1 / (1 + np.exp(-np.clip(np.array(logits, np.float64), -30, 30)))
            odds /= odds.sum(axis=0)
            tokens = pa.array([len(text.split()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens, *map(pa.array, odds)], ["doc_id", "tokens", *domains])

    schema = StructType([StructField("doc_id", LongType()), StructField("tokens", LongType())])
    for name in domains:
        schema = schema.add(name, DoubleType())
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _weights(sample: DataFrame, features: linear.Features) -> dict[str, float]:
    """What each feature adds to the logit of label 1; the intercept is under the empty name."""
    names = linear.associated(sample, features)
    known, own, _ = linear.design(sample, features, names)
    if len(set(known.tolist())) == 2:
        matrix = linear.presence(own, len(names))
        fitted = linear.fit(matrix, known, matrix[:0])
    else:
        fitted = np.append(np.zeros(len(names)), 30.0 * (2 * known[0] - 1) if len(known) else 0.0)
    return dict(zip([*names, ""], map(float, fitted), strict=True))


def fit_rates(members: DataFrame, targets: dict[str, float], max_steps: int = 200) -> DataFrame:
    """``members`` (``tokens`` and a probability per domain) with the ``rate`` of every document.

    ``targets`` gives each domain's share of the tokens kept; the shares add up to 1. Rates
    start at 1 and move no further than it takes, so the mix keeps most of its documents.
    A target that no document comes near drives the rates towards 0. Rates that still miss a
    target after ``max_steps`` come with a warning; :func:`reached` tells by how much.
    Documents without tokens get rates too, though they carry no weight.
    """
    rated = members.withColumn("rate", F.lit(1.0))
    spread = sum(F.pow(_share(name) - share, 2) for name, share in targets.items())
    # The step that would settle everything at once if no rate had bounds.
    reach = rated.agg(F.sum(F.col("tokens") * spread)).collect()[0][0] or 1.0
    for step in range(1, max_steps + 2):
        total, *now = _expected(rated, targets).collect()[0]
        wanted = [share * total for share in targets.values()]
        errors = [have - want for have, want in zip(now, wanted, strict=True)]
        if all(abs(error) <= TOLERANCE * max(want, 1.0) for error, want in zip(errors, wanted, strict=True)):
            break
        if step > max_steps:
            shares = {name: round(have / total, 4) for name, have in zip(targets, now, strict=True)}
            warnings.warn(f"the mix misses its targets {targets} after {max_steps} steps: {shares}", stacklevel=2)
            break
        slope: Column = F.lit(0.0)
        for (name, share), error in zip(targets.items(), errors, strict=True):
            slope += (_share(name) - share) * (error / reach)
        rated = rated.withColumn("rate", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("rate") - slope)))
        if step % STEPS_HELD == 0:
            rated = written(rated, "rates")
    return rated


def reached(rated: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``domain, target, share, tokens``: what every domain can expect under the rates; no share if nothing is kept."""
    totals = _expected(rated, targets)
    rows = [
        F.struct(F.lit(name).alias("domain"), F.lit(share).alias("target"), F.try_divide(own, "total").alias("share"), own.alias("tokens"))
        for (name, share), own in zip(targets.items(), map(_share, targets), strict=True)
    ]
    return totals.select(F.inline(F.array(*rows)))


def _share(domain: str) -> Column:
    return F.col("`" + domain.replace("`", "``") + "`")


def _expected(rated: DataFrame, domains: Iterable[str]) -> DataFrame:
    """One row: all tokens that the rates keep on average, as ``total``, and those of each domain."""
    tokens = F.col("tokens") * F.col("rate")
    sums = {"total": F.sum(tokens)} | {name: F.sum(tokens * _share(name)) for name in domains}
    return rated.agg(*(F.coalesce(value, F.lit(0.0)).alias(name) for name, value in sums.items()))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], features: linear.Features = style) -> DataFrame:
    """``doc_id, tokens``, a probability per domain, ``rate`` and ``kept`` of every row of ``docs``.

    ``targets`` names the domains, as ``labels`` does; none may be called like another column
    of the result, or ``total``. ``kept`` draws each document with its ``rate``, decided by its
    id, so that a repeated run keeps the same ones.
    """
    rated = fit_rates(written(memberships(docs, labels, list(targets), features), "memberships"), targets)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("kept", draw < F.col("rate"))
