"""Hashes of all windows of a symbol sequence, and anchors that stand for runs of windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SPREAD = np.uint64(0x9E3779B97F4A7C15)
STIR = np.uint64(0xD6E8FEB86659FD93)
HIGH = np.uint64(0xFFFFFFFF00000000)


class Anchors(NamedTuple):
    """One row per run of neighbouring windows that chose the same inner gram."""

    gram: np.ndarray  #: hash of the chosen gram
    block: np.ndarray  #: hash of everything the run's windows cover, and of their number
    owner: np.ndarray  #: index of the document
    at: np.ndarray  #: first window's start in the document
    count: np.ndarray  #: number of windows


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs from their hashes."""
    mixed = left >> np.uint64(31)
    mixed ^= left
    mixed *= SPREAD
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= STIR
    return mixed


def window_hashes(symbols: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each of ``sizes``, the hash of every run of so many symbols (``uint64``).

    Runs are built by doubling their length level by level; all sizes share the levels.
    """
    counts = [max(0, len(symbols) - size + 1) for size in sizes]
    found = [np.empty(0, np.uint64) for _ in sizes]
    done = [0] * len(sizes)
    level, span, longest = symbols, 1, max((size for size in sizes if size <= len(symbols)), default=0)
    while span <= longest:
        for i, size in enumerate(sizes):
            if counts[i] and size & span:
                part = level[done[i] : done[i] + counts[i]]
                found[i] = joined(found[i], part) if done[i] else part
                done[i] += span
        span *= 2
        if span <= longest:
            level = joined(level[: -span // 2], level[span // 2 :])
    return found


def sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key in every run of ``width`` keys."""
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:])


def anchors(symbols: np.ndarray, lengths: np.ndarray, size: int, gram: int) -> Anchors:
    """Anchors of all windows of ``size`` symbols within each of the documents laid end to end in ``symbols``.

    Every window chooses the gram with the smallest hash inside it, the leftmost of equals.
    The choice depends on the window's content alone, so equal windows choose equal grams
    at equal offsets, wherever they stand.
    """
    windows, grams = window_hashes(symbols, size, gram) if gram < size else window_hashes(symbols, size) * 2
    if not len(windows):
        return Anchors(*(np.empty(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64)))
    chosen = sliding_least((grams & HIGH) | np.arange(len(grams), dtype=np.uint64), size - gram + 1)
    owners = np.repeat(np.arange(len(lengths)), lengths)
    first = owners[: len(windows)]
    inside = first == owners[size - 1 :]
    new = np.ones(len(windows), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (first[1:] != first[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(windows))
    kept = inside[starts]
    starts, counts = starts[kept], counts[kept]
    block = joined(joined(windows[starts], windows[starts + counts - 1]), counts.astype(np.uint64))
    owner = first[starts]
    begins = np.cumsum(lengths) - lengths
    return Anchors(grams[(chosen[starts] & ~HIGH).astype(np.int64)], block, owner, starts - begins[owner], counts)
