"""Key chains: a window count rendered as the key repeated ``cnt`` times, joined by ``-``.

Three ``USA`` records in one window give ``USA-USA-USA``. Because every
element is the same key, the chain is built with ``repeat`` instead of
collecting the records, so no group is ever gathered into one list. The
inverse, :func:`decode_chain`, recovers the key from a chain and its count
without splitting on ``-`` (keys may themselves contain ``-``): the key length
follows from ``length(chain) = cnt * length(key) + cnt - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Bytes of the longest chain that is written out; Spark holds no strings of 2 GB.
LONGEST_CHAIN = 1 << 30


def key_chain(key: Column, cnt: Column, sep: str = "-", longest: int = LONGEST_CHAIN) -> Column:
    """``key`` repeated ``cnt`` times with ``sep`` between copies.

    A chain of more than ``longest`` bytes is left out: the key stands once, and the count
    beside it tells the rest. With 0 no chain is written out.
    """
    fits = cnt * (F.octet_length(key) + len(sep.encode())) <= longest
    n = F.when(fits, cnt.try_cast("int")).otherwise(1)
    return F.when(cnt >= 1, F.concat(F.repeat(F.concat(key, F.lit(sep)), n - F.lit(1)), key))


def sink_line(*fields: Column) -> Column:
    """Text sink form of a tuple: ``(f1,f2,...)``."""
    parts = [F.lit("(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(f.cast("string"))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def decode_chain(chain: Column, cnt: Column, sep: str = "-") -> Column:
    """The key ``k`` with ``chain == k`` repeated ``cnt`` times joined by ``sep``, else null.

    Lengths are in characters. ``cnt`` must be at least 1.
    """
    total = F.length(chain).cast("bigint")
    numerator = total - cnt + F.lit(1)
    valid_len = (cnt >= 1) & (numerator >= 0) & (F.pmod(numerator, cnt) == 0)
    key_len = F.when(valid_len, (numerator / cnt).cast("bigint"))
    candidate = chain.substr(F.lit(1), key_len.try_cast("int"))
    rebuilt = F.concat(
        F.repeat(F.concat(candidate, F.lit(sep)), (cnt - F.lit(1)).try_cast("int")), candidate
    )
    return F.when(valid_len & (rebuilt == chain), candidate)
