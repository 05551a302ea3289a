"""A single sortable key for "first / latest row by (timestamp, id)".

``min_by`` / ``max_by`` with a struct ordering fall back to sort-based
aggregation. Packing ``(timestamp, id)`` into one ``DECIMAL(38,0)`` keeps the
same order (timestamp first, then id) while letting Spark use its hash
aggregate with map-side partial aggregation, so picking the first or latest
row of a group never sorts or gathers the group.

``order_key(ts, id) = unix_micros(ts) * 2^64 + (id + 2^63)``; the id term lies
in ``[0, 2^64)``, so the packing is order preserving for any sign of either part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"
_TWO_64 = 2**64
_TWO_63 = 2**63


def order_key(ts: Column, id_: Column) -> Column:
    micros = F.unix_micros(ts).cast(_DEC)
    shifted_id = id_.cast(_DEC) + F.lit(str(_TWO_63)).cast(_DEC)
    return (micros * F.lit(str(_TWO_64)).cast(_DEC) + shifted_id).cast(_DEC)
