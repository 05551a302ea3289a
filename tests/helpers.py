"""Small DataFrames built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from keyflux.sources.tables import FEED_LINES_SCHEMA, ROUTE_RULES_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at_ms(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def feed(spark, rows):
    """Feed lines from ``(line_id, value, received_ms, handled_ms | None)``; feed 1, cycle 1."""
    data = [
        (lid, 1, 1, at_ms(rec), None if han is None else at_ms(han), value) for lid, value, rec, han in rows
    ]
    return spark.createDataFrame(data, FEED_LINES_SCHEMA)


def shipped_rules(spark):
    """The four routing rules the test tables ship with."""
    return spark.createDataFrame(
        [
            (1, "USA", "Foreign", "Foreign merged stream :"),
            (2, "Germany", "Foreign", "Foreign merged stream :"),
            (3, "Ukraine", "Ally", "Ally merged stream:"),
            (4, "Russia", "Ally", "Ally merged stream:"),
        ],
        ROUTE_RULES_SCHEMA,
    )


def naive_ms(ms: int) -> dt.datetime:
    """``at_ms`` as Spark collects it in a UTC session (naive)."""
    return at_ms(ms).replace(tzinfo=None)
