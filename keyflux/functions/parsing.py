"""Column expressions that turn a raw ``[id, key]`` line into typed fields.

The rules, applied in order:

1. delete every ``[``, ``]`` and U+0020 space anywhere in the line
   (tabs and other white space stay);
2. split on ``,`` and drop all trailing empty fields;
3. if the first field is then empty, drop it once;
4. field 0 must be an optional ``+``/``-`` followed by ASCII digits whose value
   fits a signed 32-bit integer (leading zeros allowed); field 1 is the key,
   taken exactly (it may be empty); later fields are ignored.

A line that breaks a rule is rejected with the first reason that applies:
``no_fields``, ``bad_id``, ``id_overflow`` or ``no_key``.

Everything is built from JVM-side string functions (``replace``, ``split``, ``get``,
``try_cast``), so parsing stays inside whole-stage code generation; no Python runs per
row. Outer commas are rare, so only lines that have them pay for a regular expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("no_fields", "bad_id", "id_overflow", "no_key")

_ID_PATTERN = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class ParsedLine:
    """Typed fields of a line; ``reason`` is null exactly when the line parses."""

    id: Column
    key: Column
    reason: Column


def normalized_text(value: Column) -> Column:
    """The line after deleting ``[``, ``]`` and spaces and dropping trailing empty fields."""
    for dropped in "[] ":
        value = F.replace(value, F.lit(dropped), F.lit(""))
    return F.when(F.endswith(value, F.lit(",")), F.regexp_replace(value, r",+\z", "")).otherwise(value)


def split_fields(normalized: Column) -> Column:
    """Fields of a normalized line after dropping one leading empty field."""
    leading = F.startswith(normalized, F.lit(","))
    return F.split(F.when(leading, F.regexp_replace(normalized, r"^,", "")).otherwise(normalized), ",", -1)


def parse_fields(normalized: Column, fields: Column) -> ParsedLine:
    """Typed id, key and reject reason from :func:`normalized_text` and :func:`split_fields`."""
    n_fields = F.when(F.coalesce(normalized, F.lit("")) == "", F.lit(0)).otherwise(F.size(fields))
    id_text = F.get(fields, 0)
    id_value = id_text.try_cast("int")
    reason = (
        F.when(n_fields == 0, F.lit("no_fields"))
        .when(~F.coalesce(id_text.rlike(_ID_PATTERN), F.lit(False)), F.lit("bad_id"))
        .when(id_value.isNull(), F.lit("id_overflow"))
        .when(n_fields == 1, F.lit("no_key"))
    )
    key = F.when(n_fields >= 2, F.get(fields, 1))
    return ParsedLine(id=id_value, key=key, reason=reason)


def parse_line(value: Column) -> ParsedLine:
    """All of the parse as column expressions of the raw line (for use inside one projection)."""
    normalized = normalized_text(value)
    return parse_fields(normalized, split_fields(normalized))
