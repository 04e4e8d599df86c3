"""JSON helpers built on ``from_json``.

Validity always comes from the whole text: the parse carries an explicit ``PERMISSIVE`` mode and a
corrupt-record field, so Catalyst's schema pruning cannot make a broken body look valid.
Loosely typed fields are parsed as text (a JSON number becomes its literal text) and cast later,
so one mistyped field never discards a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
_END = "~end~"

STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
RELAXED = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "true"}


def text_struct_ddl(fields: Sequence[str], with_corrupt: bool = True) -> str:
    """DDL of a struct whose fields are all strings, plus the corrupt-record field."""
    cols = [f"`{n}` string" for n in fields]
    if with_corrupt:
        cols.append(f"`{CORRUPT}` string")
    return ", ".join(cols)


def parse_object(c: Column | str, fields: Sequence[str], options: dict | None = None) -> Column:
    """Parse a JSON object into a struct of text fields plus ``_corrupt_record``.

    The result is null for a null or blank input; ``_corrupt_record`` is set when the text is not a
    complete JSON object (truncated, an array, a scalar).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.from_json(c, text_struct_ddl(fields), options or STRICT)


def is_object(parsed: Column) -> Column:
    """True when a struct from ``parse_object`` came from a complete JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def is_single_value(c: Column, options: dict | None = None) -> Column:
    """True when a text is one JSON value and nothing follows it; parsing alone stops after the first.

    The text is read as the first item of a list that ends in a marker: only then are there two items.
    """
    items = F.from_json(F.concat(F.lit("["), c, F.lit(f',"{_END}"]')), "array<string>", options or STRICT)
    return F.coalesce((F.size(items) == 2) & (F.get(items, 1) == _END), F.lit(False))


def typed_field(parsed: Column, name: str, data_type: str) -> Column:
    """One field of a text-parsed struct, cast to its target type (text that does not fit gives null)."""
    v = parsed[name]
    if data_type == "string":
        return v
    if data_type.startswith("map<"):
        return weight_map(v)
    return v.try_cast(data_type)


def weight_map(raw: Column) -> Column:
    """A JSON object of integer weights as a map; null for an empty list, empty object or null."""
    m = F.from_json(raw, "map<string,bigint>", {"mode": "PERMISSIVE"})
    return F.when(F.size(m) > 0, m)


def object_keys(c: Column | str) -> Column:
    """Top-level keys of a JSON object, in document order; null when the text is not an object."""
    c = F.col(c) if isinstance(c, str) else c
    return F.json_object_keys(c)
