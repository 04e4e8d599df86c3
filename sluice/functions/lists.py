"""Delimited-list expressions: split, trim, dictionary lookup, join, and the full recode.

The recode keeps the semantics of a JVM ``String.split`` followed by ``trim``:

* trailing empty items are dropped *before* trimming (``"English, "`` keeps a blank last item),
* leading and inner empty items stay,
* trimming removes every character up to U+0020 (tabs, CR/LF) but not U+00A0,
* order and repeats are kept, unknown items pass through, null stays null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def split_list(c: ColumnOrName, sep: str = ",") -> Column:
    """Split on ``sep`` after removing trailing separators, so trailing empty items are dropped."""
    s = _escape(sep)
    return F.split(F.regexp_replace(_col(c), f"(?:{s})+\\z", ""), s)


def trim_item(c: ColumnOrName) -> Column:
    """Strip characters U+0000..U+0020 from both ends (what ``String.trim`` does on the JVM)."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def trim_items(arr: Column) -> Column:
    return F.transform(arr, trim_item)


def mapping_literal(mapping: Mapping[str, str]) -> Column:
    """A map literal; Catalyst folds it into a constant that ships with the task."""
    items: list[Column] = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def dictionary_lookup(c: ColumnOrName, mapping: Mapping[str, str] | Column) -> Column:
    """Exact, case-sensitive lookup; a value that is not a key passes through unchanged."""
    m = mapping if isinstance(mapping, Column) else mapping_literal(mapping)
    c = _col(c)
    return F.coalesce(F.try_element_at(m, c), c)


def join_list(arr: Column, sep: str = ",") -> Column:
    """Join items in order; a null array stays null (``concat_ws`` would give '')."""
    return F.array_join(arr, sep)


def list_items(c: ColumnOrName, sep: str = ",") -> Column:
    """Trimmed items of a delimited list, as an array (null for null input)."""
    return trim_items(split_list(c, sep))


def recode_list(c: ColumnOrName, mapping: Mapping[str, str] | Column, sep: str = ",") -> Column:
    """Recode every item of a delimited list through ``mapping`` and join the result with ``sep``."""
    m = mapping if isinstance(mapping, Column) else mapping_literal(mapping)
    return join_list(F.transform(list_items(c, sep), lambda t: dictionary_lookup(t, m)), sep)


def distinct_nonempty(arr: Column) -> Column:
    """Distinct non-empty items of an array, in first-seen order."""
    return F.array_distinct(F.filter(arr, lambda t: t != F.lit("")))
