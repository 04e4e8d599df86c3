"""Column reshaping: drop, derive, sanitise, prefix, select by prefix, flatten a map to columns."""

from __future__ import annotations

import re
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNSAFE = re.compile(r"[^A-Za-z0-9_]")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append a computed column under a new name, in last position."""
    return df.withColumn(name, expr)


def sanitize_name(name: str) -> str:
    """Replace every character outside ``[A-Za-z0-9_]`` by ``_``, one per code point."""
    return _UNSAFE.sub("_", name)


def unique_names(names: list[str]) -> list[str]:
    """Make names unique ignoring case: later duplicates get the next free of ``_2``, ``_3``, ..."""
    taken = {n.lower() for n in names}
    seen: set[str] = set()
    out = []
    for name in names:
        if name.lower() in seen:
            name = next(new for k in count(2) if (new := f"{name}_{k}").lower() not in taken)
            taken.add(name.lower())
        seen.add(name.lower())
        out.append(name)
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to a safe, case-insensitively unique name, in one positional ``toDF``."""
    return df.toDF(*unique_names([sanitize_name(c) for c in df.columns]))


def prefix_columns(df: DataFrame, prefix: str, key: str | None = None, key_name: str | None = None) -> DataFrame:
    """Prefix every column; the key column, when given, is renamed to ``key_name`` instead."""
    names = [key_name if (key is not None and c == key) else prefix + c for c in df.columns]
    return df.toDF(*names)


def select_by_prefix(df: DataFrame, prefix: str, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns followed by every column whose name starts with ``prefix``."""
    keep = keep or []
    return df.select(*keep, *[c for c in df.columns if c.startswith(prefix) and c not in keep])


def flatten_map(df: DataFrame, map_col: str, keys_to_columns: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """One column per listed map key (named as given), beside the ``keep`` columns.

    The key list must be bounded: it becomes the schema. Missing keys give null.
    """
    m = F.col(map_col)
    return df.select(*keep, *[F.try_element_at(m, F.lit(k)).alias(n) for k, n in keys_to_columns])


def flatten_struct(df: DataFrame, struct_col: str, keep: list[str]) -> DataFrame:
    """Expand a struct into one column per field, beside the ``keep`` columns."""
    return df.select(*keep, f"{struct_col}.*")
