"""Lenient parsing of numbers stored as text.

The feed stores prices and discounts as text, with dirty values such as ``' 20'``, ``'n/a'``, ``''``
or ``'150'``. These helpers never raise under ANSI mode: text that is not a number gives null.
Only spaces are trimmed; numbers are never compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(c: Column | str) -> Column:
    """The value as a bigint when, spaces trimmed, it is an integer literal; else null."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def decimal_from_text(c: Column | str) -> Column:
    """The value as a double when, spaces trimmed, it is a plain decimal number; else null."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def as_number(c: Column | str, data_type: str) -> Column:
    """A column as a double: numeric types are widened, text is parsed with ``decimal_from_text``."""
    if data_type in ("tinyint", "smallint", "int", "bigint", "float", "double") or data_type.startswith("decimal"):
        return _col(c).cast("double")
    return decimal_from_text(c)


def timestamp_ntz_literal(value) -> Column:
    """A timestamp without time zone from a naive ``datetime``, independent of the session time zone."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))
