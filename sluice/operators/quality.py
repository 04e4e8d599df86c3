"""Data-quality checks evaluated in one pass.

A check is ``not_null``, ``between`` (closed range) or ``in_set``, with a ``mostly`` share of
considered rows that must conform. Rules:

* ``not_null`` considers every row; ``between`` and ``in_set`` consider non-null rows only.
* ``between`` reads text as a number after trimming spaces; text that is not a plain decimal
  number is unexpected, and numbers are never compared as text.
* ``in_set`` compares the value's text exactly (a number as its decimal text).
* A check passes when nothing was considered or ``(considered - unexpected) / considered >= mostly``.

All checks of a suite compile to one aggregate (one scan, partial aggregation on the map side);
``inline`` turns the single wide row into one row per check. Check specs are configuration: a
suite is a handful of rules, so they are read to the driver and compiled into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import as_number

RESULT_COLUMNS = [
    "suite", "rule_id", "check", "column_name", "row_count", "considered", "unexpected", "mostly", "success", "note",
]


@dataclass(frozen=True)
class Check:
    """One data-quality rule: its type, column, bounds or value set, required share and note."""

    check_type: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    value_set: tuple[str, ...] | None = None
    mostly: float = 1.0
    note: str | None = None
    rule_id: int | None = None
    suite: str | None = None


def not_null(column: str, mostly: float = 1.0, note: str | None = None, **kw) -> Check:
    """Every row is considered; a null value is unexpected."""
    return Check("not_null", column, mostly=mostly, note=note, **kw)


def between(column: str, lo: float | None, hi: float | None, mostly: float = 1.0, note: str | None = None, **kw) -> Check:
    """Non-null values are considered; one that is not a number in [lo, hi] is unexpected."""
    return Check("between", column, min_value=lo, max_value=hi, mostly=mostly, note=note, **kw)


def in_set(column: str, values, mostly: float = 1.0, note: str | None = None, **kw) -> Check:
    """Non-null values are considered; one whose text is not exactly in ``values`` is unexpected."""
    return Check("in_set", column, value_set=tuple(values), mostly=mostly, note=note, **kw)


def load_suite(rules: DataFrame, suite: str) -> list[Check]:
    """The checks of one suite from a rules table, ordered by ``rule_id``."""
    rows = (
        rules.where(F.col("suite_name") == suite)
        .orderBy("rule_id")
        .collect()
    )
    return [
        Check(
            r["check_type"], r["column_name"], r["min_value"], r["max_value"],
            tuple(r["value_set"]) if r["value_set"] is not None else None,
            float(r["mostly"]), r["note"], int(r["rule_id"]), r["suite_name"],
        )
        for r in rows
    ]


def check_condition(check: Check, df: DataFrame) -> tuple[Column, Column]:
    """(considered, unexpected) row conditions of one check, both non-null booleans."""
    c = F.col(check.column)
    if check.check_type == "not_null":
        return F.lit(True), c.isNull()
    considered = c.isNotNull()
    if check.check_type == "between":
        dtype = df.schema[check.column].dataType.simpleString()
        num = as_number(c, dtype)
        ok = F.lit(True)
        if check.min_value is not None:
            ok = ok & (num >= F.lit(float(check.min_value)))
        if check.max_value is not None:
            ok = ok & (num <= F.lit(float(check.max_value)))
        return considered, considered & ~F.coalesce(num.isNotNull() & ok, F.lit(False))
    if check.check_type == "in_set":
        values = list(check.value_set or ())
        ok = c.cast("string").isin(values) if values else F.lit(False)
        return considered, considered & ~F.coalesce(ok, F.lit(False))
    raise ValueError(f"unknown check type {check.check_type!r}")


def success_of(considered: Column, unexpected: Column, mostly: Column) -> Column:
    """Passed when nothing was considered or the conforming share reaches ``mostly``."""
    return (considered == 0) | (
        (considered - unexpected).cast("double") / considered.cast("double") >= mostly
    )


def validate(df: DataFrame, checks: list[Check], by: list[str] | None = None, suite: str | None = None) -> DataFrame:
    """One row per check (per group of ``by``): counts, ``mostly``, ``success`` and the note.

    Groups are the distinct values of ``by`` present in ``df``; without ``by`` the whole table is
    one group, and an empty table gives ``row_count`` 0 and passing checks.
    """
    by = by or []
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, ck in enumerate(checks):
        considered, unexpected = check_condition(ck, df)
        aggs += [F.count_if(considered).alias(f"_c{i}"), F.count_if(unexpected).alias(f"_u{i}")]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(ck.suite if ck.suite is not None else suite).cast("string").alias("suite"),
            F.lit(ck.rule_id).cast("bigint").alias("rule_id"),
            F.lit(ck.check_type).alias("check"),
            F.lit(ck.column).alias("column_name"),
            F.col(f"_c{i}").alias("considered"),
            F.col(f"_u{i}").alias("unexpected"),
            F.lit(float(ck.mostly)).alias("mostly"),
            F.lit(ck.note).cast("string").alias("note"),
        )
        for i, ck in enumerate(checks)
    ]
    long = wide.select(*by, "row_count", F.inline(F.array(*entries)))
    return long.select(
        *by, "suite", "rule_id", "check", "column_name", "row_count", "considered", "unexpected", "mostly",
        success_of(F.col("considered"), F.col("unexpected"), F.col("mostly")).alias("success"),
        "note",
    )


def failed_rules(df: DataFrame, checks: list[Check]) -> Column:
    """Per row, the ``rule_id`` of every check the row is unexpected under, ascending."""
    ordered = sorted(checks, key=lambda c: (c.rule_id is None, c.rule_id))
    flags = [F.when(check_condition(ck, df)[1], F.lit(ck.rule_id).cast("bigint")) for ck in ordered]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def gate(results: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The publication verdict per group: not empty and every check passed."""
    by = by or []
    agg = [
        F.max("row_count").alias("row_count"),
        F.count_if(~F.col("success")).cast("int").alias("failed_rules"),
    ]
    g = results.groupBy(*by).agg(*agg) if by else results.agg(*agg)
    return g.withColumn("passed", (F.col("row_count") > 0) & (F.col("failed_rules") == 0))


class GateFailed(RuntimeError):
    """Raised when a snapshot fails its suite or is empty; nothing is published.

    ``results`` holds the suite result (one row per check) and ``verdict`` the gate row.
    """

    def __init__(self, message: str, results: DataFrame | None = None, verdict=None):
        super().__init__(message)
        self.results = results
        self.verdict = verdict


def publish_if_passed(results: DataFrame, publish) -> tuple[DataFrame, bool]:
    """Run ``publish()`` only when the gate passes; return the suite result with the verdict.

    A failed or empty batch raises ``GateFailed`` carrying the result, and nothing is published.
    """
    verdict = gate(results).first()
    if not verdict["passed"]:
        raise GateFailed(
            f"{verdict['failed_rules']} failed rules over {verdict['row_count']} rows; nothing published",
            results, verdict,
        )
    publish()
    return results, True
