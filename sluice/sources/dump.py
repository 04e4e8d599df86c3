"""Record dumps: a lossless reader with a quarantine, and the relaxed reader that drops bad lines.

``read_dump`` (lossless): every non-blank line becomes exactly one accepted record or one
quarantined reject. Lines are normalised to strict JSON in Arrow batches (``mapInArrow``), then
parsed and typed by Spark's ``from_json``.

``read_dump_relaxed``: Spark's own JSON parser with single quotes allowed; a line that does not
parse is dropped without trace. This is the behaviour of a plain ``spark.read.json`` over a
Python-literal dump (``None``, ``True``, ``\\x`` and ``\\U`` escapes lose the whole record).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.json import CORRUPT, RELAXED, is_single_value
from sluice.sources import records as _records
from sluice.sources.records import ACCEPTED, REJECTED

# the per-line helper travels with the task, so executors need not have this package installed
cloudpickle.register_pickle_by_value(_records)

_NORMALIZED = (
    "line_id bigint, file_name string, line string, status string, record string, "
    "fields array<struct<field: string, kind: string>>"
)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's task slots when the input has fewer splits than slots.

    A large dump arrives as many file splits and is left alone; a small one (a single file) is
    round-robin repartitioned so the Python parse runs on every core instead of in one task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def normalize_dump(lines: DataFrame, fields=None) -> DataFrame:
    """Each line with ``status`` (accepted/rejected/blank), its strict-JSON ``record`` and field kinds."""
    fields = list(fields or catalog.DETAIL_FIELDS)
    lines = spread(lines.select("line_id", "file_name", "line"))
    return lines.mapInArrow(
        _records.normalizer(fields, catalog.TEXT_OR_NUMBER_FIELDS), _NORMALIZED
    )


def read_dump(lines: DataFrame, fields=None) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of a dump; blank lines give neither.

    ``records``: ``line_id``, ``file_name`` and the listed fields by name. ``rejects``: ``line_id``,
    ``file_name``, ``line``. Cache or write ``normalize_dump`` first when both are consumed.
    """
    fields = list(fields or catalog.DETAIL_FIELDS)
    norm = normalize_dump(lines, fields)
    return records_of(norm, fields), rejects_of(norm)


def records_of(norm: DataFrame, fields=None, source: Sequence[str] = ("line_id", "file_name")) -> DataFrame:
    """Accepted lines of a normalised dump as typed records (the strict JSON cannot fail to parse).

    ``source`` names the columns of the dump that stay beside the fields.
    """
    fields = list(fields or catalog.DETAIL_FIELDS)
    schema = ", ".join(f"`{n}` {t}" for n, t in fields)
    parsed = F.from_json("record", schema, {"mode": "FAILFAST"})
    return norm.where(F.col("status") == ACCEPTED).select(
        *source, *[parsed[n].alias(n) for n, _ in fields]
    )


def rejects_of(norm: DataFrame) -> DataFrame:
    """Rejected lines of a normalised dump: the quarantine."""
    return norm.where(F.col("status") == REJECTED).select("line_id", "file_name", "line")


def field_inventory(norm: DataFrame) -> DataFrame:
    """Per top-level field of accepted records: records having it, non-null ones, kinds seen."""
    return (
        norm.where(F.col("status") == ACCEPTED)
        .select(F.explode("fields").alias("f"))
        .groupBy(F.col("f.field").alias("field"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("f.kind").alias("non_null"),
            F.array_sort(F.collect_set("f.kind")).alias("kinds"),
        )
    )


def read_leaves(lines: DataFrame) -> DataFrame:
    """Every value of every record, whatever its fields: ``line_id``, ``file_name``, ``path``, ``kind``, ``value``."""
    schema = "line_id bigint, file_name string, path string, kind string, value string"
    return spread(lines.select("line_id", "file_name", "line")).mapInArrow(_records.leaf_reader, schema)


def relaxed_record(line: Column, fields=None) -> Column:
    """A line's record as Spark's relaxed JSON parser reads it; null for a line that it does not accept.

    One trailing comma is removed first. Numbers are read as bigint and the text-or-number fields as
    text; the corrupt-record field keeps validity tied to the whole line, whichever columns are used.
    """
    fields = list(fields or catalog.DETAIL_FIELDS)
    ddl = ", ".join(
        f"`{n}` {'string' if (t == 'string' or n in catalog.TEXT_OR_NUMBER_FIELDS) else t}"
        for n, t in fields
        if not t.startswith("map<")
    ) + f", `{CORRUPT}` string"
    text = F.regexp_replace(line, r",\s*\z", "")
    parsed = F.from_json(text, ddl, RELAXED)
    whole = parsed.isNotNull() & parsed[CORRUPT].isNull() & F.ltrim(line).startswith("{") & is_single_value(text, RELAXED)
    return F.when(whole, parsed)


def read_dump_relaxed(lines: DataFrame, fields=None) -> DataFrame:
    """The records that ``relaxed_record`` finds; every other line is dropped."""
    fields = list(fields or catalog.DETAIL_FIELDS)
    kept = lines.select(relaxed_record(F.col("line"), fields).alias("r")).where(F.col("r").isNotNull())
    return kept.select(*[F.col(f"r.{n}").alias(n) for n, t in fields if not t.startswith("map<")])
