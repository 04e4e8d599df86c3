"""Per-line record normalisation, used inside Spark tasks by the lossless dump reader.

A dump line is one record written either as JSON or as a Python literal (``str(dict)``: single
quotes, ``None``/``True``/``False``, ``\\xNN`` and ``\\UNNNNNNNN`` escapes), followed by a comma.
``normalize_line`` turns an accepted line into strict JSON of the listed fields, typed by the field
list, and reports every top-level field with the kind of its value. It is a small per-row helper;
Spark partitions the lines and does everything else.
"""

from __future__ import annotations

import ast
import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1

#: Lines whose decoded records a worker holds at once: they take many times the memory of their text.
LINES_HELD = 500

BLANK, ACCEPTED, REJECTED = "blank", "accepted", "rejected"


def value_kind(v) -> str | None:
    """Kind of a decoded value: string, integer, float, boolean, object, list; None for null."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, (list, tuple, set, frozenset)):
        return "list"
    if isinstance(v, (bytes, bytearray)):
        return "string"
    return "float" if isinstance(v, complex) else "object"


def _number_text(v) -> str:
    if isinstance(v, int):
        return str(v)
    text = repr(v)
    return format(Decimal(text), "f") if ("e" in text or "E" in text) else text


def _no_constant(name: str):
    """NaN and Infinity are neither JSON nor Python literals."""
    raise ValueError(name)


def decode_line(line: str):
    """(status, decoded object or None). Trailing white space and one trailing comma are removed."""
    if line is None or not line.strip():
        return BLANK, None
    text = line.rstrip()
    if text.endswith(","):
        text = text[:-1]
    try:
        obj = json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        try:
            obj = ast.literal_eval(text.strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return REJECTED, None
    if not isinstance(obj, dict):
        return REJECTED, None
    return ACCEPTED, obj


def coerce_field(value, dtype: str, text_or_number: bool):
    """The value in its column's kind, or raise ``TypeError`` when it does not fit."""
    if value is None:
        return None
    if dtype == "bigint":
        if isinstance(value, int) and not isinstance(value, bool) and INT64_MIN <= value <= INT64_MAX:
            return value
        raise TypeError
    if dtype == "string":
        if isinstance(value, str):
            return value
        if text_or_number and isinstance(value, (int, float)) and not isinstance(value, bool):
            return _number_text(value)
        raise TypeError
    if dtype.startswith("map<"):
        if isinstance(value, (list, tuple)) and len(value) == 0:
            return None
        if not isinstance(value, dict):
            raise TypeError
        out = {}
        for k, w in value.items():
            if not isinstance(k, str):
                raise TypeError
            if w is not None and (isinstance(w, bool) or not isinstance(w, int) or not INT64_MIN <= w <= INT64_MAX):
                raise TypeError
            out[k] = w
        return out or None
    raise TypeError


def normalize_line(line: str, fields: list[tuple[str, str]], text_or_number: frozenset[str]):
    """(status, strict JSON of the listed fields or None, [(field, kind), ...] or None)."""
    status, obj = decode_line(line)
    if status != ACCEPTED:
        return status, None, None
    out = {}
    try:
        for name, dtype in fields:
            out[name] = coerce_field(obj.get(name), dtype, name in text_or_number)
    except (TypeError, ValueError, OverflowError):  # a number with thousands of digits has no decimal text
        return REJECTED, None, None
    kinds = [(str(k), value_kind(v)) for k, v in obj.items()]
    try:
        "".join(k for k, _ in kinds).encode()
    except UnicodeEncodeError:  # half a surrogate pair cannot be stored
        return REJECTED, None, None
    return ACCEPTED, json.dumps(out, ensure_ascii=True), kinds


def normalizer(fields: list[tuple[str, str]], text_or_number: frozenset[str]):
    """A ``mapInArrow`` function: each line's status, strict-JSON record and field kinds."""
    kinds = pa.list_(pa.struct([("field", pa.string()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LINES_HELD):
                part = batch.slice(start, LINES_HELD)
                results = [normalize_line(x.as_py(), fields, text_or_number) for x in part.column("line")]
                yield pa.RecordBatch.from_pydict({
                    "line_id": part.column("line_id"),
                    "file_name": part.column("file_name"),
                    "line": part.column("line"),
                    "status": pa.array([r[0] for r in results], pa.string()),
                    "record": pa.array([r[1] for r in results], pa.string()),
                    "fields": pa.array([None if r[2] is None else [{"field": f, "kind": k} for f, k in r[2]] for r in results], kinds),
                })

    return run


def _leaves(value, path: str) -> Iterator[tuple[str, str, str]]:
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from _leaves(inner, f"{path}/{str(name).replace('~', '~0').replace('/', '~1')}")
    elif isinstance(value, (list, tuple, set, frozenset)):
        for place, inner in enumerate(value):
            yield from _leaves(inner, f"{path}/{place}")
    elif isinstance(value, bool):
        yield path, "boolean", "true" if value else "false"
    elif isinstance(value, int):
        yield path, "bigint" if INT64_MIN <= value <= INT64_MAX else "double", str(value)
    elif isinstance(value, float):
        yield path, "double", repr(value)
    elif value is not None:
        yield path, "string", value if isinstance(value, str) else str(value)


def record_leaves(line: str) -> list[tuple[str, str, str]] | None:
    """Path (a JSON Pointer), type and text of every value of a line's record; None for a line without one."""
    status, record = decode_line(line)
    if status != ACCEPTED:
        return None
    try:
        leaves = list(_leaves(record, ""))
        "".join(path + text for path, _, text in leaves).encode()
    except (ValueError, RecursionError):  # numbers without decimal text, half of a surrogate pair, endless nesting
        return None
    return leaves


def leaf_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A ``mapInArrow`` function: the values of each line's record, one row each."""
    schema = pa.schema([("line_id", pa.int64()), *[(c, pa.string()) for c in ("file_name", "path", "kind", "value")]])
    for batch in batches:
        for start in range(0, batch.num_rows, LINES_HELD):
            lines = zip(*[batch.column(c).slice(start, LINES_HELD).to_pylist() for c in ("line_id", "file_name", "line")])
            rows = [(number, name, *leaf) for number, name, line in lines for leaf in record_leaves(line) or ()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
