"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import ast
import json
import math
import os
from pathlib import Path

import pytest

from sluice import catalog
from sluice.plans import dumps

SCALES = ["sf0.01", "sf0.1", "odd"]


def folder(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def kind(v):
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
    return "list"


def test_field_inventory_matches_plain_python(spark):
    lines = spark.read.parquet(folder("sf0.001") + "/dump_lines.parquet").collect()
    listed = {name for name, _ in catalog.DETAIL_FIELDS}
    records = []
    for r in lines:
        text = r["line"].rstrip()
        if not text.strip():
            continue
        text = text[:-1] if text.endswith(",") else text
        try:
            obj = json.loads(text)
        except ValueError:
            try:
                obj = ast.literal_eval(text.strip())
            except (ValueError, SyntaxError):
                continue
        if isinstance(obj, dict):
            records.append(obj)
    # records whose listed fields have the wrong kind are rejected by the reader
    ids = {r["appid"] for r in dumps.lossless_dump_ingest(spark, folder("sf0.001")).collect()}
    records = [o for o in records if o.get("appid") in ids or ("appid" not in o or o.get("appid") is None)]
    want = {}
    for o in records:
        for k, v in o.items():
            w = want.setdefault(k, [0, 0, set()])
            w[0] += 1
            if v is not None:
                w[1] += 1
                w[2].add(kind(v))
    got = {r["field"]: [r["records"], r["non_null"], set(r["kinds"])] for r in dumps.dump_field_inventory(spark, folder("sf0.001")).collect()}
    assert listed & set(got)
    assert got == want
