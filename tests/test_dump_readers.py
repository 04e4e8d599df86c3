"""Dump readers: every documented line, the relaxed reader's losses, and the lossless model."""

from __future__ import annotations

import ast
import json

import pyarrow as pa

from sluice.sources.dump import field_inventory, normalize_dump, read_dump, read_dump_relaxed
from sluice.sources.records import LINES_HELD, leaf_reader, normalize_line, normalizer

FIELDS = [("id", "bigint"), ("n", "string"), ("tags", "map<string,bigint>")]

# made-up records in both dump dialects, one per documented case
LINES = [
    "{'id': 1, 'n': 'plain', 'tags': {'A': 3}},",
    """{'id': 2, 'n': "it's", 'tags': []},""",
    "{'id': 3, 'n': None, 'tags': []},",
    "{'id': 4, 'n': 'a\\xa0b', 'tags': []},",
    """{'id': 5, 'n': 'q\\'r"s', 'tags': []},""",
    "{'id': 6, 'n': 'x', 'b': True},",
    "{'id': 7, 'n': '中文™'},",
    "{'id': 8, 'n': 'z\\u200bz'},",
    "{'id': 9, 'n': 'z\\U000e0001z'},",
    "{'id': 10, 'n': 'cut",
    "",
    "   ",
    "120",
    '{"id": 11, "n": "None", "tags": {"Co-op": 1, "Co-Op": 2}},',
    "{'id': 12, 'n': 'last line without newline'}",
]

EXPECTED = {
    1: "plain", 2: "it's", 3: None, 4: "a\xa0b", 5: "q'r\"s", 6: "x", 7: "中文™", 8: "z​z",
    9: "z\U000e0001z", 11: "None", 12: "last line without newline",
}


def lines_df(spark, lines=LINES):
    return spark.createDataFrame(
        [(i, "f", i + 1, line) for i, line in enumerate(lines)], "line_id bigint, file_name string, line_no int, line string"
    )


def test_lossless_reader_keeps_every_documented_record(spark):
    records, rejects = read_dump(lines_df(spark), FIELDS)
    got = {r["id"]: r["n"] for r in records.collect()}
    assert got == EXPECTED
    assert sorted(r["line"] for r in rejects.collect()) == sorted(["{'id': 10, 'n': 'cut", "120"])
    tags = {r["id"]: r["tags"] for r in records.collect()}
    assert tags[1] == {"A": 3} and tags[2] is None and tags[11] == {"Co-op": 1, "Co-Op": 2}


def test_accepted_plus_rejected_is_non_blank(spark):
    records, rejects = read_dump(lines_df(spark), FIELDS)
    non_blank = sum(1 for x in LINES if x.strip())
    assert records.count() + rejects.count() == non_blank


def test_relaxed_reader_drops_what_spark_cannot_parse(spark):
    kept = read_dump_relaxed(lines_df(spark), [("id", "bigint"), ("n", "string")])
    ids = sorted(r["id"] for r in kept.collect())
    # None, True, \x and \U lose the whole record; the cut line, blanks and the counter vanish
    assert ids == [1, 2, 5, 7, 8, 11, 12]


def test_relaxed_reader_rejects_mistyped_row_even_when_pruned(spark):
    df = lines_df(spark, ["{'id': 2, 'n': 'x'},"])
    kept = read_dump_relaxed(df, [("id", "bigint"), ("n", "bigint")])
    assert kept.select("id").count() == 0


def test_field_inventory_kinds(spark):
    inv = {r["field"]: r for r in field_inventory(normalize_dump(lines_df(spark), FIELDS)).collect()}
    assert inv["b"]["kinds"] == ["boolean"]
    assert inv["n"]["records"] == 11 and inv["n"]["non_null"] == 10
    assert inv["tags"]["kinds"] == ["list", "object"]


def brute_force(line: str):
    """An independent reading of one line: (accepted?, id, n)."""
    if not line.strip():
        return None
    text = line.rstrip()
    text = text[:-1] if text.endswith(",") else text
    for parse in (json.loads, lambda t: ast.literal_eval(t.strip())):
        try:
            obj = parse(text)
        except Exception:
            continue
        if isinstance(obj, dict):
            ok = (obj.get("id") is None or (type(obj.get("id")) is int)) and (obj.get("n") is None or isinstance(obj.get("n"), str))
            return (ok, obj.get("id"), obj.get("n")) if ok else (False, None, None)
        return (False, None, None)
    return (False, None, None)


def test_lossless_reader_matches_brute_force_on_real_dump(spark):
    import os
    from pathlib import Path

    folder = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    lines = spark.read.parquet(str(folder / "dump_lines.parquet"))
    fields = [("appid", "bigint"), ("name", "string")]
    records, rejects = read_dump(lines, fields)
    got = {r["line_id"]: (r["appid"], r["name"]) for r in records.collect()}
    rejected = {r["line_id"] for r in rejects.collect()}
    for r in lines.collect():
        want = brute_force(r["line"].replace("'appid'", "'id'").replace("'name'", "'n'")
                           .replace('"appid"', '"id"').replace('"name"', '"n"'))
        if want is None:
            assert r["line_id"] not in got and r["line_id"] not in rejected
        elif want[0]:
            assert got[r["line_id"]] == (want[1], want[2])
        else:
            assert r["line_id"] in rejected


def test_normalize_line_number_text():
    status, rec, _ = normalize_line("{'discount': 15, 'price': 9.5}", [("discount", "string"), ("price", "string")],
                                    frozenset({"discount", "price"}))
    assert status == "accepted" and json.loads(rec) == {"discount": "15", "price": "9.5"}


def test_blank_status(spark):
    statuses = {r["line_id"]: r["status"] for r in normalize_dump(lines_df(spark), FIELDS).select("line_id", "status").collect()}
    assert statuses[10] == "blank" and statuses[11] == "blank" and statuses[12] == "rejected"


def test_numbers_without_text_and_constants_are_rejected():
    # made-up lines: a number too long for decimal text, and names that neither syntax has
    for line in ("{'price': 0x" + "f" * 5000 + "}", '{"price": NaN}', '{"price": Infinity},', '{"price": -Infinity}'):
        assert normalize_line(line, [("price", "string")], frozenset({"price"}))[0] == "rejected"


def test_few_decoded_lines_are_held_at_once():
    """However many lines arrive together, their records leave the worker in small parts, and all of them do."""
    n = 3 * LINES_HELD + 1
    lines = pa.RecordBatch.from_pydict({"line_id": range(n), "file_name": ["a"] * n, "line": ["{'id': 1, 'tags': {'x': 2}},"] * n})
    for reader, each in ((leaf_reader, 2), (normalizer([("id", "bigint")], frozenset()), 1)):
        parts = list(reader(iter([lines])))
        assert max(p.num_rows for p in parts) == each * LINES_HELD
        assert [i for p in parts for i in p.column("line_id").to_pylist()] == [i for i in range(n) for _ in range(each)]
