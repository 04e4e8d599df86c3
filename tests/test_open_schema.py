"""Records of any shape: paths, types that widen, files loaded again."""

from __future__ import annotations

from sluice.plans.open_schema import OpenTable

# made-up dump lines of two files; the second brings new fields and wider values
LINES = [
    (1, "a", """{'id': 1, 'tags': {'Co-op': 3, 'a/b~c': 1}, 'free': True, 'n': None},"""),
    (2, "a", '{"id": 2, "tags": [], "price": 5, "id": 3}'),
    (3, "a", "{'id': 4"),
    (4, "b", """{'id': 'x4', 'price': 2.50, 'more': [{'k': 'é'}, 1], 'free': False},"""),
    (5, "b", "{'id': 123456789012345678901234567890}"),
]


def load(spark, table, lines, files="ab"):
    df = spark.createDataFrame(lines, "line_id bigint, file_name string, line string")
    for name in files:
        table.load(df, name)


def test_types_widen_and_new_fields_appear(spark, scratch):
    table = OpenTable(spark, f"{scratch}/t")
    load(spark, table, LINES, "a")
    assert {r["path"]: r["type"] for r in table.schema().collect()} == {
        "/id": "bigint", "/tags/Co-op": "bigint", "/tags/a~1b~0c": "bigint", "/free": "boolean", "/price": "bigint"}
    load(spark, table, LINES, "b")
    found = {(r["line_id"], r["path"]): (r["type"], r["value"]) for r in table.rows().collect()}
    assert found == {
        (1, "/id"): ("string", "1"), (1, "/tags/Co-op"): ("bigint", "3"), (1, "/tags/a~1b~0c"): ("bigint", "1"), (1, "/free"): ("boolean", "true"),
        (2, "/id"): ("string", "3"), (2, "/price"): ("double", "5"),
        (4, "/id"): ("string", "x4"), (4, "/price"): ("double", "2.5"), (4, "/more/0/k"): ("string", "é"), (4, "/more/1"): ("bigint", "1"),
        (4, "/free"): ("boolean", "false"), (5, "/id"): ("string", "123456789012345678901234567890")}
    wide = table.columns(["/price", "/free", "/never"])
    assert dict(wide.dtypes) == {"line_id": "bigint", "/price": "double", "/free": "boolean", "/never": "string"}
    assert {r["line_id"]: (r["/price"], r["/free"]) for r in wide.collect()} == {1: (None, True), 2: (5.0, None), 4: (2.5, False), 5: (None, None)}


def test_loading_a_file_again_replaces_its_rows(spark, scratch):
    table = OpenTable(spark, f"{scratch}/t")
    load(spark, table, LINES, "ba")
    load(spark, table, [(6, "b", "{'id': 9}")])  # file a has no lines any more
    assert [tuple(r) for r in table.rows().collect()] == [(6, "/id", "bigint", "9")]


def test_nothing_loaded(spark, scratch):
    assert OpenTable(spark, f"{scratch}/none").rows().collect() == []
