"""Tag maps: safe names with collisions, name lists, top-k ties, pairs, popularity."""

from __future__ import annotations
from sluice.operators.reshape import sanitize_columns, unique_names

SCHEMA = "appid bigint, tags map<string,bigint>"


def apps(spark):
    # made-up tag maps: collisions by case and punctuation, empty and missing maps, weight ties
    return spark.createDataFrame(
        [
            (1, {"RPG": 4, "Co-op": 9}),
            (2, {"2.5D": 3}),
            (3, {"a b": 1, "a-b": 2}),
            (4, {"Co-op": 3, "Co-Op": 4}),
            (5, None),
            (6, {}),
            (7, {"b": 5, "a": 5, "c": 9}),
        ],
        SCHEMA,
    )


def test_sanitize_columns_unique(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a b", "a-b", "A_B"])
    assert sanitize_columns(df).columns == ["a_b", "a_b_2", "A_B_3"]
    assert unique_names(["x", "X", "x"]) == ["x", "X_2", "x_3"]


def test_reshape_prefix_select_and_flatten(spark):
    from sluice.operators.reshape import flatten_struct, prefix_columns, select_by_prefix

    df = spark.createDataFrame([(1, 3, 4)], ["appid", "RPG", "Co-op"])
    pre = prefix_columns(df, "tag_", key="appid", key_name="tagged_appid")
    assert pre.columns == ["tagged_appid", "tag_RPG", "tag_Co-op"]
    assert select_by_prefix(pre, "tag_").columns == ["tag_RPG", "tag_Co-op"]
    s = spark.createDataFrame([(1, (3, 4))], "appid bigint, t struct<a: int, b: int>")
    assert flatten_struct(s, "t", ["appid"]).columns == ["appid", "a", "b"]
