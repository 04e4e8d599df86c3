"""Language-list recoding: the documented cases and a property against a plain-Python model."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice import catalog
from sluice.functions.lists import list_items, recode_list

CASES = [
    ("English, French", "EN,FR"),
    ("Simplified Chinese, Traditional Chinese", "ZH,ZH"),
    ("english", "english"),
    ("English,,French", "EN,,FR"),
    (",English", ",EN"),
    ("English,,", "EN"),
    ("English, ", "EN,"),
    (",,", ""),
    ("", ""),
    ("\tEnglish\r\n", "EN"),
    (" English", " English"),
    ("Spanish - Spain, Spanish - Latin America, Portuguese - Brazil", "ES,ES,PT"),
    ("Japanese,Korean , Russian", "JA,KO,RU"),
    ("English, Ukrainian", "EN,Ukrainian"),
    (None, None),
]


def model(s):
    """What the JVM does: String.split drops trailing empty items, then trim, lookup, join."""
    if s is None:
        return None
    parts = s.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    items = [p.strip("".join(chr(i) for i in range(0x21))) for p in parts]
    return ",".join(catalog.LANGUAGE_CODES.get(i, i) for i in items)


def recode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", recode_list("s", catalog.LANGUAGE_CODES).alias("r")).collect()
    return [r["r"] for r in sorted(rows, key=lambda r: r["i"])]


def test_documented_cases(spark):
    got = recode(spark, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_model_agrees_on_documented_cases():
    for s, want in CASES:
        if s not in (",,",):  # the JVM yields no items there; both join to ''
            assert model(s) == want


def test_dictionary_has_52_names_and_46_codes():
    assert len(catalog.LANGUAGE_CODES) == 52
    assert len(set(catalog.LANGUAGE_CODES.values())) == 46


words = st.sampled_from(list(catalog.LANGUAGE_CODES) + ["english", "Deutsch", "", " ", "\t", " French"])
lists = st.lists(words, max_size=6).map(lambda ws: ",".join(ws)) | st.text(alphabet=", \tEnglishFr\r\n", max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(lists, min_size=1, max_size=25))
def test_recode_matches_model(spark, values):
    assert recode(spark, values) == [model(v) for v in values]


def test_items_keep_inner_and_leading_empties(spark):
    df = spark.createDataFrame([(",a,,b, ,",)], "s string")
    assert df.select(list_items("s").alias("x")).first()["x"] == ["", "a", "", "b", ""]


@pytest.mark.parametrize("value", ["English", None])
def test_null_safe(spark, value):
    assert recode(spark, [value]) == [model(value)]


def test_recode_plan_has_no_python(spark):
    df = spark.createDataFrame([("English, French",)], "s string")
    plan = df.select(recode_list("s", catalog.LANGUAGE_CODES))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_width_units(spark):
    from sluice.sources.serving import width_violations

    # made-up values: three 2-byte characters, and five ASCII characters
    df = spark.createDataFrame([("ééé", "abcde")], "a string, b string")
    assert width_violations(df, 4) == {"b": 1}
    assert width_violations(df, 5, unit="bytes") == {"a": 1}
