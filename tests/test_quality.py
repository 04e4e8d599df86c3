"""Quality checks: the documented six-row table, empty input, the gate, and the plan shape."""

from __future__ import annotations

from sluice import catalog
from sluice.operators.quality import between, failed_rules, gate, in_set, not_null, validate

# made-up rows covering each rule's edge cases
ROWS = [
    (1, "0", "0 .. 20,000"),
    (2, "100", "200,000,000 .. 500,000,000"),
    (None, "9", "20,000 .. 50,000"),
    (4, "101", "0..20,000"),
    (5, "n/a", None),
    (6, None, "50,000 .. 100,000"),
]


def suite(mostly=1.0):
    return [
        not_null("appid", mostly, rule_id=1),
        between("discount", 0, 100, mostly, rule_id=2),
        in_set("owners", catalog.OWNER_BANDS, mostly, rule_id=3),
    ]


def table(spark, rows=ROWS):
    return spark.createDataFrame(rows, "appid bigint, discount string, owners string")


def test_documented_counts(spark):
    res = {r["check"]: r for r in validate(table(spark), suite(), suite="s").collect()}
    assert [(res[c]["row_count"], res[c]["considered"], res[c]["unexpected"]) for c in ("not_null", "between", "in_set")] == [
        (6, 6, 1), (6, 5, 2), (6, 5, 1)
    ]
    assert not any(r["success"] for r in res.values())
    lenient = {r["check"]: r["success"] for r in validate(table(spark), suite(0.75)).collect()}
    assert lenient == {"not_null": True, "between": False, "in_set": True}


def test_spaces_trimmed_and_text_never_compared_as_text(spark):
    rows = [(1, " 20", "0 .. 20,000"), (2, "9", "0 .. 20,000 "), (3, "-5", "unknown"), (4, "", None), (5, "150", None)]
    res = {r["check"]: r["unexpected"] for r in validate(table(spark, rows), suite()).collect()}
    assert res == {"not_null": 0, "between": 3, "in_set": 2}


def test_empty_table_passes_checks_but_not_the_gate(spark):
    empty = table(spark, [])
    res = validate(empty, suite())
    assert all(r["success"] and r["row_count"] == 0 for r in res.collect())
    verdict = gate(res).first()
    assert verdict["passed"] is False


def test_failed_rules_per_row(spark):
    df = table(spark)
    rows = df.select("appid", failed_rules(df, suite()).alias("f")).collect()
    assert {r["appid"]: r["f"] for r in rows if r["appid"] is not None} == {1: [], 2: [], 4: [2, 3], 5: [2], 6: []}


def test_numeric_between_on_numbers(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.11,), (None,)], "d double")
    r = validate(df, [between("d", 0, 0.1)]).first()
    assert (r["considered"], r["unexpected"]) == (3, 1)


def test_one_scan_and_no_python(spark):
    plan = validate(table(spark), suite())._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Scan") <= 1


def test_publish_if_passed_returns_result_or_raises_with_it(spark):
    import pytest

    from sluice.operators.quality import GateFailed, publish_if_passed

    published = []
    good = table(spark, [(1, "0", "0 .. 20,000")])
    results, ok = publish_if_passed(validate(good, suite()), lambda: published.append(True))
    assert ok and published == [True] and results.count() == 3
    with pytest.raises(GateFailed) as err:
        publish_if_passed(validate(table(spark), suite()), lambda: published.append(False))
    assert published == [True]
    assert err.value.verdict["failed_rules"] == 3 and err.value.results.count() == 3
