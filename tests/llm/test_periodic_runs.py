from __future__ import annotations

import random

import numpy as np

from sluice.llm.periodic_runs import collapse_runs, runs_of


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal run with its smallest period, by comparing all distances."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        first = 0
        for at in range(len(words)):
            if at + period == len(words) or words[at] != words[at + period]:
                if at + period - first >= max(6, 4 * period):
                    found.setdefault((first, at + period), period)
                first = at + 1
                if at + period == len(words):
                    break
    return sorted((start, end, period) for (start, end), period in found.items())


def test_finds_what_comparing_all_distances_finds():
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3)):
            if words:
                first, end = sorted(rng.choices(range(len(words) + 1), k=2))
                period = rng.randint(1, max(1, (end - first) // 3))
                words[first:end] = [words[first + k % period] for k in range(end - first)]
        assert sorted(runs_of(np.array(words, np.int64), len(words))) == plain_runs(words)


def test_long_periods_and_long_runs():
    words = np.arange(50_000) % 9_001
    assert runs_of(words, len(words)) == [(0, 50_000, 9_001)]
    words = np.zeros(200_000, np.int64)
    words[100_000] = 1
    assert sorted(runs_of(words, len(words))) == [(0, 100_000, 1), (100_001, 200_000, 1)]


def test_texts_with_odd_rows_and_other_columns(spark):
    texts = ["so so\tso so  so so it goes", "a b a b a b a b", "so so so so so", "", " \n", None, "a b a b a b a b", "no-break space " * 6]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert collapse_runs(docs).columns == ["doc_id", "text", "runs"]
    assert [found[k]["text"] for k in range(8)] == ["so it goes", "a b", "so so so so so", "", "", None, "a b", "no-break space"]
    assert [[tuple(run) for run in found[k]["runs"]] for k in range(4)] == [[(0, 6, 1)], [(0, 8, 2)], [], []]
    assert found[5]["runs"] == [] and found[6]["runs"] == found[1]["runs"]


def test_runs_do_not_join_texts(spark):
    docs = spark.createDataFrame([(k, "la la la") for k in range(20)], "doc_id long, text string").coalesce(1)
    assert {(r["text"], len(r["runs"])) for r in collapse_runs(docs).collect()} == {("la la la", 0)}


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
