from __future__ import annotations

import random

import pytest

from sluice.llm import substring_dedup
from sluice.llm.substring_dedup import ReferenceAutomaton, remove_repeats

LENGTH = 10


def plainly_removed(docs: list[tuple[int | None, str | None]]) -> dict[tuple, str]:
    """What is left of each text when every window is looked up by itself."""
    first = {}
    for doc_id, text in docs:
        words = (text or "").split()
        for k in range(len(words) - LENGTH + 1 if doc_id is not None else 0):
            window = tuple(words[k:k + LENGTH])
            first[window] = min(doc_id, first.get(window, doc_id))
    left = {}
    for doc_id, text in docs:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - LENGTH + 1 if doc_id is not None else 0)
                if first[tuple(words[k:k + LENGTH])] < doc_id for j in range(LENGTH)}
        left[doc_id, text] = " ".join(w for k, w in enumerate(words) if k not in gone)
    return left


def made_up_corpus(seed: int) -> list[tuple[int, str]]:
    """Texts that share passages with and without changed words, short ones, and groups of copies."""
    rng = random.Random(seed)
    shared = [[rng.choice("abcdefgh") for _ in range(rng.randint(5, 60))] for _ in range(12)]
    docs = []
    for doc_id in range(160):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(shared)) if rng.random() < 0.7 else [rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))]
            if part and rng.random() < 0.4:
                part[rng.randrange(len(part))] = "changed"
            words += part
        docs.append((doc_id, " ".join(words)))
    docs += [(200 + k, docs[7][1] + " and more") for k in range(30)] + [(300 + k, docs[11][1]) for k in range(30)]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("crowded", [1000, 4])
def test_removes_what_looking_up_every_window_removes(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    docs = made_up_corpus(crowded)
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), LENGTH).collect()
    assert {(r["doc_id"]): " ".join(r["text"].split()) for r in found} == {key[0]: left for key, left in plainly_removed(docs).items()}


def test_white_space_and_spans(spark):
    passage = [f"w{k}" for k in range(12)]
    docs = [(1, "\t".join(passage)), (2, "Before,\n " + "  ".join(passage) + "\n\nafter  all")]
    found = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), LENGTH).collect()}
    assert found[1]["text"] == docs[0][1]
    assert found[2]["text"] == "Before,\n after  all"
    assert (found[2]["repeats"]["n_words"], [tuple(s) for s in found[2]["repeats"]["spans"]]) == (15, [(1, 13)])


def test_odd_rows_and_other_columns(spark):
    long = " ".join(str(k) for k in range(30))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (None, long, "x"), (4, long, "x"), (4, long, "x"), (4, long + " more", "x"),
            (5, long, None), (None, long, "x"), (6, "same " * 3000, "x"), (7, "same " * 2000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string")
    found = remove_repeats(docs.withColumn("key", docs.repeats).withColumn("spans", docs.repeats), LENGTH)
    assert found.columns == ["doc_id", "text", "key", "spans", "repeats"]
    left = sorted(((r["doc_id"] or 0, r["text"] or "") for r in found.collect()))
    assert left == sorted([(1, ""), (2, ""), (3, " \n"), (0, long), (0, long), (4, long), (4, long), (4, long + " more"), (5, ""), (6, "same " * 3000), (7, "")])


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_automaton_holds_each_passage_but_not_what_two_of_them_make_up():
    automaton = ReferenceAutomaton(3)
    automaton.add([b"a", b"b", b"c", b"d"])
    automaton.add([b"d", b"e", b"f"])
    assert automaton.held([b"x", b"b", b"c", b"d", b"e", b"f"]) == ([[1, 6]], False)
    assert automaton.held([b"b", b"c", b"d"]) == ([[0, 3]], True)
    assert automaton.held([b"c", b"d", b"e"]) == ([], False)
