"""Contamination found by the automaton against a brute-force search for every window."""

from __future__ import annotations

import random
import re

from sluice.llm.decontaminate import ItemAutomaton, decontaminate, find_contamination, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text, items, size=13):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        windows = {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
        for window in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
    return len(words), hit, found


def made_up_case(rng, size):
    # few different words, so that repeats and overlaps are frequent
    few = [f"W{k}" for k in range(3)]
    items = [(str(k), " ".join(rng.choices(few, k=rng.choice([0, 1, 2, size - 1, size, size + 4, 30])))) for k in range(8)]
    texts = [", ".join(rng.choices([*few, "other", "É-é"], weights=[9, 9, 9, 1, 1], k=rng.randrange(60))) for _ in range(10)]
    return items, texts


def test_words_equal_the_pattern():
    for text in ["A-b_c9 É ü x\x7fyİ", None, "", "a\n\nb`c{d", "\x85"]:
        assert [w.decode() for w in words_of(text)] == plain_words(text)


def test_automaton_equals_brute_force():
    rng = random.Random(3)
    for size in (4, 5, 7):
        for _ in range(60):
            items, texts = made_up_case(rng, size)
            automaton = ItemAutomaton(items, size)
            for text in texts:
                spans, found = automaton.find(words_of(text))
                _, hit, want = plain_search(text, items, size)
                assert {k for s, e in spans for k in range(s, e)} == hit
                assert found == want


def test_several_automata_find_the_same(spark):
    rng = random.Random(4)
    items, texts = made_up_case(rng, 5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id string, text string")
    one = {r["doc_id"]: r["contamination"] for r in find_contamination(docs, table, 5).collect()}
    many = {r["doc_id"]: r["contamination"] for r in find_contamination(docs, table, 5, automaton_chars=100).collect()}
    for key, text in enumerate(texts):
        _, hit, want = plain_search(text, items, 5)
        for found in (one[key], many[key]):
            assert {k for s, e in found["spans"] for k in range(s, e)} == hit
            assert set(found["items"]) == want


def test_removes_spans_and_documents(spark):
    item = " ".join(f"q{k}" for k in range(20))
    own = " ".join(f"a{k}" for k in range(400))
    rows = [(1, f"{own}\n{item}. {own}", "x"), (2, f"short {item}", "x"), (3, own, "x"), (4, None, None), (5, "", "x"), (None, own, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    items = spark.createDataFrame([(1, item), (None, None), (3, ""), (1, item)], "item_id long, text string")
    got = decontaminate(docs, items)
    assert got.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert texts == {1: f"{own}\n{own}", 3: own, 4: None, 5: "", None: own}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate(docs, nothing).count() == 6
    assert decontaminate(docs.limit(0), items).count() == 0
