"""Later repeats of long passages go; everything else stays as it is."""

from __future__ import annotations

import random

from sluice.llm.line_dedup import remove_repeated_passages


def line(name, words):
    return " ".join(f"{name}{k}" for k in range(words))


def test_removes_later_runs_only(spark):
    long, left, right, short = line("long", 60), line("left", 30), line("right", 30), line("short", 12)
    rows = [
        (1, f"{line('a', 9)}\n{long}\n{short}"),
        (2, f"{short}\n{long}\n{line('b', 9)}"),            # one line of 60 words
        (3, f"{right}"),                                     # 30 words that also occur in a longer run
        (4, f"{left}\n\n{right}\n{line('tail', 5)}\n{line('c', 9)}"),
        (5, f"{line('d', 9)}\n  {left}\n{right} \n{line('tail', 5)}\n{line('e', 9)}"),
        (6, f"{left}\n{line('f', 60)}\n{right}"),            # both halves, but not next to each other
        (7, f"{line('g', 70)}\nx\n{line('g', 70)}"),         # repeated within a document
        (8, f"{long}"),
        (9, None), (10, ""), (11, f"{short}\n{short}\n{short}\n{short}\n{short}"),
        (None, f"{line('h', 50)}"), (12, f"{line('h', 50)}"), (13, line("i", 49)), (14, line("i", 49)),
    ]
    docs = spark.createDataFrame([(k, t, "x", len(t or ""), 0) for k, t in rows], "doc_id long, text string, runs string, n_chars long, at int")
    out = remove_repeated_passages(docs)
    assert out.columns == docs.columns
    got = {r["doc_id"]: r for r in out.collect()}
    assert all(r["n_chars"] == len(r["text"] or "") for r in got.values())
    want = dict(rows) | {
        2: f"{short}\n{line('b', 9)}", 5: f"{line('d', 9)}\n{line('e', 9)}", 7: f"{line('g', 70)}\nx", 8: "", 12: "",
        11: got[11]["text"],
    }
    assert {k: r["text"] for k, r in got.items()} == want
    assert got[11]["text"] in (dict(rows)[11], short)


def test_a_passage_has_to_repeat_from_one_place(spark):
    a, b, c, p, q = (line(name, 20) for name in "abcpq")
    rows = [(1, f"{p}\n{a}\n{b}"), (2, f"{b}\n{c}\n{q}"), (3, f"{a}\n{b}\n{c}"), (4, f"{q}\n{a}\n\n{b}\n{c}\n{p}")]
    got = dict(tuple(r) for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == dict(rows) | {4: f"{q}\n{p}"}


def test_white_space_at_line_ends_is_set_aside(spark):
    a, b, c = (line(name, 20) for name in "abc")
    rows = [(1, f"{a}\n{b}\n{c}"), (2, f"x\r\n{a}\r\n\u00a0\r\n{b}\r\n{c}\r\ny\r\n"), (3, f"\t{a}\t\n{b} \t\n\u3000{c}")]
    got = dict(tuple(r) for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {1: rows[0][1], 2: "x\r\ny\r\n", 3: ""}


def test_removes_what_a_plain_search_finds(spark):
    rng = random.Random(4)
    names = [line(f"n{k}x", rng.choice([3, 8, 20, 55])) for k in range(7)]
    docs = [[rng.choice(names) for _ in range(rng.randrange(1, 12))] for _ in range(80)]
    want = []
    for k, own in enumerate(docs):
        gone = set()
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                earlier = [*docs[:k], own[:i]]
                if len(" ".join(own[i:j]).split()) >= 50 and any(d[x:x + j - i] == own[i:j] for d in earlier for x in range(len(d))):
                    gone |= set(range(i, j))
        want.append((k, "\n".join(text for at, text in enumerate(own) if at not in gone)))
    rows = [(k, "\n".join(own)) for k, own in enumerate(docs)]
    # equal documents are told apart by their ids
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(1, line("a", 80)), (1, line("a", 80)), (2, line("a", 80))]
    got = sorted(tuple(r) for r in remove_repeated_passages(spark.createDataFrame(rows, schema)).collect())
    assert got == [*rows[:2], (2, "")]
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
