"""Chat examples hold every conversation exactly, with only the replies trainable."""

from __future__ import annotations

import hashlib

from sluice.llm.chat import conversation_digests, training_examples

SCHEMA = "conv_id long, turn long, role string, text string, example int"
# made-up turns that hold the format's own marks and escapes
ODD = ["<|end|>", "a<|turn|>assistant<|says|>b", "<\\|end|>", "<\\\\|", "<", "|x|>", "\\", "", None, "é\n\n<", "$1 \\1"]


def made_up_rows():
    rows = [(1, k, "assistant" if k % 2 else "user", text, 0) for k, text in enumerate(ODD)]
    rows += [(2, 5, "system", "s", 0), (2, 9, "<|says|>", "r\nx", 0), (3, 1, None, "x", 0), (4, None, "assistant", "y", 0)]
    rows += [(5, 1, "assistant", "same", 0), (5, 1, "assistant", "same", 0), (None, 0, "assistant", "z", 0), (None, 1, "user", "z", 0)]
    return rows


def test_digests_equal_the_input(spark):
    rows = made_up_rows()
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    for key, found in got.items():
        turns = sorted((r for r in rows if r[0] == key), key=lambda r: r[1] or 0)
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        replies = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert found["n_turns"] == len(turns)
        assert found["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert found["loss_chars"] == len(replies)
        assert found["loss_sha256"] == hashlib.sha256(replies.encode()).hexdigest()


def test_one_example_per_reply(spark):
    rows = [(7, 0, "user", "hi", 0), (7, 1, "assistant", "yo", 0), (7, 2, "user", "more", 0), (7, 3, "assistant", "ok", 0), (7, 4, "user", "bye", 0)]
    got = training_examples(spark.createDataFrame(rows, SCHEMA)).orderBy("example").collect()
    assert [r["text"][r["loss_start"]:r["loss_end"]] for r in got] == ["yo", "ok", ""]
    assert got[0]["text"] == "<|turn|>user<|says|>hi<|end|><|turn|>assistant<|says|>yo<|end|>"
    assert got[1]["text"].startswith(got[0]["text"]) and got[2]["text"].startswith(got[1]["text"])
    assert training_examples(spark.createDataFrame([], SCHEMA)).count() == 0
