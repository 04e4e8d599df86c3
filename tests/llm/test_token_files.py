"""Token files give back exactly what the tokenizer makes of the texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import token_files
from sluice.llm.staging import new_folder
from sluice.llm.tokens import WordEncoder, tokenizer_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file(name))
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encode = WordEncoder(file.read())
    rng = random.Random(3)
    marks = [" ", "  ", "\n", "\n\n", "\r\n", "\t", "###", "<|", "Word", "a", "B", "é", "1", ".", ",", "'s", "'S", "<|endoftext|>", "\xa0", "\x1c", "́", "Σ", "İ", "漢", "😀", "​", "x y"]
    for _ in range(3000):
        text = "".join(rng.choices(marks, k=rng.randrange(14)))
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_texts_encode_together_as_alone():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encode = WordEncoder(file.read())
    rng = random.Random(5)
    marks = [" ", "\n", "\n\n", "\x85 ", "\u2003", "Word", "a", "é,", "漢", "<|endoftext|>"]
    texts = [None, "", " ", *("".join(rng.choices(marks, k=rng.randrange(14))) for _ in range(1000))]
    assert list(encode.encode(pa.array(texts)[1:])) == [encode(text) for text in texts[1:]]


def test_words_are_looked_up_once_for_many_texts():
    looked_up = []

    class Counting(WordEncoder):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encode = Counting(file.read())
    ids = list(encode.encode(pa.array(["some words come back"] * 500)))
    assert len(set(ids)) == 1 and len(ids) == 500
    assert sorted(looked_up) == ["back", "come", "words"]


def test_blocks_bring_the_counts_of_their_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 50)
    docs = spark.createDataFrame([(k, "count these tokens " * (k % 9)) for k in range(60)], "doc_id long, text string")
    blocks = token_files._token_blocks(docs, tokenizer_file("byte_bpe_50k.json"), 0).collect()
    tokens, counts = np.unique(np.frombuffer(b"".join(b["ids"] for b in blocks), "<u4"), return_counts=True)
    found = Counter()
    for b in blocks:
        found.update({c["token"]: c["n"] for c in b["counts"] or []})
    assert found == dict(zip(tokens.tolist(), counts.tolist()))


def test_coder_restores_ids():
    rng = np.random.default_rng(4)
    for n in (0, 1, 1023, 1024, 5000, 70_000):
        ids = (rng.pareto(0.7, n) * 5).astype(np.int64) % 60_000
        tokens, counts = np.unique(np.append(ids, 7), return_counts=True)
        table = token_files.FrequencyTable(tokens, counts)
        states, words = table.encode(ids)
        assert (table.decode(n, states, words) == ids).all()


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK", 50)
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = [(k * 7 % 101, f"Text {k} " * (k % 9), 0) for k in range(101)] + [(200, None, 0), (201, "", 0), (None, "no id", 0), (5, "twice", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    folder = new_folder(spark, "test-token-files")
    token_files.write_token_files(docs, path, folder)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    at = 0
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc_id, at, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        at += len(ids)
    empty = new_folder(spark, "test-token-files")
    token_files.write_token_files(docs.limit(0), path, empty)
    assert token_files.read_token_files(spark, empty).count() == 0
