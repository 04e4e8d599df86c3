"""Packing holds every token once and uses few sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from sluice.llm.packing import pack_documents, packed_documents, plan_sequences
from sluice.llm.tokens import tokenizer_file


def fewest(pieces, capacity):
    """Sequences needed at least, by trying every partition."""
    if not pieces:
        return 0
    first, rest = pieces[0], pieces[1:]
    return 1 + min(
        fewest([p for k, p in enumerate(rest) if k not in chosen], capacity)
        for n in range(len(rest) + 1) for chosen in combinations(range(len(rest)), n)
        if first + sum(rest[k] for k in chosen) <= capacity
    )


def test_plans_are_whole_and_tight():
    rng = random.Random(1)
    over = 0
    for _ in range(150):
        pieces = [rng.randrange(1, 21) for _ in range(rng.randrange(1, 8))]
        plan = plan_sequences(Counter(pieces), 20)
        assert all(sum(n * k for n, k in parts) <= 20 for _, parts in plan)
        assert sum((Counter({n: k * times}) for times, parts in plan for n, k in parts), Counter()) == Counter(pieces)
        over += sum(times for times, _ in plan) - fewest(pieces, 20)
    assert over <= 3
    many = Counter(rng.randrange(1, 4097) for _ in range(100_000))
    assert sum(times for times, _ in plan_sequences(many)) <= 1.002 * sum(n * k for n, k in many.items()) / 4096 + 1


def test_documents_are_packed_whole(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["one", "Two,", "three.", "é"], k=rng.randrange(90))) for _ in range(60)] + [None, "", "a " * 300, "a " * 63]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, capacity=64).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    for key, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces[key], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"]) for r in own] == [(k // 64, k, len(ids[k:k + 64])) for k in range(0, len(ids), 64)]
        assert [bytes(r["ids"]) for r in own] == [ids[k:k + 64].tobytes() for k in range(0, len(ids), 64)]
    assert pack_documents(docs.limit(0), path).count() == 0


def test_digests_are_those_of_the_ids(spark, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "One, two."), (2, None), (3, "é " * 5000)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    want = {(r["doc_id"], r["piece"]): zlib.crc32(r["ids"]) for r in pack_documents(docs, path).collect()}
    got = packed_documents(spark, scratch)
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in got.collect()} == want
