"""SimHash groups against a brute-force version over all pairs."""

from __future__ import annotations

import random

import xxhash

from sluice.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups
from tests.test_graph import union_find


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts(rng):
    words = [f"w{k}" for k in range(500)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    texts = []
    for text in base:
        for _ in range(6):
            own = text.split()
            own[rng.randrange(len(own))] = "É x"
            texts.append(" ".join(own))
    return texts + [None, "", " \n\t", "One", "one", "Two words", "a b c", "A  b\nC", base[0], base[0]]


def test_fingerprint_equals_plain_version():
    for text in [*made_up_texts(random.Random(1)), "İ ß \x85 x", "a " * 5000]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_brute_force(spark):
    texts = made_up_texts(random.Random(5))
    docs = spark.createDataFrame([(k * 3, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t) for t in texts]
    n = len(texts)
    links = [(a * 3, b * 3) for a in range(n) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = union_find([k * 3 for k in range(n)], links)
    got = near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == {k * 3: p for k, p in enumerate(prints)}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c")]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] is None, r["component_id"]) for r in got if r["component_id"]) == [(False, 4), (False, 4), (True, 4)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    far = "an entirely different text about something else"
    rows = [(None, "a b c"), (None, None), (None, ""), (4, "a b c"), (4, "a b c"), (4, far), (5, far), (None, far)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [(0, ""), (4, "a b c"), (4, far)]
