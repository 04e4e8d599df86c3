"""The corpus pipeline from raw rows to packed token ids, on a small corpus made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sluice.llm.tokens import tokenizer_file


def test_from_raw_rows_to_packed_ids(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randrange(3, 9))) for _ in range(3000)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    plain = {k: text(120) for k in range(300)}
    toxic = {300 + k: f"{text(40)} grobnik smudwort {text(40)}" for k in range(150)}  # invented insults
    passage, item = text(60), text(20)
    odd = [(1000, plain[1]), (1000, plain[1]), (None, plain[2]), (None, None), (1001, None), (1002, f"{text(80)}\n{passage}"),
           (1003, f"{text(80)}\n{passage}"), (1004, f"{text(30)} {item}"), (1004, plain[3] + " " + text(90))]
    docs = [*plain.items(), *toxic.items(), *odd]
    spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k >= 300)) for k in [*plain, *toxic]], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, scratch).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts, filled = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] and r["offset"] + r["length"] <= 4096
        texts[r["doc_id"]].append(tokenizer.encode("").ids + ids[:-1].tolist())
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in filled.values():  # no gaps
        assert all(end == start for end, (start, _) in zip(np.cumsum([0, *(n for _, n in sorted(pieces))]), sorted(pieces)))

    def encoded(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    assert (texts[None], texts.pop(2)) == ([encoded(plain[2])], [[]])  # rows without an id come first
    kept = {k for k in plain if k in texts}
    assert len(kept) >= 295 and not set(toxic) & set(texts)
    assert all(texts[k] == [encoded(plain[k])] for k in kept)  # copies under other ids are gone, the first ones whole
    assert 1000 not in texts and len(texts[1002]) == 1
    assert len(texts[1003]) == 1 and len(texts[1003][0]) < len(texts[1002][0])  # without the shared passage
    assert len(texts[1004]) == 1  # the contaminated row went, the other row with its id did not
