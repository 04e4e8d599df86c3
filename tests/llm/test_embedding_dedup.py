"""Vector links and groups against all pairs compared directly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sluice.llm.embedding_dedup import table_layout, vector_groups, with_keys
from tests.test_graph import union_find

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def plain_groups(rows, cosine=0.93):
    def usable(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    good = [(k, np.array(v, np.float32).astype(float), label) for k, v, label, _ in rows if usable(v) and label is not None]
    links = [(a, b) for a, x, p in good for b, y, q in good
             if a < b and p == q and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine]
    return links, union_find([r[0] for r in rows], links)


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(400):
        base = rng.normal(size=24) if k % 4 == 0 else base
        rows.append((k, (base + rng.normal(size=24) * rng.choice([0, 0.02, 0.2, 0.3])).tolist(), k // 40 % 3, "x"))
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    rows += [(1000 + k, v, 1, "x") for k, v in enumerate(odd * 2)] + [(2000, rows[0][1], None, "x"), (2001, rows[0][1], None, "x")]
    rows += [(3000 + k, rows[8][1], rows[8][2], "x") for k in range(30)]
    links, groups = plain_groups(rows)
    got = {r["vec_id"]: r for r in vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows}
    counted = sum(r["n_links"] for r in got.values()) / 2
    assert 0.99 * len(links) <= counted <= len(links)
    wrong = [k for k, r in got.items() if r["component_id"] != groups[k]]
    assert len(wrong) <= 0.01 * len(rows)
    assert all(r["kept"] == (k == r["component_id"]) for k, r in got.items())


def test_vectors_that_all_lean_one_way(spark):
    rng = np.random.default_rng(8)
    n, size = 4000, 64
    common, own = np.eye(size)[0] * 2, rng.normal(size=(n, size)) / 8  # a mean cosine of 0.8
    own[1::4] = own[::4] + rng.normal(size=(n // 4, size)) * rng.choice([0.08, 0.1], (n // 4, 1))
    vectors = (common + own).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    cosines = unit @ unit.T
    assert 0.75 < np.median(cosines) < 0.85
    links = (np.count_nonzero(cosines >= 0.93) - n) // 2
    assert links > 500

    table = spark.createDataFrame([(k, v.tolist(), 1, "x") for k, v in enumerate(vectors)], SCHEMA)
    found = vector_groups(table).agg(F.sum("n_links")).first()[0] / 2
    assert 0.99 * links <= found <= links
    shared = with_keys(table.withColumnRenamed("vec_id", "id")).select(F.posexplode("keys")).groupBy("pos", "col").count()
    compared = shared.agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0]
    assert compared < 0.5 * n * (n - 1) / 2


def test_all_pairs_where_tables_cannot_tell_vectors_apart():
    assert table_layout(10_000, 0.93, np.full(100, 0.05)) == (0, 1)
    assert table_layout(10_000, 0.93, np.ones(100))[1] < 20


def test_empty_table(spark):
    assert vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
