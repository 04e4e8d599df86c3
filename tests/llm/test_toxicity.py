"""Toxicity on texts it has not seen, and on odd rows."""

from __future__ import annotations

import random

import pytest

from sluice.llm.toxicity import THRESHOLD, fit, held_out, remove_toxic, score_toxicity, train, training_texts, words_of

# Insults invented for these tests; they mean nothing in any language.
INSULTS = ["grobnik", "smudwort", "plonkfez", "wuzzlegit"]


def made_up_text(rng: random.Random, insult: str | None) -> str:
    """A sentence of invented words, with an insult if there is one."""
    words = ["".join(rng.choices(["ta", "le", "ri", "no", "sha", "me"], k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 60))]
    if insult:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def disguised(rng: random.Random, insult: str) -> str:
    """The insult with one character put in, and now and then a capital or a sign."""
    at = rng.randrange(1, len(insult))
    return rng.choice([str.upper, str.title, str])(insult[:at] + rng.choice("x*-.") + insult[at:])


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    return [(k, made_up_text(rng, rng.choice(INSULTS) if k % 3 == 0 else None), int(k % 3 == 0)) for k in range(900)]


def test_unseen_texts_and_disguised_insults(corpus):
    model = train([t for _, t, toxic in corpus if toxic], [t for _, t, toxic in corpus if not toxic])
    rng = random.Random(9)

    def rejected(texts):
        return (model.probability([words_of(t) for t in texts]) >= THRESHOLD).mean()

    assert rejected([made_up_text(rng, rng.choice(INSULTS)) for _ in range(200)]) > 0.97
    assert rejected([made_up_text(rng, disguised(rng, rng.choice(INSULTS))) for _ in range(200)]) > 0.9
    assert rejected([made_up_text(rng, None) for _ in range(200)]) < 0.03


def test_letters_written_apart(corpus):
    model = train([t for _, t, toxic in corpus if toxic], [t for _, t, toxic in corpus if not toxic])
    rng = random.Random(10)
    texts = [made_up_text(rng, " ".join(rng.choice(INSULTS))) for _ in range(200)]
    assert (model.probability([words_of(t) for t in texts]) >= THRESHOLD).mean() > 0.9


def test_phrases_of_harmless_words():
    # Invented words: every text has them, but only toxic ones have the two side by side.
    rng = random.Random(11)

    def text(toxic):
        words = made_up_text(rng, None).split()
        for part in ["volka drimp"] if toxic else ["volka", "drimp"]:
            words.insert(rng.randrange(len(words) + 1), part)
        return " ".join(words).replace("volka drimp", "volka drimp" if toxic else "volka ta drimp")

    model = train([text(True) for _ in range(300)], [text(False) for _ in range(600)])

    def rejected(toxic):
        return (model.probability([words_of(text(toxic)) for _ in range(200)]) >= THRESHOLD).mean()

    assert rejected(True) > 0.9
    assert rejected(False) < 0.05


def test_held_out_documents_are_told_apart_and_clean_ones_stay(spark, corpus):
    docs = spark.createDataFrame([(k, text, "own") for k, text, _ in corpus], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in corpus], "doc_id long, toxic int")
    kept = remove_toxic(docs, labels)
    assert set(kept.columns) == set(docs.columns)
    unseen = {r["doc_id"] for r in docs.where(held_out(docs["doc_id"])).collect()}
    left = {r["doc_id"] for r in kept.where("toxicity = 'own'").collect()}
    wrong = [k for k, _, toxic in corpus if k in unseen and (k in left) == bool(toxic)]
    assert 150 < len(unseen) < 300
    assert len(wrong) <= 0.03 * len(unseen)


def test_nothing_is_learned_from_held_out_rows(spark, corpus):
    docs = spark.createDataFrame([(k, text) for k, text, _ in corpus], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in corpus], "doc_id long, toxic int")
    turned = labels.selectExpr("doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, 1 - toxic, toxic) as toxic")
    assert (fit(docs, labels).weights == fit(docs, turned).weights).all()


def test_the_size_of_the_training_texts_is_bounded(spark):
    docs = spark.createDataFrame([(k, "tale " * (500 if k % 2 else 4)) for k in range(400)] + [(400, "tale " * 10_000), (401, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) as toxic")
    for texts in training_texts(docs, labels, rows=200, chars=110_000):
        assert 40 < len(texts) <= 100
        assert sum(len(t or "") for t in texts) <= 110_000
    assert max(len(t or "") for texts in training_texts(docs, labels, rows=500, chars=10**6) for t in texts) == 2500


def test_odd_rows(spark, corpus):
    docs = spark.createDataFrame([(k, text) for k, text, _ in corpus], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in corpus] + [(None, 1), (3, None), (3, 1)], "doc_id long, toxic int")
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, " \n"), (None, "tale"), (5, "tale " * 100_000), (5, "tale " * 100_000 + INSULTS[0]), (6, "12 !?")], docs.schema)
    scores = [r["toxicity"] for r in score_toxicity(odd.coalesce(1), fit(docs, labels)).collect()]
    assert [s >= THRESHOLD for s in scores] == [False] * 5 + [True, False]
    assert score_toxicity(odd.limit(0), fit(docs, labels)).count() == 0


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, INSULTS[0]), (2, None)], "doc_id long, text string")
    assert remove_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 2
