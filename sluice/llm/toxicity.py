"""Toxicity of texts by a support vector machine on a subsequence string kernel.

Two passages are alike when they share subsequences of three characters; gaps are allowed and lower
a match's weight, so changed endings and inserted characters still match, and subsequences may
cross spaces. The kernel values of a passage with a few hundred landmarks are its features
(Nyström), on which a linear machine learns what toxic texts have and clean ones lack: words, and
phrases of words that are harmless alone. Since the kernel is a product of explicit features, the
machine folds into one weight per subsequence, and a text scores as its most toxic passage does.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

#: Labelled rows that the machine is trained on, at most, for each label.
TRAINING_ROWS = 3000
#: Characters of their texts, at most: the machine is trained in one place, whose memory they bound.
TRAINING_CHARS = 4_000_000
LANDMARKS = 300
THRESHOLD = 0.3
#: Places of a subsequence's second and third character after the first, and the weight of a gap.
_PLACES, _DECAY = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)], 0.6
_BITS = 6
#: Words of the longest passage.
PHRASE = 4

# Letters have codes of their own, bytes beyond ASCII share the others; 0 stands at a word's ends.
_CODES = np.array([0 if c < 0x61 else c - 0x60 if c <= 0x7A else 27 + c % 37 for c in range(256)], np.int64)
_LOWER = bytes(range(256)).lower()
_DROPPED = bytes(c for c in range(0x80) if not chr(c).isalpha() and not chr(c).isspace())


_LETTER = rb"(?:[a-z]|[\xc0-\xff][\x80-\xbf]+)"
_APART = re.compile(rb"(?<!\S)" + _LETTER + rb"(?:\s+" + _LETTER + rb"){2,}(?!\S)")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words between white space, of their letters only; three letters or more written apart are one word."""
    letters = (text or "").encode("utf-8", "replace").translate(_LOWER, _DROPPED)
    return _APART.sub(lambda found: b"".join(found[0].split()), letters).split()


def _length(characters: np.ndarray) -> np.ndarray:
    """The length of the weights of a passage's subsequences, each counted by itself."""
    return np.sqrt(sum(_DECAY ** (2 * third - 4) * np.maximum(characters - third, 0) for _, third in _PLACES))


def subsequences(passages: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage number, subsequence and weight, where a passage is words with a space between them."""
    text = np.frombuffer(b"\n" + b"\n".join(passages) + b"\n", np.uint8)
    codes, passage = _CODES[text], np.cumsum(text == 0x0A)
    keys, weights = [], []
    for second, third in _PLACES:
        n = len(text) - third
        if n > 0:
            at = np.flatnonzero(passage[third - 1:third - 1 + n] == passage[:n])
            keys.append((passage[at] - 1) << 3 * _BITS | codes[at] << 2 * _BITS | codes[at + second] << _BITS | codes[at + third])
            weights.append(np.full(len(at), _DECAY ** (third - 2)))
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    number = found >> 3 * _BITS
    length = _length(np.array([len(p) + 2 for p in passages]))
    return number, found & (1 << 3 * _BITS) - 1, np.bincount(place, np.concatenate(weights), len(found)) / length[number]


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    number, which, weight = subsequences(landmarks)
    known, column = np.unique(which, return_inverse=True)
    basis = np.zeros((len(known), len(landmarks)), np.float32)
    basis[column, number] = weight
    out = np.empty((len(words), len(landmarks)))
    for k in range(0, len(words), 500):
        some = words[k:k + 500]
        number, which, weight = subsequences(some)
        column = np.minimum(np.searchsorted(known, which), len(known) - 1)
        shared = known[column] == which
        dense = np.zeros((len(some), len(known)), np.float32)
        dense[number[shared], column[shared]] = weight[shared]
        out[k:k + 500] = dense @ basis
    return out


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, keep: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; the last column of ``x`` is 1."""
    weights = np.zeros(x.shape[1])
    ridge = keep * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    inside = np.ones(len(y), bool)
    for _ in range(30):
        scaled = x * (cost * inside)[:, None]
        weights = np.linalg.solve(ridge + scaled.T @ x, scaled.T @ y)
        del scaled
        before, inside = inside, y * (x @ weights) < 1
        if (before == inside).all():
            break
    return weights


@dataclass
class ToxicityModel:
    """A weight for each subsequence, and how a text's highest score becomes a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def _scores(self, words: list[bytes]) -> np.ndarray:
        text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
        codes, ends = _CODES[text], np.flatnonzero(text == 0x20)
        sums = {}
        for second, third in _PLACES:
            n = max(len(text) - third, 0)
            key = codes[:n] << 2 * _BITS | codes[second:second + n] << _BITS | codes[third:third + n]
            sums[third] = sums.get(third, 0) + _DECAY ** (third - 2) * self.weights[key]
        sums = {third: np.concatenate([[0.0], np.cumsum(values)]) for third, values in sums.items()}
        scores = np.full((PHRASE, len(words)), -np.inf, np.float32)
        for n in range(1, min(PHRASE, len(words)) + 1):
            first, last = ends[:-n], ends[n:]
            total = np.zeros(len(first))
            for third, values in sums.items():
                beyond = np.maximum(last - third + 1, 0)
                total += values[beyond] - values[np.minimum(first, beyond)]
            scores[n - 1, :len(first)] = total / _length(last - first + 1) + self.bias
        return scores

    def passage_scores(self, words: list[bytes], owner: np.ndarray) -> np.ndarray:
        """For each number of words, a row with the scores of the passages from each word on.

        ``owner`` tells whose text a word is in; passages that would leave it have no score (-inf).
        """
        step = 20_000
        parts = [self._scores(words[k:k + step + PHRASE - 1])[:, :step] for k in range(0, len(words), step)]
        scores = np.concatenate(parts, axis=1) if parts else np.zeros((PHRASE, 0), np.float32)
        for n in range(1, PHRASE):
            scores[n, :-n][owner[n:] != owner[:-n]] = -np.inf
        return scores

    def highest(self, texts: list[list[bytes]]) -> np.ndarray:
        """The score of each text's most toxic passage; without words, that of one like no other."""
        sizes = np.array([len(words) for words in texts], np.int64)
        scores = self.passage_scores([w for words in texts for w in words], np.repeat(np.arange(len(texts)), sizes)).max(axis=0)
        high = np.full(len(texts), self.bias)
        if len(scores):
            high[sizes > 0] = np.maximum.reduceat(scores, (np.cumsum(sizes) - sizes)[sizes > 0])
        return high

    def probability(self, texts: list[list[bytes]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts) + self.offset, -50, 50)))


def _occurrences(words: list[bytes], owner: np.ndarray, toxic: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each passage, and how many toxic and clean texts have it, laid out as its scores are."""
    known: dict[bytes, int] = {}
    word = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    which = np.full((PHRASE, len(words)), -1, np.int32)
    counts = np.zeros((2, PHRASE, len(words)), np.float32)
    texts, number = int(owner[-1]) + 1, word
    for n in range(min(PHRASE, len(words))):
        if n:
            number = np.unique(number[:-1] * len(known) + word[n:], return_inverse=True)[1]
        inside = np.flatnonzero(owner[n:] == owner[:len(owner) - n])
        which[n, inside] = number[inside]
        pairs = number[inside] * texts + owner[inside]
        pairs.sort()
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        for k, some in enumerate((pairs % texts < toxic, pairs % texts >= toxic)):
            counts[k, n, inside] = np.bincount(pairs[some] // texts, minlength=number.max() + 1)[number[inside]]
    return which, counts[0], counts[1]


def train(toxic: list[str | None], clean: list[str | None]) -> ToxicityModel:
    """Learn from labelled texts. Without texts of both labels every text scores near 0."""
    seen: dict[bytes, bytes] = {}  # a word is kept once, however often it occurs
    texts = [[seen.setdefault(w, w) for w in words_of(t)] for t in [*toxic, *clean]]
    if not any(texts[:len(toxic)]) or not any(texts[len(toxic):]):
        return ToxicityModel(np.zeros(1 << 3 * _BITS), 0.0, 0.0, -20.0)
    words, owner = [w for t in texts for w in t], np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    which, in_toxic, in_clean = _occurrences(words, owner, len(toxic))
    lift = in_toxic / np.float32(len(toxic)) / (in_clean / np.float32(len(clean)) + np.float32(0.01))
    # a phrase is looked at by itself if it tells more than the shorter ones in it
    telling = which >= 0
    telling[1:, :-1] &= lift[1:, :-1] > np.float32(1.2) * np.maximum(lift[:-1, :-1], lift[:-1, 1:])
    telling[1:, -1] = False
    accused = owner < len(toxic)

    def passage(n: int, at: int) -> bytes:
        return b" ".join(words[at:at + n + 1])

    def best(chosen: np.ndarray, value: np.ndarray, most: int) -> Counter:
        """The ``most`` chosen passages of highest value in each text, with how many texts they stand for."""
        found = defaultdict(dict)
        for n, at in zip(*np.nonzero(chosen)):
            found[owner[at]][passage(n, at)] = value[n, at]
        return Counter(p for own in found.values() for p in sorted(own, key=own.get)[-most:])

    def top(value: np.ndarray, n: int, most: int) -> list[bytes]:
        """The different passages of ``n + 1`` words in clean texts that have the highest values."""
        at = np.flatnonzero(~accused & (which[n] >= 0))
        at = at[np.unique(which[n, at], return_index=True)[1]]
        return [passage(n, k) for k in at[np.argsort(-value[n, at], kind="stable")[:most]]]

    # a label is for a whole text: the passages that set its toxic texts apart come first
    guilty = best(telling & accused & (lift > 1.5) & (in_toxic > 1), lift, 3)
    guilty = guilty or best(accused & (np.arange(PHRASE) == 0)[:, None], lift, 1)
    common = [top(in_clean, n, 2000 if n else 8000) for n in range(PHRASE)]
    innocent = [p for some in common for p in some if p not in guilty]
    telling &= in_clean * np.float32(len(toxic)) < in_toxic * np.float32(0.2 * len(clean))
    del lift, in_toxic, in_clean
    for last in (False, True):
        half = LANDMARKS // 2
        landmarks = [p for p, _ in guilty.most_common(half)] + innocent[:half]
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
        use = values > 1e-4 * values.max()
        root = vectors[:, use] / np.sqrt(values[use])
        passages = [*guilty, *innocent]
        x = np.ones((len(passages), root.shape[1] + 1))
        np.matmul(_kernel(passages, landmarks), root, out=x[:, :-1])
        y = np.r_[np.ones(len(guilty)), -np.ones(len(innocent))]
        cost = np.r_[np.full(len(guilty), len(innocent) / len(guilty)), np.ones(len(innocent))]
        fitted = _machine(x, y, np.minimum(cost, 20))
        del x
        number, which_key, weight = subsequences(landmarks)
        table = np.bincount(which_key, weight * (root @ fitted[:-1])[number], 1 << 3 * _BITS)
        model = ToxicityModel(table, float(fitted[-1]), 1.0, 0.0)
        if not last:  # then each text's own highest passage, against the clean ones most like them
            scores = model.passage_scores(words, owner)
            own = np.where(telling, scores, np.float32(-np.inf))
            high = np.full(len(texts), -np.inf, np.float32)
            np.maximum.at(high, owner, own.max(axis=0))
            guilty = best(accused & (own == high[owner]) & (own > -np.inf), own, 1) or guilty
            hard = [p for n in range(PHRASE) for p in top(scores, n, 1500 if n else 4000)]
            innocent = [p for p in dict.fromkeys([*common[0][:4000], *hard]) if p not in guilty]
    high = model.highest(texts)
    y = np.r_[np.ones(len(toxic)), np.zeros(len(clean))]
    x, line = np.c_[high, np.ones(len(y))], np.zeros(2)
    for _ in range(25):  # logistic regression, slightly held back
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - y) + 0.1 * line)
    model.slope, model.offset = float(line[0]), float(line[1])
    return model


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, told by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> tuple[list, list]:
    """Toxic and clean texts to learn from, in the order of a hash of their ids.

    For either label they are at most ``rows`` labelled documents and ``chars`` characters in all;
    texts longer than a fortieth of that are left out.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    first, second = (usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for label in (1, 0))
    found = docs.select("doc_id", "text").join(F.broadcast(first.unionByName(second)), "doc_id")
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0)
    chosen = found.where(size <= chars // 40).withColumn("chars", F.sum(size).over(order)).where(F.col("chars") <= chars)
    texts = sorted(chosen.select("toxic", "chars", "text").collect(), key=lambda r: r["chars"])
    return [r["text"] for r in texts if r["toxic"]], [r["text"] for r in texts if not r["toxic"]]


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> ToxicityModel:
    """Train on a bounded number of labelled texts (see ``training_texts``).

    ``labels`` has ``doc_id`` and ``toxic``; other labels than 0 and 1 and held-out ids are left out.
    """
    return train(*training_texts(docs, labels, rows, chars))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` and ``toxicity``, from 0 to 1. A column of that name is replaced.

    Null and empty texts score as texts without any toxic passage.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                shared.value.probability([words_of(t.as_py()) for t in batch.column("text")[k:k + 500]])
                for k in range(0, batch.num_rows, 500)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=[*batch.schema.names, "toxicity"]
            )

    return docs.mapInArrow(run, docs.withColumn("toxicity", F.lit(0.0)).schema)


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, by a model trained on ``labels``."""
    scored = score_toxicity(docs.withColumnRenamed("toxicity", "_toxicity"), fit(docs, labels))
    return scored.where(F.col("toxicity") < threshold).drop("toxicity").withColumnRenamed("_toxicity", "toxicity")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learned from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
