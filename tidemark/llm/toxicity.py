"""Toxicity scores from averaged subword vectors and a linear softmax.

Every word is a bag of its character n-grams, so a misspelt or unseen word
shares most of its vector with the words it resembles.  A document is the
average of its words.  Vectors and softmax are learnt together in numpy from
a bounded sample of labelled rows; scoring then covers every row, whole texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS, DIMENSIONS = 1 << 16, 4
SHORTEST, LONGEST = 3, 5
#: A word is cut into n-grams from this many places at a time, which bounds the set of them in memory.
GRAM_STARTS = 1 << 16
#: At most this many labelled rows of each class are learnt from.
ROWS_PER_CLASS = 4000
STEPS, BATCH, STEP, DECAY = 1000, 64, 0.05, 1e-6
#: The word cache is emptied when it holds this many words; it only saves time.
CACHED_WORDS = 500_000


def words(text: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    stripped = (w.strip(string.punctuation) for w in (text or "").lower().split())
    return [w for w in stripped if w]


def subwords(word: str) -> np.ndarray:
    """Buckets of a word and of all its character n-grams, with < and > at its ends.

    An n-gram counts once, or once for every ``GRAM_STARTS`` characters of a longer word.
    """
    whole, found = f"<{word}>", []
    for at in range(0, len(whole), GRAM_STARTS):
        grams = {whole[i:i + n] for n in range(SHORTEST, LONGEST + 1) for i in range(at, min(at + GRAM_STARTS, len(whole) - n + 1))}
        parts = [*[whole] * (at == 0), *sorted(grams - {whole})]
        found.append(np.array([crc32(g.encode("utf-8", "replace")) % BUCKETS for g in parts], np.int32))
    return np.concatenate(found)


def _log_odds(share: float) -> float:
    return float(np.log((share + 1e-6) / (1 - share + 1e-6)))


@dataclass(frozen=True)
class Model:
    """What is left of the vectors and the softmax once multiplied: one weight for each bucket, and a bias.

    ``share`` is that of label 1 among the labelled rows.
    """

    weights: np.ndarray
    bias: float
    share: float

    def scores(self, texts: Sequence[str | None], known: dict[str, float]) -> np.ndarray:
        """The probability of label 1 for each text; for one without words, the share of that label.

        ``known`` keeps the weights of words between calls.
        """
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            found = words(text)
            for w in set(found).difference(known):
                known[w] = float(self.weights[subwords(w)].mean())
            out[i] = sum(map(known.__getitem__, found)) / len(found) + self.bias if found else _log_odds(self.share)
            if len(known) > CACHED_WORDS:
                known.clear()
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


class _Bags:
    """Texts as bags of buckets: the part of a document's average that each bucket makes."""

    def __init__(self, texts: Sequence[str | None]):
        known: dict[str, np.ndarray] = {}
        found = [self._bag(words(t), known) for t in texts]
        self.ends = np.cumsum([len(x) for x, _ in found])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.buckets, self.shares = (np.concatenate(x) for x in zip(*found, strict=True))

    @staticmethod
    def _bag(found: list[str], known: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        for w in set(found).difference(known):
            known[w] = subwords(w)
        cut = [known[w] for w in found] or [np.empty(0, np.int32)]
        sizes = np.array([len(x) for x in cut])
        buckets, place = np.unique(np.concatenate(cut), return_inverse=True)
        share = np.bincount(place, np.repeat(1 / np.maximum(sizes, 1), sizes) / len(cut), len(buckets))
        return buckets.astype(np.int32), share.astype(np.float32)

    def batch(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in the batch, bucket and share for every bucket of the given texts."""
        spans = [slice(self.starts[r], self.ends[r]) for r in rows]
        place = np.repeat(np.arange(len(rows)), [x.stop - x.start for x in spans])
        return place, np.concatenate([self.buckets[x] for x in spans]), np.concatenate([self.shares[x] for x in spans])


def fit(texts: Sequence[str | None], toxic: Sequence[int], toxic_share: float, seed: int = 0) -> Model:
    """Learn subword vectors and the softmax over them together, by Adam on the log loss.

    ``toxic_share`` is the share of label 1 among all labelled rows; the given
    ones are weighed to it, so scores are probabilities whatever the sample's mix.
    """
    y = np.array(toxic, np.int64)
    prior = _log_odds(toxic_share)
    if len(set(toxic)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), prior, toxic_share)
    weigh = np.where(y == 1, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean()))
    bags, rng = _Bags(texts), np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (DIMENSIONS, BUCKETS))
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.array([0.0, prior])
    params = [vectors, softmax, bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(-(-STEPS * BATCH // len(y))):
        order = rng.permutation(len(y))
        for rows in np.array_split(order, -(-len(order) // BATCH)):
            place, bucket, share = bags.batch(rows)
            average = np.stack([np.bincount(place, share * v[bucket], len(rows)) for v in vectors], 1)
            logits = average @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(rows)), y[rows]] -= 1
            wrong = chance * weigh[rows, None] / len(rows)
            back = (wrong @ softmax.T).T
            grads = [np.stack([np.bincount(bucket, share * b[place], BUCKETS) for b in back]) + DECAY * vectors,
                     average.T @ wrong, wrong.sum(0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= STEP * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Model(((softmax[:, 1] - softmax[:, 0]) @ vectors).astype(np.float32), float(bias[1] - bias[0]), toxic_share)


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          rows_per_class: int = ROWS_PER_CLASS) -> Model:
    """A model from the labelled documents: all of a class, or ``rows_per_class`` picked by a hash of their ids.

    Rows without an id or label don't count.  With one class only, or none,
    every score is that class's share.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    picked = None
    for label in (0, 1):
        part = known.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class)
        picked = part if picked is None else picked.union(part)
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = texts.join(F.broadcast(picked), "_id").orderBy(F.xxhash64("_id"), "_id", "_text").limit(2 * rows_per_class)
    found = rows.select("_text", "_label").toArrow()
    total = sum(counts.values())
    return fit(found["_text"].to_pylist(), found["_label"].to_pylist(), counts.get(1, 0) / total if total else 0.5)


def score(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``score``, the probability that a text is toxic, for every row; a null text counts as empty."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1).to_pylist(), known))], names=["doc_id", "score"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col), F.col(text_col)).mapInArrow(apply, f"doc_id {kind}, score double")
