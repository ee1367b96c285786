"""Toxicity: a linear classifier on character n-grams, scaled by naive Bayes ratios.

A text is the set of its character n-grams and of its words' beginnings. Insults
are inflected and compounded, so a text often has several words of one stem and
none of them twice; how many it has, up to three, counts too. Each n-gram counts by
the logarithm of how much more often toxic texts have it than others; a logistic
regression on these values learns how far to trust each of them.

The model is fitted on a bounded number of labelled texts (``max_texts``),
chosen by a hash of the id. Scoring reads every text in full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.llm.words import FOLD, LOWER, text_function

MAX_TEXTS = 6000
# Longer texts (in characters) are scored, but not learnt from.
MAX_TRAINING_LENGTH = 50_000
SIZES = (4, 5, 6)
# Lengths of word beginnings, in bytes.
STEMS = range(4, 13)
_BITS = 18
# N-grams come first, then word beginnings.
_IDS = 2 << _BITS
# These, the decay and the lean had the fewest errors in cross-validation.
_FEATURES = 4000
_ROUNDS = 500
# Added to the fitted bias at most: where toxic texts are few, their scores come out too low.
_LEAN = 1.0


def _hashed(code: np.ndarray) -> np.ndarray:
    return (code * np.uint32(2654435761)) >> np.uint32(32 - _BITS)


def stems(text: bytes | None) -> np.ndarray:
    """The distinct hashed words and word beginnings of a text, again for those seen twice and three times."""
    b = np.frombuffer(b" " + (text or b"").translate(FOLD) + b" ", np.uint8)
    inside = b != 32
    at = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    code, found = np.full(len(at), 77, np.uint32), []
    for size in range(1, STEMS.stop):
        code = code * np.uint32(0x01000193) + b[at]
        if size in STEMS:
            found.append(code)
        at = at + 1
        more = inside[at]
        found.append(code[~more] * np.uint32(31) + np.uint32(5))
        at, code = at[more], code[more]
    ids, count = np.unique(np.concatenate(found), return_counts=True)
    repeated = [ids[count >= n] * np.uint32(31) + np.uint32(7919 * n) for n in (2, 3)]
    return np.unique(_hashed(np.concatenate([ids, *repeated])))


def grams(text: bytes | None) -> np.ndarray:
    """The distinct hashed n-grams of a text, in lower case."""
    b = np.frombuffer(b" " + (text or b"").translate(LOWER) + b" ", np.uint8).astype(np.uint32)
    found = []
    for size in SIZES:
        count = max(0, len(b) - size + 1)
        code = np.full(count, size, np.uint32)
        for j in range(size):
            code = code * np.uint32(0x01000193) + b[j:j + count]
        found.append(_hashed(code))
    ids = np.concatenate(found)
    order = np.arange(len(ids), dtype=np.int32)
    last = np.empty(1 << _BITS, np.int32)
    last[ids] = order
    return ids[last[ids] == order]


def features(text: bytes | None) -> np.ndarray:
    """Everything that the classifier knows about a text: n-grams and word beginnings."""
    return np.concatenate([grams(text), stems(text) + np.uint32(1 << _BITS)])


class ToxicityModel:
    """Weight of each feature; a text's score is the logistic of their sum."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: bytes | None) -> float:
        margin = self.bias + float(self.weights[features(text)].sum())
        return 1 / (1 + np.exp(-min(50.0, max(-50.0, margin))))


def fit(texts: list[bytes], labels: list[int], decay: float = 0.001) -> ToxicityModel:
    """Fit the classifier on labelled texts (1: toxic)."""
    y = np.array(labels, float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(_IDS), 4.0 * (2 * y[0] - 1) if len(y) else -4.0)
    toxic, clean = np.zeros(_IDS), np.zeros(_IDS)
    for text, label in zip(texts, labels):
        (toxic if label else clean)[features(text)] += 1
    ratio = np.log((toxic + 1) / (y.sum() + 2)) - np.log((clean + 1) / (len(y) - y.sum() + 2))
    # Features that tell the most: far from even, and not by a few texts' chance.
    telling = np.abs(ratio) * np.sqrt(toxic + clean)
    telling[toxic + clean < 5] = 0
    chosen = np.zeros(_IDS, bool)
    chosen[np.argsort(-telling, kind="stable")[:_FEATURES]] = True
    chosen &= telling > 0
    # Features are made again rather than kept: only the chosen ones of all texts fit in little memory.
    number = np.cumsum(chosen, dtype=np.int32) - 1
    sets = [number[found[chosen[found]]] for found in map(features, texts)]
    row = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    column = np.concatenate(sets)

    ratio = ratio[chosen]
    value = ratio[column]
    size = np.maximum(1.0, np.sqrt(np.bincount(row, value**2, len(y)).mean()))
    weight, speed, bias = np.zeros(len(ratio)), np.zeros(len(ratio)), float(np.log(y.mean() / (1 - y.mean())))
    for _ in range(_ROUNDS):
        margin = np.clip(bias + np.bincount(row, weight[column] * value, len(y)), -50, 50)
        error = 1 / (1 + np.exp(-margin)) - y
        slope = np.bincount(column, error[row] * value, len(ratio)) / len(y) + decay * weight
        speed = 0.9 * speed - slope * 2 / size**2
        weight += speed
        bias -= error.mean()
    weights = np.zeros(_IDS)
    weights[chosen] = weight * ratio
    # A text without any telling feature stays on the side where the fit has put it.
    return ToxicityModel(weights, bias + min(_LEAN, max(0.0, -bias / 2)))


def train(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS,
          max_length: int = MAX_TRAINING_LENGTH) -> ToxicityModel:
    """Fit on the texts of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    At most ``max_texts`` labelled ids are used, those with the smallest hash,
    and of these only texts of up to ``max_length`` characters; longer ones are
    scored like all others. Null labels are ignored. Without both labels the
    model scores all alike, and without any it takes all texts for clean.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_texts))
    rows = (documents.where(F.length("text") <= max_length).select("doc_id", F.col("text").cast("binary"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect())
    # Copies of one text would count as if many authors had agreed on it.
    once = {r["text"]: int(r["toxic"] > 0) for r in sorted(rows, key=lambda r: (r["doc_id"], r["toxic"]))}
    return fit(list(once), list(once.values()))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic. Null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    return text_function(lambda t: shared.value.score(t), "double")(text)


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, unchanged.

    Null and empty texts score like any text without a telling feature. If no
    document has a label, all stay.
    """
    return documents.where(toxicity("text", train(documents, labels)) < threshold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each document, learnt from four fifths of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
