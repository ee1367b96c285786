"""Language identification by mixtures: which languages is a text written in, and in what shares?

Each language is a distribution of letter triples, counted over all training
texts. A document's triples are drawn from a mixture of these distributions;
expectation-maximisation finds the shares. A further language is only believed
in if it raises the likelihood by more than a penalty, so a text in one language
isn't split by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.llm.words import FOLD, flat_map, text_function

UNKNOWN = "und"
_BITS = 15
_ROUNDS = 12


def triples(text: bytes | None) -> np.ndarray:
    """How often each hashed triple of bytes occurs in the folded text."""
    b = np.frombuffer((text or b"").translate(FOLD), np.uint8).astype(np.uint32)
    codes = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(32 - _BITS), minlength=1 << _BITS)


def has_letter(text: bytes | None) -> bool:
    """Whether the text has a letter of any script."""
    if not text:
        return False
    return text.lower() != text.upper() or any(map(str.isalpha, text.decode(errors="replace")))


class LanguageMixture:
    """Log-probabilities of triples by language; one row a triple."""

    def __init__(self, counts: dict[str, np.ndarray], penalty: float = 3.0):
        self.names = sorted(counts)
        table = np.stack([counts[n] + 0.5 for n in self.names], axis=1) if counts else np.ones((1 << _BITS, 0))
        self.chance = table / table.sum(axis=0)
        self.log = np.log(self.chance)
        self.penalty = penalty

    def _fit(self, chance: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the languages and the log-likelihood."""
        share = np.full(chance.shape[1], 1 / chance.shape[1])
        for _ in range(_ROUNDS):
            joint = chance * share
            share = (count / joint.sum(axis=1)) @ joint / count.sum()
        return share, float(count @ np.log(chance @ share))

    def shares(self, text: bytes | None) -> dict[str, float]:
        """The chosen languages with their shares of the text, none if it has no letter."""
        if not self.names or not has_letter(text):
            return {}
        found = triples(text)
        at = np.flatnonzero(found)
        if not len(at):
            return {self.names[0]: 1 / len(self.names)}
        count, chance = found[at].astype(float), self.chance[at]
        # Each further language must pay for the freedom that it adds.
        price = self.penalty * np.log1p(count.sum())
        alone = count @ self.log[at]
        chosen, share = [int(alone.argmax())], np.ones(1)
        best = float(alone.max())
        if len(self.names) > 1:
            every, likely = self._fit(chance, count)
            if likely - best > price:
                for k in np.argsort(-every):
                    if k not in chosen:
                        more, likely = self._fit(chance[:, [*chosen, k]], count)
                        if likely - best > price:
                            chosen, share, best = [*chosen, int(k)], more, likely
        return {self.names[k]: float(s) for k, s in zip(chosen, share)}


def train(texts: DataFrame) -> LanguageMixture:
    """Count the triples of all ``texts`` (text, lang) by language.

    Rows without a language are ignored. What reaches the driver is one number
    for each language and triple, however many texts there are.
    """
    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        sums: dict[str, np.ndarray] = {}
        for text, lang in rows:
            sums[lang] = sums.get(lang, 0) + triples(text)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield lang, at.tolist(), total[at].tolist()

    partial = flat_map(texts.where("lang is not null").select(F.col("text").cast("binary"), "lang"), count,
                       "lang string, triple array<int>, n array<bigint>", 16)
    pairs = partial.select("lang", F.explode(F.arrays_zip("triple", "n")).alias("p"))
    totals = pairs.groupBy("lang", "p.triple").agg(F.sum("p.n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for lang, triple, n in totals.toLocalIterator():
        counts.setdefault(lang, np.zeros(1 << _BITS))[triple] = n
    return LanguageMixture(counts)


def language_shares(text: Column | str, model: LanguageMixture) -> Column:
    """The languages of a text and their shares, as a map; empty for null and for texts without a letter."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    return text_function(lambda t: list(shared.value.shares(t).items()), "map<string,double>")(text)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document, learnt from two thirds of the documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_shares("text", model).alias("s"))
    main = F.array_max(F.transform(F.map_entries("s"), lambda e: F.struct(e["value"], e["key"])))
    return found.select("doc_id", "held_out", F.coalesce(main["key"], F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce(main["value"], F.lit(0.0)).alias("score"))
