"""Small made-up tables for the corpus tests, and the test folders' documents."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Names that operators use for themselves: a caller's columns may have them too.
CLASHING = "n_words bigint, passages string, _id string, _found int, copies int, component bigint, bucket int, _hit int"


def table(spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string, source string") -> DataFrame:
    """Rows with extra columns of clashing names."""
    extra = (7, "x", "y", 1, 1, 1, 1, 1)
    return spark.createDataFrame([(*r, *extra) for r in rows], f"{schema}, {CLASHING}").repartition(3)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split())
                    + str(rng.randrange(40)) for _ in range(words))


def odd_texts(seed: int = 5) -> list[tuple[int, str | None, str | None]]:
    """Null, empty, blank, short, long, repeated and overlapping texts."""
    rng = random.Random(seed)
    shared, long = sentence(rng, 30), sentence(rng, 20_000)
    texts = [None, "", " \t\n ", "one", "one", "Two words", "!!! ???", "été 中文 \U0001f600 naïve x\x1cy", long,
             long + " end", shared, shared.upper(), f"{sentence(rng, 20)} {shared}\n{sentence(rng, 15)}",
             f"{shared}\t{sentence(rng, 5)}", shared + " " + shared, "a b c d e f g " * 40]
    base = sentence(rng, 150).split()
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(8)):
            words[rng.randrange(150)] = sentence(rng, 1)
        texts.append(" ".join(words))
    texts += [texts[-1], texts[-2]]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [(i, t, rng.choice([None, "a", "b", "b", "b"])) for i, t in zip(ids, texts)]


def documents(spark: SparkSession, folder: str) -> list[tuple]:
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
