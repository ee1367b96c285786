"""Mix sources to target weights: how often does the mix take each document?

Every source gets a target number of words. Within a source each document
should be taken equally often, say 1.3 times: once for sure, and once more with
chance 0.3. Pivotal rounding makes these choices dependent: two documents
compare their fractions, one passes words to the other by a random draw, until
one of them is whole. The words stay the same at each step, so a source ends
close to its target and not just close on average.

Documents compare within buckets of similar size; what is left of each bucket
meets in a tree of two further levels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salegrain.functions.frames import checked_broadcast, materialize
from salegrain.llm.words import mixed

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
# Documents of one source that are compared in one task.
BUCKET_ROWS = 50_000
_TINY = 1e-9
# Groups of so few documents leave all choices to the last step, where they can be matched with the source's others.
_LEFT_OPEN = 8
# Precision of the last choice of a source: so many steps for all words that are still open.
_SUM_STEPS = 200_000


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """source, documents, source_size and target, one row a source, from ``sizes`` (source, size).

    The sources, by name with null last, take the weights in turn. Targets
    share ``share`` times all words by weight, but no source gives more than
    ``max_copies`` times its words; the others share what it can't give.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    sources = materialize(sources.withColumn("weight", weight), "sources")
    most = max_copies * F.col("source_size")
    total, free = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    total, level, before = share * (total or 0), 0.0, None
    capped = 0.0
    # Words per unit of weight; it rises as full sources drop out, and each pass fills one at least.
    while free and level != before:
        before, level = level, (total - capped) / free
        full = level * F.col("weight") > most
        capped, free = sources.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0)),
                                   F.sum(F.when(~full, F.col("weight")))).first()
    return sources.select("source", "documents", "source_size",
                          F.least(level * F.col("weight"), most.cast("double")).alias("target"))


def _closest_sum(words: np.ndarray, goal: float) -> np.ndarray:
    """1.0 for the numbers whose sum comes closest to ``goal``, 0.0 for the others."""
    unit = max(1.0, float(words.sum()) / _SUM_STEPS)
    sizes, wanted = [int(round(w / unit)) for w in words], int(round(goal / unit))
    # Bit n of each entry: some of the numbers so far add up to n.
    reached = [1]
    for size in sizes:
        reached.append(reached[-1] | reached[-1] << size)
    below = (reached[-1] & ((2 << wanted) - 1)).bit_length() - 1
    above = reached[-1] >> wanted
    above = wanted + (above & -above).bit_length() - 1 if above else math.inf
    total = below if wanted - below <= above - wanted else above
    chosen = np.zeros(len(sizes))
    for i in reversed(range(len(sizes))):
        if not reached[i] >> total & 1:
            chosen[i] = 1.0
            total -= sizes[i]
    return chosen


def settle(part: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Round the fractions ``part`` of one group to 0 or 1, all but a few of them.

    What documents pass each other is measured in words, so that the group's
    words stay the same. The order is by size, so that documents of similar size
    compare. Rows that share doc_id (or have none) and size share a decision.
    Of the ``last`` fractions of a source, those become 1 that together come
    closest to what all of them stand for.
    """
    part = part.assign(_id=part["doc_id"].fillna(-1).astype(np.int64))
    part = part.sort_values(["size", "_id"], kind="stable", ignore_index=True)
    first = ~part.duplicated(["size", "_id"]).to_numpy()
    at = np.flatnonzero(first)
    times = np.diff(at, append=len(part))
    words = (part["size"].to_numpy()[at] * times).astype(float)
    draw = mixed(mixed(part["_id"].to_numpy()[at].astype(np.uint64), seed + 1), 77) / 2.0**64
    value = part["part"].to_numpy()[at].copy()
    unsettled = [i for i in range(len(value)) if _TINY < value[i] < 1 - _TINY]
    if last:
        unsettled.sort(key=lambda i: draw[i])
        chosen = _closest_sum(words[unsettled], float(value[unsettled] @ words[unsettled]))
        value[unsettled] = chosen
    elif len(unsettled) > _LEFT_OPEN:
        held = -1
        for i in unsettled:
            if held < 0:
                held = i
                continue
            # Words that can move to the held document, and from it.
            gain = min((1 - value[held]) * words[held], value[i] * words[i])
            loss = min(value[held] * words[held], (1 - value[i]) * words[i])
            moved = gain if draw[i] * (gain + loss) < loss else -loss
            value[held] += moved / words[held]
            value[i] -= moved / words[i]
            for j in (held, i):
                if not _TINY < value[j] < 1 - _TINY:
                    value[j] = round(value[j])
            held = next((j for j in (i, held) if 0 < value[j] < 1), -1)
    return part.drop(columns="_id").assign(part=np.repeat(value, times))


def _settler(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda group: settle(group, seed, last)


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target and copies, one row a document.

    ``documents`` has doc_id (integer), text and source. copies is how often
    the mix takes the document, from 0 to ``max_copies``. Documents without a
    source form a source of their own; those without words are never taken.
    Repeated rows get the same number of copies. The choice depends on the
    seed, the ids and the sizes alone, so it can be repeated.
    """
    sizes = materialize(documents.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, max_copies)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .drop("_source")
              .withColumn("whole", F.floor(rate + _TINY))
              .withColumn("part", F.when(F.col("size") > 0, F.greatest(F.lit(0.0), rate - F.col("whole"))).otherwise(0.0))
              .withColumn("band", F.floor(2 * F.log2(F.col("size") + 1)))
              .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / BUCKET_ROWS))))
    schema = joined.schema
    done, open_ = [], joined
    levels = (["source", "band", "bucket"], ["source", "band"], ["source"])
    for level, keys in enumerate(levels):
        step = _settler(seed * len(levels) + level, last=level == len(levels) - 1)
        settled = materialize(open_.groupBy(*keys).applyInPandas(step, schema), "mix")
        undecided = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(settled.where(~undecided))
        open_ = settled.where(undecided)
    rows = done[0].unionByName(done[1]).unionByName(done[2])
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("part").cast("bigint")).otherwise(0)
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_corpus(documents: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, each with its number of ``copies``.

    A column of that name is replaced; all others stay as they are, whatever
    their names. Each row comes once: rows that share id, source and size get the
    same number of copies, and rows without an id are told apart by the others.
    """
    keys = ["doc_id", "source", "size"]
    taken = mix(documents, **options).where("copies > 0").select(*keys, "copies").distinct()
    # Ids and numbers are small beside the texts, which stay where they are unless the mix takes very many.
    taken = checked_broadcast(taken)
    rows = documents.drop("copies")
    same = (rows["doc_id"].eqNullSafe(taken["doc_id"]) & rows["source"].eqNullSafe(taken["source"])
            & (word_count(rows["text"]) == taken["size"]))
    return rows.join(taken, same).select(*[rows[c] for c in rows.columns], taken["copies"])


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 150 % mix of all sources takes from each document."""
    chosen = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return chosen.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
