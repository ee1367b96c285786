"""Substring deduplication: remove passages that an earlier document already has.

A passage counts from ``window`` words on. Each window of that many words is
compared by a hash of its words, over all documents, and removed where a
document with a smaller id has it too.

Most windows occur once, so most never leave their task. Each window is named
after its anchor, the word group in it with the smallest hash. Equal windows
have equal anchors, and neighbouring windows share theirs, so the anchors are a
quarter of the windows. Anchors that several documents have are marked in a
bitmap of fixed size; only windows whose anchor is marked are then compared. A
mark shared by chance costs a comparison, never a wrong result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.llm.words import flat_map, plain_words, text_function, window_hashes, word_hashes

WINDOW = 13
# Size of the broadcast bitmap: 2 ** 28 bits are 32 MB, for any number of documents.
BITMAP_BITS = 28
_BUCKET = 32_768  # bits of one bitmap_construct_agg value


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window: the smallest hash of its groups of ``window // 2`` words."""
    size = max(1, window // 2)
    groups = window_hashes(hashes, size)
    count = max(0, len(hashes) - window + 1)
    smallest = groups[:count].copy()
    for j in range(1, window - size + 1):
        np.minimum(smallest, groups[j:j + count], out=smallest)
    return smallest


def shared_anchors(documents: DataFrame, window: int = WINDOW, bits: int = BITMAP_BITS) -> np.ndarray:
    """Bitmap of the anchors that more than one row of ``documents`` has, as bytes."""
    distinct = text_function(
        lambda text: np.unique(_anchors(word_hashes(plain_words(text)), window)).view(np.int64), "array<bigint>")
    shared = (documents.select(F.explode(distinct("text")).alias("anchor"))
              .groupBy("anchor").count().where("count > 1")
              .select(F.shiftrightunsigned("anchor", 64 - bits).alias("bit")))
    buckets = (shared.select(F.expr(f"bit div {_BUCKET}").alias("bucket"), (F.col("bit") % _BUCKET).alias("place"))
               .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")))
    bitmap = np.zeros((max(1, 2**bits // _BUCKET), _BUCKET // 8), np.uint8)
    for bucket, marked in buckets.toLocalIterator():
        bitmap[bucket] = np.frombuffer(marked, np.uint8)
    return bitmap.reshape(-1)


def repeated_windows(documents: DataFrame, window: int = WINDOW, bits: int = BITMAP_BITS) -> DataFrame:
    """doc_id and starts, the first words (from 0) of its windows that a document with a smaller id has."""
    marked = documents.sparkSession.sparkContext.broadcast(shared_anchors(documents, window, bits))

    def candidates(rows):
        for doc_id, text in rows:
            hashes = word_hashes(plain_words(text))
            bit = _anchors(hashes, window) >> np.uint64(64 - bits)
            at = np.flatnonzero(marked.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            if len(at):
                yield doc_id, window_hashes(hashes, window)[at].view(np.int64), at.astype(np.int32)

    found = flat_map(documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary")), candidates,
                     "doc_id bigint, hash array<bigint>, start array<int>", 256)
    windows = (found.select("doc_id", F.explode(F.arrays_zip("hash", "start")).alias("w"))
               .select("doc_id", "w.hash", "w.start"))
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"))
    return (windows.join(first, "hash").where("first < doc_id")
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def _without(words: list[bytes], starts: np.ndarray | None, window: int) -> list[bytes]:
    """The words that no window from ``starts`` covers."""
    if starts is None:
        return words
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return [word for word, depth in zip(words, np.cumsum(edge)) if not depth]


def remove_repeats(documents: DataFrame, window: int = WINDOW, bits: int = BITMAP_BITS) -> DataFrame:
    """doc_id, n_words, n_removed and kept, the remaining words joined by one blank.

    Words are runs of characters other than ASCII white space. Windows are
    judged on the texts as given, so a passage's first document keeps it. A
    null text has no words. Rows without a doc_id keep all their words and
    take none from others. Rows that share a doc_id must be equal; neither
    takes words from the other.
    """
    starts = repeated_windows(documents, window, bits).withColumnRenamed("doc_id", "_id")

    def cut(text: bytes | None, starts: np.ndarray | None) -> dict:
        words = plain_words(text)
        kept = _without(words, starts, window)
        return {"n_words": len(words), "n_removed": len(words) - len(kept),
                "kept": b" ".join(kept).decode(errors="replace")}

    kind = "struct<n_words:bigint,n_removed:bigint,kept:string>"
    rows = documents.select("doc_id", "text").join(starts, F.col("doc_id") == F.col("_id"), "left")
    return rows.select("doc_id", text_function(cut, kind)("text", "starts").alias("r")).select("doc_id", "r.*")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many repeat earlier documents, and a digest of the others."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
