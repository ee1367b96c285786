"""Removal of long strings of bytes that already occur earlier in a corpus, found by suffix order.

Sorting the suffixes of a whole corpus would take many times its size, and most
of its text occurs once. So only strings that may repeat are sorted, in groups
that never need each other:

1. Each window of ``window`` bytes is named after its anchor, the group of bytes
   in it with the smallest hash. Equal windows have equal anchors. Neighbouring
   windows mostly share theirs and form a run, so a text has one run for some 20
   bytes. Anchors that occur once are ruled out by a bitmap of fixed size.
2. Equal runs, as copied passages consist of, are merged by digest: in all
   documents but the first, they go.
3. Different runs with the same anchor may still share some windows, mostly
   where copied passages end. The suffixes of their first documents' texts are
   sorted by their first ``window`` bytes; equal ones lie side by side then. An
   anchor with very many different runs has its windows compared by hash
   instead, which needs no common task.

Repeats within one document are found on the way through its text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.functions.frames import materialize
from salegrain.llm.words import flat_map, mixed, text_function

WINDOW = 100
# Size of the broadcast bitmap: 2 ** 28 bits are 32 MB, for any number of documents.
BITMAP_BITS = 28
# Bits by which anchors are counted for the bitmap. Random bits don't compress, so the others aren't shuffled.
# Two anchors that differ only in those count as one that repeats: their runs are then compared like any others.
NAME_BITS = 40
# Different runs of one anchor that are sorted in one task.
GROUP_RUNS = 20_000
# Bytes whose suffixes are sorted at a time, and bytes of a text that are read at a time.
SORT_BYTES = 1 << 18
PIECE_BYTES = 1 << 20
# Neighbouring runs are stored as one text up to about so many bytes.
PASSAGE_BYTES = 2048
_PLACE = np.uint64(2 * PIECE_BYTES - 1)
_BUCKET = 32_768  # bits of one bitmap_construct_agg value
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _group_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` bytes (a power of two), made from hashes of half their length."""
    hashes, length = _BYTES[text], 1
    while length < size:
        joined = hashes[:-length] * np.uint64(pow(_FACTOR, length, 2**64))
        joined += hashes[length:]
        hashes, length = joined, 2 * length
    return mixed(hashes)


def _window_hashes(text: bytes, window: int) -> np.ndarray:
    """A 64-bit hash of every window."""
    return np.fromiter((xxhash.xxh3_64_intdigest(text[i:i + window]) for i in range(len(text) - window + 1)), np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _runs(text: bytes | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: their first windows, numbers of windows, and anchors."""
    # The largest power of two up to two thirds of a window: shorter groups meet by chance more often.
    group = 1 << max(0, (2 * window // 3).bit_length() - 1)
    firsts, counts, anchors = [], [], []
    for start in range(0, len(text or b"") - window + 1, PIECE_BYTES):
        piece = np.frombuffer(text, np.uint8, min(PIECE_BYTES + window - 1, len(text) - start), start)
        groups = _group_hashes(piece, group)
        # The place in the lowest bits: of equal groups the first counts, and the next begins another run.
        least = _sliding_minimum(groups & ~_PLACE | np.arange(len(groups), dtype=np.uint64), window - group + 1)
        first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        firsts.append(first + start)
        counts.append(np.diff(first, append=len(least)))
        anchors.append(mixed(groups[least[first] & _PLACE], 1))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *firsts]), np.concatenate([none, *counts]), np.concatenate([none.view(np.uint64), *anchors])


def _anchor_names(anchors: np.ndarray) -> np.ndarray:
    """The first ``NAME_BITS`` bits of a text's anchors, twice where several anchors share them."""
    names, times = np.unique(anchors >> np.uint64(64 - NAME_BITS), return_counts=True)
    return np.repeat(names, np.minimum(times, 2)).view(np.int64)


def shared_anchors(documents: DataFrame, window: int = WINDOW, bits: int = BITMAP_BITS) -> np.ndarray:
    """Bitmap of the anchors with windows in more than one place, as bytes."""
    def anchors(text: bytes | None) -> np.ndarray:
        return _anchor_names(_runs(text, window)[2])

    shared = (documents.select(F.explode(text_function(anchors, "array<bigint>")("text")).alias("anchor"))
              .groupBy("anchor").count().where("count > 1")
              .select(F.shiftrightunsigned("anchor", NAME_BITS - bits).alias("bit")))
    buckets = (shared.select(F.expr(f"bit div {_BUCKET}").alias("bucket"), (F.col("bit") % _BUCKET).alias("place"))
               .groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")))
    bitmap = np.zeros((max(1, 2**bits // _BUCKET), _BUCKET // 8), np.uint8)
    for bucket, marked in buckets.toLocalIterator():
        bitmap[bucket] = np.frombuffer(marked, np.uint8)
    return bitmap.reshape(-1)


def _spans(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """Rising numbers as (first, count) of their stretches."""
    if len(places):
        cuts = np.flatnonzero(np.diff(places) != 1) + 1
        firsts = np.append(places[0], places[cuts])
        counts = np.diff(np.concatenate([[0], cuts, [len(places)]]))
        yield from zip(firsts.tolist(), counts.tolist())


def _own_repeats(text: bytes, runs: list[tuple[int, int, int]], window: int) -> np.ndarray:
    """Windows of a text that start earlier in it, too. ``runs`` has (first, count, anchor)."""
    times = Counter(anchor for _, _, anchor in runs)
    again = [(first, count) for first, count, anchor in runs if times[anchor] > 1]
    if not again:
        return np.zeros(0, np.int64)
    places = np.concatenate([np.arange(first, first + count) for first, count in again])
    hashes = [_window_hashes(text[first:first + count + window - 1], window) for first, count in again]
    _, earliest = np.unique(np.concatenate(hashes), return_index=True)
    return np.delete(places, earliest)


def _equal_windows(runs: list[tuple[int, int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """doc_id, first and count of the windows that a run of a smaller doc_id has, too.

    ``runs`` has (doc_id, first, text). All suffixes of the texts are ranked by
    their first 4, 8, 16, ... and in the end ``window`` bytes.
    """
    text = np.frombuffer(b"".join(t for _, _, t in runs), np.uint8).astype(np.int64)
    lengths = np.array([len(t) for _, _, t in runs])
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(runs)), lengths)
    place = np.arange(len(text))
    # Only windows within a run count. Suffixes that reach beyond get ranks, too, but these aren't used.
    whole = np.flatnonzero(place + window <= ends[owner])
    rank, size = text, 1
    while size < min(4, window // 2):
        rank = rank << 8 * size | np.append(rank[size:], np.zeros(size, np.int64))
        size *= 2
    while size < window:
        step = min(size, window - size)
        following = np.zeros_like(rank)
        following[:-step] = rank[step:]
        order = np.argsort(key := rank * (rank.max() + 1) + following)
        fresh = np.append(False, np.diff(key[order]) != 0)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(fresh)
        size += step
    docs = np.array([d for d, _, _ in runs])
    doc, same = docs[owner[whole]], rank[whole]
    earliest = np.full(len(text), np.iinfo(np.int64).max)
    np.minimum.at(earliest, same, doc)
    later = whole[earliest[same] < doc]
    starts = ends - lengths
    for run, at in groupby(later.tolist(), key=lambda i: owner[i]):
        offsets = np.array(list(at)) - starts[run]
        for first, count in _spans(offsets):
            yield int(docs[run]), runs[run][1] + first, count


def repeated_windows(documents: DataFrame, window: int = WINDOW, bits: int = BITMAP_BITS,
                     group_runs: int = GROUP_RUNS) -> DataFrame:
    """doc_id, first and count: stretches of windows of ``window`` bytes that start earlier in the corpus, too."""
    marked = documents.sparkSession.sparkContext.broadcast(shared_anchors(documents, window, bits))

    def shared_runs(rows):
        for doc_id, text in rows:
            firsts, counts, anchors = _runs(text, window)
            bit = anchors >> np.uint64(64 - bits)
            known = np.flatnonzero(marked.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            found = list(zip(firsts[known].tolist(), counts[known].tolist(), anchors[known].view(np.int64).tolist()))
            for first, count in _spans(_own_repeats(text, found, window)):
                yield doc_id, first, count, None, None, None, None
            passage, end = 0, -1
            for k, (first, count, anchor) in enumerate(found):
                if first != end or first - passage >= PASSAGE_BYTES:
                    passage = first
                end = first + count
                part = text[first:end + window - 1]
                yield doc_id, first, count, anchor, xxhash.xxh3_64_intdigest(part) - 2**63, passage, None
                if k + 1 == len(found) or found[k + 1][0] != end or end - passage >= PASSAGE_BYTES:
                    yield doc_id, None, None, None, None, passage, text[passage:end + window - 1]

    found = materialize(flat_map(documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary")),
                                 shared_runs, "doc_id bigint, first int, count int, anchor bigint, digest bigint, "
                                              "passage int, text binary"), "shared-runs")
    own = found.where("first is not null and anchor is null").select("doc_id", "first", "count")
    runs = found.where("anchor is not null").drop("text")
    passages = found.where("text is not null").select("doc_id", "passage", "text")
    kinds = materialize(runs.groupBy("anchor", "digest").agg(F.min("doc_id").alias("earliest")), "distinct-runs")
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    kinds = kinds.join(several, "anchor", "left")
    runs = materialize(runs.join(kinds, ["anchor", "digest"]).where("earliest < doc_id or kinds > 1")
                       .select("doc_id", "first", "count", "anchor", "passage", "kinds",
                               (F.col("earliest") < F.col("doc_id")).alias("copied")), "runs")
    copied = runs.where("copied").select("doc_id", "first", "count")
    part = F.expr(f"substring(text, first - passage + 1, count + {window - 1})")
    partly = (runs.where("not copied").join(passages, ["doc_id", "passage"])
              .select("anchor", "kinds", "doc_id", "first", part.alias("text")))
    partly = materialize(partly, "open-runs")

    def sort_groups(rows):
        block, size = [], 0
        for _, group in groupby(rows, key=lambda row: row[0]):
            if size >= SORT_BYTES:
                yield from _equal_windows(block, window)
                block, size = [], 0
            for _, doc_id, first, text in group:
                block.append((doc_id, first, text))
                size += len(text)
        if block:
            yield from _equal_windows(block, window)

    small = (partly.where(F.col("kinds") <= group_runs).select("anchor", "doc_id", "first", "text")
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first"))
    sorted_ = flat_map(small, sort_groups, "doc_id bigint, first int, count int")

    def single(rows):
        for doc_id, first, text in rows:
            yield doc_id, first, _window_hashes(text, window).view(np.int64)

    large = flat_map(partly.where(F.col("kinds") > group_runs).select("doc_id", "first", "text"), single,
                     "doc_id bigint, first int, hashes array<bigint>")
    windows = large.select("doc_id", "first", F.posexplode("hashes").alias("offset", "hash"))
    hashed = (windows.join(windows.groupBy("hash").agg(F.min("doc_id").alias("earliest")), "hash")
              .where("earliest < doc_id")
              .select("doc_id", (F.col("first") + F.col("offset")).alias("first"), F.lit(1).alias("count")))
    return own.unionByName(copied).unionByName(sorted_).unionByName(hashed)


def remove_long_matches(documents: DataFrame, window: int = WINDOW, **options) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary), one row for each of ``documents`` (doc_id, text).

    A byte goes if it lies in a string of ``window`` bytes that also starts
    earlier, in a document with a smaller id or further ahead in its own.
    Strings are compared on the texts as given, so the first place keeps them.
    A null text is empty. Documents without an id keep all their bytes and take
    none from others. Rows that share an id must be equal; neither takes bytes
    from the other.
    """
    spans = (repeated_windows(documents, window, **options)
             .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("first").alias("firsts"),
                                                        F.collect_list("count").alias("counts")))

    def cut(text: bytes | None, firsts: np.ndarray | None, counts: np.ndarray | None) -> dict:
        text = text or b""
        if firsts is None:
            return {"n_bytes": len(text), "n_removed": 0, "n_spans": 0, "kept": text}
        edge = np.zeros(len(text) + 1, np.int32)
        np.add.at(edge, firsts, 1)
        np.add.at(edge, firsts + counts + window - 1, -1)
        gone = np.cumsum(edge)[:-1] > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return {"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": n_spans, "kept": kept}

    kind = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"
    rows = documents.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_id"), "left")
    return rows.select("doc_id", text_function(cut, kind)("text", "firsts", "counts").alias("r")).select("doc_id", "r.*")


def long_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document, how many lie in strings of 100 that occur earlier, and a digest of the others."""
    kept = remove_long_matches(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
