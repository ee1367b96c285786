"""Hard negatives for training an embedding model: rows of another label that score almost as high as a positive.

The rows lie in an inverted multi-index. Vectors are cut into halves, each half
has a codebook, and every pair of codewords is a cell with a list of rows. An
anchor's score with any row of a cell is at most the sum of two bounds, one a
half: its product with the codeword plus its length times the codeword's radius.

The search visits cells by falling sum, from a heap that holds the next
candidates of both halves. It stops when no unvisited cell can reach a score
that would still change a result, so results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salegrain.functions.frames import materialize
from salegrain.llm.whitening import SCALE, integer_vector
from salegrain.llm.words import flat_map

POSITIVES = 5
NEGATIVES = 3
# Scores of negatives, in per cent of the positive's.
LOWEST, HIGHEST = 50, 95
# Codewords of each half.
CODEWORDS = 16
# The codebooks are fitted on at most so many rows, those with the smallest hashes.
SAMPLE_ROWS = 20_000
# Rows that are searched at a time, and anchors that are shipped to all tasks at a time.
LIST_ROWS = 50_000
ANCHOR_ROWS = 8_192
_VISIT_ROWS = 512

_LISTS = "first int, second int, first_radius double, second_radius double, ids binary, labels binary, vectors binary"


def codebook(points: np.ndarray, codewords: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by Lloyd's algorithm, from evenly spaced distinct points."""
    distinct = np.unique(points, axis=0).astype(float)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(codewords, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2.0 * points @ centres.T, axis=1)


def inverted_lists(rows: DataFrame, codebooks: tuple[np.ndarray, np.ndarray], list_rows: int = LIST_ROWS) -> DataFrame:
    """The index: one row for each cell of each block of ``rows`` (vec_id, label, vector)."""
    half = codebooks[0].shape[1]

    def build(rows):
        for block in _chunks(rows, lambda row: 1, list_rows):
            ids, labels = (np.array([r[i] for r in block], np.int64) for i in (0, 1))
            vectors = np.array([r[2] for r in block], np.int32)
            parts = vectors[:, :half], vectors[:, half:]
            codes = [_nearest(p, c) for p, c in zip(parts, codebooks)]
            far = [np.linalg.norm(p - c[k], axis=1) for p, c, k in zip(parts, codebooks, codes)]
            cell = codes[0] * len(codebooks[1]) + codes[1]
            order = np.argsort(cell, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
                yield (int(codes[0][at[0]]), int(codes[1][at[0]]), float(far[0][at].max()), float(far[1][at].max()),
                       ids[at].tobytes(), labels[at].tobytes(), vectors[at].tobytes())

    return flat_map(rows.select("vec_id", "label", "vector"), build, _LISTS, 64)


def _chunks(rows: Iterator[tuple], size_of: Callable[[tuple], int], limit: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += size_of(row)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


class Cells:
    """Some inverted lists in memory, to be searched for the best rows of an anchor."""

    def __init__(self, lists: list[tuple], codebooks: tuple[np.ndarray, np.ndarray]):
        self.codebooks = codebooks
        self.radii = [np.full(len(c), -np.inf) for c in codebooks]
        self.lists: dict[tuple[int, int], list] = {}
        width = sum(c.shape[1] for c in codebooks)
        for first, second, *radii, ids, labels, vectors in lists:
            for known, code, radius in zip(self.radii, (first, second), radii):
                known[code] = max(known[code], radius)
            self.lists.setdefault((first, second), []).append((
                np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64),
                np.frombuffer(vectors, np.int32).reshape(-1, width).astype(float)))

    def by_bound(self, anchor: np.ndarray) -> Iterator[tuple[float, list]]:
        """The cells' lists, each with a bound on the scores in it, highest bound first."""
        half = self.codebooks[0].shape[1]
        order, bounds = [], []
        for codewords, radii, part in zip(self.codebooks, self.radii, (anchor[:half], anchor[half:])):
            bound = codewords @ part + np.where(radii >= 0, radii, 0) * np.linalg.norm(part)
            used = np.flatnonzero(radii >= 0)
            order.append(used[np.argsort(-bound[used], kind="stable")].tolist())
            # Rounding errors are far below one, the least difference of two scores.
            bounds.append((bound[order[-1]] + 0.25).tolist())
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            lists = self.lists.get((order[0][i], order[1][j]))
            if lists:
                yield -bound, lists
            if j + 1 < len(order[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))

    def best(self, anchor_id: int, label: int, anchor: np.ndarray, windows: list[tuple[float, float]], wanted: int,
             same_label: bool) -> list[list[tuple[int, int]]]:
        """For each window of scores, the (score, id) of its ``wanted`` best rows, of the anchor's label or of others."""
        found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in windows]
        least = [low for low, _ in windows]
        waiting, rows = [], 0

        def score() -> None:
            ids, labels, vectors = (np.concatenate(c) for c in zip(*waiting))
            use = ((labels == label) == same_label) & (ids != anchor_id)
            ids, scores = ids[use], vectors[use] @ anchor
            for k, (_, high) in enumerate(windows):
                near = (scores >= least[k]) & (scores <= high)
                if near.any():
                    s, i = (np.concatenate(c) for c in zip(found[k], (scores[near], ids[near])))
                    top = np.lexsort((i, -s))[:wanted]
                    found[k] = s[top], i[top]
                    if len(top) == wanted:
                        least[k] = found[k][0][-1]

        for bound, lists in self.by_bound(anchor):
            if bound < min(least):
                break
            waiting += lists
            rows += sum(len(ids) for ids, _, _ in lists)
            if rows >= _VISIT_ROWS:
                score()
                waiting, rows = [], 0
        if waiting:
            score()
        return [list(zip(s.astype(int).tolist(), i.tolist())) for s, i in found]


def _search(index: DataFrame, codebooks: tuple[np.ndarray, np.ndarray], queries: list[tuple], wanted: int,
            same_label: bool) -> DataFrame:
    """anchor_id, window, score, vec_id and rank of the ``wanted`` best rows for each window of each query.

    ``queries`` has (id, label, vector, windows). Each task returns the best
    of its own lists; ranks are over all of them.
    """
    shared = index.sparkSession.sparkContext.broadcast((codebooks, queries))

    def run(rows):
        books, anchors = shared.value
        for lists in _chunks(rows, lambda row: len(row[4]) // 8, LIST_ROWS):
            cells = Cells(lists, books)
            for anchor_id, label, vector, windows in anchors:
                best = cells.best(anchor_id, label, np.array(vector, float), windows, wanted, same_label)
                for window, rows_found in enumerate(best):
                    for score, vec_id in rows_found:
                        yield anchor_id, window, score, vec_id

    found = flat_map(index, run, "anchor_id bigint, window int, score bigint, vec_id bigint", 4096)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE,
                   anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """The best negatives for each anchor and positive, among ``rows`` (vec_id, embedding, label).

    The score of two rows is the inner product of their integer vectors
    (entries times ``scale``, rounded down). An anchor's positives are the best
    other rows of its label. A negative has another label and a score between
    ``lowest`` and ``highest`` per cent of the positive's; the best come first,
    and of equal scores the smaller vec_id. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or a null, infinite or NaN entry,
    take no part, nor do vectors shorter than the longest. Of rows that share
    an id only one counts, the first by label and vector. Anchors without
    positives or negatives have no rows, so an empty table gives none.
    """
    spark = rows.sparkSession
    row = F.struct(F.col("label").cast("bigint").alias("label"),
                   integer_vector("embedding", scale).cast("array<int>").alias("vector"),
                   F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    kept = (rows.select("vec_id", row.alias("row"))
            .where("vec_id is not null and row.label is not null and size(row.vector) > 0")
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    kept = materialize(kept, "vectors")
    length, count = kept.agg(F.max(F.size("vector")), F.count("vec_id")).first()
    kept = kept.where(F.size("vector") == F.lit(length or 0))
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
              "negative_score bigint")
    if not count:
        return spark.createDataFrame([], schema)

    sample = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()
    points = np.array([r["vector"] for r in sample], np.int32)
    codebooks = codebook(points[:, :length // 2]), codebook(points[:, length // 2:])
    index = materialize(inverted_lists(kept.repartition(-(-count // LIST_ROWS), "vec_id"), codebooks), "inverted-lists")

    anchors = kept.where("anchor")
    blocks = -(-anchors.count() // anchor_rows)
    done = [spark.createDataFrame([], schema)]
    for block in range(blocks):
        queries = [tuple(r) for r in anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
                   .select("vec_id", "label", "vector").collect()]
        near = _search(index, codebooks, [(*q, [(-np.inf, np.inf)]) for q in queries], positives, True)
        partners: dict[int, list] = {}
        for r in near.orderBy("anchor_id", "rank").collect():
            partners.setdefault(r["anchor_id"], []).append((r["vec_id"], r["score"]))
        windows = [(*q, [(lowest * score / 100, highest * score / 100) for _, score in partners[q[0]]])
                   for q in queries if q[0] in partners]
        pairs = spark.createDataFrame([(a, w, p, s) for a, found in partners.items() for w, (p, s) in enumerate(found)],
                                      "anchor_id bigint, window int, positive_id bigint, positive_score bigint")
        found = _search(index, codebooks, windows, negatives, False).join(F.broadcast(pairs), ["anchor_id", "window"])
        done.append(materialize(found.select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    return reduce(DataFrame.unionByName, done)
