"""Jaccard join: link all documents whose word n-grams overlap enough, exactly.

Jaccard distance is a metric, so pivots can split the documents into regions
and the triangle inequality tells which documents near a border must be compared
across it. Three kinds of pivots are used in turn:

1. Single n-grams. Unrelated texts are all at distance 1 from any document, so
   documents can't serve as first pivots. But in any common order of n-grams,
   two similar sets share several of their first ones, and a set belongs to the
   regions of exactly these. A document that meets others in too few regions has
   no partner, and most have none.
2. For the others, regions are formed anew with their rarest n-grams first.
   Documents that regions connect form a group. A group too large for one task
   is cut into blocks, and each pair of blocks is joined on its own.
3. Within a task, documents are the pivots: each cell is joined with the
   documents that the triangle inequality allows near it, and is split again until it
   is small.

Equal sets are merged first, and linked documents are reported by component, so
a large group of copies never turns into pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.functions.frames import checked_broadcast, materialize
from salegrain.llm.components import components
from salegrain.llm.words import flat_map, lowered_words, mixed, text_function, window_hashes, word_hashes

SIZE = 5
PERCENT = 80
# N-grams that one task compares at a time (about 30 bytes of memory each).
BLOCK_GRAMS = 2_000_000
_LEAF = 48
_PIVOTS = 8


def gram_set(text: bytes | None, size: int = SIZE) -> np.ndarray:
    """The distinct hashed n-grams of a text in order; a shorter text is one n-gram."""
    hashes = word_hashes(lowered_words(text))
    size = min(size, len(hashes))
    return np.unique(window_hashes(hashes, size, size)) if size else hashes


def least_overlap(n: int, percent: int) -> int:
    """N-grams that a set of ``n`` shares at least with any similar set."""
    return (percent * n + 99) // 100


def spare(n: int) -> int:
    """N-grams by which a set's first ones exceed the number that makes sure of one in common.

    Two similar sets then share as many as the smaller one has spare.
    """
    return max(1, n // 10)


def _find(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


class RegionJoin:
    """Exact join of some sets, by pivots."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.radius = 1 - percent / 100 + 1e-9
        self.size = np.array([len(s) for s in sets], np.int64)
        grams = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.size)
        order = np.argsort(grams, kind="stable")
        self.owner = owner[order]
        found, start = np.unique(grams[order], return_index=True)
        stop = np.append(start[1:], len(grams))
        self.lists = [(start[at], stop[at]) for at in (np.searchsorted(found, s) for s in sets)]
        self.parent = list(range(len(sets)))

    def overlaps(self, x: int) -> np.ndarray:
        """Number of n-grams that set ``x`` shares with each set."""
        start, stop = self.lists[x]
        length = stop - start
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(self.owner[at], minlength=len(self.sets))

    def near(self, x: int, members: np.ndarray) -> np.ndarray:
        """Distances of ``members`` from set ``x``; those within reach are linked with it."""
        shared = self.overlaps(x)[members]
        union = self.size[members] + self.size[x] - shared
        for y in members[100 * shared >= self.percent * union]:
            self.parent[_find(self.parent, int(y))] = _find(self.parent, x)
        return 1 - shared / union

    def join(self, members: np.ndarray) -> None:
        """Link all pairs of ``members`` that are similar enough."""
        if len(members) <= _LEAF:
            for i, x in enumerate(members[:-1]):
                self.near(int(x), members[i + 1:])
            return
        pivots = members[np.linspace(0, len(members) - 1, _PIVOTS).astype(int)]
        away = np.stack([self.near(int(p), members) for p in pivots])
        nearest, least = away.argmin(axis=0), away.min(axis=0)
        # A document more than halfway from all pivots belongs to none of them.
        nearest[least > 0.5] = -1
        for cell in range(-1, _PIVOTS):
            core = nearest == cell
            if not core.any():
                continue
            if cell < 0:
                reach = least > 0.5 - self.radius
            else:
                reach = away[cell] <= away[cell][core].max() + self.radius
                # Whoever is near a document of this cell is hardly nearer to another pivot.
                reach &= away[cell] <= least + 2 * self.radius
            if reach.sum() > 0.8 * len(members):
                # The pivots can't tell these apart: compare the core with all in reach.
                others = members[reach]
                for x in members[core]:
                    self.near(int(x), others)
            else:
                self.join(members[reach | core])

    def links(self) -> Iterator[tuple[int, int]]:
        """Each set and another one of its component, unless it is alone."""
        self.join(np.argsort(self.size, kind="stable"))
        for x in range(len(self.sets)):
            if (root := _find(self.parent, x)) != x:
                yield x, root


def _region_links(percent: int) -> Callable[[Iterable[tuple]], Iterator[tuple]]:
    """Join the sets of each region; rows come sorted by region."""
    def joined(ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple]:
        if len(ids) > 1:
            yield from ((ids[x], ids[y]) for x, y in RegionJoin(sets, percent).links())

    def run(rows: Iterable[tuple]) -> Iterator[tuple]:
        region, ids, sets = None, [], []
        for at, node, grams in rows:
            if at != region:
                yield from joined(ids, sets)
                region, ids, sets = at, [], []
            ids.append(node)
            sets.append(grams.view(np.uint64))
        yield from joined(ids, sets)

    return run


def _rare_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all ``sets`` (node, grams, n) with one of their first n-grams in common, rarest first."""
    rows = sets.select("node", "n", F.explode("grams").alias("gram"))
    common = rows.groupBy("gram").count()
    kept = F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1
    first = (rows.join(common, "gram").groupBy("node", "n")
             .agg(F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("grams"))
             .select("node", F.explode(F.slice("grams", F.lit(1), kept.cast("int"))).alias("g"))
             .where("g.count > 1").select("node", "g.gram"))
    first = materialize(first, "regions")
    centres = first.groupBy("gram").agg(F.min("node").alias("b"))
    return first.join(centres, "gram").select(F.col("node").alias("a"), "b")


def link_documents(documents: DataFrame, size: int = SIZE, percent: int = PERCENT,
                   block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """doc_id, n_grams and component of each document.

    Two documents of ``documents`` (doc_id, text) are linked if the sets of
    their ``size``-word n-grams share at least ``percent`` per cent of their
    union. component is the smallest doc_id that links lead to, or the
    document's own. A text of fewer words is one n-gram; null and empty texts
    have none and link with nothing. Rows that share a doc_id count as linked.
    Rows without a doc_id are listed with a null component.
    """
    documents = documents.select("doc_id", "text")

    def outline(text: bytes | None) -> dict:
        grams = gram_set(text, size)
        n = len(grams)
        least = least_overlap(n, percent)
        return {"n": n, "digest": xxhash.xxh3_128_digest(grams.tobytes()), "needed": spare(least),
                "first": np.sort(mixed(grams))[:n - least + spare(n)].view(np.int64) if n else []}

    kind = "struct<n:bigint,digest:binary,needed:int,first:array<bigint>>"
    outlines = materialize(documents.select("doc_id", text_function(outline, kind)("text").alias("o"))
                           .select("doc_id", "o.*"), "outlines")
    # One node for all documents with the same set: the smallest of their ids.
    nodes = outlines.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    named = outlines.select("doc_id", "n", "digest").join(nodes, "digest", "left")
    # Both broadcasts below are of ids only, and give way to a shuffled join if there are too many.
    copies = named.where("doc_id > node").select("doc_id", "digest").distinct()
    once = outlines.where("n > 0 and doc_id is not null").join(checked_broadcast(copies), ["doc_id", "digest"], "left_anti")

    regions = once.select(F.col("doc_id").alias("node"), "needed", F.explode("first").alias("gram"))
    shared = regions.groupBy("gram").count().where("count > 1").select("gram")
    active = (regions.join(shared, "gram", "left_semi").groupBy("node", "needed").count()
              .where("count >= needed").select("node").distinct())
    grams = text_function(lambda text: gram_set(text, size).view(np.int64), "array<bigint>")
    sets = materialize(documents.join(checked_broadcast(active), F.col("doc_id") == F.col("node")).select("node", grams("text").alias("grams")),
                       "sets").withColumn("n", F.size("grams"))
    groups = materialize(components(_rare_regions(sets, percent)), "groups")

    # Groups beyond the size of a task are cut into blocks; every two blocks make a region.
    members = groups.join(sets.select("node", "n"), "node")
    large = members.groupBy("component").agg(F.ceil(2 * F.sum("n") / block_grams).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    pair = F.when(F.col("blocks") <= 2, F.array(F.array(F.lit(0), F.lit(1)))).otherwise(F.filter(
        F.transform(F.expr("sequence(0, cast(blocks - 1 as int))"),
                    lambda other: F.array_sort(F.array(block.cast("int"), other))),
        lambda p: p[0] < p[1]))
    placed = (members.join(large, "component").select("node", "component", F.explode(pair).alias("pair"))
              .withColumn("region", F.concat_ws(" ", "component", F.col("pair").cast("array<string>"))))
    placed = (sets.join(placed, "node").select("region", "node", "grams")
              .repartition("region").sortWithinPartitions("region", "node"))
    links = flat_map(placed, _region_links(percent), "a bigint, b bigint")
    found = components(links).withColumnRenamed("node", "_node")
    return (named.join(found, F.col("node") == F.col("_node"), "left")
            .select("doc_id", F.col("n").alias("n_grams"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component")))


def one_of_each(documents: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of linked documents the one with the smallest id stays.

    Documents without words or without an id all stay. Rows that share an id
    stay or go together. All columns stay as they are, whatever their names.
    """
    copies = (link_documents(documents, size, percent).where("component < doc_id")
              .select(F.col("doc_id").alias("copy")).distinct())
    # Only the ids travel, so the texts stay where they are unless there are too many copies to broadcast.
    copies = checked_broadcast(copies)
    return documents.join(copies, documents["doc_id"] == copies["copy"], "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of each document under links of 85 % shared four-word n-grams."""
    linked = link_documents(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
    return linked.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))
