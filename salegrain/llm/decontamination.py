"""Benchmark decontamination: find and cut benchmark passages in training text.

The normalised benchmark items form a generalised suffix automaton. Every
document streams through it word by word; the automaton's state gives the
longest piece of any item that ends at the current word, so each stretch of
``window`` or more shared words shows up in one pass over the text.

The automaton is broadcast, so its size is bounded: items beyond
``BLOCK_WORDS`` words go to further automata, and the documents stream through
one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.functions.frames import materialize
from salegrain.llm.words import FOLD, apart, folded_words, rejoined, text_function

WINDOW = 10
# Words of benchmark text in one automaton (about 500 bytes of memory each).
BLOCK_WORDS = 150_000
_WORD = re.compile(rb"[^ ]+")


class PassageAutomaton:
    """Suffix automaton of several word sequences, with the names of those that hold each window."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # By state: names of the items that hold the window which ends there,
        # and (number of words, name) of each shorter item that ends there.
        self.names: dict[int, set[str]] = {}
        self.short: dict[int, set[tuple[int, str | None]]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    self.names.setdefault(self._shortest(state), set()).add(name)
            if len(words) < window:
                self.short.setdefault(state, set()).add((len(words), name))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__) if self.short else ():
            if above := self.short.get(self.link[state]):
                self.short[state] = self.short.get(state, set()) | above

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the sequence that ends in state ``last``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter contexts of ``known`` a state of their own."""
        copy = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _shortest(self, state: int) -> int:
        """The state of the last ``window`` words of ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def spans(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Merged stretches of ``words`` (from, to) inside windows of the items, and the items' names."""
        following, link, lengths, window, short = self.next, self.link, self.length, self.window, self.short
        found: list[tuple[int, int]] = []
        names: set[str | None] = set()
        state = length = 0
        for i, word in enumerate(words, 1):
            onward = following[state].get(word)
            while onward is None and state:
                state = link[state]
                length = lengths[state]
                onward = following[state].get(word)
            if onward is None:
                continue
            state, length = onward, length + 1
            start = i
            if length >= window:
                start = i - length
                names |= self.names[self._shortest(state)]
            if short and state in short:
                for size, name in short[state]:
                    if size <= length:
                        start = min(start, i - size)
                        names.add(name)
            if start < i:
                while found and found[-1][1] >= start:
                    start = min(start, found.pop()[0])
                found.append((start, i))
        return found, names


def benchmark_blocks(items: DataFrame, block_words: int = BLOCK_WORDS, window: int = WINDOW) -> Iterator[list]:
    """The items (item_id, text) as lists of (name, words) of bounded size.

    An item longer than a block is cut into pieces that overlap by a window
    less one word, which keeps every window whole.
    """
    block, size = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = folded_words(text)
        for start in range(0, max(1, len(words) - window + 1), block_words):
            piece = words[start:start + block_words + window - 1]
            if block and size + len(piece) > block_words:
                yield block
                block, size = [], 0
            block.append((name, piece))
            size += len(piece)
    yield block


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add the benchmark passages of each document to its columns.

    New column ``passages``: n_words; spans (start, stop), merged word ranges
    that lie in a window of ``window`` words of an item (an item of fewer words
    is one window); items, the sorted item_ids of these windows. A null or
    empty text has no words. Items without words match nothing; a null item_id
    marks words but is not listed; rows of one item_id count as one item.
    """
    kind = "struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>,items:array<string>>"
    spark = documents.sparkSession
    rows, first = documents.drop("passages"), True
    for block in benchmark_blocks(items, block_words, window):
        automaton = spark.sparkContext.broadcast(PassageAutomaton(block, window))

        def search(text: bytes | None, before: dict | None = None, shared=automaton) -> dict:
            words = folded_words(text)
            spans, names = shared.value.spans(words)
            if before:
                spans = merged(spans + [(s["start"], s["stop"]) for s in before["spans"]])
                names |= set(before["items"])
            return {"n_words": len(words), "spans": [{"start": a, "stop": b} for a, b in spans],
                    "items": sorted(names - {None})}

        if first:
            rows = rows.withColumn("passages", text_function(search, kind)("text"))
        else:
            rows = materialize(rows, "passages")
            rows = rows.withColumn("passages", text_function(search, kind)("text", "passages"))
        first = False
    return rows


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def cut_words(text: bytes | None, spans: list[dict] | None) -> str | None:
    """The text without the words of ``spans``; everything else stays as it is. Null without spans."""
    if not spans:
        return None
    bounds = [m.span() for m in _WORD.finditer(text.translate(FOLD))]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:bounds[span["start"]][0]])
        at = bounds[span["stop"] - 1][1]
    return b"".join([*kept, text[at:]]).decode(errors="replace")


def remove_passages(documents: DataFrame, items: DataFrame, max_covered: float = 0.8,
                    window: int = WINDOW) -> DataFrame:
    """Documents without benchmark passages, with the same columns.

    Passages of at least ``window`` words are cut out of the text. A document
    of which more than ``max_covered`` of the words are such passages is
    dropped whole. Other documents, also empty ones, stay as they are, and so do
    all other columns, whatever their names.
    """
    found = find_passages(apart(documents), items, window)
    hit = F.aggregate("passages.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    # Only texts with passages travel to Python again.
    cut = text_function(cut_words, "string")(*[F.when(F.col("_hit") > 0, F.col(c)) for c in ("text", "passages.spans")])
    rows = (found.withColumn("_hit", hit)
            .where(F.col("_hit") <= max_covered * F.col("passages.n_words"))
            .withColumn("text", F.coalesce(cut, "text")))
    return rejoined(rows, documents.columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and a digest of the items they come from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "passages.n_words", hit.alias("n_hit"),
                        F.size("passages.items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
