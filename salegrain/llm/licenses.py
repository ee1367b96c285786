"""License scan: find license notices by templates with optional and replaceable parts.

A template is the notice's wording in plain words. ``[...]`` encloses wording
that may be missing, ``{n}`` stands for up to ``n`` words of any kind (a name, a
version). Both compile into one word automaton, which accepts a place in a text
only if all other words stand there, in order, with nothing between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.llm.words import FOLD, folded_words, text_function

# Short names that only mention a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices that grant a license, after the wording that the licenses prescribe.
NOTICES = {
    "apache-2.0": "licensed under [the terms of] [the] apache license [the license] [version] 2 0",
    "gpl-notice": "licensed under [the terms of] [the] gnu [lesser] [affero] general public license [as published by "
                  "the free software foundation either] [version] {1} [of the license]",
    "gpl-redistribution": "you can redistribute it and or modify it under the terms of the gnu [lesser] [affero] "
                          "general public license as published by the free software foundation",
    "cc-by-notice": "licensed under [a] [the] cc by [nc] [sa] [nd] {2}",
    "cc-by-long": "licensed under a creative commons attribution [noncommercial] [sharealike] [noderivatives] "
                  "{1} [0] [international] license",
    "mit-notice": "[is] released under the [terms of the] mit license",
    "mit-licensed": "licensed under [the terms of] [the] mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of {6} and associated "
                 "documentation files [the software] to deal in the {1} without restriction",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "isc-grant": "permission to use copy modify and or distribute this {2} for any purpose with or without fee is "
                 "hereby granted",
}


class WordAutomaton:
    """All templates as one automaton over words."""

    def __init__(self, templates: Mapping[str, str]):
        # By state: next state by word, states reached by any word, states reached without one, accepted label.
        self.words: list[dict[bytes, int]] = []
        self.any: list[list[int]] = []
        self.free: list[list[int]] = []
        self.label: dict[int, str] = {}
        self.starts: dict[bytes, list[int]] = {}
        # Words without which no template can match, one a template.
        self.needed = sorted({self._compile(label, text) for label, text in templates.items()})

    def _state(self) -> int:
        self.words.append({})
        self.any.append([])
        self.free.append([])
        return len(self.words) - 1

    def _compile(self, label: str, template: str) -> bytes:
        first = at = self._state()
        opened, must = [], []
        for part in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                opened.append(at)
            elif part == "]":
                after = self._state()
                self.free[at].append(after)
                self.free[opened.pop()].append(after)
                at = after
            elif part[0] == "{":
                after = self._state()
                self.free[at].append(after)
                for _ in range(int(part[1:-1])):
                    step = self._state()
                    self.any[at].append(step)
                    self.free[step].append(after)
                    at = step
                at = after
            else:
                step = self._state()
                self.words[at][part.encode()] = step
                at = step
                if not opened:
                    must.append(part.encode())
        self.label[at] = label
        for state in self._closed({first}):
            for word in self.words[state]:
                self.starts.setdefault(word, []).append(first)
        return max(must, key=len)

    def _closed(self, states: Iterable[int]) -> set[int]:
        """The states and all that they reach without a word."""
        seen, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def places(self, text: bytes | None, words: list[bytes]) -> list[tuple[int, str]]:
        """(first word, label) of every place where a template matches."""
        folded = (text or b"").translate(FOLD)
        if not any(word in folded for word in self.needed):
            return []
        found = []
        for i, word in enumerate(words):
            for first in self.starts.get(word, ()):
                states, labels, at = self._closed({first}), set(), i
                while states:
                    labels |= {self.label[s] for s in states if s in self.label}
                    if at == len(words):
                        break
                    states = self._closed({self.words[s][words[at]] for s in states if words[at] in self.words[s]}
                                          | {n for s in states for n in self.any[s]})
                    at += 1
                found += [(i, label) for label in sorted(labels)]
        return found


def license_scan(text: Column | str, phrases: Mapping[str, str] = PHRASES,
                 notices: Mapping[str, str] = NOTICES) -> Column:
    """License mentions and notices of a text, as one struct.

    n_words; n_mentions, places where a phrase stands; first_mention and
    last_mention, the word numbers (from 0) where the first and last of them
    start, null without any; mentioned and granted, the sorted labels of the
    phrases and of the notices. Null and empty texts have no words.
    """
    mention = WordAutomaton({phrase: phrase for phrase in phrases})
    notice = WordAutomaton(notices)

    def scan(value: bytes | None) -> dict:
        words = folded_words(value)
        places = mention.places(value, words)
        at = [i for i, _ in places]
        return {"n_words": len(words), "n_mentions": len(at), "first_mention": min(at, default=None),
                "last_mention": max(at, default=None), "mentioned": sorted({phrases[p] for _, p in places}),
                "granted": sorted({label for _, label in notice.places(value, words)})}

    kind = ("struct<n_words:bigint,n_mentions:bigint,first_mention:bigint,last_mention:bigint,"
            "mentioned:array<string>,granted:array<string>>")
    return text_function(scan, kind)(text)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of each document; score 1 with a granting notice, 0.5 with a mention only, else 0."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = documents.select("doc_id", license_scan("text").alias("s"))
    return found.select(
        "doc_id", "s.n_words", F.col("s.n_mentions").alias("n_base"), F.col("s.first_mention").alias("first_word"),
        F.col("s.last_mention").alias("last_word"), F.concat_ws(",", "s.mentioned").alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("s.mentioned", "s.granted"))).alias("labels"),
        F.when(F.size("s.granted") > 0, 1.0).when(F.col("s.n_mentions") > 0, 0.5).otherwise(0.0).alias("score"))
