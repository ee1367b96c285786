"""Personal data: find e-mail and IP addresses, card and phone numbers by weak supervision.

Patterns find candidates. Labelers then vote on each of them: a checksum or
range check, a list of known prefixes and endings, the words before it, and its
surroundings. No labeler is always right and no true labels exist, so
expectation-maximisation estimates from their agreement how reliable each one
is. The resulting probabilities train a naive Bayes classifier on the votes and
the candidate's shape, and that decides on the candidates that the checks
reject. Candidates that pass their check are always personal data.

Everything that touches a text is a built-in column function. Only counts by
vote pattern, a few thousand at most, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.functions.frames import materialize
from salegrain.llm.words import apart, rejoined

KINDS = ("email", "ip", "card", "phone")

# Each match is the longest from its start, so a run of characters is read once.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this character has no match.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}

_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Known endings and prefixes: common top-level domains, card issuers, calling codes.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|nl|ch|at|be)$",
    "ip": r"^(?!0|10\.|127\.|255\.|192\.168\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
# Words that announce each kind within the characters before it.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|from|to)\b",
    "ip": r"(?i)\b(?:ip|host|server|client|login|address)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment|account)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|whatsapp)\b",
}
_CONTEXT_LENGTH = 30
_VOTES = ("checked", "known", "announced", "apart")
THRESHOLD = 0.9


def _checked(kind: str, value: Column) -> Column:
    """Whether the value obeys the rule of its kind."""
    digits = F.translate(value, "+ ().-", "")
    if kind == "ip":
        return value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """The matches of one kind with their places and votes.

    Splitting at the pattern gives what stands between the matches; adding up
    the lengths gives the places.
    """
    pattern = PATTERNS[kind]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def candidate(start: Column, gap: Column, value: Column) -> Column:
        before = F.substring(gap, -_CONTEXT_LENGTH, _CONTEXT_LENGTH)
        return F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(value)).alias("stop"),
            _checked(kind, value).alias("checked"), value.rlike(GAZETTEER[kind]).alias("known"),
            before.rlike(CONTEXT[kind]).alias("announced"), (~before.rlike(r"[\p{L}\p{N}._/=-]$")).alias("apart"),
            F.least(F.length(value), F.lit(40)).alias("length"))

    none = F.filter(F.array(candidate(F.lit(0), F.lit(""), F.lit(""))), lambda _: F.lit(False))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        more = F.when(part["value"].isNotNull(), F.array(candidate(start, part["gap"], part["value"]))).otherwise(none)
        return F.struct((start + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
                        F.concat(state["found"], more).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])
    some = F.contains(text, F.lit(_NEEDED[kind])) if kind in _NEEDED else F.lit(True)
    return F.when(some & text.rlike(pattern), found).otherwise(none)


def candidates(text: Column | str) -> Column:
    """All candidates of a text by start and kind; none for null and empty texts."""
    value = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_sort(F.concat(*[_matches(value, kind) for kind in KINDS]))


def _pattern(span: Column) -> Column:
    """Everything that the classifier knows about a candidate, as text."""
    return F.concat_ws("|", span["kind"], *[span[v].cast("int") for v in _VOTES], span["length"])


def _posteriors(counts: dict[tuple, float], rounds: int = 50) -> dict[tuple, float]:
    """Probability that each vote pattern is right, by expectation-maximisation."""
    likely = {votes: 0.1 + 0.8 * sum(votes) / len(votes) for votes in counts}
    for _ in range(rounds):
        # Reliability: how often each labeler votes yes on right and on wrong candidates.
        right = sum(n * likely[v] for v, n in counts.items())
        wrong = sum(counts.values()) - right
        yes = [[(1 + sum(n * p * v[i] for v, n, p in ((v, n, likely[v] if y else 1 - likely[v])
                                                     for v, n in counts.items()))) / (2 + (right if y else wrong))
                for i in range(len(_VOTES))] for y in (0, 1)]
        for votes in counts:
            odds = math.log((right + 1) / (wrong + 1))
            for i, vote in enumerate(votes):
                odds += math.log((yes[1][i] if vote else 1 - yes[1][i]) / (yes[0][i] if vote else 1 - yes[0][i]))
            likely[votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return likely


def _classify(rows: Iterable[tuple[tuple, int, float]], likely: dict[tuple, float]) -> dict[tuple[tuple, int], float]:
    """Naive Bayes on votes and length, trained on the probabilities ``likely``."""
    rows, sums = list(rows), defaultdict(lambda: [1.0, 1.0])
    total = [1.0, 1.0]
    for votes, length, n in rows:
        for y, share in enumerate((1 - likely[votes], likely[votes])):
            total[y] += n * share
            for feature in (*enumerate(votes), ("length", length)):
                sums[feature][y] += n * share
    out = {}
    for votes, length, _ in rows:
        odds = math.log(total[1] / total[0])
        for feature in (*enumerate(votes), ("length", length)):
            odds += math.log(sums[feature][1] / total[1]) - math.log(sums[feature][0] / total[0])
        out[votes, length] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return out


def learn_patterns(found: DataFrame, threshold: float = THRESHOLD) -> list[str]:
    """Patterns of rejected candidates that are personal data all the same.

    ``found`` has the column ``candidates`` of many documents. All of them
    count, whatever their number.
    """
    span = found.select(F.explode("candidates").alias("s"))
    table = span.groupBy("s.kind", *[f"s.{v}" for v in _VOTES], "s.length").count().collect()
    accepted = []
    for kind in range(len(KINDS)):
        rows = sorted((tuple(int(r[v]) for v in _VOTES), r["length"], r["count"]) for r in table if r["kind"] == kind)
        counts: dict[tuple, float] = defaultdict(float)
        for votes, _, n in rows:
            counts[votes] += n
        for (votes, length), p in _classify(rows, _posteriors(counts)).items():
            if p >= threshold and not votes[0]:
                accepted.append("|".join(map(str, (kind, *votes, length))))
    return sorted(accepted)


def personal_spans(found: Column | str, patterns: list[str]) -> Column:
    """The candidates that are personal data: all that pass their check, and those with a learnt pattern."""
    return F.filter(found, lambda s: s["checked"] | _pattern(s).isin(patterns) if patterns else s["checked"])


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind, such as ``[EMAIL]``.

    Texts without personal data, also null and empty ones, stay as they are,
    and so do all other columns, whatever their names.
    """
    found = apart(documents).withColumn("_found", candidates("text"))
    patterns = learn_patterns(found.select(F.col("_found").alias("candidates")))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def replace(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        piece = F.concat(F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]),
                         F.element_at(names, span["kind"] + 1))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(piece))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    redacted = F.aggregate("_spans", start, replace, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    rows = (found.withColumn("_spans", personal_spans("_found", patterns))
            .withColumn("text", F.when(F.size("_spans") > 0, redacted).otherwise(F.col("text"))))
    return rejoined(rows, documents.columns)


def _listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1),
                                                                s["start"], s["stop"])), ",")


def _of_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of the checked spans, and all spans."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = materialize(documents.select("doc_id", candidates("text").alias("candidates")), "candidates")
    patterns = learn_patterns(found)
    checked = F.filter("candidates", lambda s: s["checked"])
    counts = [F.size(F.filter("checked", _of_kind(k))).cast("bigint").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return (found.withColumn("checked", checked)
            .select("doc_id", *counts, F.sha2(_listed(F.col("checked")), 256).alias("base_sha256"),
                    _listed(personal_spans("candidates", patterns)).alias("spans")))
