"""Host-level quality rules: judge a document by its text and by the site it comes from.

Every document is measured against simple rules. Failures are added up by host.
A host with few documents says little about itself, so its failure rates are
shrunk towards the rates of all hosts with a beta prior that is estimated from
the hosts. Hosts whose shrunk rate exceeds a limit lose all their documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.functions.frames import materialize
from salegrain.llm.words import plain_words, text_function, window_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of failing documents above which a host is rejected.
MAX_FAILURE_RATE = 0.5

_SYMBOLS = b"#*$%&|<>"
# White space, and the bytes that continue a character of UTF-8.
_NOT_COUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))

# Each rule is true for a document that fails it.
RULES = {
    "short": "n_words < {min_words}",
    "repetitive": "100 * n_repeat_words > {max_repeated} * n_words",
    "symbols": "n_symbols > 0.3 * word_chars",
    "copied_lines": "n_dup_lines > 0.5 * n_lines",
}


def _measure(text: bytes | None) -> dict:
    text = text or b""
    words = plain_words(text)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = window_hashes(word_hashes(words), 3)
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.concatenate([count[which] > 1, [False, False]]) if len(windows) else np.zeros(0, bool)
    covered = again.copy()
    covered[1:] |= again[:-1]
    covered[2:] |= again[:-2]
    return {"n_words": len(words), "word_chars": len(text.translate(None, _NOT_COUNTED)),
            "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": int(covered.sum())}


def text_measures(text: Column | str) -> Column:
    """Counts that the rules use, as one struct; all zero for null and empty texts.

    n_words; word_chars, characters in words; n_symbols; n_lines, lines with a
    word; n_dup_lines, those equal to an earlier one; n_repeat_words, words in
    a run of three that the text has more than once.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    return text_function(_measure, f"struct<{','.join(f'{n}:bigint' for n in names)}>")(text)


def host_verdicts(measured: DataFrame, rules: dict[str, str], max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """One row a host: documents, shrunk failure rate of each rule, and rejected.

    The prior of a rule has the overall failure rate as its mean. Its weight
    follows from how much the hosts' rates differ beyond chance.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.expr(rule).cast("bigint")).alias(name) for name, rule in rules.items()])
    facts = [F.sum("n").alias("n"), F.count(F.lit(1)).alias("hosts")]
    for name in rules:
        facts += [F.sum(name).alias(name), F.sum(F.col(name) * F.col(name) / F.col("n")).alias(f"{name}_squares")]
    total = hosts.agg(*facts).first()
    rates = []
    for name in rules:
        mean = (total[name] or 0) / max(1, total["n"] or 0)
        chance = mean * (1 - mean)
        # Weighted variance of the hosts' rates, less what chance alone gives.
        spread = ((total[f"{name}_squares"] or 0) - mean * (total[name] or 0) - chance * (total["hosts"] - 1)) \
            / max(1, total["n"] or 0)
        weight = min(1e6, max(1.0, chance / spread - 1)) if spread > 0 else 1e6
        rates.append(((F.col(name) + mean * weight) / (F.col("n") + weight)).alias(f"{name}_rate"))
    shrunk = hosts.select("host", "n", *rates)
    return shrunk.withColumn("rejected", F.greatest(*[F.col(f"{name}_rate") for name in rules], F.lit(0.0))
                             > max_failure_rate)


def judge_documents(documents: DataFrame, min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED_PERCENT,
                    max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """doc_id, host, the measures, failed (own text is too short or too repetitive) and kept.

    ``documents`` has doc_id, text and source, the host. Documents without a
    source share one nameless host. A document is kept if it has not failed
    and its host is not rejected.
    """
    rules = {name: rule.format(min_words=min_words, max_repeated=max_repeated) for name, rule in RULES.items()}
    measured = documents.select("doc_id", F.col("source").alias("host"), text_measures("text").alias("m"))
    measured = materialize(measured.select("doc_id", "host", "m.*"), "measures")
    verdicts = host_verdicts(measured, rules, max_failure_rate).select(F.col("host").alias("_host"), "rejected")
    return (measured.join(verdicts, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
            .withColumn("failed", F.expr(f"({rules['short']}) or ({rules['repetitive']})"))
            .withColumn("kept", ~F.col("failed") & ~F.col("rejected")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of each document."""
    judged = judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.col("failed").alias("base_failed"), "kept")
