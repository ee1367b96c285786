"""Operators with exact results, compared with plain restatements of their rules."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from salegrain.llm import (components, decontamination, jaccard, licenses, long_matches, personal_data, quality,
                           repeats)
from salegrain.llm.words import folded_words

from .corpus import documents, odd_texts, table

PLAIN = re.compile(r"[^\x20\x09-\x0D]+")
FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


@pytest.fixture(scope="module", params=["made up", "odd", "sf0.001"])
def texts(request, spark, data_dir):
    if request.param == "made up":
        rows = odd_texts()
        return table(spark, rows), {i: t for i, t, _ in rows}
    folder = f"{data_dir}/{request.param}"
    return spark.read.parquet(f"{folder}/documents.parquet"), dict(documents(spark, folder))


def test_repeated_windows_go_but_their_first_document_keeps_them(texts):
    frame, rows = texts
    first = {}
    words = {i: PLAIN.findall(t or "") for i, t in rows.items()}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j:j + 13]), i)
    got = by_id(repeats.remove_repeats(frame))
    assert len(got) == len(rows)
    for i, w in words.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("size, percent, block", [(4, 85, 2_000_000), (5, 80, 3_000)])
def test_jaccard_components(texts, size, percent, block):
    frame, rows = texts
    sets = {}
    for i, t in rows.items():
        w = PLAIN.findall(lower(t))
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    parent = {i: i for i in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(rows)
    for a, i in enumerate(ids):
        for j in ids[a + 1:]:
            x, y = sets[i], sets[j]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    p, q = sorted((find(i), find(j)))
                    parent[q] = p
    got = by_id(jaccard.link_documents(frame, size, percent, block))
    assert {i: (r["n_grams"], r["component"]) for i, r in got.items()} == {i: (len(sets[i]), find(i)) for i in ids}


def test_region_join_finds_every_link():
    rng = np.random.default_rng(3)
    bases = [rng.choice(100_000, 120, replace=False) for _ in range(12)]
    sets = []
    for k in range(400):
        kept = bases[k % 12][rng.random(120) > 0.02 * (k % 7)]
        sets.append(np.unique(np.concatenate([kept, rng.choice(100_000, k % 15)])).astype(np.uint64))
    region = jaccard.RegionJoin(sets, 80)
    list(region.links())
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(x, sets[j]))
            if 100 * both >= 80 * (len(x) + len(sets[j]) - both):
                assert jaccard._find(region.parent, i) == jaccard._find(region.parent, j)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95), (5, 5), (None, 3)], "a bigint, b bigint")
    got = {(r["node"], r["component"]) for r in components.components(edges).collect()}
    assert got == {(i, 1) for i in range(1, 61)} | {(90, 90), (95, 90), (100, 90)}


@pytest.mark.parametrize("block", [150_000, 40])
def test_benchmark_passages(texts, spark, data_dir, block):
    frame, rows = texts
    items = [(r[0], r[1]) for r in spark.read.parquet(f"{data_dir}/odd/benchmark.parquet").select("item_id", "text").collect()]
    items += [(900, None), (901, ""), (902, "One"), (902, "TWO words!"), (None, "été 中文")]
    some = [t for t in rows.values() if t and len(t) > 300][:6]
    items += [(1000 + k, t[100:260]) for k, t in enumerate(some)]
    windows = {}
    for name, text in items:
        w = FOLDED.findall(lower(text))
        for j in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[j:j + 10]), set()).add(name)
    sizes = {len(w) for w in windows}
    found = decontamination.find_passages(frame, spark.createDataFrame(items, "item_id bigint, text string"), block_words=block)
    for r in found.select("doc_id", "passages").collect():
        w = FOLDED.findall(lower(rows[r["doc_id"]]))
        hit, names = set(), set()
        for size in sizes:
            for j in range(len(w) - size + 1):
                if (key := tuple(w[j:j + size])) in windows:
                    hit |= set(range(j, j + size))
                    names |= windows[key]
        got = {k for s in r["passages"]["spans"] for k in range(s["start"], s["stop"])}
        assert (r["passages"]["n_words"], got) == (len(w), hit)
        assert r["passages"]["items"] == sorted(str(n) for n in names if n is not None)


def test_passages_are_cut_and_little_else_is_dropped(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"Before, {passage}! After: it goes on and on.", "a"), (2, passage, "a"), (3, None, "a"), (4, "clean  text", None)]
    got = by_id(decontamination.remove_passages(table(spark, rows), spark.createDataFrame([(1, passage)], "item_id int, text string"), 0.7))
    assert {i: r["text"] for i, r in got.items()} == {1: "Before, ! After: it goes on and on.", 3: None, 4: "clean  text"}
    assert got[4]["copies"] == 1


def test_license_mentions(texts):
    frame, rows = texts
    got = by_id(frame.select("doc_id", licenses.license_scan("text").alias("s")).select("doc_id", "s.*"))
    for i, t in rows.items():
        w = FOLDED.findall(lower(t))
        at = [(j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(w))
              if w[j:j + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r["n_words"], r["n_mentions"]) == (len(w), len(at))
        assert (r["first_mention"], r["last_mention"]) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert r["mentioned"] == sorted({label for _, label in at})


def test_license_notices_need_their_exact_wording(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0.", None), (2, "Licensed under an Apache License, Version 2.0.", None),
            (3, "This work is licensed under the GNU General Public License, version 3.", None),
            (4, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction", None),
            (5, "Licensed under the terms of the Apache License, Version 2.0", None), (6, "apache license apache license", None)]
    got = by_id(table(spark, rows).select("doc_id", licenses.license_scan("text").alias("s")).select("doc_id", "s.*"))
    assert {i: r["granted"] for i, r in got.items()} == {
        1: ["apache-2.0"], 2: [], 3: ["gpl-notice"], 4: ["mit-grant"], 5: ["apache-2.0"], 6: []}
    assert (got[6]["n_mentions"], got[6]["first_mention"], got[6]["last_mention"]) == (2, 0, 2)


@pytest.mark.parametrize("notice, label", [
    ("Licensed under the MIT License.", "mit-licensed"),
    ("licensed under the terms of the MIT license", "mit-licensed"),
    ("Licensed under the Apache License 2.0", "apache-2.0"),
    ("licensed under Apache License, Version 2.0", "apache-2.0"),
    ("Licensed under the GNU General Public License v3", "gpl-notice"),
    ("licensed under the GNU Lesser General Public License v2.1 or later", "gpl-notice"),
    ("Licensed under the GNU General Public License", "gpl-notice"),
    ("The MIT License differs from the Apache License 2.0 and the GNU General Public License v3", None)])
def test_common_variants_of_license_notices(notice, label):
    words = folded_words(notice.encode())
    found = {name for _, name in licenses.WordAutomaton(licenses.NOTICES).places(notice.encode(), words)}
    assert found == ({label} if label else set())


def test_text_measures(texts):
    frame, rows = texts
    got = by_id(frame.select("doc_id", quality.text_measures("text").alias("m")).select("doc_id", "m.*"))
    for i, t in rows.items():
        t = t or ""
        w = PLAIN.findall(t)
        seen = {}
        for j in range(len(w) - 2):
            seen.setdefault(tuple(w[j:j + 3]), []).append(j)
        again = {k for at in seen.values() if len(at) > 1 for j in at for k in range(j, j + 3)}
        lines = [line for line in t.split("\n") if PLAIN.search(line)]
        r = got[i]
        assert [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again)]


def test_bad_hosts_lose_their_documents_but_one_failure_is_no_verdict(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "too short"
    rows = [(i, good if i % 20 else bad, f"host{i % 40}") for i in range(800)]
    rows += [(1000 + i, good if i % 10 == 0 else bad, "spam") for i in range(200)] + [(2000, good, None), (2001, bad, "new")]
    rows += [(2002, good, "new"), (2003, None, None)]
    got = by_id(quality.judge_documents(table(spark, rows)))
    assert not got[1000]["kept"] and not got[1000]["failed"]
    assert got[1]["kept"] and got[2000]["kept"] and got[2002]["kept"] and not got[2001]["kept"] and not got[2003]["kept"]


def luhn(digits):
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def checked_spans(t):
    """Personal data by the rules of each kind, as (start, kind, stop)."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t):
        out.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t):
        if 14 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d):
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


# Made-up addresses and numbers.
PERSONAL = [
    "Mail a.b+c@x-y.example.com, or a@b.c@d.e or x@y.com_z@w.org; not a@b nor @c.d \U0001f600 q@r.s",
    "ip 10.0.0.1, 256.1.1.1, 1.2.3.4.5.6.7.8, 0000255.001.2.3 and 99999999999999999999.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 12345678901234567890123",
    "call +49 (30) 1234-5678. or +1 2, +1234567890123456, ++33 1 23 45 67 89)",
    "5500005555555559@mail.example.org +4111 1111 1111 1111 0", "1." * 3000, "a" * 50_000 + "@", "9" * 50_000, "a@b" + ".c" * 20_000, None, "",
]


def test_personal_data_spans(texts, spark):
    frame, rows = texts
    made_up = {10_000 + i: t for i, t in enumerate(PERSONAL)}
    rows = rows | made_up
    frame = frame.select("doc_id", "text").unionByName(
        spark.createDataFrame(list(made_up.items()), "doc_id bigint, text string"))
    found = frame.select("doc_id", personal_data.candidates("text").alias("c")).collect()
    for r in found:
        got = [(s["start"], s["kind"], s["stop"]) for s in r["c"] if s["checked"]]
        assert got == checked_spans(rows[r["doc_id"]] or ""), rows[r["doc_id"]][:100]


def test_redaction_replaces_spans_and_nothing_else(spark):
    rows = [(i, t, None) for i, t in enumerate(PERSONAL)] + [(50, "clean  text é", "a")]
    got = by_id(personal_data.redact(table(spark, rows)))
    assert got[0]["text"].startswith("Mail [EMAIL], or [EMAIL]@d.e or [EMAIL][EMAIL]; not a@b nor @c.d \U0001f600 [EMAIL]")
    assert got[50]["text"] == "clean  text é" and got[9]["text"] is None and got[10]["text"] == ""


@pytest.mark.parametrize("operator", [
    lambda d: repeats.remove_repeats(d), lambda d: jaccard.link_documents(d), lambda d: quality.judge_documents(d),
    lambda d: personal_data.redact(d), lambda d: d.select(licenses.license_scan("text")),
    lambda d: decontamination.remove_passages(d, d.selectExpr("doc_id as item_id", "text"))])
def test_empty_tables_and_rows_without_values(spark, operator):
    assert operator(table(spark, [])).count() == 0
    assert operator(table(spark, [(None, None, None), (None, None, None), (None, "a text without an id", None)])).count() in (2, 3)


def test_digests(spark, data_dir):
    got = by_id(repeats.repeat_report(spark, f"{data_dir}/odd"))
    rows = dict(documents(spark, f"{data_dir}/odd"))
    untouched = [i for i, r in got.items() if r["n_removed"] == 0]
    assert untouched
    for i in untouched:
        assert got[i]["kept_sha256"] == hashlib.sha256(" ".join(PLAIN.findall(rows[i] or "")).encode()).hexdigest()


@pytest.mark.parametrize("group_runs", [20_000, 1])
def test_long_strings_go_but_their_first_place_keeps_them(texts, monkeypatch, group_runs):
    frame, rows = texts
    monkeypatch.setattr(long_matches, "PIECE_BYTES", 1 << 14)
    seen, want = set(), {}
    for i in sorted(rows):
        text = (rows[i] or "").encode()
        gone = np.zeros(len(text), bool)
        for j in range(len(text) - 99):
            if text[j:j + 100] in seen:
                gone[j:j + 100] = True
            seen.add(text[j:j + 100])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[i] = len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()
    got = long_matches.remove_long_matches(frame, group_runs=group_runs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want
    assert len(got) == len(rows)


def test_anchors_are_counted_by_their_first_bits():
    anchors = np.array([5 << 40, (5 << 40) + 1, 5 << 40, 2**64 - 1], np.uint64)
    assert long_matches._anchor_names(anchors).tolist() == [5 << 16, 5 << 16, 2**40 - 1]


def test_long_matches_of_an_empty_table_and_of_rows_without_an_id(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert long_matches.remove_long_matches(empty).count() == 0
    passage = "made up for this test " * 9
    rows = spark.createDataFrame([(None, passage), (1, passage), (2, passage)], empty.schema)
    assert {r["doc_id"]: r["n_removed"] for r in long_matches.remove_long_matches(rows).collect()} == {
        None: 0, 1: len(passage) - 22, 2: len(passage)}
