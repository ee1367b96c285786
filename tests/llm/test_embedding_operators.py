"""Hard negatives and whitening, compared with plain restatements over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salegrain.llm import negatives, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, anchor int, component int"


def frame(spark, rows):
    """Rows with extra columns of clashing names."""
    return spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA).repartition(3)


def odd_rows():
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) * 0.3).tolist(), int(rng.integers(3))) for i in range(200)]
    # Ties, repeated rows, and rows that take no part.
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(40)] + rows[:5]
    return rows + [(300, None, 1), (301, [0.1] * 7 + [None], 1), (302, [0.1] * 7 + [float("nan")], 1),
                   (303, [0.1] * 7 + [float("-inf")], 1), (304, [], 1), (305, [0.5] * 7, 1), (310, [0.2] * 8, None)]


def usable(rows):
    whole = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows
             if v and all(x is not None and np.isfinite(x) for x in v)]
    longest = max(len(v) for _, v, _ in whole)
    return [r for r in whole if len(r[1]) == longest]


@pytest.fixture(scope="module", params=["made up", "odd"])
def table(request, spark, data_dir):
    if request.param == "made up":
        return frame(spark, odd_rows()), odd_rows()
    given = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet")
    return given, [tuple(r) for r in given.select("vec_id", "embedding", "label").collect()]


@pytest.mark.parametrize("anchor_rows, list_rows", [(8192, 50_000), (7, 60)])
def test_negatives_equal_a_full_ranking(table, monkeypatch, anchor_rows, list_rows):
    given, rows = table
    monkeypatch.setattr(negatives, "LIST_ROWS", list_rows)
    kept = {i: (v, label) for i, v, label in usable(rows) if label is not None}
    want = set()
    for a in (i for i in kept if i % 10 == 0):
        score = {i: int(v @ kept[a][0]) for i, (v, _) in kept.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if kept[i][1] == kept[a][1]][:5]:
            near = [i for i in ranked if kept[i][1] != kept[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:3])}
    got = negatives.hard_negatives(given, F.col("vec_id") % 10 == 0, anchor_rows=anchor_rows).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


def test_whitened_vectors_equal_a_dense_solution(table):
    given, rows = table
    kept = usable(rows)
    fit = np.unique([v for _, v, _ in kept], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whiten(given).collect()
    assert len(got) == 4 * len(kept)
    vectors = {i: v for i, v, _ in kept}
    for r in got:
        variance, direction = variances[-r["component"]], directions[:, -r["component"]]
        v = vectors[r["vec_id"]]
        assert (r["n"], r["deviation"]) == (n, ((v * n - sums)**2).sum())
        assert abs(r["whitened"]) == pytest.approx(abs((v - sums / n) @ direction) / variance**0.5, abs=1e-9)
        assert r["explained"] == pytest.approx(variance / variances.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_tables_without_usable_vectors_give_no_rows(spark):
    for rows in ([], [(1, None, 1)], [(1, [0.5, 0.25], 1), (2, [0.5, 0.25], 1)]):
        assert whitening.whiten(frame(spark, rows)).count() == 0
        assert negatives.hard_negatives(frame(spark, rows), F.lit(True)).count() == 0


@pytest.mark.parametrize("values", [np.ones(9), [5, 5, 5, 5, 5, 1, 1], np.logspace(0, -14, 30), [3, 2, 0, 0, 0], [7]])
def test_singular_values_keep_their_relative_accuracy(values):
    rng = np.random.default_rng(1)
    values = np.array(values, float)
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    graded = np.diag(values) @ turn
    diagonal, above, _ = whitening.bidiagonal(graded)
    found = np.sqrt(whitening.squared_singular_values(diagonal, above))
    assert found == pytest.approx(np.sort(values)[::-1], rel=1e-10, abs=1e-15)
    directions, squares = whitening.principal_directions(graded, 4)
    assert np.abs(directions.T @ directions - np.eye(len(squares))).max() < 1e-13
    assert np.abs(graded.T @ (graded @ directions) - directions * squares).max() < 1e-13 * values.max()**2
