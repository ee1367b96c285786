"""Exact medians against a brute-force computation, also with hot groups."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from salegrain.functions.median import exact_medians


def _brute(rows, by_count):
    groups = {}
    for r in rows:
        if r[-1] is None:
            continue
        groups.setdefault(tuple(r[:by_count]), []).append(r[-1])
    out = {}
    for k, vals in groups.items():
        vals = sorted(vals)
        n = len(vals)
        lo, hi = vals[(n - 1) // 2], vals[n // 2]
        out[k] = lo + (hi - lo) * 0.5
    return out


def _rows():
    # Made-up prices per m2 for the test.
    rng = random.Random(7)
    rows = []
    # One hot group holding a third of the rows, a long tail of small groups,
    # a NULL group key, NULL values, repeated values and a single-value group.
    for _ in range(3000):
        rows.append(("hot", 2024, rng.choice([1000.0, 2000.0, rng.uniform(300, 9000)])))
    for i in range(200):
        for _ in range(rng.randint(1, 30)):
            rows.append((f"c{i:03d}", rng.choice([2023, 2024]), round(rng.uniform(300, 20000), 2)))
    rows += [(None, 2024, 10.0), (None, 2024, 30.0), (None, None, 20.0)]
    rows += [("nulls", 2024, None), ("nulls", 2024, 5.0)]
    rows += [("single", 2024, 42.5)]
    rows += [("only-null", 2024, None)]
    return rows


def test_exact_medians_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "commune string, annee int, v double")
    got = {(r.commune, r.annee): r.m
           for r in exact_medians(df, ["commune", "annee"], {"m": "v"}).collect()}
    expected = _brute(rows, 2)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12), k


def test_several_medians_and_no_grouping(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "commune string, annee int, v double")
    out = exact_medians(df, [], {"m": "v", "y": "annee"}).collect()
    assert len(out) == 1
    vals = [r[2] for r in rows if r[2] is not None]
    assert out[0].m == pytest.approx(statistics.median(vals))
    assert out[0].y == pytest.approx(statistics.median([r[1] for r in rows if r[1] is not None]))


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "k string, v double")
    assert exact_medians(df, ["k"], {"m": "v"}).count() == 0


def test_equal_values_are_counted_before_they_are_ordered(spark):
    # Made-up areas: nine of ten rows hold the same whole number.
    df = (spark.range(10_000).select(F.lit("flat").alias("k"),
                                     F.when(F.col("id") % 10 > 0, 60.0).otherwise(F.col("id") / 7).alias("v")))
    assert [tuple(r) for r in exact_medians(df, ["k"], {"m": "v"}).collect()] == [("flat", 60.0)]
    plan = exact_medians(df, ["k"], {"m": "v"})._jdf.queryExecution().optimizedPlan().toString()
    first_window = plan.rindex("Window")
    assert "count(1)" in plan[first_window:]


def test_negative_zero_and_tiny_values_keep_their_order(spark):
    values = [-5e9, -12.5, -1e-9, -0.0, 0.0, 1e-12, 0.25, 3.0, 1e15]
    for n in range(1, len(values) + 1):
        df = spark.createDataFrame([(v,) for v in values[:n]], "v double").coalesce(1)
        assert exact_medians(df, [], {"m": "v"}).collect()[0].m == pytest.approx(
            statistics.median(values[:n]), rel=1e-12, abs=1e-15)


def test_a_group_with_one_missing_median_is_kept(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("b", 2.0, None), ("c", None, None)],
                               "k string, x double, y double")
    got = {tuple(r) for r in exact_medians(df, ["k"], {"x": "x", "y": "y"}).collect()}
    assert got == {("a", None, 1.0), ("b", 2.0, None)}
