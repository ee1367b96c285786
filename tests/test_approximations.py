"""Approximate measures stay within their stated error of the exact answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salegrain.operators import profiling, reports
from salegrain.plans.source import LandedSource


def test_approx_median_rank_error_is_within_one_percent(spark, data_dir):
    fact = LandedSource(spark, os.path.join(data_dir, "sf0.01")).fact
    approx = {r.commune_key: (r.sales_count, r.approx_median_price_m2)
              for r in reports.approx_median_price_m2_by_commune(fact).collect()}
    values = {}
    for r in fact.select("commune_key", "prix_m2").collect():
        values.setdefault(r.commune_key, []).append(r.prix_m2)
    assert set(approx) == set(values)
    for key, (n, v) in approx.items():
        vals = values[key]
        assert n == len(vals)
        assert min(vals) <= v <= max(vals)
        assert sum(x <= v for x in vals) >= 0.49 * n
        assert sum(x >= v for x in vals) >= 0.49 * n


def test_approx_distinct_ids_per_file(spark, data_dir):
    src = LandedSource(spark, os.path.join(data_dir, "odd"))
    got = {r.source_file: (r.lines, r.approx_mutations)
           for r in profiling.approx_distinct_sales_by_file(src.raw).collect()}
    exact = {r.source_file: (r.lines, r.ids) for r in src.raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id_mutation").alias("ids")).collect()}
    assert set(got) == set(exact)
    for f, (lines, ids) in exact.items():
        assert got[f][0] == lines
        if ids <= 100:
            assert got[f][1] == ids
        else:
            assert abs(got[f][1] - ids) <= 0.05 * ids
