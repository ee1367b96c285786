"""Invariants of the star that hold whatever the input."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fixture_lines import fixture_rows, raw_frame
from salegrain.operators import dimensions, measures, sale
from salegrain.operators.staging import stage_lines


def _fact(spark, rows, partitions=None):
    raw = raw_frame(spark, rows)
    if partitions:
        raw = raw.repartition(partitions)
    return sorted(sale.fct_mutation(stage_lines(raw)).collect())


def test_fact_ignores_row_order_and_partitioning(spark):
    rows = fixture_rows()
    expected = _fact(spark, rows)
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    assert _fact(spark, shuffled, partitions=5) == expected


def test_adding_non_dwelling_lines_never_changes_the_fact(spark):
    rows = fixture_rows()
    expected = _fact(spark, rows)
    # Made-up extra lines: an outbuilding, a land plot and a commercial
    # premises attached to kept sales.
    extra = []
    for sale_id, kind in [("m01", "Dépendance"), ("m02", None),
                          ("m06", "Local industriel. commercial ou assimilé")]:
        base = next(r for r in rows if r["id_mutation"] == sale_id)
        extra.append({**base, "type_local": kind, "surface_reelle_bati": "30",
                      "surface_terrain": "999"})
    assert _fact(spark, rows + extra) == expected


def test_calendar_has_no_gap(spark):
    fact = sale.fct_mutation(stage_lines(raw_frame(spark)))
    dates = dimensions.dim_date(fact)
    span = dates.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"),
                     F.count(F.lit(1)).alias("n")).collect()[0]
    assert (span.hi - span.lo).days + 1 == span.n
    assert dates.select("date_key").distinct().count() == span.n


def test_index_is_100_in_its_base_year(spark):
    fact = sale.fct_mutation(stage_lines(raw_frame(spark)))
    for base_year in (2023, 2024):
        rows = measures.index_base_100(fact, base_year, ["type_bien_key"]).collect()
        assert all(r.index_100 == 100.0 for r in rows if r.annee == base_year)
