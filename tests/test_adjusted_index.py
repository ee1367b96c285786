"""The mix-adjusted index equals a dense least-squares fit and keeps its laws."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest

from salegrain.operators.adjusted_index import mix_adjusted_index

SCHEMA = ("id_mutation string, date_key date, commune_key string, type_bien_key string, valeur_fonciere double, "
          "surface_bati double")


def made_up_sales(seed: int = 2) -> list[tuple]:
    """Sales of two groups of municipalities; only the first sold in 2020. C0 holds a third of all sales."""
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        linked = rng.random() < 0.8
        commune = rng.choice(["C0", "C0", "C1", "C2", "C3"]) if linked else rng.choice(["D0", "D1"])
        year = rng.choice([2019, 2020, 2021, 2022]) if linked else rng.choice([2024, 2025])
        area = rng.uniform(15, 200)
        rows.append((f"s{i}", datetime.date(year, rng.randrange(1, 13), 5), commune, rng.choice(["Maison", "Appartement"]),
                     area**0.8 * rng.lognormvariate(8, 0.3), area))
    # Alone in its municipality, a sale says nothing about its year.
    rows.append(("alone", datetime.date(2018, 1, 1), "E0", "Maison", 90_000.0, 80.0))
    return rows + [("undated", None, "C0", "Maison", 1e5, 50.0), ("nowhere", datetime.date(2020, 1, 1), None, "Maison", 1e5, 50.0)]


def dense_index(rows: list[tuple], base_year: int) -> dict[int, tuple[int, float | None]]:
    rows = [r for r in rows if r[1] and r[2]]
    years = sorted({r[1].year for r in rows})
    names = ["area", *sorted({r[2] for r in rows}), *sorted({r[3] for r in rows}), *years]
    x = np.array([[math.log(r[5]) if n == "area" else float(n in (r[1].year, r[2], r[3])) for n in names] for r in rows])
    solution = np.linalg.lstsq(x, np.log([r[4] for r in rows]), rcond=None)[0]
    out = {}
    for y in years:
        contrast = np.zeros(len(names))
        if base_year in years:
            contrast[names.index(y)] += 1
            contrast[names.index(base_year)] -= 1
        # Determined if it is a combination of the rows.
        known = base_year in years and np.linalg.matrix_rank(np.vstack([x, contrast])) == np.linalg.matrix_rank(x)
        out[y] = sum(r[1].year == y for r in rows), 100 * math.exp(contrast @ solution) if known else None
    return out


def index_of(spark, rows, base_year=2020, partitions=3):
    fact = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return {r["annee"]: (r["sales_count"], r["index_100"]) for r in mix_adjusted_index(fact, base_year).collect()}


@pytest.mark.parametrize("base_year", [2020, 2024, 2000])
def test_index_equals_a_dense_fit(spark, base_year):
    got, want = index_of(spark, made_up_sales(), base_year), dense_index(made_up_sales(), base_year)
    assert {y: n for y, (n, _) in got.items()} == {y: n for y, (n, _) in want.items()}
    for year, (_, value) in want.items():
        assert got[year][1] == (None if value is None else pytest.approx(value, rel=1e-9)), year


def test_dearer_municipality_and_other_order_change_nothing(spark):
    rows = made_up_sales()
    plain = index_of(spark, rows)
    assert plain[2020][1] == 100 and plain[2018][1] is None and plain[2025][1] is None
    assert index_of(spark, rows[::-1], partitions=5) == plain
    dearer = index_of(spark, [(*r[:4], r[4] * 7, r[5]) if r[2] == "C0" else r for r in rows])
    assert set(dearer) == set(plain)
    for year, (count, value) in plain.items():
        assert dearer[year] == (count, None if value is None else pytest.approx(value, rel=1e-9))


def test_no_sales_give_no_years(spark):
    assert index_of(spark, []) == {}
