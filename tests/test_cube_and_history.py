"""The dashboard's cube, cell by cell, and municipalities as dated versions."""

from __future__ import annotations

import datetime
import statistics

from salegrain.operators import cube
from salegrain.operators.cube import dashboard_cube
from salegrain.operators.history import commune_history

D = datetime.date
FACT = ("id_mutation string, date_key date, commune_key string, type_bien_key string, valeur_fonciere double, "
        "surface_bati double, prix_m2 double")
# Made-up sales: date, municipality, type, price, area.
SALES = [(D(2020, 3, 1), "01001", "Maison", 100_000, 100), (D(2020, 5, 1), "01001", "Maison", 300_000, 100),
         (D(2020, 7, 1), "01002", "Appartement", 200_000, 50), (D(2021, 1, 1), "01001", "Maison", 250_000, 100),
         (D(2021, 12, 31), "02001", "Maison", 90_000, 90), (D(2021, 6, 1), None, "Maison", 80_000, 40),
         (None, "01001", "Appartement", 500_000, 50)]
DEPARTMENTS = {"01001": "01", "01002": "01", "02001": "02"}


def fact_of(spark, sales=SALES):
    return spark.createDataFrame([(f"s{i}", *s[:3], float(s[3]), float(s[4]), s[3] / s[4]) for i, s in enumerate(sales)], FACT)


def test_each_cell_equals_a_single_query(spark):
    communes = spark.createDataFrame([*DEPARTMENTS.items(), ("09009", "09")], "commune_key string, code_departement string")
    got = {tuple(r)[:4]: r for r in dashboard_cube(fact_of(spark), communes, min_sales=2).collect()}
    cells: dict[tuple, list] = {}
    for day, commune, kind, price, area in SALES:
        for year in {day and day.year, None}:
            for chosen in (kind, None):
                for level, code in (("commune", commune), ("department", DEPARTMENTS.get(commune)), ("all", None)):
                    if code or level == "all":
                        cells.setdefault((year, chosen, level, code), []).append((price, price / area, area))
    assert set(got) == set(cells)
    medians = {k: statistics.median(m2 for _, m2, _ in v) for k, v in cells.items()}

    def change(key, other):
        return None if other not in medians else (medians[key] - medians[other]) / medians[other]

    for key, sales in cells.items():
        year, kind, level, code = key
        row = got[key]
        assert (row["sales_count"], row["transaction_volume"]) == (len(sales), sum(s[0] for s in sales))
        assert [row[c] for c in ("median_price", "median_price_m2", "median_surface")] == [
            statistics.median(s[i] for s in sales) for i in range(3)]
        assert row["reliable_median"] == (medians[key] if len(sales) >= 2 else None)
        assert row["yoy_change"] == (None if year is None else change(key, (year - 1, kind, level, code)))
        assert row["gap"] == change(key, (year, kind, "all", None))
        base = medians.get((2020, kind, level, code))
        assert row["index_100"] == (None if base is None else 100 * (medians[key] / base))


def test_equal_sales_are_counted_before_they_are_dealt_to_cells(spark, monkeypatch):
    communes = spark.createDataFrame(DEPARTMENTS.items(), "commune_key string, code_departement string")
    dealt, cells = [], cube._cells
    monkeypatch.setattr(cube, "_cells", lambda rows, departments: dealt.append(rows.count()) or cells(rows, departments))
    sales = [SALES[0]] * 40 + [SALES[1]] * 41
    rows = {tuple(r)[:4]: r for r in dashboard_cube(fact_of(spark, sales), communes).collect()}
    assert rows[2020, "Maison", "department", "01"]["median_price"] == 300_000
    assert len(rows) == 12 and max(dealt) <= 6


def test_sales_count_in_the_version_valid_on_their_day(spark):
    communes = spark.createDataFrame([("A",), ("B",), ("B",), (None,)], "commune_key string")
    mergers = spark.createDataFrame(
        [("A", "a1", D(2021, 1, 1)), ("A", "a1", D(2021, 1, 1)), ("A", "a1", D(2023, 1, 1)), ("A", "a2", D(2021, 1, 1)),
         ("A", "a3", D(2022, 1, 1)), ("A", None, D(2024, 1, 1)), ("B", "b1", None), ("C", "c1", D(2021, 1, 1))],
        "commune_key string, former_key string, joined_on date")
    days = [("A", D(2020, 12, 31)), ("A", D(2021, 1, 1)), ("A", D(2021, 12, 31)), ("A", D(2021, 12, 31)),
            ("A", None), (None, D(2021, 5, 5)), ("B", D(2021, 5, 5))]
    fact = fact_of(spark, [(day, commune, "Maison", 1e5, 50) for commune, day in days])
    got = sorted(map(tuple, commune_history(communes, mergers, fact).collect()))
    assert got == [("A", 1, None, D(2020, 12, 31), False, 0, 1), ("A", 2, D(2021, 1, 1), D(2021, 12, 31), False, 2, 3),
                   ("A", 3, D(2022, 1, 1), None, True, 3, 0), ("B", 1, None, None, True, 0, 1)]
