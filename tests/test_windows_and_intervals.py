"""Rolling medians, intervals of medians, and figures from stored summaries, each against a plain computation."""

from __future__ import annotations

import datetime
import random
import statistics

import numpy as np

from salegrain.operators.intervals import median_intervals
from salegrain.operators.rolling import rolling_year_median
from salegrain.operators.summaries import combined, figures, monthly_summaries, year_to_date

FACT = ("date_key date, commune_key string, type_bien_key string, valeur_fonciere double, surface_bati double, "
        "prix_m2 double")


def made_up_sales(count: int, seed: int, years=(2020, 2021, 2022)) -> list[tuple]:
    """Made-up sales with ties, missing dates and missing municipalities."""
    rng = random.Random(seed)
    sales = []
    for _ in range(count):
        day = datetime.date(rng.choice(years), rng.randint(1, 12), rng.randint(1, 28))
        area, unit = float(rng.randint(10, 200)), float(rng.choice([500, 1000, 1500, rng.randint(300, 20000)]))
        sales.append((None if rng.random() < 0.02 else day, rng.choice(["A", "A", "A", "B", "C", None]),
                      rng.choice(["Maison", "Appartement"]), area * unit, area, unit))
    return sales


def test_each_window_has_the_median_of_its_twelve_months(spark):
    sales = made_up_sales(600, 1) + [(datetime.date(2020, 3, 1), "D", "Maison", 1e5, 100.0, 1e3)]
    got = {(r[0], r[1], r[2]): r[3:] for r in rolling_year_median(spark.createDataFrame(sales, FACT), min_sales=20).collect()}
    dated = [(s[0].year * 12 + s[0].month - 1, *s[1:]) for s in sales if s[0] and s[1]]
    months = [s[0] for s in dated]
    medians, expected = {}, {}
    for end in range(min(months) + 11, max(months) + 1):
        for series in {s[1:3] for s in dated}:
            held = [s[5] for s in dated if s[1:3] == series and end - 12 < s[0] <= end]
            if held:
                now = medians[series, end] = statistics.median(held) if len(held) >= 20 else None
                before = medians.get((series, end - 12))
                change = (now - before) / before if now and before else None
                expected[*series, end // 12 * 100 + end % 12 + 1] = (len(held), now, change)
    assert got == expected
    assert ("D", "Maison", 202102) in got and ("D", "Maison", 202103) not in got


def test_no_sales_no_rows(spark):
    nothing = spark.createDataFrame([], FACT)
    assert rolling_year_median(nothing).count() == 0
    assert median_intervals(nothing).count() == 0
    assert year_to_date(monthly_summaries(nothing)).count() == 0


def test_ends_of_intervals_are_quantiles_of_real_redraws(spark):
    sales = made_up_sales(700, 2) + made_up_sales(31, 3, years=(2023,))
    frame = spark.createDataFrame(sales, FACT)
    rows = {(r.commune_key, r.annee): r for r in median_intervals(frame).collect()}
    assert rows == {(r.commune_key, r.annee): r for r in median_intervals(frame.orderBy("prix_m2")).collect()}
    groups: dict[tuple, list[float]] = {}
    for day, commune, *_, unit in sales:
        if day and commune:
            groups.setdefault((commune, day.year), []).append(unit)
    assert set(rows) == {k for k, v in groups.items() if len(v) >= 30}
    rng = np.random.default_rng(7)
    redrawn = {k: np.median(rng.choice(groups[k], (20_000, len(groups[k]))), axis=1) for k in rows}

    def assert_ends(figures, low, high):
        assert np.mean(figures < low) <= 0.05 and np.mean(figures <= low) >= 0.01
        assert np.mean(figures > high) <= 0.05 and np.mean(figures >= high) >= 0.01

    for (commune, year), row in rows.items():
        median = statistics.median(groups[commune, year])
        assert (row.sales_count, row.median_price_m2) == (len(groups[commune, year]), median)
        assert_ends(redrawn[commune, year], row.median_low, row.median_high)
        if (commune, year - 1) not in rows:
            assert row.yoy_change is row.change_low is row.change_high is None
            continue
        before = statistics.median(groups[commune, year - 1])
        assert row.yoy_change == (median - before) / before
        earlier = redrawn[commune, year - 1]
        assert_ends((redrawn[commune, year] - earlier) / earlier, row.change_low, row.change_high)


def assert_near_middle(values: list[float], estimate: float):
    assert min(values) <= estimate <= max(values)
    assert sum(v <= estimate for v in values) >= 0.49 * len(values)
    assert sum(v >= estimate for v in values) >= 0.49 * len(values)


def test_year_to_date_figures_come_from_merged_summaries(spark):
    sales = made_up_sales(20_000, 4, years=(2021, 2023)) + [(datetime.date(2024, 11, 5), None, "Maison", 1e5, 100.0, 1e3)]
    stored = monthly_summaries(spark.createDataFrame(sales, FACT))
    cells: dict[tuple, list[tuple]] = {}
    for day, commune, kind, *values in sales:
        for month in range(day.month, 13) if day else ():
            cells.setdefault((day.year * 100 + month, kind, "all", None), []).append(values)
            if commune:
                cells.setdefault((day.year * 100 + month, kind, "commune", commune), []).append(values)
    rows = year_to_date(stored).select("annee_mois", "type_bien_key", "territory_level", "commune_key", "sales_count",
                                       "transaction_volume", "approx_median_price", "approx_median_price_m2",
                                       "approx_median_surface").collect()
    assert len(rows) == len(cells) and {tuple(r)[:4] for r in rows} == set(cells)
    for row in rows:
        prices, areas, units = zip(*cells[tuple(row)[:4]])
        assert tuple(row)[4:6] == (len(prices), sum(prices))
        for values, estimate in zip((prices, units, areas), tuple(row)[6:]):
            assert_near_middle(values, estimate)
    [total] = figures(combined(stored, [])).collect()
    assert_near_middle([s[5] for s in sales if s[0]], total.approx_median_price_m2)
