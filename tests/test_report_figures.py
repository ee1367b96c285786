"""Reports on the 19-line edge-case landing, against figures worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from fixture_lines import raw_frame
from salegrain.functions.frames import materialize
from salegrain.operators import dimensions, profiling, reports, sale
from salegrain.operators.staging import stage_lines

HOUSE, FLAT = "Maison", "Appartement"
D = datetime.date


@pytest.fixture(scope="module")
def star(spark):
    raw = raw_frame(spark)
    lines = stage_lines(raw)
    fact = materialize(sale.fct_mutation(lines), "fact")
    return {"raw": raw, "lines": lines, "fact": fact, "dates": dimensions.dim_date(fact),
            "communes": dimensions.dim_commune(lines)}


FIGURES = {
    "count_by_type": (lambda s: profiling.count_by_type(s["raw"]),
                      [(HOUSE, 11), (FLAT, 5), ("(non bâti)", 2), ("Dépendance", 1)]),
    "top_natures": (lambda s: profiling.top_natures(s["raw"]), [("Vente", 18, 1), ("Adjudication", 1, 2)]),
    "commune_activity": (
        lambda s: dimensions.commune_activity(s["lines"]).orderBy("code_commune").select(
            "code_commune", "nb_lignes_source", "premiere_mutation", "derniere_mutation"),
        [("09003", 1, D(2022, 11, 7), D(2022, 11, 7)), ("31001", 8, D(2023, 3, 4), D(2024, 7, 3)),
         ("31002", 9, D(2024, 2, 29), D(2024, 12, 2))]),
    "commune_mergers": (lambda s: dimensions.commune_mergers(s["lines"]), [("31002", 2)]),
    "merged_commune_count": (lambda s: reports.merged_commune_count(s["communes"]), [(1,)]),
    "transaction_volume_by_year": (lambda s: reports.transaction_volume_by_year(s["fact"]).orderBy("annee"),
                                   [(2023, 2, 350_000.5), (2024, 4, 890_000.0)]),
    "median_price_by_year": (lambda s: reports.median_price_by_year(s["fact"]).orderBy("annee"),
                             [(2023, 2, 175_000.25), (2024, 4, 230_000.0)]),
    "median_surface_by_type": (lambda s: reports.median_surface_by_type(s["fact"]).orderBy("type_bien_key"),
                               [(FLAT, 3, 40.0), (HOUSE, 3, 100.0)]),
    "index_by_type": (lambda s: reports.index_by_type(s["fact"], 2023),
                      [(2023, HOUSE, 1, 2000.0, 100.0), (2023, FLAT, 2, 3000.01, 100.0),
                       (2024, HOUSE, 1, 1400.0, 70.0), (2024, FLAT, 2, 12_000.0, 1_200_000 / 3000.01)]),
    "sales_by_month": (lambda s: reports.sales_by_month(s["fact"], s["dates"]),
                       [(y * 100 + m, y, m, int((y, m) in {(2023, 3), (2023, 6), (2024, 2), (2024, 6), (2024, 7), (2024, 12)}))
                        for y in (2023, 2024) for m in range(1, 13)]),
    "sales_by_year": (lambda s: reports.sales_by_year(s["fact"], s["dates"]), [(2023, 2), (2024, 4)]),
    "commune_gap_map": (lambda s: reports.commune_gap_map(s["fact"], 3).orderBy("commune_key"),
                        [("31001", 3, 3000.01, 2750.005, 250.005 / 2750.005), ("31002", 3, 2500.0, 2750.005, -250.005 / 2750.005)]),
    "price_by_type_rooms": (lambda s: reports.price_by_type_rooms(s["fact"]).orderBy("nombre_pieces"),
                            [(1, FLAT, 1, 20_000.0), (2, FLAT, 2, 3500.005), (3, HOUSE, 1, 300.0), (4, HOUSE, 1, 2000.0),
                             (5, HOUSE, 1, 2500.0)]),
    "surface_distribution": (lambda s: reports.surface_distribution(s["fact"]), [(20.0, 1), (40.0, 2), (100.0, 2), (120.0, 1)]),
}


@pytest.mark.parametrize("report", sorted(FIGURES))
def test_report_has_the_expected_figures(star, report):
    make, expected = FIGURES[report]
    got = [tuple(r) for r in make(star).collect()]
    assert len(got) == len(expected)
    for row, wanted in zip(got, expected):
        assert row == tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in wanted)


def test_municipalities_equal_activity_with_mergers_attached(star):
    joined = dimensions.attach_mergers(dimensions.commune_activity(star["lines"]), dimensions.commune_mergers(star["lines"]))
    assert sorted(joined.collect()) == sorted(star["communes"].collect())
