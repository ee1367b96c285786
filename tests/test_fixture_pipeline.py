"""The star and its measures on the 19-line edge-case landing."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from fixture_lines import raw_frame, with_changes
from salegrain.operators import dimensions, joins, measures, profiling, quality, reports, sale
from salegrain.operators.staging import stage_lines
from salegrain.rules import Rules


def _star(spark, rows=None):
    lines = stage_lines(raw_frame(spark, rows))
    fact = sale.fct_mutation(lines)
    return lines, fact, {"fct_mutation": fact, "dim_commune": dimensions.dim_commune(lines),
                         "dim_date": dimensions.dim_date(fact),
                         "dim_type_bien": dimensions.dim_type_bien(fact)}


def _by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_profile_counts_raw_lines(spark):
    row = profiling.profile_volume(raw_frame(spark)).collect()[0]
    assert (row.lines, row.mutations, row.first_date, row.last_date) == (19, 14, "2022-11-07", "2024-12-02")
    assert row.lines_per_mutation == pytest.approx(19 / 14)


def test_staging_drops_only_lines_without_id(spark):
    lines = stage_lines(raw_frame(spark))
    assert lines.count() == 18
    assert "case" not in lines.columns
    m02 = lines.where("id_mutation = 'm02'").collect()[0]
    assert m02.valeur_fonciere == 150000.5


def test_fact_keeps_exactly_the_single_dwelling_sales(spark):
    _, fact, _ = _star(spark)
    assert _by(fact, "id_mutation", "prix_m2") == pytest.approx(
        {"m01": 2000.0, "m02": 3000.01, "m03": 2500.0, "m06": 300.0, "m07": 20000.0, "m14": 4000.0})
    assert _by(fact, "id_mutation", "surface_terrain") == {
        "m01": 500.0, "m02": 0.0, "m03": 400.0, "m06": 50.0, "m07": 0.0, "m14": 0.0}
    row = fact.where("id_mutation = 'm01'").collect()[0]
    assert row.date_key == datetime.date(2023, 3, 4)


def test_fast_fact_equals_stepwise_definition(spark):
    lines = stage_lines(raw_frame(spark))
    fast = sale.fct_mutation(lines).collect()
    literal = sale.fct_mutation_stepwise(lines).collect()
    assert sorted(fast) == sorted(literal)


def test_mutation_key_is_md5_of_id(spark):
    import hashlib
    _, fact, _ = _star(spark)
    for row in fact.collect():
        assert row.mutation_key == hashlib.md5(row.id_mutation.encode()).hexdigest()


def test_dimensions(spark):
    _, _, marts = _star(spark)
    communes = {r.code_commune: (r.nb_lignes_source, r.nb_anciennes_communes, r.issue_de_fusion)
                for r in marts["dim_commune"].collect()}
    assert communes == {"09003": (1, 0, False), "31001": (8, 0, False), "31002": (9, 2, True)}
    dates = marts["dim_date"]
    assert dates.count() == 731
    first = dates.orderBy("date_key").first()
    assert first.date_key == datetime.date(2023, 1, 1)
    assert (first.jour_semaine, first.est_week_end, first.nom_mois, first.annee_mois,
            first.annee_trimestre) == (0, True, "January", 202301, "2023-T1")
    assert dates.agg(F.max("date_key")).collect()[0][0] == datetime.date(2024, 12, 31)
    assert _by(marts["dim_type_bien"], "type_bien_key", "ordre_affichage") == {"Maison": 1, "Appartement": 2}


def test_reconciliation(spark):
    lines, fact, _ = _star(spark)
    row = joins.dedup_effect(lines, fact).collect()[0]
    assert (row.naive_total, row.correct_total) == (2000000.5, 1240000.5)
    assert row.overstatement_pct == pytest.approx(61.2903, abs=1e-3)
    assert quality.check_dedup_effective(joins.compare_totals(
        joins.retained_lines(lines, fact), fact)).count() == 0


def test_medians(spark):
    _, fact, _ = _star(spark)
    flagship = {(r.annee, r.type_bien_key): (r.prix_m2_median, r.ventes)
                for r in reports.median_by_year_type(fact).collect()}
    assert flagship == {(2023, "Appartement"): (3000.01, 1), (2023, "Maison"): (2000.0, 1),
                        (2024, "Appartement"): (12000.0, 2), (2024, "Maison"): (1400.0, 2)}
    per_year = _by(measures.measure_by(measures.with_year(fact), ["annee"], "median_price_m2"),
                   "annee", "median_price_m2")
    assert per_year == pytest.approx({2023: 2500.005, 2024: 3250.0})
    overall = measures.measure_by(fact, [], "median_price_m2").collect()[0][0]
    assert overall == pytest.approx(2750.005)


def test_time_measures(spark):
    _, fact, _ = _star(spark)
    kpi = reports.overview_kpis(fact, 2024).collect()[0]
    assert kpi.sales_count == 4
    assert kpi.yoy_change == pytest.approx(0.299997, abs=1e-6)
    idx = _by(reports.index_base_100_by_year(fact, 2023), "annee", "index_100")
    assert idx[2023] == 100.0
    assert idx[2024] == pytest.approx(129.99974, abs=1e-5)
    assert all(v is None for v in _by(reports.index_base_100_by_year(fact, 2020), "annee", "index_100").values())


def test_house_share_and_gap(spark):
    _, fact, _ = _star(spark)
    shares = _by(reports.house_share_by_commune(fact), "commune_key", "house_share")
    assert shares == pytest.approx({"31001": 1 / 3, "31002": 2 / 3})
    overall = measures.house_share(fact, []).collect()[0]
    assert overall.house_share == 0.5
    gaps = _by(measures.gap_to_benchmark(fact, ["commune_key"], []), "commune_key", "gap")
    assert gaps["31001"] == pytest.approx(0.090911, abs=1e-6)
    assert gaps["31002"] == pytest.approx(-0.090911, abs=1e-6)


def test_thresholds_hide_small_samples(spark):
    lines, fact, marts = _star(spark)
    assert all(r.reliable_median is None for r in reports.reliable_median_by_commune(fact).collect())
    assert reports.top_communes(fact, marts["dim_commune"]).count() == 0


def test_quality_suite_passes_on_clean_star(spark):
    lines, fact, marts = _star(spark)
    totals = joins.compare_totals(joins.retained_lines(lines, fact), fact)
    report = quality.quality_report(marts, totals).collect()
    assert len(report) == 24
    assert all(r.passed for r in report), [r for r in report if not r.passed]


def test_impossible_date_stays_with_null_key(spark):
    lines, fact, marts = _star(spark, with_changes({"m01": {"date_mutation": "2023-02-30"}}))
    row = fact.where("id_mutation = 'm01'").collect()[0]
    assert row.date_key is None
    failing = {(r.column_name) for r in quality.check_not_null_fact(fact).collect()}
    assert failing == {"date_key"}
    assert quality.check_relationships_fact(marts).count() == 0


def test_missing_commune_stays(spark):
    _, fact, _ = _star(spark, with_changes({"m01": {"code_commune": None}}))
    assert fact.where("id_mutation = 'm01' AND commune_key IS NULL").count() == 1
    assert {r.column_name for r in quality.check_not_null_fact(fact).collect()} == {"commune_key"}


def test_dedup_check_fails_without_multi_line_sales(spark):
    keep = {"m01", "m02"}
    drop = {f"m{i:02d}" for i in range(1, 15)} - keep | {None}
    lines, fact, _ = _star(spark, with_changes({}, drop=drop))
    totals = joins.compare_totals(joins.retained_lines(lines, fact), fact)
    assert quality.check_dedup_effective(totals).count() == 1


def test_empty_fact_gives_empty_calendar_and_passing_dedup_check(spark):
    lines, fact, marts = _star(spark, with_changes({}, drop={f"m{i:02d}" for i in (1, 2, 3, 6, 7, 14)}))
    assert fact.count() == 0
    assert marts["dim_date"].count() == 0
    totals = joins.compare_totals(joins.retained_lines(lines, fact), fact)
    assert quality.check_dedup_effective(totals).count() == 0
    bounds = dimensions.calendar_bounds(fact).collect()[0]
    assert (bounds.debut, bounds.fin) == (None, None)


def test_corrupted_star_fails_each_kind_of_check(spark):
    lines, fact, marts = _star(spark)
    bad_fact = fact.unionByName(fact.limit(1)).withColumn(
        "prix_m2", F.when(F.col("id_mutation") == "m06", F.lit(299.0)).otherwise(F.col("prix_m2")))
    bad = {"fct_mutation": bad_fact,
           "dim_commune": marts["dim_commune"].where("commune_key <> '31002'"),
           "dim_date": marts["dim_date"],
           "dim_type_bien": marts["dim_type_bien"].unionByName(
               marts["dim_type_bien"].limit(1).select(F.lit("Garage").alias("type_bien_key"),
                                                      F.lit("Garage").alias("libelle"),
                                                      F.lit(99).alias("ordre_affichage")))}
    totals = joins.compare_totals(joins.retained_lines(lines, bad_fact), bad_fact)
    report = {(r.test, r.column_name): r.failures for r in quality.quality_report(bad, totals).collect()}
    assert report[("unique", "mutation_key")] == 1
    assert report[("unique", "id_mutation")] == 1
    assert report[("relationships", "commune_key")] >= 3
    assert report[("accepted_values", "libelle")] == 1
    assert report[("prix_m2_in_bounds", "prix_m2")] == 1
    assert quality.check_accepted_type_labels(bad["dim_type_bien"]).collect()[0].libelle == "Garage"


def _clones(n, commune="31001"):
    return [{"id_mutation": f"c{i:03d}", "date_mutation": "2023-03-04", "nature_mutation": "Vente",
             "valeur_fonciere": "200000", "code_commune": commune, "nom_commune": "Alpha",
             "code_departement": "31", "type_local": "Maison", "surface_reelle_bati": "100",
             "nombre_pieces_principales": "4"} for i in range(n)]


@pytest.mark.parametrize("extra, shown", [(26, False), (27, True)])
def test_reliable_median_appears_at_thirty(spark, extra, shown):
    _, fact, _ = _star(spark, with_changes({}, extra=_clones(extra)))
    row = reports.reliable_median_by_commune(fact).where("commune_key = '31001'").collect()[0]
    assert row.sales_count == 3 + extra
    assert (row.reliable_median is not None) == shown


@pytest.mark.parametrize("extra, shown", [(46, 0), (47, 1)])
def test_ranking_row_appears_at_fifty(spark, extra, shown):
    _, fact, marts = _star(spark, with_changes({}, extra=_clones(extra)))
    assert reports.top_communes(fact, marts["dim_commune"]).count() == shown


def test_ranking_by_name_pools_homonyms(spark):
    extra = [{**_clones(1, "09003")[0], "id_mutation": "h01", "nom_commune": "Alpha",
              "code_departement": "09"}]
    _, fact, marts = _star(spark, with_changes({}, extra=extra))
    by_name = reports.top_communes(fact, marts["dim_commune"], min_sales=1).collect()
    alpha = [r for r in by_name if r.nom_commune == "Alpha"][0]
    assert alpha.nb == 4
    by_key = reports.commune_extremes(fact, k=10, min_sales=1).where("side = 'dearest'").collect()
    assert {r.commune_key for r in by_key} == {"31001", "31002", "09003"}


def test_missing_prior_year_stays_null(spark):
    moved = {"m01": {"date_mutation": "2022-03-04"}, "m02": {"date_mutation": "2022-06-15"}}
    _, fact, _ = _star(spark, with_changes(moved))
    rows = {(r.annee, r.type_bien_key): r.prior_median_price_m2
            for r in reports.median_price_m2_prior_year_by_type(fact).collect()}
    assert rows[(2024, "Maison")] is None and rows[(2024, "Appartement")] is None


def test_overridden_rules_change_the_fact(spark):
    lines = stage_lines(raw_frame(spark))
    strict = Rules(surface_bati_min=45, prix_m2_min=300, prix_m2_max=19000, name="strict")
    ids = {r.id_mutation for r in sale.fct_mutation(lines, strict).collect()}
    assert ids == {"m01", "m02", "m03", "m06"}
    multi = sale.fct_mutation_for_rule_sets(lines, [Rules(), strict])
    per_rule = {}
    for r in multi.collect():
        per_rule.setdefault(r.rule_set, set()).add(r.id_mutation)
    assert per_rule["strict"] == ids
    assert per_rule["default"] == {"m01", "m02", "m03", "m06", "m07", "m14"}


def test_retention_funnel_explains_every_transaction(spark):
    lines = stage_lines(raw_frame(spark))
    stages = _by(sale.retention_funnel(lines), "stage", "transactions")
    assert stages == {"kept": 6, "no_dwelling_line": 2, "several_dwelling_lines": 1,
                      "not_a_sale": 1, "price_missing_or_not_positive": 2,
                      "below_min_price_m2": 1, "above_max_price_m2": 1}


def test_measure_context_filters(spark):
    lines, fact, marts = _star(spark)
    star = joins.star_join(fact, marts["dim_date"], marts["dim_commune"], marts["dim_type_bien"])
    # The base year's median ignores the date filter that selects 2024.
    idx = measures.index_base_100(star, 2023, [], {"annee": [2024]}).collect()
    assert [(r.annee, round(r.index_100, 5)) for r in idx] == [(2024, 129.99974)]
    # The benchmark of all municipalities ignores the municipality filter.
    gap = measures.gap_to_benchmark(star, ["commune_key"], [], {"commune_key": ["31001"]}).collect()
    assert len(gap) == 1 and gap[0].gap == pytest.approx(0.090911, abs=1e-6)
    # Filters on other dimensions apply to both sides.
    flats = measures.gap_to_benchmark(star, ["commune_key"], [], {"libelle": ["Appartement"]})
    assert _by(flats, "commune_key", "benchmark_median") == {"31001": 4000.0, "31002": 4000.0}
    # House sales replace the label filter; the sales count keeps it.
    share = measures.house_share(star, [], {"libelle": ["Appartement"]}).collect()[0]
    assert (share.sales_count, share.house_sales) == (3, 3)
    # Prior year under a year filter still reads the year before.
    prior = measures.median_price_m2_prior_year(star, [], {"annee": [2024]}).collect()
    assert [(r.annee, r.prior_median_price_m2) for r in prior] == [(2024, 2500.005)]
    # NULL among the allowed values admits NULL keys.
    assert measures.restrict(fact, {"commune_key": [None, "31001"]}).count() == 3
