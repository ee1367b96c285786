"""Changes between two facts, sales lost to repeated lines, and growth ranks,
with figures worked out by hand."""

from __future__ import annotations

import datetime

from fixture_lines import fixture_rows
from salegrain.operators import reports, sale
from salegrain.operators.repeats import sales_lost_to_repeats
from salegrain.operators.staging import stage_lines
from salegrain.rules import DEFAULT_RULES
from salegrain.sources.landed import align_raw


def _raw(spark, rows):
    columns = [c for c in rows[0] if c != "case"]
    return align_raw(spark.createDataFrame([tuple(r[c] for c in columns) for r in rows],
                                           ", ".join(f"`{c}` string" for c in columns)))


def test_changes_lead_from_one_fact_to_the_other(spark):
    rows = fixture_rows()
    before = sale.fct_mutation(stage_lines(_raw(spark, rows)))
    first, second = [r.id_mutation for r in before.orderBy("id_mutation").limit(2).collect()]
    price = before.where(f"id_mutation = '{first}'").collect()[0].valeur_fonciere
    later = [r | {"valeur_fonciere": str(price + 1000)} if r["id_mutation"] == first else r
             for r in rows if r["id_mutation"] != second]
    later += [r | {"id_mutation": "new"} for r in rows if r["id_mutation"] == second]
    after = sale.fct_mutation(stage_lines(_raw(spark, later)))
    changes = {r.id_mutation: r for r in sale.fact_changes(before, after).collect()}
    assert {k: r.change for k, r in changes.items()} == {first: "changed", second: "removed", "new": "added"}
    assert changes[first].valeur_fonciere - changes[first].previous_valeur_fonciere == 1000
    assert changes["new"].previous_prix_m2 is None
    assert changes[second].valeur_fonciere == changes[second].previous_valeur_fonciere
    assert sale.fact_changes(after, after).count() == 0


def test_a_file_that_landed_twice_moves_its_sales_to_the_list(spark):
    rows = [r | {"source_file": "a"} for r in fixture_rows()]
    once, twice = _raw(spark, rows), _raw(spark, rows + [r | {"source_file": "b"} for r in rows])
    listed = sales_lost_to_repeats(once).collect()
    fact = {r.id_mutation: r for r in sale.fct_mutation(stage_lines(once)).collect()}
    assert sale.fct_mutation(stage_lines(twice)).count() == 0
    lost = {r.id_mutation: r for r in sales_lost_to_repeats(twice).collect()}
    assert set(lost) == set(fact) | {r.id_mutation for r in listed}
    for key, row in fact.items():
        assert (lost[key].copies, lost[key].prix_m2, lost[key].date_key) == (2, row.prix_m2, row.date_key)


def test_growth_ranks_need_enough_sales_in_both_years(spark):
    # Made-up sales: b and c grow by half, a falls, d has one sale too few.
    def of(commune, year, prices):
        return [(commune, datetime.date(year, 5, 1), float(p)) for p in prices]

    rows = (of("a", 2021, [100, 300]) + of("a", 2024, [100, 200]) + of("c", 2021, [200, 200])
            + of("c", 2024, [300, 300, 900]) + of("b", 2021, [10, 30]) + of("b", 2024, [20, 40])
            + of("d", 2021, [1, 1]) + of("d", 2024, [9]) + of("a", 2022, [9999]) + of(None, 2021, [1, 1]))
    fact = spark.createDataFrame(rows, "commune_key string, date_key date, prix_m2 double").selectExpr(
        "*", "1D as valeur_fonciere", "'Maison' as type_bien_key", "1D as surface_bati")
    got = reports.price_growth_ranking(fact, min_sales=2).orderBy("rank").collect()
    assert [(r.rank, r.commune_key, r.growth) for r in got] == [(1, "b", 0.5), (2, "c", 0.5), (3, "a", -0.25)]
    assert (got[1].start_sales_count, got[1].end_sales_count) == (2, 3)


def test_sale_ids_are_not_shipped_whole_to_every_task(spark):
    lines = stage_lines(_raw(spark, fixture_rows()))
    for fact in (sale.fct_mutation(lines), sale.fct_mutation_for_rule_sets(lines, [DEFAULT_RULES])):
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
