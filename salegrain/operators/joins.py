"""Joins of the star: widening the fact, and reconciling it with the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.functions.frames import checked_broadcast
from salegrain.functions.money import sum_money
from salegrain.functions.ratios import safe_ratio

STAR_COLUMNS = [
    "mutation_key", "id_mutation", "date_key", "commune_key", "type_bien_key",
    "valeur_fonciere", "surface_bati", "nombre_pieces", "prix_m2", "annee",
    "trimestre", "mois", "annee_mois", "annee_trimestre", "nom_commune",
    "code_departement", "issue_de_fusion", "libelle", "ordre_affichage",
]


def star_join(fact: DataFrame, dates: DataFrame, communes: DataFrame,
              types: DataFrame, how: str = "left") -> DataFrame:
    """The fact widened with its dimensions' attributes, one row per fact row.

    Dimension keys are unique, so no fact row repeats; with the default left
    joins a NULL or unmatched key keeps its sale with NULL attributes. Each
    dimension is broadcast after its size is checked.
    """
    d = checked_broadcast(dates.select("date_key", "annee", "trimestre", "mois",
                                       "annee_mois", "annee_trimestre"))
    c = checked_broadcast(communes.select("commune_key", "nom_commune",
                                          "code_departement", "issue_de_fusion"))
    t = checked_broadcast(types.select("type_bien_key", "libelle", "ordre_affichage"))
    wide = (fact.join(d, "date_key", how).join(c, "commune_key", how)
            .join(t, "type_bien_key", how))
    return wide.select(*STAR_COLUMNS)


def retained_lines(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Every staged line of each retained sale, dwelling or not, repeats
    included: the lines a naive total would add up."""
    return lines.join(fact.select("id_mutation"), "id_mutation", "left_semi")


def per_sale_line_totals(lines: DataFrame) -> DataFrame:
    """Per sale id: the sum of the prices on all its staged lines (``_v``)
    and its number of lines (``_lines``). A hash aggregate combined
    map-side; reconciliation joins this instead of every line."""
    return lines.groupBy("id_mutation").agg(
        sum_money(F.col("valeur_fonciere")).alias("_v"),
        F.count(F.lit(1)).alias("_lines"))


def line_totals_of_retained_sales(lines: DataFrame, fact: DataFrame,
                                  per_sale: DataFrame | None = None) -> DataFrame:
    """Per retained sale: the sum of the prices on all its lines.

    The lines are summed per sale id before the join, so the join moves one
    row per sale instead of every line; ``per_sale`` may hold those sums
    already (see :func:`per_sale_line_totals`).
    """
    per_sale = per_sale_line_totals(lines) if per_sale is None else per_sale
    return per_sale.join(fact.select("id_mutation"), "id_mutation", "left_semi")


def _tagged_prices(lines_or_fact: DataFrame, tag: str) -> DataFrame:
    return lines_or_fact.select(F.lit(tag).alias("_src"),
                                F.col("valeur_fonciere").alias("_v"))


def compare_totals(retained: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: the naive line-level total of retained sales beside the
    sale-level total. Both are NULL on an empty fact.

    ``retained`` is either the retained lines or their per-sale sums from
    :func:`line_totals_of_retained_sales`.
    """
    naive = (retained.select(F.lit("naive").alias("_src"), "_v") if "_v" in retained.columns
             else _tagged_prices(retained, "naive"))
    both = naive.unionByName(_tagged_prices(fact, "correct"))
    return both.agg(
        sum_money(F.when(F.col("_src") == "naive", F.col("_v"))).alias("naive_total"),
        sum_money(F.when(F.col("_src") == "correct", F.col("_v"))).alias("correct_total"))


def dedup_effect(lines: DataFrame, fact: DataFrame,
                 per_sale: DataFrame | None = None) -> DataFrame:
    """One row: staged lines, sales, both totals and how much the naive total
    overstates the market, in percent. Every staged line has a sale id, so
    the line count is the sum of the per-sale line counts."""
    per_sale = per_sale_line_totals(lines) if per_sale is None else per_sale
    retained = line_totals_of_retained_sales(lines, fact, per_sale)
    tagged = (per_sale.select(F.lit("line").alias("_src"), F.lit(None).cast("double").alias("_v"),
                              F.col("_lines").alias("_n"))
              .unionByName(retained.select(F.lit("naive").alias("_src"), "_v",
                                           F.lit(0).cast("long").alias("_n")))
              .unionByName(_tagged_prices(fact, "correct").withColumn("_n", F.lit(0).cast("long"))))
    totals = tagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("staged_lines"),
        F.count_if(F.col("_src") == "correct").alias("sales"),
        sum_money(F.when(F.col("_src") == "naive", F.col("_v"))).alias("naive_total"),
        sum_money(F.when(F.col("_src") == "correct", F.col("_v"))).alias("correct_total"))
    return totals.select(
        "staged_lines", "sales", "naive_total", "correct_total",
        ((safe_ratio("naive_total", "correct_total") - 1) * 100).alias("overstatement_pct"))
