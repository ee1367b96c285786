"""Reports behind the control figures and the dashboard pages.

Each function takes the fact (and a dimension where the report needs one) and
returns a small DataFrame. Orderings carry a tie-breaker so results are
deterministic; top-k reports use ``orderBy().limit()``, which Spark runs as a
per-task top-k merged once, never a global sort of all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salegrain.functions.frames import checked_broadcast, join_on_keys
from salegrain.functions.median import approx_median, exact_medians
from salegrain.functions.money import sum_money
from salegrain.functions.ratios import relative_change, safe_ratio
from salegrain.operators.dimensions import type_display_order
from salegrain.operators.measures import (gap_to_benchmark, house_share, index_base_100,
                                          median_price_m2_prior_year, reliable_median,
                                          slice_measures, with_month, with_year, yoy_change)
from salegrain.rules import OFF_PLAN_NATURE


def median_by_year_type(fact: DataFrame) -> DataFrame:
    """Median price per m2 and sales per year and property type, in order."""
    m = slice_measures(with_year(fact), ["annee", "type_bien_key"],
                       ["median_price_m2", "sales_count"])
    return (m.select("annee", "type_bien_key",
                     F.col("median_price_m2").alias("prix_m2_median"),
                     F.col("sales_count").alias("ventes"))
            .orderBy(F.col("annee").asc_nulls_last(), F.col("type_bien_key").asc_nulls_last()))


def median_by_year_type_all_rules(facts: DataFrame) -> DataFrame:
    """The flagship medians for every rule set of a multi-rule fact."""
    m = slice_measures(with_year(facts), ["rule_set", "annee", "type_bien_key"],
                       ["median_price_m2", "sales_count"])
    return (m.select("rule_set", "annee", "type_bien_key",
                     F.col("median_price_m2").alias("prix_m2_median"),
                     F.col("sales_count").alias("ventes"))
            .orderBy("rule_set", F.col("annee").asc_nulls_last(),
                     F.col("type_bien_key").asc_nulls_last()))


def _commune_names(communes: DataFrame) -> DataFrame:
    return checked_broadcast(communes.select("commune_key", "nom_commune", "code_departement"))


def top_communes(fact: DataFrame, communes: DataFrame, k: int = 10,
                 min_sales: int = 50) -> DataFrame:
    """The k municipality names with the highest median price per m2 among
    names with at least ``min_sales`` sales. Homonyms pool together."""
    named = fact.join(_commune_names(communes), "commune_key")
    m = slice_measures(named, ["nom_commune"], ["median_price_m2", "sales_count"])
    top = (m.where(F.col("sales_count") >= min_sales)
           .orderBy(F.col("median_price_m2").desc(), F.col("nom_commune").asc_nulls_last())
           .limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("median_price_m2").desc(), F.col("nom_commune").asc_nulls_last())))
    return ranked.select("nom_commune", F.col("median_price_m2").alias("prix"),
                         F.col("sales_count").alias("nb"), F.col("rank").cast("int"))


def merged_commune_count(communes: DataFrame) -> DataFrame:
    """Number of municipalities flagged as carrying a former municipality."""
    return communes.agg(F.count_if(F.col("issue_de_fusion")).alias("merged_communes"))


def sales_count_by_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy("type_bien_key").agg(F.count(F.lit(1)).alias("sales_count"))


def transaction_volume_by_year(fact: DataFrame) -> DataFrame:
    return slice_measures(with_year(fact), ["annee"], ["sales_count", "transaction_volume"])


def median_price_by_year(fact: DataFrame) -> DataFrame:
    return slice_measures(with_year(fact), ["annee"], ["sales_count", "median_price"])


def median_price_m2_by_commune(fact: DataFrame) -> DataFrame:
    return slice_measures(fact, ["commune_key"], ["sales_count", "median_price_m2"])


def median_surface_by_type(fact: DataFrame) -> DataFrame:
    return slice_measures(fact, ["type_bien_key"], ["sales_count", "median_surface"])


def measures_by_commune_year(fact: DataFrame) -> DataFrame:
    return slice_measures(with_year(fact), ["commune_key", "annee"])


def yoy_change_by_type(fact: DataFrame) -> DataFrame:
    return yoy_change(fact, ["type_bien_key"]).select(
        "annee", "type_bien_key", "median_price_m2", "prior_median_price_m2", "yoy_change")


def median_price_m2_prior_year_by_type(fact: DataFrame) -> DataFrame:
    return median_price_m2_prior_year(fact, ["type_bien_key"]).select(
        "annee", "type_bien_key", "median_price_m2", "prior_median_price_m2")


def index_base_100_by_year(fact: DataFrame, base_year: int = 2020) -> DataFrame:
    return index_base_100(fact, base_year)


def index_by_type(fact: DataFrame, base_year: int = 2020) -> DataFrame:
    """Index base 100 per year and property type, in display order."""
    idx = index_base_100(fact, base_year, ["type_bien_key"])
    return (idx.select("annee", "type_bien_key", type_display_order().alias("ordre_affichage"),
                       "median_price_m2", "index_100")
            .orderBy(F.col("annee").asc_nulls_last(), "ordre_affichage", "type_bien_key"))


def house_share_by_year(fact: DataFrame) -> DataFrame:
    return house_share(with_year(fact), ["annee"])


def house_share_by_commune(fact: DataFrame) -> DataFrame:
    return house_share(fact, ["commune_key"])


def gap_to_department_by_year(fact: DataFrame) -> DataFrame:
    """Gap of each municipality's yearly median to the median of every sale
    of that year, whatever its municipality."""
    return gap_to_benchmark(with_year(fact), ["commune_key", "annee"], ["annee"]).select(
        "commune_key", "annee", "median_price_m2", "benchmark_median", "gap")


def gap_to_own_department(fact: DataFrame, communes: DataFrame) -> DataFrame:
    """Gap of each municipality's median to the median of its own department,
    the department being the one its dimension row holds."""
    located = fact.join(_commune_names(communes).select("commune_key", "code_departement"),
                        "commune_key")
    per_commune = slice_measures(located, ["commune_key", "code_departement"],
                                 ["sales_count", "median_price_m2"])
    dept = exact_medians(located, ["code_departement"], {"department_median": "prix_m2"})
    joined = join_on_keys(per_commune, dept, ["code_departement"])
    return joined.select("commune_key", "code_departement", "sales_count", "median_price_m2",
                         "department_median",
                         relative_change("median_price_m2", "department_median").alias("gap"))


def reliable_median_by_commune(fact: DataFrame, min_sales: int = 30) -> DataFrame:
    return reliable_median(fact, ["commune_key"], min_sales)


def commune_gap_map(fact: DataFrame, min_sales: int = 30) -> DataFrame:
    """Per municipality, the gap of its reliable median to the median of all
    sales; the benchmark always covers every sale."""
    rel = reliable_median(fact, ["commune_key"], min_sales).where(F.col("commune_key").isNotNull())
    bench = exact_medians(fact, [], {"benchmark_median": "prix_m2"})
    joined = join_on_keys(rel, bench, [])
    return joined.select("commune_key", "sales_count", "reliable_median", "benchmark_median",
                         relative_change("reliable_median", "benchmark_median").alias("gap"))


def commune_extremes(fact: DataFrame, k: int = 10, min_sales: int = 30) -> DataFrame:
    """The k dearest and k cheapest municipalities by reliable median."""
    rel = (reliable_median(fact, ["commune_key"], min_sales)
           .where(F.col("reliable_median").isNotNull() & F.col("commune_key").isNotNull()))
    sides = []
    for side, order in (("dearest", F.col("reliable_median").desc()),
                        ("cheapest", F.col("reliable_median").asc())):
        top = rel.orderBy(order, F.col("commune_key").asc()).limit(k)
        sides.append(top.select(
            F.lit(side).alias("side"),
            F.row_number().over(Window.orderBy(order, F.col("commune_key").asc())).cast("int").alias("rank"),
            "commune_key", "reliable_median", "sales_count"))
    return sides[0].unionByName(sides[1])


def overview_kpis(fact: DataFrame, year: int = 2024) -> DataFrame:
    """Sales, median price per m2 and the change on the prior year, one row."""
    dated = with_year(fact).where(F.col("annee").isin(year, year - 1))
    per_year = slice_measures(dated, ["annee"], ["sales_count", "median_price_m2"])
    row = per_year.agg(
        F.coalesce(F.max(F.when(F.col("annee") == year, F.col("sales_count"))), F.lit(0))
        .cast("long").alias("sales_count"),
        F.max(F.when(F.col("annee") == year, F.col("median_price_m2"))).alias("median_price_m2"),
        F.max(F.when(F.col("annee") == year - 1, F.col("median_price_m2"))).alias("prior_median_price_m2"))
    return row.withColumn("yoy_change", relative_change("median_price_m2", "prior_median_price_m2"))


def _months(dates: DataFrame) -> DataFrame:
    return dates.groupBy("annee_mois").agg(F.min("annee").alias("annee"), F.min("mois").alias("mois"))


def sales_by_month(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales per month of the calendar, empty months as 0, in calendar order."""
    counts = with_month(fact).groupBy("annee_mois").agg(F.count(F.lit(1)).alias("sales_count"))
    joined = _months(dates).join(counts, "annee_mois", "left")
    return (joined.select("annee_mois", "annee", "mois",
                          F.coalesce("sales_count", F.lit(0)).cast("long").alias("sales_count"))
            .orderBy("annee_mois"))


def sales_by_year(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales per year of the calendar, empty years as 0."""
    years = dates.select("annee").distinct()
    counts = with_year(fact).groupBy("annee").agg(F.count(F.lit(1)).alias("sales_count"))
    return (years.join(counts, "annee", "left")
            .select("annee", F.coalesce("sales_count", F.lit(0)).cast("long").alias("sales_count"))
            .orderBy("annee"))


def prior_year_by_month(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per calendar month: sales, median price per m2, the same month's median
    one year earlier and the change."""
    dated = with_month(fact)
    per_month = slice_measures(dated, ["annee_mois"], ["sales_count", "median_price_m2"])
    prior = per_month.select((F.col("annee_mois") + 100).alias("annee_mois"),
                             F.col("median_price_m2").alias("prior_median_price_m2"))
    months = _months(dates).select("annee_mois")
    joined = months.join(per_month, "annee_mois", "left").join(prior, "annee_mois", "left")
    return (joined.select("annee_mois",
                          F.coalesce("sales_count", F.lit(0)).cast("long").alias("sales_count"),
                          "median_price_m2", "prior_median_price_m2",
                          relative_change("median_price_m2", "prior_median_price_m2").alias("yoy_change"))
            .orderBy("annee_mois"))


def quarterly_median_price_m2(fact: DataFrame) -> DataFrame:
    """Median price per m2 and sales per quarter ('2024-T1') and type."""
    dated = with_year(fact).withColumn(
        "annee_trimestre", F.format_string("%d-T%d", F.year("date_key"), F.quarter("date_key")))
    return slice_measures(dated, ["annee_trimestre", "type_bien_key"],
                          ["sales_count", "median_price_m2"])


def commune_yoy_change(fact: DataFrame, min_sales: int = 30) -> DataFrame:
    """Per municipality and year: the yearly median beside the prior year's,
    and the change only where both years have ``min_sales`` sales."""
    keys = ["commune_key", "annee"]
    cur = slice_measures(with_year(fact), keys, ["sales_count", "median_price_m2"])
    prior = cur.select("commune_key", (F.col("annee") + 1).alias("annee"),
                       F.col("sales_count").alias("prior_sales_count"),
                       F.col("median_price_m2").alias("prior_median_price_m2"))
    joined = join_on_keys(cur, prior, keys)
    prior_n = F.coalesce("prior_sales_count", F.lit(0)).cast("long")
    enough = (F.col("sales_count") >= min_sales) & (prior_n >= min_sales)
    return joined.select(
        *keys, "sales_count", "median_price_m2", prior_n.alias("prior_sales_count"),
        "prior_median_price_m2",
        F.when(enough, relative_change("median_price_m2", "prior_median_price_m2")).alias("yoy_change"))


def price_by_type_rooms(fact: DataFrame) -> DataFrame:
    """Median price per m2 per number of rooms and type (NULL rooms a group)."""
    return slice_measures(fact, ["nombre_pieces", "type_bien_key"],
                          ["sales_count", "median_price_m2"])


def surface_distribution(fact: DataFrame, width: float = 20.0) -> DataFrame:
    """Sales per band [start, start + width) of built area."""
    band = (F.floor(F.col("surface_bati") / F.lit(width)) * F.lit(width)).cast("double")
    return (fact.groupBy(band.alias("band_start")).agg(F.count(F.lit(1)).alias("sales_count"))
            .orderBy(F.col("band_start").asc_nulls_last()))


def approx_median_price_m2_by_commune(fact: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Per municipality: exact sales count and an approximate median price per
    m2 from a mergeable sketch of fixed size per group."""
    return fact.groupBy("commune_key").agg(
        F.count(F.lit(1)).alias("sales_count"),
        approx_median("prix_m2", relative_error).alias("approx_median_price_m2"))


def off_plan_share(lines: DataFrame) -> DataFrame:
    """Share of the market the sale-only filter removes because it is off-plan.

    At sale grain (one price per sale id, never one per line): the number and
    total price of all priced sales, of those whose lines carry the off-plan
    nature, and the off-plan shares of count and volume.
    """
    per_sale = lines.groupBy("id_mutation").agg(
        F.max("valeur_fonciere").alias("price"),
        (F.count_if(F.col("nature_mutation") == OFF_PLAN_NATURE) > 0).alias("off_plan"))
    priced = per_sale.where(F.col("price") > 0)
    totals = priced.agg(
        F.count(F.lit(1)).alias("sales"),
        sum_money(F.col("price")).alias("volume"),
        F.count_if("off_plan").alias("off_plan_sales"),
        sum_money(F.when(F.col("off_plan"), F.col("price"))).alias("off_plan_volume"))
    return totals.select(
        "sales", "volume", "off_plan_sales",
        F.coalesce("off_plan_volume", F.lit(0.0)).alias("off_plan_volume"),
        safe_ratio("off_plan_sales", "sales").alias("off_plan_sales_share"),
        safe_ratio(F.coalesce("off_plan_volume", F.lit(0.0)), "volume").alias("off_plan_volume_share"))



def sales_by_department_year(fact: DataFrame, communes: DataFrame) -> DataFrame:
    """Sales, sale-grain volume and median price per m2 per department (as the
    municipality dimension holds it) and year."""
    located = with_year(fact).join(
        _commune_names(communes).select("commune_key", "code_departement"), "commune_key", "left")
    return slice_measures(located, ["code_departement", "annee"],
                          ["sales_count", "transaction_volume", "median_price_m2"])


def commune_index_by_year(fact: DataFrame, base_year: int = 2020, min_sales: int = 30) -> DataFrame:
    """Base-100 index per municipality and year, shown only where both the
    year and the base year have at least ``min_sales`` sales of the
    municipality; the municipality's own base-year median is the base."""
    keys = ["commune_key", "annee"]
    cur = slice_measures(with_year(fact), keys, ["sales_count", "median_price_m2"])
    base = (cur.where(F.col("annee") == base_year)
            .select("commune_key", F.col("sales_count").alias("base_sales_count"),
                    F.col("median_price_m2").alias("base_median_price_m2")))
    joined = join_on_keys(cur, base, ["commune_key"])
    base_n = F.coalesce("base_sales_count", F.lit(0)).cast("long")
    enough = (F.col("sales_count") >= min_sales) & (base_n >= min_sales)
    return joined.select(
        *keys, "sales_count", "median_price_m2", base_n.alias("base_sales_count"),
        "base_median_price_m2",
        F.when(enough, F.lit(100.0) * safe_ratio("median_price_m2", "base_median_price_m2"))
        .alias("index_100"))


def price_growth_ranking(fact: DataFrame, start_year: int = 2021, end_year: int = 2024,
                         min_sales: int = 30) -> DataFrame:
    """Municipalities ranked by the change of their median price per m2 between
    two years, highest growth first, equal growth by municipality code. Only
    those with at least ``min_sales`` sales in both years are listed."""
    sales = with_year(fact).where(F.col("commune_key").isNotNull())

    def of_year(year: int, side: str) -> DataFrame:
        measures = slice_measures(sales.where(F.col("annee") == year), ["commune_key"],
                                  ["sales_count", "median_price_m2"])
        return measures.where(F.col("sales_count") >= min_sales).select(
            "commune_key", F.col("sales_count").alias(f"{side}_sales_count"),
            F.col("median_price_m2").alias(f"{side}_median_price_m2"))

    start = F.col("start_median_price_m2")
    both = (of_year(start_year, "start").join(of_year(end_year, "end"), "commune_key")
            .withColumn("growth", (F.col("end_median_price_m2") - start) / start))
    order = Window.orderBy(F.col("growth").desc(), F.col("commune_key"))
    return both.select(F.row_number().over(order).cast("int").alias("rank"), "commune_key",
                       "start_sales_count", "end_sales_count", "start_median_price_m2",
                       "end_median_price_m2", "growth")
