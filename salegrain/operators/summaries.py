"""Small monthly summaries of the sales, from which any slice's figures follow.

A summary holds the number of sales, their volume and a sketch of each measure's
values. Sketches merge without losing accuracy, unlike medians, so the figures
of a quarter, a region or a year to date need no sale to be read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.functions.money import sum_money
from salegrain.operators.measures import MEDIAN_MEASURES, with_month

SUMMARY_KEYS = ["annee_mois", "type_bien_key", "commune_key"]
# Size parameter of a sketch: ranks are off by about 0.2 % of the sales, whatever was merged. A sketch holds
# a few thousand values at most, and all of them for smaller groups.
SKETCH_SIZE = 2000


def monthly_summaries(fact: DataFrame) -> DataFrame:
    """One summary per month, type and municipality; sales without a date are left out."""
    return with_month(fact).groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("sales_count"), sum_money(F.col("valeur_fonciere")).alias("transaction_volume"),
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias(f"{m}_sketch") for m, c in MEDIAN_MEASURES.items()])


def combined(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """The summaries merged into one for each group of ``by``."""
    return summaries.groupBy(*by).agg(
        F.sum("sales_count").alias("sales_count"), sum_money(F.col("transaction_volume")).alias("transaction_volume"),
        *[F.kll_merge_agg_double(f"{m}_sketch", SKETCH_SIZE).alias(f"{m}_sketch") for m in MEDIAN_MEASURES])


def figures(summaries: DataFrame) -> DataFrame:
    """The summaries with their sketches replaced by approximate medians; NULL where a measure has no value."""
    sketches = {m: f"{m}_sketch" for m in MEDIAN_MEASURES}
    others = [c for c in summaries.columns if c not in sketches.values()]
    return summaries.select(*others, *[
        F.when(F.kll_sketch_get_n_double(s) > 0, F.kll_sketch_get_quantile_double(s, F.lit(0.5))).alias(f"approx_{m}")
        for m, s in sketches.items()])


def year_to_date(summaries: DataFrame) -> DataFrame:
    """Figures from 1 January to the end of each month, per type and municipality and for all municipalities.

    Every month to December has a row once the year has a sale. Sales without
    a municipality count only among all of them.
    """
    everywhere = combined(summaries, ["annee_mois", "type_bien_key"])
    levels = (summaries.where("commune_key is not null").withColumn("territory_level", F.lit("commune"))
              .unionByName(everywhere.withColumn("commune_key", F.lit(None).cast("string"))
                           .withColumn("territory_level", F.lit("all"))))
    reached = levels.select(F.expr("explode(sequence(annee_mois, int(annee_mois div 100 * 100 + 12)))").alias("_until"), "*")
    keys = ["annee_mois", "type_bien_key", "territory_level", "commune_key"]
    return figures(combined(reached.drop("annee_mois").withColumnRenamed("_until", "annee_mois"), keys))
