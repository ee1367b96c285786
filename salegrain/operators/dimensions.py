"""The three dimensions of the star: municipality, calendar and property type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.rules import FLAT, HOUSE

# Column order of each dimension table.
DIM_COMMUNE_COLUMNS = [
    "commune_key", "code_commune", "nom_commune", "code_departement",
    "premiere_mutation", "derniere_mutation", "nb_lignes_source",
    "nb_anciennes_communes", "issue_de_fusion",
]

DIM_DATE_COLUMNS = [
    "date_key", "date", "annee", "trimestre", "mois", "nom_mois",
    "jour_du_mois", "jour_semaine", "est_week_end", "annee_mois",
    "annee_trimestre",
]

DIM_TYPE_COLUMNS = ["type_bien_key", "libelle", "ordre_affichage"]


def _former_code():
    """The former municipality code, with empty text read as absent."""
    return F.when(F.col("ancien_code_commune") != "", F.col("ancien_code_commune"))


def commune_variants(lines: DataFrame) -> DataFrame:
    """Pre-aggregate staged lines to one row per distinct (code, name,
    department, former code) with line counts and date range.

    This is the only step that reads every line. It is a hash aggregate on
    text keys, combined map-side, so a municipality holding a large share of
    the lines reduces to a few rows per task before anything is shuffled.
    Everything else about municipalities is computed from its small output.
    """
    return (lines.where(F.col("code_commune").isNotNull())
            .groupBy("code_commune", "nom_commune", "code_departement",
                     _former_code().alias("ancien_code_commune"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("date_mutation").alias("first"),
                 F.max("date_mutation").alias("last")))


def commune_activity(lines: DataFrame) -> DataFrame:
    """Per municipality code over all staged lines: one name and department
    seen (the smallest), line count, first and last sale date."""
    return (commune_variants(lines).groupBy("code_commune")
            .agg(F.min("nom_commune").alias("nom_commune"),
                 F.min("code_departement").alias("code_departement"),
                 F.sum("n").alias("nb_lignes_source"),
                 F.min("first").alias("premiere_mutation"),
                 F.max("last").alias("derniere_mutation")))


def commune_mergers(lines: DataFrame) -> DataFrame:
    """Per municipality code, the number of distinct former codes on its
    lines; NULL and empty former codes are ignored."""
    return (lines.where(F.col("code_commune").isNotNull())
            .select("code_commune", _former_code().alias("ancien_code_commune"))
            .where(F.col("ancien_code_commune").isNotNull())
            .distinct()
            .groupBy("code_commune")
            .agg(F.count(F.lit(1)).alias("nb_anciennes_communes")))


def attach_mergers(activity: DataFrame, mergers: DataFrame) -> DataFrame:
    """Municipality dimension from activity and merger counts: a commune with
    no former code counts 0 and is not flagged as merged."""
    joined = activity.join(mergers, "code_commune", "left")
    n = F.coalesce(F.col("nb_anciennes_communes"), F.lit(0)).cast("long")
    return joined.select(
        F.col("code_commune").alias("commune_key"), "code_commune", "nom_commune",
        "code_departement", "premiere_mutation", "derniere_mutation",
        F.col("nb_lignes_source").cast("long").alias("nb_lignes_source"),
        n.alias("nb_anciennes_communes"), (n > 0).alias("issue_de_fusion"))


def dim_commune(lines: DataFrame) -> DataFrame:
    """The municipality dimension, one row per code seen on any staged line,
    including codes with no retained sale."""
    return dim_commune_from_variants(commune_variants(lines))


def dim_commune_from_variants(variants: DataFrame) -> DataFrame:
    """The municipality dimension from the output of ``commune_variants``."""
    per_code = (variants.groupBy("code_commune")
                .agg(F.min("nom_commune").alias("nom_commune"),
                     F.min("code_departement").alias("code_departement"),
                     F.sum("n").alias("nb_lignes_source"),
                     F.min("first").alias("premiere_mutation"),
                     F.max("last").alias("derniere_mutation"),
                     F.count_distinct("ancien_code_commune").alias("nb_anciennes_communes")))
    return per_code.select(
        F.col("code_commune").alias("commune_key"), "code_commune", "nom_commune",
        "code_departement", "premiere_mutation", "derniere_mutation",
        F.col("nb_lignes_source").cast("long").alias("nb_lignes_source"),
        F.col("nb_anciennes_communes").cast("long").alias("nb_anciennes_communes"),
        (F.col("nb_anciennes_communes") > 0).alias("issue_de_fusion")).select(*DIM_COMMUNE_COLUMNS)


def calendar_bounds(fact: DataFrame, date_col: str = "date_key") -> DataFrame:
    """One row: 1 January of the first sale year and 31 December of the last;
    both NULL when no sale has a date."""
    span = fact.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return span.select(
        F.trunc("lo", "year").alias("debut"),
        F.date_sub(F.add_months(F.trunc("hi", "year"), 12), 1).alias("fin"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from debut to fin, both included; none for NULL bounds."""
    return bounds.select(F.explode(F.sequence("debut", "fin", F.expr("interval 1 day"))).alias("jour"))


def calendar_attributes(spine: DataFrame, day: str = "jour") -> DataFrame:
    """Calendar columns of each day. Weekday 0 is Sunday; month names are
    English."""
    d = F.col(day)
    weekday = (F.dayofweek(d) - 1).cast("long")
    return spine.select(
        d.alias("date_key"), d.alias("date"),
        F.year(d).cast("long").alias("annee"),
        F.quarter(d).cast("long").alias("trimestre"),
        F.month(d).cast("long").alias("mois"),
        F.date_format(d, "MMMM").alias("nom_mois"),
        F.dayofmonth(d).cast("long").alias("jour_du_mois"),
        weekday.alias("jour_semaine"),
        weekday.isin(0, 6).alias("est_week_end"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("annee_mois"),
        F.format_string("%d-T%d", F.year(d), F.quarter(d)).alias("annee_trimestre"),
    )


def dim_date(fact: DataFrame) -> DataFrame:
    """Gap-free daily calendar over the whole years the fact's dates span."""
    return calendar_attributes(date_spine(calendar_bounds(fact))).select(*DIM_DATE_COLUMNS)


def type_display_order(label: str = "type_bien_key"):
    """Display order of property types: house 1, flat 2, anything else 99."""
    c = F.col(label)
    return F.when(c == HOUSE, 1).when(c == FLAT, 2).otherwise(99).cast("int")


def dim_type_bien(fact: DataFrame) -> DataFrame:
    """One row per property type present in the fact, labelled by itself."""
    types = fact.select("type_bien_key").where(F.col("type_bien_key").isNotNull()).distinct()
    return types.select("type_bien_key", F.col("type_bien_key").alias("libelle"),
                        type_display_order().alias("ordre_affichage")).select(*DIM_TYPE_COLUMNS)
