"""Dashboard measures evaluated as DataFrame aggregations over the fact.

Every measure is computed from fact rows for the context it is asked for:
medians never roll up, so each denominator (prior year, base year, all
municipalities, own department) is its own exact median over the rows of
that context, never a combination of smaller medians.

A context is the grouping columns ``by`` plus filters ``where`` (column ->
allowed values; ``None`` among them admits NULL). Measures read the fact or
the widened star (``joins.star_join``), so filters may name fact or dimension
columns. Some measures deliberately leave part of the context out of their
reference value: the base-100 index ignores every date filter, the gap to
all municipalities ignores every municipality filter, and the house share
counts houses whatever the filter on the type label.

Sales with a NULL date belong to no year and are left out of every per-year
measure. The year comes straight from the date key; that equals joining the
gap-free calendar, which covers every day of every year the fact spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.functions.frames import join_on_keys
from salegrain.functions.median import exact_medians
from salegrain.functions.money import sum_money
from salegrain.functions.ratios import relative_change, safe_ratio, share
from salegrain.rules import HOUSE

# Base measures and the fact column each one reads.
MEDIAN_MEASURES = {
    "median_price": "valeur_fonciere",
    "median_price_m2": "prix_m2",
    "median_surface": "surface_bati",
}
BASE_MEASURES = ["sales_count", "transaction_volume", *MEDIAN_MEASURES]

# Columns of each dimension, as they appear in the fact or the widened star.
DATE_COLUMNS = {"date_key", "date", "date_mutation", "annee", "trimestre", "mois", "nom_mois",
                "jour_du_mois", "jour_semaine", "est_week_end", "annee_mois", "annee_trimestre"}
COMMUNE_COLUMNS = {"commune_key", "code_commune", "nom_commune", "code_departement",
                   "premiere_mutation", "derniere_mutation", "nb_lignes_source",
                   "nb_anciennes_communes", "issue_de_fusion"}
TYPE_LABEL_COLUMNS = {"libelle", "type_bien_key"}

Where = dict  # column name -> allowed values


def restrict(df: DataFrame, where: Where | None) -> DataFrame:
    """Keep the rows whose columns hold one of the allowed values."""
    for column, values in (where or {}).items():
        values = list(values)
        present = [v for v in values if v is not None]
        cond = F.col(column).isin(*present) if present else F.lit(False)
        if len(present) < len(values):
            cond = cond | F.col(column).isNull()
        df = df.where(cond)
    return df


def without(where: Where | None, columns: set[str]) -> Where:
    """The filters that do not name any of ``columns``."""
    return {k: v for k, v in (where or {}).items() if k not in columns}


def with_year(fact: DataFrame) -> DataFrame:
    """Dated sales with their calendar year as annee."""
    return (fact.where(F.col("date_key").isNotNull())
            .withColumn("annee", F.year("date_key").cast("long")))


def with_month(fact: DataFrame) -> DataFrame:
    """Dated sales with annee_mois = year * 100 + month."""
    return with_year(fact).withColumn(
        "annee_mois", (F.year("date_key") * 100 + F.month("date_key")).cast("int"))


def _plain_aggregates(measures: Sequence[str]):
    out = []
    if "sales_count" in measures:
        out.append(F.count(F.lit(1)).alias("sales_count"))
    if "transaction_volume" in measures:
        out.append(sum_money(F.col("valeur_fonciere")).alias("transaction_volume"))
    if "house_sales" in measures:
        out.append(F.count_if(F.col("type_bien_key") == HOUSE).alias("house_sales"))
    return out


def slice_measures(df: DataFrame, by: Sequence[str],
                   measures: Sequence[str] = tuple(BASE_MEASURES),
                   where: Where | None = None) -> DataFrame:
    """Evaluate several measures at once for every group of ``by`` among the
    rows that pass ``where``.

    Counts and sums come from one aggregate. The medians share one selection
    and are joined to it on the group columns, NULL keys matching.
    """
    by = list(by)
    df = restrict(df, where)
    plain = _plain_aggregates(measures)
    medians = {m: c for m, c in MEDIAN_MEASURES.items() if m in measures}
    if not plain:
        plain = [F.count(F.lit(1)).alias("_rows")]
    if medians:
        result = exact_medians(df, by, medians, aggregates=plain)
    else:
        result = df.groupBy(*by).agg(*plain)
    return result.select(*by, *[m for m in measures if m in result.columns])


def measure_by(df: DataFrame, by: Sequence[str], measure: str,
               where: Where | None = None) -> DataFrame:
    """One measure per group: ``by`` columns and the measure."""
    return slice_measures(df, by, [measure], where)


def median_price_m2_prior_year(fact: DataFrame, by: Sequence[str] = ("type_bien_key",),
                               where: Where | None = None) -> DataFrame:
    """Median price per m2 per year and ``by`` beside the same median one year
    earlier. A missing year stays NULL; no older year stands in for it. Date
    filters select the current years; the prior value of a year is computed
    from the year before it under every other filter."""
    keys = ["annee", *by]
    dated = with_year(fact)
    current = measure_by(dated, keys, "median_price_m2", where)
    every_year = (current if not set(where or {}) & DATE_COLUMNS
                  else measure_by(dated, keys, "median_price_m2", without(where, DATE_COLUMNS)))
    prior = every_year.select((F.col("annee") + 1).alias("annee"), *by,
                              F.col("median_price_m2").alias("prior_median_price_m2"))
    return join_on_keys(current, prior, keys)


def yoy_change(fact: DataFrame, by: Sequence[str] = ("type_bien_key",),
               where: Where | None = None) -> DataFrame:
    """Year-on-year change of the median price per m2, as a fraction."""
    return median_price_m2_prior_year(fact, by, where).withColumn(
        "yoy_change", relative_change("median_price_m2", "prior_median_price_m2"))


def index_base_100(fact: DataFrame, base_year: int = 2020,
                   by: Sequence[str] = (), where: Where | None = None) -> DataFrame:
    """100 x median price per m2 / the base year's median. The base drops
    every date filter and date column from the context and keeps the rest;
    NULL where the base is missing."""
    by = list(by)
    dated = with_year(fact)
    per_year = measure_by(dated, ["annee", *by], "median_price_m2", where)
    base_by = [b for b in by if b not in DATE_COLUMNS]
    if base_by == by and not set(where or {}) & DATE_COLUMNS:
        base_rows = per_year.where(F.col("annee") == base_year)
    else:
        base_rows = measure_by(dated.where(F.col("annee") == base_year), base_by,
                               "median_price_m2", without(where, DATE_COLUMNS))
    base = base_rows.select(*base_by, F.col("median_price_m2").alias("_base"))
    joined = join_on_keys(per_year, base, base_by)
    return joined.select("annee", *by, "median_price_m2",
                         (F.lit(100.0) * safe_ratio("median_price_m2", "_base")).alias("index_100"))


def house_share(df: DataFrame, by: Sequence[str], where: Where | None = None) -> DataFrame:
    """Sales, house sales and the share of houses per group; NULL (blank, not
    0) where a group has no house. House sales replace any filter on the type
    label with 'house'; the sales count keeps every filter."""
    by = list(by)
    if not set(where or {}) & TYPE_LABEL_COLUMNS:
        counts = slice_measures(df, by, ["sales_count", "house_sales"], where)
    else:
        counts = slice_measures(df, by, ["sales_count"], where)
        houses = slice_measures(df, by, ["house_sales"], without(where, TYPE_LABEL_COLUMNS))
        counts = join_on_keys(counts, houses, by)
        counts = counts.withColumn("house_sales", F.coalesce("house_sales", F.lit(0)).cast("long"))
    return counts.withColumn("house_share", share("house_sales", "sales_count"))


def gap_to_benchmark(df: DataFrame, by: Sequence[str], benchmark_by: Sequence[str],
                     where: Where | None = None) -> DataFrame:
    """Median price per m2 per group of ``by`` and its relative gap to the
    median over the wider context ``benchmark_by`` (a subset of ``by``). The
    benchmark ignores every municipality filter."""
    by, benchmark_by = list(by), list(benchmark_by)
    medians = measure_by(df, by, "median_price_m2", where)
    bench = exact_medians(restrict(df, without(where, COMMUNE_COLUMNS)), benchmark_by,
                          {"benchmark_median": "prix_m2"})
    joined = join_on_keys(medians, bench, benchmark_by)
    return joined.withColumn("gap", relative_change("median_price_m2", "benchmark_median"))


def reliable_median(df: DataFrame, by: Sequence[str], min_sales: int = 30,
                    where: Where | None = None) -> DataFrame:
    """Sales count and the median price per m2, shown only where at least
    ``min_sales`` sales support it."""
    counts = slice_measures(df, by, ["sales_count", "median_price_m2"], where)
    return counts.select(*by, "sales_count",
                         F.when(F.col("sales_count") >= min_sales, F.col("median_price_m2"))
                         .alias("reliable_median"))
