"""Data tests of the star. A check returns its violating rows and passes when
it returns none; ``quality_report`` runs all 24 and reports every outcome.

Every check takes tables, not a build, so it runs as well on a corrupted copy
of the marts as on the real ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.rules import DEFAULT_RULES, DWELLING_TYPES, Rules

FACT_NOT_NULL = ["mutation_key", "id_mutation", "date_key", "commune_key",
                 "type_bien_key", "valeur_fonciere", "surface_bati", "prix_m2"]
UNIQUE_KEYS = [("fct_mutation", "mutation_key"), ("fct_mutation", "id_mutation"),
               ("dim_commune", "commune_key"), ("dim_date", "date_key"),
               ("dim_type_bien", "type_bien_key")]
FACT_LINKS = [("date_key", "dim_date", "date_key"),
              ("commune_key", "dim_commune", "commune_key"),
              ("type_bien_key", "dim_type_bien", "type_bien_key")]
NOT_NULL = ([("fct_mutation", c) for c in FACT_NOT_NULL]
            + [("dim_commune", "commune_key"), ("dim_commune", "nom_commune"),
               ("dim_date", "date_key"), ("dim_date", "annee"),
               ("dim_type_bien", "type_bien_key")])


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(c: str):
    return F.col(c).cast("string")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_not_null_fact(fact: DataFrame, columns: Sequence[str] = tuple(FACT_NOT_NULL)) -> DataFrame:
    """One row per fact row and required column holding NULL, in one scan."""
    flags = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("missing"))
                      for c in columns])
    return (fact.select("mutation_key", F.explode(flags).alias("f"))
            .where("f.missing").select("f.column_name", "mutation_key"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values in the fact and the dimensions. All keys are
    tagged with their table and column and counted in one aggregate."""
    keys = _union([tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                     _as_text(c).alias("value"))
                   for t, c in UNIQUE_KEYS])
    return (keys.where(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row. The join
    strategy is left to adaptive execution, which broadcasts the parent keys
    when their measured size is small."""
    keys = parent.select(F.col(key).alias("_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_key"), "left_anti")


def check_relationships_fact(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose date, commune or type key names no dimension row.

    Each key is checked against its own dimension. The dimensions are small
    beside the fact, so they are broadcast where the planner finds them small
    enough, and a type that a third of all sales share gathers no rows.
    """
    fact = tables["fct_mutation"]
    return _union([
        check_relationships(fact, column, tables[dimension], key)
        .select(F.lit(column).alias("column_name"), "mutation_key", _as_text(column).alias("value"))
        for column, dimension, key in FACT_LINKS])


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_accepted_type_labels(types: DataFrame) -> DataFrame:
    return check_accepted_values(types, "libelle", DWELLING_TYPES)


def check_unit_price_bounds(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fact rows whose prix_m2 is NULL or outside the inclusive bounds."""
    p = F.col("prix_m2")
    return (fact.where(p.isNull() | (p < rules.prix_m2_min) | (p > rules.prix_m2_max))
            .select("mutation_key", "id_mutation", "prix_m2"))


def check_dedup_effective(totals: DataFrame) -> DataFrame:
    """The totals, when the naive line total no longer exceeds the sale total.
    NULL totals (an empty fact) return nothing."""
    return (totals.where(F.col("naive_total") <= F.col("correct_total"))
            .select("naive_total", "correct_total",
                    (F.col("naive_total") - F.col("correct_total")).alias("difference")))


def _count_rows(df: DataFrame, test: str, table: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(test).alias("test"), F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"), "failures")


def _counts_by(rows: DataFrame, test: str, cells: list[tuple[str, str]]) -> DataFrame:
    """One row per (table, column) of ``cells`` with the number of ``rows``
    tagged with it, 0 included, from one aggregate."""
    counts = rows.agg(*[F.count_if((F.col("table_name") == t) & (F.col("column_name") == c))
                        .alias(f"_{i}") for i, (t, c) in enumerate(cells)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(test).alias("test"), F.lit(t).alias("table_name"),
                 F.lit(c).alias("column_name"), F.col(f"_{i}").alias("failures"))
        for i, (t, c) in enumerate(cells)])).alias("r")).select("r.*")


def quality_report(tables: dict[str, DataFrame], totals: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All 24 data tests, one row each: test, table_name, column_name,
    failures and passed. Every test runs whatever the others find.

    Not-null tests cost one aggregate per table; all unique tests share one
    aggregate, and each relationship test is one anti-join.
    """
    parts = []
    for table in ("fct_mutation", "dim_commune", "dim_date", "dim_type_bien"):
        cols = [c for t, c in NOT_NULL if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit("not_null").alias("test"), F.lit(table).alias("table_name"),
                     F.lit(c).alias("column_name"), F.col(c).alias("failures"))
            for c in cols])).alias("r")).select("r.*"))
    dups = check_unique_keys(tables)
    parts.append(_counts_by(dups, "unique", [(t, c) for t, c in UNIQUE_KEYS]))
    orphans = check_relationships_fact(tables).withColumn("table_name", F.lit("fct_mutation"))
    parts.append(_counts_by(orphans, "relationships", [("fct_mutation", c) for c, _, _ in FACT_LINKS]))
    parts.append(_count_rows(check_accepted_type_labels(tables["dim_type_bien"]),
                             "accepted_values", "dim_type_bien", "libelle"))
    parts.append(_count_rows(check_unit_price_bounds(tables["fct_mutation"], rules),
                             "prix_m2_in_bounds", "fct_mutation", "prix_m2"))
    parts.append(_count_rows(check_dedup_effective(totals),
                             "valeur_fonciere_not_duplicated", "fct_mutation", "valeur_fonciere"))
    report = _union(parts)
    return report.select("test", "table_name", "column_name",
                         F.col("failures").cast("long").alias("failures"),
                         (F.col("failures") == 0).alias("passed"))
