"""The dashboard's measures for every choice of its filters, so that it can be served without a query engine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salegrain.functions.frames import checked_broadcast, join_on_keys, materialize
from salegrain.functions.median import band, clean, middle_bands, middle_values
from salegrain.functions.money import money_parts, sum_parts
from salegrain.functions.ratios import relative_change, safe_ratio
from salegrain.operators.measures import BASE_MEASURES, MEDIAN_MEASURES

CUBE_KEYS = ["annee", "type_bien_key", "territory_level", "territory"]


def _value_or_all(name: str, kind: str) -> Column:
    """The value and NULL, which stands for all; just NULL for a row without a value."""
    column, everything = F.col(name), F.lit(None).cast(kind)
    return F.explode(F.when(column.isNotNull(), F.array(column, everything)).otherwise(F.array(everything))).alias(name)


def _cells(rows: DataFrame, departments: DataFrame) -> DataFrame:
    """Rows of a year, a type and a municipality, once for each of the cube's cells that they count in."""
    others = [c for c in rows.columns if c not in ("annee", "type_bien_key", "commune_key")]
    territory = F.filter(F.array(*[
        F.struct(F.lit(level).alias("territory_level"), code.cast("string").alias("territory"))
        for level, code in (("commune", F.col("commune_key")), ("department", F.col("_department")), ("all", F.lit(None)))]),
        lambda t: (t["territory_level"] == "all") | t["territory"].isNotNull())
    return (rows.join(departments, F.col("commune_key") == F.col("_commune"), "left")
            .select(_value_or_all("annee", "bigint"), "type_bien_key", territory.alias("_territory"), *others)
            .select("annee", _value_or_all("type_bien_key", "string"), "_territory", *others)
            .select("annee", "type_bien_key", F.explode("_territory").alias("t"), *others)
            .select("annee", "type_bien_key", "t.*", *others))


def dashboard_cube(fact: DataFrame, communes: DataFrame, base_year: int = 2020, min_sales: int = 30) -> DataFrame:
    """One row for each combination, with sales, of a year, a type and a territory, or all of them.

    A sale counts in up to twelve cells, but isn't copied into each: counts and
    totals of a year, type and municipality are added up. Medians don't roll
    up, but the counts of narrow bands of values do, and only the values of the
    one or two bands around a cell's middle are looked at again. Sales without a year, a municipality or
    a department are missing only from cells that name one. Changes, gaps and
    indices compare a cell with another one of the cube: the year before, all
    territories, or the base year, with the other filters as they are.
    """
    departments = communes.select(F.col("commune_key").alias("_commune"), F.col("code_departement").alias("_department"))
    grain = [F.year("date_key").cast("bigint").alias("annee"), "type_bien_key", "commune_key"]
    exact, beyond = money_parts(F.col("valeur_fonciere"))
    totals = _cells(fact.groupBy(*grain).agg(F.count(F.lit(1)).alias("_rows"), F.sum(exact).alias("_exact"),
                                             F.sum(beyond).alias("_beyond")), departments)
    totals = totals.groupBy(*CUBE_KEYS).agg(F.sum("_rows").alias("sales_count"),
                                            sum_parts(F.col("_exact"), F.col("_beyond")).alias("transaction_volume"))

    measures = F.array(*[F.struct(F.lit(i).alias("_m"), clean(c).alias("_v")) for i, c in enumerate(MEDIAN_MEASURES.values())])
    values = (fact.select(*grain, F.explode(measures).alias("_p")).select("annee", "type_bien_key", "commune_key", "_p.*")
              .where("_v is not null").groupBy("annee", "type_bien_key", "commune_key", "_m", "_v")
              .agg(F.count(F.lit(1)).alias("_rows")).withColumn("_band", band("_v")))
    values = materialize(values, "cube-values")
    keys = [*CUBE_KEYS, "_m"]
    bands = _cells(values.groupBy("annee", "type_bien_key", "commune_key", "_m", "_band")
                   .agg(F.sum("_rows").alias("_rows")), departments)
    middle = checked_broadcast(middle_bands(bands.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_held")), keys))
    near = join_on_keys(_cells(values, departments), middle, [*keys, "_band"], "inner")
    near = near.groupBy(*keys, "_band", "_before", "_low", "_high", "_v").agg(F.sum("_rows").alias("_rows"))
    medians = middle_values(near, CUBE_KEYS, list(MEDIAN_MEASURES))
    cube = materialize(join_on_keys(totals, medians, CUBE_KEYS), "cube")

    def beside(rows: DataFrame, reference: DataFrame, keys: list[str], name: str) -> DataFrame:
        return join_on_keys(rows, reference.select(*keys, F.col("median_price_m2").alias(name)), keys)

    earlier = cube.where("annee is not null").withColumn("annee", F.col("annee") + 1)
    rows = beside(cube, earlier, CUBE_KEYS, "_earlier")
    rows = beside(rows, cube.where("territory_level = 'all'"), ["annee", "type_bien_key"], "_everywhere")
    rows = beside(rows, cube.where(F.col("annee") == base_year), ["type_bien_key", "territory_level", "territory"], "_base")
    median = "median_price_m2"
    return rows.select(
        *CUBE_KEYS, *BASE_MEASURES, F.when(F.col("sales_count") >= min_sales, F.col(median)).alias("reliable_median"),
        relative_change(median, "_earlier").alias("yoy_change"), relative_change(median, "_everywhere").alias("gap"),
        (100 * safe_ratio(median, "_base")).alias("index_100"))
