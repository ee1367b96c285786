"""A price index that compares like with like.

The plain index moves when other places, types or sizes sell. Here the logarithm
of each price is explained by the built area, a constant for each property type,
one for each municipality and one for each year; the index is what is left for
the years. The fit is ordinary least squares over all sales.

There are far too many municipalities for a dense system. But the best constant
of a municipality, given all the rest, is a mean over its own sales, so it drops
out when every sale is taken relative to that mean. What remains are sums over
products of a few variables (area, types, years), which Spark adds up; only this
small table, whose size depends on the number of years, reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salegrain.operators.measures import with_year

# Sums are exact in this type, so they are the same in any order of the sales.
_EXACT = "decimal(30,16)"
# Directions in which the variables vary less than this, relative to 1, count as undetermined.
_TOLERANCE = 1e-10
_AREA, _PRICE = "area", "price"


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast(_EXACT)).cast("double")


def variable_products(sales: DataFrame) -> DataFrame:
    """Sums over all sales of products of two variables, both relative to their municipality's mean.

    ``sales`` has commune_key, type_bien_key, annee, valeur_fonciere and
    surface_bati. Returns a, b and total. Variables are the logarithms
    ``area`` and ``price``, and ``type ...`` and ``year ...``, 1 or 0 each.
    """
    # Logarithms are taken relative to a usual value, which keeps the sums short.
    area, price = F.log("surface_bati") - 4, F.log("valeur_fonciere") - 12
    cells = (sales.select("commune_key", "type_bien_key", "annee", area.alias("x"), price.alias("y"))
             .groupBy("commune_key", "type_bien_key", "annee")
             .agg(F.count(F.lit(1)).cast("double").alias("n"), _exact_sum(F.col("x")).alias("x"),
                  _exact_sum(F.col("y")).alias("y"), _exact_sum(F.col("x") * F.col("x")).alias("xx"),
                  _exact_sum(F.col("x") * F.col("y")).alias("xy")))
    kind, year = F.concat(F.lit("type "), "type_bien_key"), F.concat(F.lit("year "), F.col("annee").cast("string"))

    def entry(a, b, total) -> Column:
        a, b = (F.lit(v) if isinstance(v, str) else v for v in (a, b))
        return F.struct(a.alias("a"), b.alias("b"), F.col(total).alias("total"))

    raw = cells.select(F.explode(F.array(
        entry(_AREA, _AREA, "xx"), entry(_AREA, _PRICE, "xy"), entry(_AREA, kind, "x"), entry(_AREA, year, "x"),
        entry(kind, _PRICE, "y"), entry(year, _PRICE, "y"), entry(kind, kind, "n"), entry(year, year, "n"),
        entry(kind, year, "n"))).alias("e")).select("e.*")

    # A municipality has one sum for each variable that occurs in it: at most as many as there are years and types.
    sums = (cells.select("commune_key", "n", F.explode(F.array(
        *[F.struct(F.lit(v).alias("v"), F.col(c).alias("s")) for v, c in ((_AREA, "x"), (_PRICE, "y"))],
        *[F.struct(v.alias("v"), F.col("n").alias("s")) for v in (kind, year)])).alias("e"))
        .groupBy("commune_key", "e.v").agg(_exact_sum(F.col("e.s")).alias("s"), F.sum("n").alias("n")))
    means = (sums.groupBy("commune_key").agg(
        F.max(F.when(F.col("v") == _AREA, F.col("n"))).alias("n"),
        F.array_sort(F.collect_list(F.struct("v", "s"))).alias("variables")))
    pairs = (means.select("n", "variables", F.explode("variables").alias("first"))
             .select("n", "first", F.explode("variables").alias("second")))
    explained = pairs.select(F.col("first.v").alias("a"), F.col("second.v").alias("b"),
                             (-F.col("first.s") * F.col("second.s") / F.col("n")).alias("total"))
    both = raw.unionByName(raw.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"), "total"))
    return both.unionByName(explained).groupBy("a", "b").agg(_exact_sum(F.col("total")).alias("total"))


def year_differences(products: dict[tuple[str, str], float], years: list[int], base_year: int) -> dict[int, float | None]:
    """Constant of each year minus that of the base year; None where the sales leave it undetermined."""
    names = sorted({a for a, _ in products} - {_PRICE})
    place = {name: i for i, name in enumerate(names)}
    matrix = np.array([[products.get((a, b), 0.0) for b in names] for a in names]).reshape(len(names), len(names))
    right = np.array([products.get((a, _PRICE), 0.0) for a in names])
    spread = np.sqrt(np.maximum(matrix.diagonal(), 0.0))
    raw = spread > _TOLERANCE**0.5
    scale = np.where(raw, 1 / np.where(raw, spread, 1.0), 0.0)
    values, directions = np.linalg.eigh(matrix * np.outer(scale, scale))
    fixed = values > _TOLERANCE
    solution = directions[:, fixed] @ ((directions[:, fixed].T @ (right * scale)) / values[fixed])
    out: dict[int, float | None] = {}
    for year in years:
        wanted = np.zeros(len(names))
        if f"year {base_year}" not in place:
            out[year] = None
            continue
        wanted[place[f"year {year}"]] += 1
        wanted[place[f"year {base_year}"]] -= 1
        # Free are the directions without variation, and variables that never vary within a municipality.
        free = directions[:, ~fixed].T @ (wanted * scale)
        size = np.linalg.norm(wanted * scale)
        known = not wanted[~raw].any() and np.linalg.norm(free) <= 1e-6 * max(size, 1e-300)
        out[year] = float(wanted * scale @ solution) if known else None
    return out


def mix_adjusted_index(fact: DataFrame, base_year: int = 2020) -> DataFrame:
    """annee, sales_count and index_100 (the base year is 100) for each year with sales.

    Sales without a date or a municipality take no part. The index is NULL where
    the sales don't tell, for instance when no municipality links the year with
    the base year, directly or through others.
    """
    sales = with_year(fact).where(F.col("commune_key").isNotNull())
    counts = sales.groupBy("annee").agg(F.count(F.lit(1)).alias("sales_count"))
    products = {(r["a"], r["b"]): r["total"] for r in variable_products(sales).collect()}
    years = sorted(int(name.removeprefix("year ")) for name, other in products if name == other and name.startswith("year "))
    rows = [(y, None if d is None else float(100 * np.exp(d)))
            for y, d in year_differences(products, years, base_year).items()]
    index = fact.sparkSession.createDataFrame(rows, "annee bigint, index_100 double")
    return counts.join(F.broadcast(index), "annee").select("annee", "sales_count", "index_100")
