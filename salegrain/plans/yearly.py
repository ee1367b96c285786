"""The star with its fact kept by year, refreshed by replacing only the years that a delivery touches.

A year's sales lie in one folder. A refresh recomputes the re-sent sales alone,
from the delivered lines, and compares them with the stored ones. Years with a
difference are written to new folders; all others keep theirs. A version of the
star is a list of folders, published last, so readers see the old star or the
new one, and a refresh that is stopped midway leaves the old one in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salegrain.functions.frames import materialize
from salegrain.operators import dimensions, sale
from salegrain.operators.staging import stage_lines
from salegrain.plans.source import LandedSource, UpdatedSource
from salegrain.plans.store import Store
from salegrain.sources import landed
from salegrain.sources.vintage import latest_deliveries

STAR_BY_YEAR = "star_by_year"
_YEAR = "annee="
_UNDATED = f"{_YEAR}__HIVE_DEFAULT_PARTITION__"


def _year() -> Column:
    return F.year("date_key").cast("bigint")


def _write_years(store: Store, sales: DataFrame) -> dict[str, str]:
    """Write sales to one folder a year; the folders by name."""
    path = store.write(store.begin("years"), "fct_mutation", sales.withColumn("annee", _year()).repartition("annee", _spread()),
                       partition_by=["annee"])
    return {name: f"{path}/{name}" for name in store.tables_in(path)}


def _spread() -> Column:
    """A few files a year instead of one, so that a year with very many sales isn't one task's work."""
    return F.pmod(F.xxhash64("id_mutation"), F.lit(8))


def _write_dimensions(store: Store, lines: DataFrame, fact: DataFrame) -> dict[str, str]:
    version = store.begin("dimensions")
    marts = {"dim_commune": dimensions.dim_commune(lines), "dim_date": dimensions.dim_date(fact),
             "dim_type_bien": dimensions.dim_type_bien(fact)}
    return {name: store.write(version, name, df) for name, df in marts.items()}


def stored_star(store: Store) -> dict[str, DataFrame]:
    """The four marts of the newest version; fails when there is none."""
    folders = store.folders(STAR_BY_YEAR)
    years = [path for name, path in folders.items() if name.startswith(_YEAR)]
    spark = store.spark
    fact = spark.read.parquet(*years) if years else None
    marts = {name: store.read(path) for name, path in folders.items() if not name.startswith(_YEAR)}
    empty = marts["dim_type_bien"].sparkSession.createDataFrame([], _fact_schema())
    return {"fct_mutation": empty if fact is None else fact.select(*sale.FACT_COLUMNS), **marts}


def _fact_schema() -> str:
    return ("mutation_key string, id_mutation string, date_mutation date, date_key date, commune_key string, "
            "type_bien_key string, valeur_fonciere double, surface_bati double, surface_terrain double, "
            "nombre_pieces int, prix_m2 double, longitude double, latitude double")


def store_by_year(source: LandedSource, store: Store) -> DataFrame:
    """Build the star from ``source`` and store it with the fact by year. Returns annee and sales_count."""
    years = _write_years(store, source.fact)
    store.publish_folders(STAR_BY_YEAR, years | _write_dimensions(store, source.lines, source.fact))
    return source.fact.groupBy(_year().alias("annee")).agg(F.count(F.lit(1)).alias("sales_count"))


def resent_sales(source: UpdatedSource) -> tuple[DataFrame, DataFrame]:
    """The ids that later deliveries send again, and the fact rows of these sales as they are now.

    Delivered lines replace all current-layout lines of a sale, so these aren't
    read. Older lines of the same ids stay and count as well.
    """
    delivered = latest_deliveries(source.table(landed.UPDATE_TABLE)).drop("delivered_at")
    ids = materialize(delivered.select("id_mutation").distinct(), "resent-ids")
    older = source.table(landed.LEGACY_TABLE).join(ids, "id_mutation", "left_semi")
    lines = stage_lines(landed.align_raw(landed.union_by_name([delivered, older])))
    return ids, materialize(sale.fct_mutation(lines, source.rules), "resent-sales")


def refresh_by_year(source: UpdatedSource, store: Store) -> DataFrame:
    """Apply later deliveries to the star stored by year, replacing only the years that change.

    Returns one row for each year that the fact has before or after (NULL for
    undated sales): sales_before, sales_after, added, removed, changed and
    replaced. A sale that moves to another year is removed from one and added to
    the other. Applying the same deliveries again replaces nothing.
    """
    folders = store.folders(STAR_BY_YEAR)
    before = stored_star(store)["fct_mutation"]
    ids, now = resent_sales(source)
    old, new = (df.select("id_mutation", _year().alias("annee"), F.struct(*sale.FACT_COLUMNS).alias(side))
                for df, side in ((before.join(ids, "id_mutation", "left_semi"), "was"), (now, "is")))
    o, n = old.alias("o"), new.alias("n")
    both = o.join(n, (F.col("o.id_mutation") == F.col("n.id_mutation")) & F.col("o.annee").eqNullSafe(F.col("n.annee")), "full")
    differences = materialize(
        both.select(F.when(F.col("was").isNull(), F.col("n.annee")).otherwise(F.col("o.annee")).alias("annee"),
                    F.col("was").isNull().cast("int").alias("added"), F.col("is").isNull().cast("int").alias("removed"),
                    (F.col("was").isNotNull() & F.col("is").isNotNull() & (F.col("was") != F.col("is"))).alias("changed"))
        .groupBy("annee").agg(*[F.sum(F.col(c).cast("bigint")).alias(c) for c in ("added", "removed", "changed")]),
        "year-differences")
    counts = before.groupBy(_year().alias("annee")).agg(F.count(F.lit(1)).alias("sales_before"))
    c, d = counts.alias("c"), differences.alias("d")
    zero = F.lit(0).cast("bigint")
    report = c.join(d, F.col("c.annee").eqNullSafe(F.col("d.annee")), "full").select(
        F.coalesce("c.annee", "d.annee").alias("annee"), F.coalesce("sales_before", zero).alias("sales_before"),
        *[F.coalesce(x, zero).alias(x) for x in ("added", "removed", "changed")])
    report = materialize(
        report.select("annee", "sales_before", (F.col("sales_before") + F.col("added") - F.col("removed")).alias("sales_after"),
                      "added", "removed", "changed", (F.col("added") + F.col("removed") + F.col("changed") > 0).alias("replaced"))
        .where("sales_before > 0 or sales_after > 0"), "year-report")

    touched = [r["annee"] for r in report.where("replaced").select("annee").collect()]
    if touched:
        names = {_UNDATED if year is None else f"{_YEAR}{year}" for year in touched}
        in_touched = _year().isin([y for y in touched if y is not None])
        if None in touched:
            in_touched = in_touched | F.col("date_key").isNull()
        stale = [folders[n] for n in sorted(names) if n in folders]
        sales = now.where(in_touched)
        if stale:
            kept = store.spark.read.parquet(*stale).select(*sale.FACT_COLUMNS).join(ids, "id_mutation", "left_anti")
            sales = kept.select(*sale.FACT_COLUMNS).unionByName(sales)
        years = {n: p for n, p in folders.items() if n.startswith(_YEAR) and n not in names} | _write_years(store, sales)
        fact = store.spark.read.parquet(*years.values()) if years else now
        store.publish_folders(STAR_BY_YEAR, years | _write_dimensions(store, source.lines, fact))
    return report
