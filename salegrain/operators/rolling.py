"""Medians over the last twelve months, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salegrain.functions.frames import join_on_keys, materialize
from salegrain.functions.median import band, clean, rows_before
from salegrain.functions.ratios import relative_change

SERIES = ["commune_key", "type_bien_key"]


def rolling_year_median(fact: DataFrame, min_sales: int = 30) -> DataFrame:
    """Median price per m2 per municipality, type and month over the twelve months that end with it.

    A month has a row if its window holds a sale, even if the month itself has
    none. Only full windows count: the first ends eleven months after the
    earliest sale. The median, and the change on the window a year before, are
    NULL where fewer than ``min_sales`` sales support them. Sales without a
    date or a municipality are left out.

    Windows overlap, but sales are not copied into each: the counts of narrow
    price bands are added up over twelve months, and only the values of the one
    or two bands around a window's middle are looked at again.
    """
    dated = fact.where("date_key is not null and commune_key is not null")
    values = materialize(
        dated.select(*SERIES, (F.year("date_key") * 12 + F.month("date_key") - 1).alias("_month"), clean("prix_m2").alias("_v"))
        .groupBy(*SERIES, "_month", "_v").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_band", band("_v")), "monthly_prices")
    first, last = values.agg(F.min("_month"), F.max("_month")).first()
    if first is None:
        first, last = 0, -1

    series = Window.partitionBy(*SERIES, "_end")
    bands = (values.groupBy(*SERIES, "_month", "_band").agg(F.sum("_rows").alias("_held"))
             .withColumn("_end", F.explode(F.expr("sequence(_month, _month + 11)")))
             .where(F.col("_end").between(first + 11, last))
             .groupBy(*SERIES, "_end", "_band").agg(F.sum("_held").alias("_held"))
             # Sales without a price come last, so that they shift no position.
             .withColumn("_before", rows_before("_held", series.orderBy(F.col("_band").asc_nulls_last())))
             .withColumn("sales_count", F.sum("_held").over(series))
             .withColumn("_priced", F.sum(F.when(F.col("_band").isNotNull(), F.col("_held"))).over(series)))
    counts = bands.groupBy(*SERIES, "_end").agg(F.max("sales_count").alias("sales_count"))
    middle = (bands.where((F.col("sales_count") >= min_sales) & F.col("_band").isNotNull())
              .withColumn("_low", F.expr("(_priced - 1) div 2")).withColumn("_high", F.expr("_priced div 2"))
              .where((F.col("_before") <= F.col("_high")) & (F.col("_before") + F.col("_held") > F.col("_low")))
              .select(*SERIES, "_end", "_band", "_before", "_low", "_high"))
    near = (join_on_keys(middle, values, [*SERIES, "_band"], "inner")
            .where(F.col("_month").between(F.col("_end") - 11, F.col("_end")))
            .groupBy(*SERIES, "_end", "_band", "_before", "_low", "_high", "_v").agg(F.sum("_rows").alias("_rows")))
    start = F.col("_before") + rows_before("_rows", Window.partitionBy(*SERIES, "_end", "_band").orderBy("_v"))
    near = near.withColumn("_start", start)

    def value_at(position: str) -> Column:
        here = (F.col("_start") <= F.col(position)) & (F.col(position) < F.col("_start") + F.col("_rows"))
        return F.max(F.when(here, F.col("_v")))

    low, high = value_at("_low"), value_at("_high")
    medians = near.groupBy(*SERIES, "_end").agg((low + (high - low) * 0.5).alias("median_price_m2"))
    rows = join_on_keys(counts, medians, [*SERIES, "_end"])
    earlier = medians.select(*SERIES, (F.col("_end") + 12).alias("_end"), F.col("median_price_m2").alias("_earlier"))
    return join_on_keys(rows, earlier, [*SERIES, "_end"]).select(
        *SERIES, F.expr("int(_end div 12 * 100 + _end % 12 + 1)").alias("annee_mois"), "sales_count", "median_price_m2",
        relative_change("median_price_m2", "_earlier").alias("yoy_change"))
