"""How certain a yearly median and its change are."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salegrain.functions.frames import join_on_keys
from salegrain.functions.median import band, clean, rows_before
from salegrain.operators.measures import with_year

INTERVALS = ("commune_key string, annee bigint, sales_count bigint, median_price_m2 double, median_low double, "
             "median_high double, yoy_change double, change_low double, change_high double")
GROUP = ["commune_key", "annee"]


def redrawn_positions(n: int, redraws: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Where the two middle values of each redraw stand among the ``n`` sorted values, from 0.

    A redraw picks n positions at random, with replacement. Its middle picks
    are order statistics of n uniform numbers, which have a beta distribution,
    so two random numbers replace n of them, with the same outcome.
    """
    low = (n - 1) // 2
    at = rng.beta(low + 1, n - low, redraws)
    after = at if n % 2 else at + (1 - at) * rng.beta(1, n - low - 1, redraws)
    return tuple(np.minimum((u * n).astype(np.int64), n - 1) for u in (at, after))


def interval(values: np.ndarray) -> tuple[float, float]:
    """The 2.5 % and 97.5 % quantiles, each one of the values."""
    low, high = np.quantile(values, [0.025, 0.975], method="inverted_cdf")
    return float(low), float(high)


def median_intervals(fact: DataFrame, min_sales: int = 30, redraws: int = 4000) -> DataFrame:
    """Median price per m2 per municipality and year, its change on the year before, and bootstrap intervals of both.

    An interval holds 95 % of the figures that come out when as many sales as
    there are get drawn again, with replacement. Years with fewer than
    ``min_sales`` sales have no row, and the year after them no change. Sales
    without a date, a municipality or a price are left out. Random numbers
    depend on the municipality and the year alone, so reruns agree.

    The median of a redraw almost never leaves the middle ``8 * sqrt(n)`` of n
    sorted sales: eight standard deviations to each side. Only these
    values come together in one task, those of one municipality at a time.
    """
    values = (with_year(fact).where("commune_key is not null").select(*GROUP, clean("prix_m2").alias("_v"))
              .where("_v is not null").groupBy(*GROUP, "_v").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_band", band("_v")))
    group = Window.partitionBy(*GROUP)
    reach = 4 * F.sqrt("_n") + 1

    def around_middle(before: str, held: str):
        return (F.col(before) <= F.col("_n") / 2 + reach) & (F.col(before) + F.col(held) >= F.col("_n") / 2 - reach)

    bands = (values.groupBy(*GROUP, "_band").agg(F.sum("_rows").alias("_held"))
             .withColumn("_before", rows_before("_held", group.orderBy("_band")))
             .withColumn("_n", F.sum("_held").over(group))
             .where((F.col("_n") >= min_sales) & around_middle("_before", "_held")))
    start = F.col("_before") + rows_before("_rows", Window.partitionBy(*GROUP, "_band").orderBy("_v"))
    middle = (join_on_keys(values, bands, [*GROUP, "_band"], "inner").withColumn("_start", start)
              .where(around_middle("_start", "_rows")).select(*GROUP, "_n", "_start", "_v"))

    def years(rows: pd.DataFrame) -> pd.DataFrame:
        commune, out, before = rows["commune_key"].iloc[0], [], None
        for year, sales in rows.sort_values(["annee", "_start"]).groupby("annee"):
            n, starts, prices = int(sales["_n"].iloc[0]), sales["_start"].to_numpy(), sales["_v"].to_numpy()

            def at(position):
                return prices[np.maximum(np.searchsorted(starts, position, side="right") - 1, 0)]

            low, high = at((n - 1) // 2), at(n // 2)
            median = low + (high - low) * 0.5
            rng = np.random.default_rng(zlib.crc32(f"{commune}/{year}".encode()))
            lows, highs = map(at, redrawn_positions(n, redraws, rng))
            drawn = lows + (highs - lows) * 0.5
            change = (None, None, None)
            if before and before[0] == year - 1:
                change = ((median - before[1]) / before[1], *interval((drawn - before[2]) / before[2]))
            out.append((commune, year, n, median, *interval(drawn), *change))
            before = (year, median, drawn)
        return pd.DataFrame(out, columns=[c.split()[0] for c in INTERVALS.split(", ")])

    return middle.groupBy("commune_key").applyInPandas(years, INTERVALS)
