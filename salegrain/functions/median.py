"""Exact medians per group that stay distributed however skewed the groups are.

Spark's built-in ``median`` / ``percentile`` gathers every value of a group
into one aggregation buffer, so a municipality holding a third of all sales
would be handled by a single task. Here equal values are counted first and
only the values around the middle are put in order:

1. One hash aggregate, combined map-side, counts the rows of each distinct
   value of a group. However often a value occurs, it becomes one row.
2. Values fall into narrow bands, each about a thousandth wide. The counts of
   a group's bands, added up in order, show which band holds the middle
   position (or which two hold the middle positions of an even count). A group
   has a limited number of bands whatever its size.
3. Only the values of those bands are ordered, and their counts lead to the
   middle value or values.

The result is exact: the middle value, or the mean of the two middle values,
interpolated as ``lo + (hi - lo) / 2``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salegrain.functions.frames import join_on_keys

# Bands for each unit of the natural logarithm.
BANDS_PER_LOG_UNIT = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_medians(df: DataFrame, by: Sequence[str], values: Mapping[str, Column | str],
                  aggregates: Sequence[Column] = ()) -> DataFrame:
    """Exact median of each value column per group of ``by``.

    Returns the ``by`` columns, one column per key of ``values`` and one per
    extra aggregate of ``aggregates`` (computed over the same groups). Without
    extra aggregates there is one row per group with at least one non-NULL
    value; with them, one row per group. NULL and NaN values are ignored; NULL
    group keys form groups of their own. With an empty ``by`` there is at most
    one row.
    """
    by, names = list(by), list(values)
    keys = [*by, "_m"]
    pairs = F.array(*[F.struct(F.lit(i).alias("_m"), clean(values[n]).alias("_v"))
                      for i, n in enumerate(names)])
    counts = (df.select(*by, F.explode(pairs).alias("_p")).select(*by, "_p._m", "_p._v")
              .where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_band", band("_v")))

    bands = middle_bands(counts.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_held")), keys)
    medians = middle_values(join_on_keys(counts, bands, [*keys, "_band"], "inner"), by, names)
    if not by:
        # An aggregate without groups has a row even when there is no value.
        medians = medians.where(F.coalesce(*names).isNotNull())
    if not aggregates:
        return medians
    plain = df.groupBy(*by).agg(*aggregates)
    return join_on_keys(plain, medians, by).select(*by, *names, *plain.columns[len(by):])


def middle_bands(bands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The one or two bands of each group that hold its middle positions.

    ``bands`` has the group columns ``keys``, _band and _held, the number of
    rows in the band; the rows before it and the positions are added.
    """
    group = Window.partitionBy(*keys)
    return (bands.withColumn("_before", rows_before("_held", group.orderBy("_band")))
            .withColumn("_n", F.sum("_held").over(group))
            .withColumn("_low", F.expr("(_n - 1) div 2"))
            .withColumn("_high", F.expr("_n div 2"))
            .where((F.col("_before") <= F.col("_high"))
                   & (F.col("_before") + F.col("_held") > F.col("_low"))))


def middle_values(near: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The medians per group of ``by``, one column for each of ``names``.

    ``near`` has each distinct value _v of the middle bands once, with its
    number of rows, the place _m of its measure in ``names``, and the columns
    of ``middle_bands``.
    """
    start = F.col("_before") + rows_before("_rows", Window.partitionBy(*by, "_m", "_band").orderBy("_v"))
    near = near.withColumn("_start", start)

    def value_at(measure: int, position: str) -> Column:
        here = (F.col("_start") <= F.col(position)) & (F.col(position) < F.col("_start") + F.col("_rows"))
        return F.max(F.when((F.col("_m") == measure) & here, F.col("_v")))

    middle = near.groupBy(*by).agg(*[
        value_at(i, position).alias(f"{position}{i}")
        for i in range(len(names)) for position in ("_low", "_high")])
    return middle.select(*by, *[
        (F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * 0.5).alias(n)
        for i, n in enumerate(names)])


def clean(value: Column | str) -> Column:
    """The value as a double; NaN counts as missing."""
    v = _col(value).cast("double")
    return F.when(~F.isnan(v), v)


def band(value: str) -> Column:
    """The number of the value's band; a larger value never has a smaller one."""
    v = F.col(value)
    return F.signum(v) * F.floor(F.log1p(F.abs(v)) * BANDS_PER_LOG_UNIT)


def rows_before(rows: str, ordered: Window) -> Column:
    """The total of ``rows`` over the rows before this one in the window."""
    running = F.sum(rows).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return running - F.col(rows)


def approx_median(value: Column | str, relative_error: float = 0.001) -> Column:
    """Approximate median as an aggregate expression.

    The sketch behind it has a fixed size per group and merges across tasks,
    so it suits very large or very skewed groups. Its rank error is at most
    ``relative_error`` times the group's count.
    """
    return F.percentile_approx(_col(value), 0.5, int(round(1 / relative_error)))
