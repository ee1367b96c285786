"""Source profiling on raw text, before staging (lines without an id count)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salegrain.functions.frames import checked_broadcast, join_on_keys
from salegrain.sources.landed import STAGING_INPUT_COLUMNS

UNBUILT_LABEL = "(non bâti)"


def profile_columns(spark: SparkSession, layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Columns found across the landed layouts: each name once, with the
    number of layouts that have it. Only schemas are read."""
    rows = [(name, table) for table, df in layouts.items() for name in df.columns]
    found = spark.createDataFrame(rows, "column_name string, table_name string")
    return (found.groupBy("column_name")
            .agg(F.count_distinct("table_name").alias("in_tables"))
            .orderBy("column_name"))


def missing_columns(spark: SparkSession, layouts: Mapping[str, DataFrame],
                    expected: Sequence[str] = tuple(STAGING_INPUT_COLUMNS)) -> DataFrame:
    """Expected raw columns a layout lacks, one row each; never raises."""
    rows = [(table, c) for table, df in layouts.items() for c in expected if c not in df.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def profile_volume(raw: DataFrame) -> DataFrame:
    """Lines, distinct sale ids, first and last date compared as text, and
    lines per sale.

    The text range is an ungrouped aggregate (no sort) and the distinct ids
    a hash aggregate on the id; computing them apart keeps the text minimum
    and maximum from turning the id grouping into a sort of every line.
    """
    texts = raw.agg(F.count(F.lit(1)).alias("lines"),
                    F.min("date_mutation").alias("first_date"),
                    F.max("date_mutation").alias("last_date"))
    ids = (raw.where(F.col("id_mutation").isNotNull()).select("id_mutation").distinct()
           .agg(F.count(F.lit(1)).alias("mutations")))
    v = join_on_keys(texts, ids, [])
    return v.select("lines", "mutations", "first_date", "last_date",
                    (F.col("lines") / F.greatest(F.col("mutations"), F.lit(1))).cast("double")
                    .alias("lines_per_mutation"))


def count_by_type(raw: DataFrame) -> DataFrame:
    """Raw lines per premises type, most frequent first; NULL is '(non bâti)'."""
    return (raw.groupBy(F.coalesce("type_local", F.lit(UNBUILT_LABEL)).alias("type_local"))
            .agg(F.count(F.lit(1)).alias("nb"))
            .orderBy(F.col("nb").desc(), "type_local"))


def top_natures(raw: DataFrame, k: int = 8) -> DataFrame:
    """The k most frequent transaction kinds as exact text; NULL is a group."""
    order = [F.col("nb").desc(), F.col("nature_mutation").asc_nulls_last()]
    top = (raw.groupBy("nature_mutation").agg(F.count(F.lit(1)).alias("nb"))
           .orderBy(*order).limit(k))
    return top.select("nature_mutation", "nb",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def approx_distinct_sales_by_file(raw: DataFrame, relative_error: float = 0.01,
                                  exact_below: int = 1000) -> DataFrame:
    """Per landed file: exact line count and an estimate of distinct sale ids.

    The estimate is a HyperLogLog++ sketch of fixed size per file, merged
    across tasks, so no id list is ever gathered. Files whose estimate is
    under ``exact_below`` are small by definition; their ids are counted
    exactly in a second, equally small pass.
    """
    est = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("id_mutation", relative_error).alias("approx_mutations"))
    small = checked_broadcast(est.where(F.col("approx_mutations") < exact_below)
                              .select("source_file"))
    exact = (raw.join(small, "source_file", "left_semi")
             .groupBy("source_file").agg(F.count_distinct("id_mutation").alias("_exact")))
    return (est.join(exact, "source_file", "left")
            .select("source_file", "lines",
                    F.coalesce("_exact", "approx_mutations").cast("long").alias("approx_mutations")))
