"""Municipalities as dated versions: a merger starts a new one, and each sale counts in the one valid on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def commune_versions(communes: DataFrame, mergers: DataFrame) -> DataFrame:
    """commune_key, version, valid_from, valid_to, is_current and nb_anciennes_communes.

    ``communes`` has commune_key; ``mergers`` has commune_key, former_key and
    joined_on, the day from which the former municipality belongs to it. Version
    1 has no first day and the last version no last day. Municipalities that
    join on the same day start one version together; repeated rows, and rows with
    a NULL, count for nothing. A former municipality that joins twice counts from
    its first day.
    """
    joined = (mergers.where("former_key is not null and joined_on is not null")
              .groupBy("commune_key", "former_key").agg(F.min("joined_on").alias("valid_from"))
              .groupBy("commune_key", "valid_from").agg(F.count(F.lit(1)).alias("joined")))
    known = communes.select("commune_key").where("commune_key is not null").distinct()
    first = known.select("commune_key", F.lit(None).cast("date").alias("valid_from"), F.lit(0).cast("bigint").alias("joined"))
    versions = first.unionByName(joined.join(known, "commune_key", "left_semi"))
    by_date = Window.partitionBy("commune_key").orderBy(F.col("valid_from").asc_nulls_first())
    following = F.lead("valid_from").over(by_date)
    return versions.select(
        "commune_key", F.row_number().over(by_date).alias("version"), "valid_from",
        F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"),
        F.sum("joined").over(by_date).alias("nb_anciennes_communes"))


def commune_history(communes: DataFrame, mergers: DataFrame, fact: DataFrame) -> DataFrame:
    """The versions of each municipality with ``sales_count``, the sales on days on which the version was valid.

    Sales are counted by municipality and day first, so that one with very many
    sales brings at most one row a day to the join.
    """
    versions = commune_versions(communes, mergers)
    days = (fact.where("commune_key is not null and date_key is not null")
            .groupBy(F.col("commune_key").alias("_commune"), "date_key").agg(F.count(F.lit(1)).alias("_sales")))
    valid = ((F.col("commune_key") == F.col("_commune"))
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("date_key")))
             & (F.col("valid_to").isNull() | (F.col("date_key") <= F.col("valid_to"))))
    return (versions.join(days, valid, "left").groupBy(*versions.columns)
            .agg(F.coalesce(F.sum("_sales"), F.lit(0)).cast("bigint").alias("sales_count")))
