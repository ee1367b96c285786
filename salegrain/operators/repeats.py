"""Lines that landed more than once, and the sales the fact loses to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.operators import sale
from salegrain.operators.staging import stage_lines
from salegrain.rules import DEFAULT_RULES, DWELLING_TYPES, Rules


def sales_lost_to_repeats(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales that the fact lacks but would hold if repeated lines counted once.

    Two raw lines are repeats when they are equal in every column but
    ``source_file`` (two NULLs are equal). A file that is landed twice repeats
    all its lines, so each of its sales seems to have two dwellings and leaves
    the fact. Per such sale: ``copies`` of its dwelling line, the values the
    fact would hold, and one of the files that have the line.

    Only house and flat lines matter. Equal ones are counted by one hash
    aggregate, combined before the shuffle, so a line with very many copies is
    one row when sales are formed.
    """
    columns = [c for c in raw.columns if c != "source_file"]
    distinct = (raw.where(F.col("type_local").isin(*DWELLING_TYPES) & F.col("id_mutation").isNotNull())
                .groupBy(*columns)
                .agg(F.count(F.lit(1)).alias("_copies"), F.min("source_file").alias("source_file")))
    # Staging keeps the sale id and typed values only; the copies travel along.
    dwellings = sale.filter_dwellings(stage_lines(distinct, keep=["_copies", "source_file"]), rules)
    origin = dwellings.groupBy("id_mutation").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("_copies").alias("copies"),
        F.min("source_file").alias("source_file"))
    lost = origin.where((F.col("_lines") == 1) & (F.col("copies") > 1))
    return (sale.fct_mutation(dwellings, rules).join(lost, "id_mutation")
            .select("id_mutation", "copies", "date_key", "commune_key", "type_bien_key",
                    "valeur_fonciere", "prix_m2", "source_file"))
