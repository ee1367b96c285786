"""Staging: type the raw lines, keep the 17 columns the marts use.

One staged row per raw line with a sale id; a value that does not convert
becomes NULL and its row stays. Staging is a projection and a filter only, so
it never shuffles and is recomputed wherever it is used instead of stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.functions.parsing import (parse_date, parse_decimal, parse_integer,
                                         parse_price)

# Staged column order.
STAGED_COLUMNS = [
    "id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere",
    "code_commune", "nom_commune", "code_departement", "code_postal",
    "ancien_code_commune", "ancien_nom_commune", "type_local",
    "surface_reelle_bati", "nombre_pieces", "surface_terrain", "nombre_lots",
    "longitude", "latitude",
]

# Raw column -> (staged name, converter) for every typed column.
TYPED_COLUMNS = {
    "date_mutation": ("date_mutation", parse_date),
    "valeur_fonciere": ("valeur_fonciere", parse_price),
    "surface_reelle_bati": ("surface_reelle_bati", parse_decimal),
    "nombre_pieces_principales": ("nombre_pieces", parse_integer),
    "surface_terrain": ("surface_terrain", parse_decimal),
    "nombre_lots": ("nombre_lots", parse_integer),
    "longitude": ("longitude", parse_decimal),
    "latitude": ("latitude", parse_decimal),
}


def stage_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed lines: 17 columns, lenient casts, rooms renamed, no NULL ids.
    Further raw columns named in ``keep`` follow unchanged."""
    return raw.where(F.col("id_mutation").isNotNull()).select(
        "id_mutation",
        parse_date("date_mutation").alias("date_mutation"),
        "nature_mutation",
        parse_price("valeur_fonciere").alias("valeur_fonciere"),
        "code_commune", "nom_commune", "code_departement", "code_postal",
        "ancien_code_commune", "ancien_nom_commune", "type_local",
        parse_decimal("surface_reelle_bati").alias("surface_reelle_bati"),
        parse_integer("nombre_pieces_principales").alias("nombre_pieces"),
        parse_decimal("surface_terrain").alias("surface_terrain"),
        parse_integer("nombre_lots").alias("nombre_lots"),
        parse_decimal("longitude").alias("longitude"),
        parse_decimal("latitude").alias("latitude"),
        *keep,
    )


def rejected_values(raw: DataFrame) -> DataFrame:
    """One row per raw line and typed column whose value is present (not NULL,
    not empty) yet converts to NULL: the quarantine of staging.

    Columns: id_mutation, source_file (NULL when absent), column_name,
    raw_value.
    """
    has_source = "source_file" in raw.columns
    checks = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.col(name).alias("raw_value"),
                 (F.col(name).isNotNull() & (F.col(name) != "")
                  & convert(F.col(name)).isNull()).alias("rejected"))
        for name, (_, convert) in TYPED_COLUMNS.items()])
    exploded = raw.where(F.col("id_mutation").isNotNull()).select(
        "id_mutation",
        (F.col("source_file") if has_source else F.lit(None).cast("string")).alias("source_file"),
        F.explode(checks).alias("c"))
    return (exploded.where("c.rejected")
            .select("id_mutation", "source_file", "c.column_name", "c.raw_value"))


def staging_rejects(rejects: DataFrame) -> DataFrame:
    """Summary of the quarantine: per raw column, lines rejected, distinct
    rejected texts and one example text."""
    return (rejects.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rejected_values"),
                 F.count_distinct("raw_value").alias("distinct_values"),
                 F.min("raw_value").alias("example")))
