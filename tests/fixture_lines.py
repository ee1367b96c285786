"""A 19-line edge-case landing, made up for the tests.

Each line carries a ``case`` note saying what the rules must do with it; the
note is an extra column that staging must ignore. Raw columns not listed are
NULL.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from salegrain.sources.landed import align_raw

# Made-up sale lines for the tests, not real transactions.
FIXTURE_CSV = """\
id_mutation,date_mutation,nature_mutation,valeur_fonciere,code_commune,nom_commune,code_departement,ancien_code_commune,type_local,surface_reelle_bati,nombre_pieces_principales,surface_terrain,case
m01,2023-03-04,Vente,200000,31001,Alpha,31,,Maison,100,4,500,kept: plain sale
m02,2023-06-15,Vente,"150000,50",31001,Alpha,31,,Appartement,50,2,,kept: decimal comma and land becomes 0
m03,2024-02-29,Vente,300000,31002,Beta,31,31900,Maison,120,5,400,kept: house with outbuilding and plot
m03,2024-02-29,Vente,300000,31002,Beta,31,31900,Dépendance,,0,400,not a dwelling line
m03,2024-02-29,Vente,300000,31002,Beta,31,31901,,,,900,land on this line is not added
m04,2024-04-02,Vente,500000,31001,Alpha,31,,Maison,90,4,200,dropped: two dwelling lines
m04,2024-04-02,Vente,500000,31001,Alpha,31,,Maison,90,4,200,identical duplicate still counts
m05,2024-05-06,Vente,45000,31001,Alpha,31,,Appartement,9,1,,dropped: area must exceed 9
m06,2024-06-03,Vente,30000,31002,Beta,31,,Maison,100,3,50,kept: exactly 300 per m2
m07,2024-07-01,Vente,400000,31001,Alpha,31,,Appartement,20,1,,kept: exactly 20000 per m2
m08,2024-07-02,Vente,1,31001,Alpha,31,,Maison,80,3,10,dropped: below the lower bound
m09,2024-07-03,Vente,2000100,31001,Alpha,31,,Maison,100,6,10,dropped: above the upper bound
m10,2024-08-05,Adjudication,100000,31002,Beta,31,,Maison,70,3,10,dropped: not a sale
m11,2024-09-02,Vente,n/a,31002,Beta,31,,Maison,70,3,10,dropped: price does not parse
m12,2024-09-03,Vente,0,31002,Beta,31,,Maison,70,3,10,dropped: price not positive
,2024-10-01,Vente,100000,31001,Alpha,31,,Maison,50,2,10,dropped in staging: no id
m13,2022-11-07,Vente,8000,09003,Alpha,09,,,,,4000,land only: commune exists but calendar ignores 2022
m14,2024-12-02,Vente,160000,31002,Beta,31,,Appartement,40,2,,kept: the other flat is too small to count
m14,2024-12-02,Vente,160000,31002,Beta,31,,Appartement,8,1,,below the area threshold
"""


def fixture_rows() -> list[dict[str, str | None]]:
    reader = csv.DictReader(io.StringIO(FIXTURE_CSV))
    return [{k: (v if v != "" else None) for k, v in row.items()} for row in reader]


def raw_frame(spark: SparkSession, rows: list[dict[str, str | None]] | None = None,
              columns: list[str] | None = None) -> DataFrame:
    """Landed text lines (all columns strings) aligned like the reader does."""
    rows = fixture_rows() if rows is None else rows
    columns = columns or list(fixture_rows()[0].keys())
    schema = ", ".join(f"`{c}` string" for c in columns)
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return align_raw(spark.createDataFrame(data, schema))


def with_changes(changes: dict[str, dict[str, str | None]], drop: set[str] = frozenset(),
                 extra: list[dict[str, str | None]] = ()) -> list[dict[str, str | None]]:
    """Fixture rows with some fields changed per sale id, some ids dropped and
    extra rows added."""
    out = []
    for row in fixture_rows():
        if row["id_mutation"] in drop:
            continue
        out.append({**row, **changes.get(row["id_mutation"], {})})
    return out + list(extra)
