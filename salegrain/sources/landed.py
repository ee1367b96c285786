"""Landed raw sale lines: read every file layout as text, aligned by name.

The source publishes one line per lot, plot or premises of a sale and has
changed its column set over the years, so files are always stacked by column
name (never by position) and every value stays text until staging.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Names of the landed tables in a source folder.
CURRENT_TABLE = "mutation_lines"
LEGACY_TABLE = "mutation_lines_legacy"
UPDATE_TABLE = "mutation_lines_update"
RULE_SETS_TABLE = "rule_sets"

# Column order of the aligned raw layout: the current layout's columns, then
# the legacy layout's free-text comment.
RAW_COLUMNS = [
    "id_mutation", "date_mutation", "numero_disposition", "nature_mutation",
    "valeur_fonciere", "adresse_numero", "adresse_suffixe", "adresse_nom_voie",
    "code_postal", "code_commune", "nom_commune", "code_departement",
    "ancien_code_commune", "ancien_nom_commune", "id_parcelle", "nombre_lots",
    "code_type_local", "type_local", "surface_reelle_bati",
    "nombre_pieces_principales", "code_nature_culture", "surface_terrain",
    "longitude", "latitude", "source_file", "commentaire",
]

# The raw columns staging reads; a layout lacking one of them cannot be staged.
STAGING_INPUT_COLUMNS = [
    "id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere",
    "code_commune", "nom_commune", "code_departement", "code_postal",
    "ancien_code_commune", "ancien_nom_commune", "type_local",
    "surface_reelle_bati", "nombre_pieces_principales", "surface_terrain",
    "nombre_lots", "longitude", "latitude",
]


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed table: one Parquet file or a folder of them. Its columns are
    those of all its files; a column that a file lacks is NULL on its rows."""
    return spark.read.option("mergeSchema", True).parquet(path)


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column a frame lacks is NULL there.
    Repeated rows are kept."""
    if not frames:
        raise ValueError("no input to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def align_raw(df: DataFrame) -> DataFrame:
    """Put raw columns in the aligned layout order, every one as text; columns
    of neither known layout follow in their own order."""
    present = set(df.columns)
    known = [F.col(c).cast("string").alias(c) if c in present
             else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS]
    extra = [F.col(c) for c in df.columns if c not in RAW_COLUMNS]
    return df.select(*known, *extra)


def read_landed_tables(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read landed Parquet tables of any layout and stack them by name.

    Every path must exist: a missing landed table is an error, not an empty
    input.
    """
    paths = list(paths)
    if not paths:
        raise FileNotFoundError("no landed input given")
    frames = [_as_text(read_table(spark, p)) for p in paths]
    return align_raw(union_by_name(frames))


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All landed lines of both layouts in a source folder, as text."""
    return read_landed_tables(spark, [table_path(folder, CURRENT_TABLE),
                                      table_path(folder, LEGACY_TABLE)])


def landed_layouts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The two landed layouts of a folder, each as landed (no alignment)."""
    return {t: read_table(spark, table_path(folder, t))
            for t in (CURRENT_TABLE, LEGACY_TABLE)}


def _data_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Every data file under the given paths (hidden and marker files skipped)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        for status in fs.globStatus(path) or []:
            it = fs.listFiles(status.getPath(), True)
            while it.hasNext():
                f = it.next().getPath()
                if not f.getName().startswith(("_", ".")):
                    found.append(f.toString())
    return sorted(found)


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in a CSV file's first line, decompressed by the codec
    its name implies; none for an empty file."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    raw = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = codec.createInputStream(raw) if codec is not None else raw
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return tuple(next(csv.reader([line.lstrip("\ufeff")]))) if line else ()


# How many files' first lines are read at the same time.
HEADER_READERS = 32


def scan_raw_csv(spark: SparkSession, paths: str | Sequence[str],
                 id_column: str = "id_mutation") -> DataFrame:
    """Read landed CSV files (plain or gzipped) as text, aligned by name.

    Files with different header lines must not be read together, because a
    CSV read binds columns by position. So the first line of each file is
    read (a few bytes), files are grouped by header, and each group is read
    once. An empty field is NULL; other text keeps its blanks, quotes and line
    breaks, which is why a file is never split between tasks. Empty files
    hold no lines. A file whose header lacks the id column is an error, as is
    finding no file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = _data_files(spark, paths)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if header:
            by_header.setdefault(header, []).append(file)
    if not by_header:
        raise FileNotFoundError(f"no landed CSV with a header found in {paths}")
    foreign = [f for header, group in by_header.items() if id_column not in header for f in group]
    if foreign:
        raise ValueError(f"{len(foreign)} files have no column {id_column}: {', '.join(foreign[:20])}")
    frames = []
    for header, group in sorted(by_header.items()):
        schema = StructType([StructField(name, StringType()) for name in header])
        frames.append(spark.read.schema(schema).options(header=True, escape='"', multiLine=True)
                      .csv(group))
    return align_raw(union_by_name(frames))
