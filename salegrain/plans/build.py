"""The warehouse jobs: build the star, check it, report on it, publish it.

``build_star`` is the nightly build. It stages the landed lines (a view,
never stored), builds and stores the four marts, runs the 24 data tests on the
stored marts, and publishes all of it as a new version of the star, whose
manifest is written last. Every build computes every mart again. Readers
(``control_figures``, the exports) open the newest published version
read-only, fail when there is none, and never build anything.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.operators import dimensions, joins, quality, reports, sale
from salegrain.operators.staging import rejected_values, staging_rejects
from salegrain.plans.source import LandedSource
from salegrain.plans.store import MANIFEST_COLUMNS, MissingOutput, Store

log = logging.getLogger(__name__)

STAR = "star"
MARTS = ["fct_mutation", "dim_commune", "dim_date", "dim_type_bien"]
QUALITY = "quality_report"
DEDUP_EFFECT = "dedup_effect"
CONTROL_FIGURES = "control_figures"


@dataclass
class BuildResult:
    version: str
    manifest: DataFrame
    marts: dict[str, DataFrame]
    report: DataFrame

    @property
    def row_counts(self) -> DataFrame:
        return self.manifest.select("table_name", "row_count")


def build_star(source: LandedSource, store: Store, group: str = STAR) -> BuildResult:
    """Build, store and test the star; publish it whole.

    The published version holds the four marts, the deduplication figures of
    the lines they were built from, and the test report. Failing tests are
    logged and reported, and do not stop the build, so the report always
    covers every test.
    """
    version = store.begin(group)

    def keep(name: str, df: DataFrame) -> DataFrame:
        return store.read(store.write(version, name, df))

    fact = keep("fct_mutation", sale.fct_mutation(source.lines, source.rules))
    marts = {
        "fct_mutation": fact,
        "dim_commune": keep("dim_commune", dimensions.dim_commune(source.lines)),
        "dim_date": keep("dim_date", dimensions.dim_date(fact)),
        "dim_type_bien": keep("dim_type_bien", dimensions.dim_type_bien(fact)),
    }
    totals = keep(DEDUP_EFFECT, joins.dedup_effect(source.lines, fact).coalesce(1))
    report = keep(QUALITY, quality.quality_report(marts, totals, source.rules).coalesce(1))
    manifest = store.commit(version, MARTS)
    for row in report.where(~F.col("passed")).collect():
        log.warning("data test failed: %s %s.%s (%d rows)", row.test, row.table_name,
                    row.column_name, row.failures)
    return BuildResult(version, manifest, marts, report)


def open_star(store: Store) -> dict[str, DataFrame]:
    """The four marts of the newest published build, read-only."""
    return store.open_latest(STAR, MARTS)


def control_figures(store: Store) -> dict[str, DataFrame]:
    """Control figures of the newest published star, stored side by side:
    deduplication effect, medians by year and type, dearest municipalities
    and number of merged ones. Fails, with no figures, when no star has been
    published. Lines that landed after the build do not count."""
    marts = store.open_latest(STAR, [*MARTS, DEDUP_EFFECT])
    fact = marts["fct_mutation"]
    figures = {
        DEDUP_EFFECT: marts[DEDUP_EFFECT],
        "median_by_year_type": reports.median_by_year_type(fact),
        "top_communes": reports.top_communes(fact, marts["dim_commune"]),
        "merged_commune_count": reports.merged_commune_count(marts["dim_commune"]),
    }
    store.publish(CONTROL_FIGURES, figures, count_rows=False)
    return store.open_latest(CONTROL_FIGURES, list(figures))


# Export formats: Parquet compressed with Snappy; CSV with a header, blanks
# kept, and a double quote inside a value written doubled inside a quoted field.
PARQUET_EXPORT = ("export_parquet", "parquet", {"compression": "snappy"}, ".parquet")
CSV_EXPORT = ("export_csv", "csv", {
    "header": "true", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}, ".csv")


def export_star(store: Store, fmt: tuple = PARQUET_EXPORT, single_file: bool = False) -> DataFrame:
    """Publish the stored marts as files named after each table; returns the
    manifest (table_name, row_count read back, bytes). Each export is a new
    version, so earlier exports are replaced for readers, never mixed.

    ``single_file`` writes each mart as one file for tools that want exactly
    one; it funnels a whole mart through one task, so it is meant for the
    small marts a desktop tool can load anyway.
    """
    group, kind, options, suffix = fmt
    marts = open_star(store)
    if single_file:
        marts = {n: df.coalesce(1) for n, df in marts.items()}
    _, manifest = store.publish(group, marts, kind, options, suffix)
    return manifest


def export_manifest(store: Store, fmt: tuple = PARQUET_EXPORT) -> DataFrame:
    """Rows and bytes of each table in the newest export, counted from the
    files themselves."""
    group, kind, options, suffix = fmt
    folder = store.latest(group)
    if folder is None:
        raise MissingOutput(f"no export '{group}' under {store.root}")
    names = [n[: -len(suffix)] if suffix and n.endswith(suffix) else n
             for n in store.tables_in(folder)]
    return store.measure(folder, names, kind, options, suffix).select(*MANIFEST_COLUMNS)


def quarantine(source: LandedSource, store: Store) -> DataFrame:
    """Write the raw values staging could not convert to a quarantine table
    (sale id, landed file, column, rejected text) and return it as stored."""
    store.publish("staging_quarantine", {"rejected_values": rejected_values(source.raw)},
                  count_rows=False)
    return store.open_latest("staging_quarantine", ["rejected_values"])["rejected_values"]


def quarantine_rejects(source: LandedSource, store: Store) -> DataFrame:
    """Quarantine the rejected values and summarise them per column."""
    return staging_rejects(quarantine(source, store))
