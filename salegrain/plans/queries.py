"""Ready-to-run jobs over one landed source folder.

Each function takes a session and the folder holding the landed tables
(``mutation_lines``, ``mutation_lines_legacy``, ``mutation_lines_update``,
``rule_sets``) and returns a DataFrame. Jobs that store tables write them
under the session's warehouse folder (see ``salegrain.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salegrain.operators import (adjusted_index, cube, dimensions, history, intervals, joins, profiling, quality,
                                 repeats, reports, rolling, sale, summaries)
from salegrain.plans import build, yearly
from salegrain.plans.source import CsvSource, LandedSource, UpdatedSource
from salegrain.plans.store import Store
from salegrain.rules import DEFAULT_RULES
from salegrain.sources import landed
from salegrain.streaming import maintained


def _src(spark: SparkSession, folder: str) -> LandedSource:
    return LandedSource(spark, folder)


def _store(spark: SparkSession, folder: str) -> Store:
    return Store.for_source(spark, folder)


def _stored(spark: SparkSession, folder: str, group: str, name: str, df: DataFrame) -> DataFrame:
    """Write one table as a new version and return it read back."""
    store = _store(spark, folder)
    store.publish(group, {name: df})
    return store.open_latest(group, [name])[name]


# ---- sources and profiling -------------------------------------------------

def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line of both layouts, as text, stacked by column name."""
    return _src(spark, folder).raw


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column names found in the landed layouts, with how many layouts have each."""
    return profiling.profile_columns(spark, _src(spark, folder).layouts)


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns staging needs that a landed layout lacks; reported, never raised."""
    return profiling.missing_columns(spark, _src(spark, folder).layouts)


def profile_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines, distinct sale ids, first and last date as text, lines per sale."""
    return profiling.profile_volume(_src(spark, folder).raw)


def count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per premises type, most frequent first."""
    return profiling.count_by_type(_src(spark, folder).raw)


def top_natures(spark: SparkSession, folder: str) -> DataFrame:
    """The eight most frequent transaction kinds among raw lines."""
    return profiling.top_natures(_src(spark, folder).raw)


def approx_distinct_sales_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines and an estimate of its distinct sale ids."""
    return profiling.approx_distinct_sales_by_file(_src(spark, folder).raw)


def explore_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Preflight of one landing: the volume profile. Column list, missing
    columns, premises types and transaction kinds are stored beside it."""
    src = _src(spark, folder)
    results = {
        "profile_columns": profiling.profile_columns(spark, src.layouts),
        "missing_columns": profiling.missing_columns(spark, src.layouts),
        "profile_volume": profiling.profile_volume(src.raw),
        "count_by_type": profiling.count_by_type(src.raw),
        "top_natures": profiling.top_natures(src.raw),
    }
    store = _store(spark, folder)
    store.publish("explore_sources", results, count_rows=False)
    return store.open_latest("explore_sources", ["profile_volume"])["profile_volume"]


# ---- staging and the fact --------------------------------------------------

def stage_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines: 17 columns, lenient conversions, no line without a sale id."""
    return _src(spark, folder).lines


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column, the raw values that did not convert; the lines go to a quarantine table."""
    src = _src(spark, folder)
    return build.quarantine_rejects(src, _store(spark, folder))


def staging_quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined raw values: sale id, landed file, column and rejected text."""
    return build.quarantine(_src(spark, folder), _store(spark, folder))


def filter_dwellings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged house and flat lines above the minimum built area."""
    return sale.filter_dwellings(_src(spark, folder).lines)


def collapse_to_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Dwelling lines reduced to one row per sale id."""
    return sale.collapse_to_sale(sale.filter_dwellings(_src(spark, folder).lines))


def filter_eligible_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with one dwelling line, nature 'Vente' and a positive price."""
    return sale.filter_eligible_sales(collapse_to_sale(spark, folder))


def unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price per square metre of each eligible sale."""
    return sale.unit_price(filter_eligible_sales(spark, folder))


def filter_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible sales whose price per square metre is inside the bounds."""
    return sale.filter_unit_price(unit_price(spark, folder))


def fct_mutation(spark: SparkSession, folder: str) -> DataFrame:
    """The fact: one row for each retained sale."""
    return _src(spark, folder).fact


def retention_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions counted at the first cleaning rule that removes them."""
    return sale.retention_funnel(_src(spark, folder).lines)


def build_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The fact under every named rule set."""
    return _src(spark, folder).rule_facts


def retention_funnel_by_rule_set(spark: SparkSession, folder: str) -> DataFrame:
    """The retention funnel under every named rule set."""
    src = _src(spark, folder)
    return sale.retention_funnel_by_rule_set(src.lines, src.rule_sets)


def median_by_year_type_all_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m2 and sales per year and type under every rule set."""
    return reports.median_by_year_type_all_rules(build_with_rules(spark, folder))


# ---- dimensions ------------------------------------------------------------

def commune_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality code: one name and department, line count, date range."""
    return dimensions.commune_activity(_src(spark, folder).lines)


def commune_mergers(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality code: distinct former municipality codes on its lines."""
    return dimensions.commune_mergers(_src(spark, folder).lines)


def dim_commune(spark: SparkSession, folder: str) -> DataFrame:
    """The municipality dimension, one row for each code."""
    return _src(spark, folder).communes


def calendar_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day of the whole years the fact spans."""
    return dimensions.calendar_bounds(_src(spark, folder).fact)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar of all days in the years with sales."""
    return _src(spark, folder).dates


def dim_type_bien(spark: SparkSession, folder: str) -> DataFrame:
    """The property types in the fact."""
    return _src(spark, folder).types


def sales_lost_to_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sales missing from the fact only because their lines landed more than once."""
    return repeats.sales_lost_to_repeats(_src(spark, folder).raw)


# ---- joins and reconciliation ----------------------------------------------

def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """The fact widened with its date, municipality and type attributes."""
    src = _src(spark, folder)
    return joins.star_join(src.fact, src.dates, src.communes, src.types)


def retained_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged line of each retained sale, as a naive total would add them."""
    src = _src(spark, folder)
    return joins.retained_lines(src.lines, src.fact)


def _totals(src: LandedSource) -> DataFrame:
    retained = joins.line_totals_of_retained_sales(src.lines, src.fact)
    return joins.compare_totals(retained, src.fact)


def compare_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Naive line-level price total of retained sales beside the sale-level total."""
    return _totals(_src(spark, folder))


def dedup_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines, sales, both totals and the overstatement of the naive total."""
    src = _src(spark, folder)
    return joins.dedup_effect(src.lines, src.fact)


# ---- data tests ------------------------------------------------------------

def _marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _src(spark, folder).marts()


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 data tests of the star, one row each with failures and outcome."""
    src = _src(spark, folder)
    return quality.quality_report(src.marts(), _totals(src))


def check_not_null_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with a NULL in a column that must be filled."""
    return quality.check_not_null_fact(_src(spark, folder).fact)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values seen more than once in the fact or a dimension."""
    return quality.check_unique_keys(_marts(spark, folder))


def check_relationships_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose foreign key names no dimension row."""
    return quality.check_relationships_fact(_marts(spark, folder))


def check_accepted_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Type labels other than house and flat."""
    return quality.check_accepted_type_labels(_src(spark, folder).types)


def check_unit_price_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose price per m2 is missing or out of bounds."""
    return quality.check_unit_price_bounds(_src(spark, folder).fact, DEFAULT_RULES)


def check_dedup_effective(spark: SparkSession, folder: str) -> DataFrame:
    """The totals, when the naive total no longer exceeds the sale total."""
    return quality.check_dedup_effective(_totals(_src(spark, folder)))


# ---- measures and reports --------------------------------------------------

def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _src(spark, folder).fact


def measures_by_commune_year(spark: SparkSession, folder: str) -> DataFrame:
    """The five base measures per municipality and year."""
    return reports.measures_by_commune_year(_fact(spark, folder))


def sales_count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Retained sales per property type."""
    return reports.sales_count_by_type(_fact(spark, folder))


def transaction_volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and sale-grain volume per year."""
    return reports.transaction_volume_by_year(_fact(spark, folder))


def median_price_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and median sale price per year."""
    return reports.median_price_by_year(_fact(spark, folder))


def median_price_m2_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and median price per m2 per municipality."""
    return reports.median_price_m2_by_commune(_fact(spark, folder))


def median_surface_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and median built area per property type."""
    return reports.median_surface_by_type(_fact(spark, folder))


def median_price_m2_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m2 per year and type beside the year before."""
    return reports.median_price_m2_prior_year_by_type(_fact(spark, folder))


def yoy_change_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change of the median price per m2 per type."""
    return reports.yoy_change_by_type(_fact(spark, folder))


def index_base_100_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m2 per year as an index, 2020 = 100."""
    return reports.index_base_100_by_year(_fact(spark, folder), 2020)


def house_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of houses among sales per year."""
    return reports.house_share_by_year(_fact(spark, folder))


def gap_to_department_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Gap of each municipality's yearly median to that of all sales of the year."""
    return reports.gap_to_department_by_year(_fact(spark, folder))


def reliable_median_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m2 per municipality where at least 30 sales support it."""
    return reports.reliable_median_by_commune(_fact(spark, folder))


def median_by_year_type(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m2 and sales per year and property type (the flagship)."""
    return reports.median_by_year_type(_fact(spark, folder))


def top_communes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten dearest municipality names among those with at least 50 sales."""
    src = _src(spark, folder)
    return reports.top_communes(src.fact, src.communes)


def merged_commune_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of municipalities carrying a former municipality."""
    return reports.merged_commune_count(_src(spark, folder).communes)


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, median price per m2 and change on the prior year for 2024."""
    return reports.overview_kpis(_fact(spark, folder), 2024)


def index_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Base-100 index (2020) per year and property type, in display order."""
    return reports.index_by_type(_fact(spark, folder), 2020)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per calendar month, empty months as 0."""
    src = _src(spark, folder)
    return reports.sales_by_month(src.fact, src.dates)


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per calendar year, empty years as 0."""
    src = _src(spark, folder)
    return reports.sales_by_year(src.fact, src.dates)


def commune_gap_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality, the gap of its reliable median to the median of all sales."""
    return reports.commune_gap_map(_fact(spark, folder))


def commune_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten dearest and ten cheapest municipalities by reliable median."""
    return reports.commune_extremes(_fact(spark, folder))


def price_by_type_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m2 per number of rooms and type."""
    return reports.price_by_type_rooms(_fact(spark, folder))


def surface_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per 20 m2 band of built area."""
    return reports.surface_distribution(_fact(spark, folder))


def house_share_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Share of houses among sales per municipality."""
    return reports.house_share_by_commune(_fact(spark, folder))


def approx_median_price_m2_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price per m2 per municipality, from a sketch."""
    return reports.approx_median_price_m2_by_commune(_fact(spark, folder))


def off_plan_share(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and volume of off-plan transactions against all priced sales."""
    return reports.off_plan_share(_src(spark, folder).lines)


def commune_index_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Base-100 index (2020) per municipality and year, where both years have 30 sales."""
    return reports.commune_index_by_year(_fact(spark, folder))


def price_growth_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities by the change of their median price per m2 from 2021 to 2024."""
    return reports.price_growth_ranking(_fact(spark, folder))


def commune_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly median per municipality beside the prior year's, changed only on enough sales."""
    return reports.commune_yoy_change(_fact(spark, folder))


def prior_year_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m2 per month beside the same month a year earlier."""
    src = _src(spark, folder)
    return reports.prior_year_by_month(src.fact, src.dates)


def quarterly_median_price_m2(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m2 and sales per quarter and type."""
    return reports.quarterly_median_price_m2(_fact(spark, folder))


def sales_by_department_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, volume and median price per m2 per department and year."""
    src = _src(spark, folder)
    return reports.sales_by_department_year(src.fact, src.communes)


def gap_to_own_department(spark: SparkSession, folder: str) -> DataFrame:
    """Gap of each municipality's median to the median of its own department."""
    src = _src(spark, folder)
    return reports.gap_to_own_department(src.fact, src.communes)


def mix_adjusted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Price index per year (2020 = 100) for like dwellings in like places."""
    return adjusted_index.mix_adjusted_index(_fact(spark, folder), 2020)


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's measures for every choice of year, type and territory, as stored."""
    src = _src(spark, folder)
    return _stored(spark, folder, "dashboard_cube", "dashboard_cube", cube.dashboard_cube(src.fact, src.communes))


def rolling_year_median(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly median price per m2 per municipality and type over the last twelve months each."""
    return rolling.rolling_year_median(_fact(spark, folder))


def commune_price_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly median price per m2 per municipality and its change, with the range that chance alone explains."""
    return intervals.median_intervals(_fact(spark, folder))


def year_to_date_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date figures per month, type and municipality, from monthly summaries stored first."""
    stored = _stored(spark, folder, "monthly_summaries", "monthly_summaries",
                     summaries.monthly_summaries(_fact(spark, folder)))
    return summaries.year_to_date(stored)


def dim_commune_history(spark: SparkSession, folder: str, mergers: DataFrame) -> DataFrame:
    """Dated versions of each municipality with the sales of each, as stored.

    ``mergers`` is the register of mergers (see ``history.commune_versions``).
    """
    src = _src(spark, folder)
    return _stored(spark, folder, "dim_commune_history", "dim_commune_history",
                   history.commune_history(src.communes, mergers, src.fact)
                   .select("commune_key", "version", "valid_from", "valid_to", "is_current", "nb_anciennes_communes",
                           "sales_count"))


# ---- warehouse jobs --------------------------------------------------------

def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly build: store and test the star; the stored marts and their rows."""
    return build.build_star(_src(spark, folder), _store(spark, folder)).row_counts


def build_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and test the star from a folder of published CSV files
    (gzipped or not); the stored sale fact."""
    built = build.build_star(CsvSource(spark, folder), _store(spark, folder))
    return built.marts["fct_mutation"]


def control_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplication figures of the published star; the other control
    figures are stored beside them. Fails when no star has been built."""
    return build.control_figures(_store(spark, folder))[build.DEDUP_EFFECT]


def export_star_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the built marts as Snappy Parquet files; the export manifest.
    Fails when no star has been built."""
    return build.export_star(_store(spark, folder), build.PARQUET_EXPORT)


def export_star_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the built marts as CSV files with a header; the export manifest.
    Fails when no star has been built."""
    return build.export_star(_store(spark, folder), build.CSV_EXPORT)


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and bytes of each table of the newest Parquet export. Fails when
    nothing has been exported."""
    return build.export_manifest(_store(spark, folder), build.PARQUET_EXPORT)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the star, then export it as Parquet; the export manifest."""
    store = _store(spark, folder)
    build.build_star(_src(spark, folder), store)
    return build.export_star(store, build.PARQUET_EXPORT)


# ---- later deliveries ------------------------------------------------------

def apply_vintage_update(spark: SparkSession, folder: str) -> DataFrame:
    """The current-layout lines with later deliveries merged in, as stored."""
    return _stored(spark, folder, "merged_lines", landed.CURRENT_TABLE,
                   UpdatedSource(spark, folder).merged_lines)


def refresh_fact_after_update(spark: SparkSession, folder: str) -> DataFrame:
    """The star rebuilt over the merged current lines and the legacy lines;
    the four marts are stored and tested, and the updated fact is returned."""
    built = build.build_star(UpdatedSource(spark, folder), _store(spark, folder), "updated_star")
    return built.marts["fct_mutation"]


def fact_changes_after_update(spark: SparkSession, folder: str) -> DataFrame:
    """The sales that later deliveries add to, remove from or change in the
    fact, with their former prices, as stored."""
    changes = sale.fact_changes(_fact(spark, folder), UpdatedSource(spark, folder).fact)
    return _stored(spark, folder, "fact_changes", "fact_changes", changes)


def store_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star and keep its fact in one folder a year, ready for ``refresh_by_year``; years and sales."""
    return yearly.store_by_year(_src(spark, folder), _store(spark, folder))


def refresh_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the fact kept by year up to date after later deliveries: per year,
    what changed and whether its files were replaced. Fails when nothing is stored."""
    return yearly.refresh_by_year(UpdatedSource(spark, folder), _store(spark, folder))


# ---- streaming -------------------------------------------------------------

STREAM_TABLES = (landed.CURRENT_TABLE, landed.LEGACY_TABLE)


def stream_lines_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact maintained from a stream of landed lines, stored as a table."""
    fact = maintained.maintain_fact(spark, folder, STREAM_TABLES)
    return _stored(spark, folder, "stream_fact", "fct_mutation", fact)


def stream_commune_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The municipality dimension maintained from a stream of landed lines."""
    return maintained.maintain_communes(spark, folder, STREAM_TABLES)

