"""One landed source folder and the relations built on top of it.

Raw and staged lines stay lazy: staging is a projection, and re-reading the
landed files with only the needed columns costs less than storing it. The
relations that several steps of a job read (the fact, the municipalities) are
written once per job to the checkpoint folder. Nothing is reused between
jobs, so each job sees the files as they are when it runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salegrain.functions.frames import materialize
from salegrain.operators import dimensions, sale, staging
from salegrain.rules import DEFAULT_RULES, Rules, rules_from_table
from salegrain.sources import landed
from salegrain.sources.vintage import apply_vintage_update


class LandedSource:
    """The landed tables of one source folder."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rules = rules

    def table(self, name: str) -> DataFrame:
        return landed.read_table(self.spark, landed.table_path(self.folder, name))

    @cached_property
    def layouts(self) -> dict[str, DataFrame]:
        return landed.landed_layouts(self.spark, self.folder)

    @cached_property
    def raw(self) -> DataFrame:
        """Both layouts, stacked by name, all text."""
        return landed.read_raw_lines(self.spark, self.folder)

    @cached_property
    def lines(self) -> DataFrame:
        """Staged lines (a view, never stored)."""
        return staging.stage_lines(self.raw)

    @cached_property
    def fact(self) -> DataFrame:
        """The sale fact, written once for all steps of the job."""
        return materialize(sale.fct_mutation(self.lines, self.rules), "fct_mutation")

    @cached_property
    def communes(self) -> DataFrame:
        """The municipality dimension, written once like the fact."""
        return materialize(dimensions.dim_commune(self.lines), "dim_commune")

    @cached_property
    def dates(self) -> DataFrame:
        return dimensions.dim_date(self.fact)

    @cached_property
    def types(self) -> DataFrame:
        return dimensions.dim_type_bien(self.fact)

    @cached_property
    def rule_facts(self) -> DataFrame:
        """The fact under every named rule set of the rule table."""
        return materialize(sale.fct_mutation_for_rule_sets(self.lines, self.rule_sets), "rule_facts")

    @cached_property
    def rule_sets(self) -> list[Rules]:
        return rules_from_table(self.table(landed.RULE_SETS_TABLE))

    def marts(self) -> dict[str, DataFrame]:
        return {"fct_mutation": self.fact, "dim_commune": self.communes,
                "dim_date": self.dates, "dim_type_bien": self.types}


class UpdatedSource(LandedSource):
    """The landed lines after merging the later deliveries: the current-layout
    lines with every re-sent sale replaced by its latest delivery, stacked
    with the legacy-layout lines."""

    @cached_property
    def merged_lines(self) -> DataFrame:
        """The merged current-layout lines. They are a view: landed lines are
        filtered as they are read, not written again."""
        return apply_vintage_update(self.table(landed.CURRENT_TABLE), self.table(landed.UPDATE_TABLE))

    @cached_property
    def raw(self) -> DataFrame:
        return landed.align_raw(landed.union_by_name(
            [self.merged_lines, self.table(landed.LEGACY_TABLE)]))


class CsvSource(LandedSource):
    """A folder of CSV files (plain or gzipped) as the publisher releases them,
    at any depth and in any mix of layouts."""

    @cached_property
    def raw(self) -> DataFrame:
        return landed.scan_raw_csv(self.spark, self.folder)
