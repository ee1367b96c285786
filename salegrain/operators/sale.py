"""From staged lines to the sale-grain fact.

The source repeats a sale's whole price on each of its lines, so summing lines
overstates the market two to three times. The fact keeps one row per sale
with exactly one dwelling line (a house or flat above the minimum area), a
plain sale nature, a positive price, and a price per square metre inside the
bounds. Outbuildings, land and commercial lines of a kept sale are ignored.

The step-by-step operators (``filter_dwellings`` to ``filter_unit_price``)
follow the definition literally. ``fct_mutation`` computes the same table
with one cheap shuffle: it counts dwelling lines per sale id (a hash aggregate
of a single number, combined map-side, so even a sale id holding a huge share
of the lines costs one row per task) and keeps the already filtered dwelling
lines of sales whose count is one. With one dwelling line, every "maximum",
"sum" or "mean" of the definition is that line's own value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.functions.frames import dealt_by
from salegrain.functions.ratios import safe_ratio
from salegrain.rules import DEFAULT_RULES, DWELLING_TYPES, SALE_NATURE, Rules

FACT_COLUMNS = [
    "mutation_key", "id_mutation", "date_mutation", "date_key", "commune_key",
    "type_bien_key", "valeur_fonciere", "surface_bati", "surface_terrain",
    "nombre_pieces", "prix_m2", "longitude", "latitude",
]

GROUPED_COLUMNS = [
    "id_mutation", "nb_locaux_batis", "date_mutation", "nature_mutation",
    "valeur_fonciere", "type_local", "surface_bati", "nombre_pieces",
    "surface_terrain", "code_commune", "nom_commune", "code_departement",
    "longitude", "latitude",
]


def is_dwelling(rules: Rules = DEFAULT_RULES):
    """A house or flat line whose built area is strictly above the minimum."""
    return (F.col("type_local").isin(*DWELLING_TYPES)
            & (F.col("surface_reelle_bati") > F.lit(rules.surface_bati_min)))


def filter_dwellings(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dwelling lines only; runs on lines, before any grouping by sale."""
    return lines.where(is_dwelling(rules))


def collapse_to_sale(dwellings: DataFrame) -> DataFrame:
    """One row per sale id: dwelling-line count, maximum price and rooms,
    summed areas (land with NULL as 0), mean coordinates and one value of each
    descriptive column (the smallest, so reruns agree)."""
    return dwellings.groupBy("id_mutation").agg(
        F.count(F.lit(1)).alias("nb_locaux_batis"),
        F.min("date_mutation").alias("date_mutation"),
        F.min("nature_mutation").alias("nature_mutation"),
        F.max("valeur_fonciere").alias("valeur_fonciere"),
        F.min("type_local").alias("type_local"),
        F.sum("surface_reelle_bati").alias("surface_bati"),
        F.max("nombre_pieces").alias("nombre_pieces"),
        F.sum(F.coalesce("surface_terrain", F.lit(0.0))).alias("surface_terrain"),
        F.min("code_commune").alias("code_commune"),
        F.min("nom_commune").alias("nom_commune"),
        F.min("code_departement").alias("code_departement"),
        F.avg("longitude").alias("longitude"),
        F.avg("latitude").alias("latitude"),
    ).select(*GROUPED_COLUMNS)


def filter_eligible_sales(grouped: DataFrame) -> DataFrame:
    """Sales with exactly one dwelling line, nature exactly 'Vente' and a
    positive price."""
    return grouped.where((F.col("nb_locaux_batis") == 1)
                         & (F.col("nature_mutation") == SALE_NATURE)
                         & F.col("valeur_fonciere").isNotNull()
                         & (F.col("valeur_fonciere") > 0))


def with_unit_price(df: DataFrame, area: str = "surface_bati") -> DataFrame:
    """Adds prix_m2 = price / built area, unrounded, NULL on a zero area."""
    return df.withColumn("prix_m2", safe_ratio("valeur_fonciere", area))


def unit_price(eligible: DataFrame) -> DataFrame:
    """Price per square metre of each eligible sale; no bound applied."""
    return with_unit_price(eligible).select("id_mutation", "valeur_fonciere",
                                            "surface_bati", "prix_m2")


def in_price_bounds(rules: Rules = DEFAULT_RULES):
    """prix_m2 within the inclusive bounds; NULL fails."""
    return F.col("prix_m2").between(F.lit(rules.prix_m2_min), F.lit(rules.prix_m2_max))


def filter_unit_price(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose prix_m2 lies inside the bounds, both ends kept."""
    return df.where(in_price_bounds(rules))


def assign_keys(sales: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Fact layout: MD5 surrogate key, the date, commune and type as foreign
    keys, and the measures; ``leading`` columns are kept in front."""
    return sales.select(
        *leading,
        F.md5("id_mutation").alias("mutation_key"),
        "id_mutation",
        "date_mutation",
        F.col("date_mutation").cast("date").alias("date_key"),
        F.col("code_commune").alias("commune_key"),
        F.col("type_local").alias("type_bien_key"),
        "valeur_fonciere", "surface_bati", "surface_terrain", "nombre_pieces",
        "prix_m2", "longitude", "latitude",
    )


def fct_mutation_stepwise(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The fact built by the literal chain of steps (dwellings, grouping,
    eligibility, unit price, bounds, keys)."""
    grouped = collapse_to_sale(filter_dwellings(lines, rules))
    priced = with_unit_price(filter_eligible_sales(grouped))
    return assign_keys(filter_unit_price(priced, rules))


def _single_line_sales(dwellings: DataFrame) -> DataFrame:
    """Candidate dwelling lines already shaped as one-line sales."""
    return dwellings.select(
        "id_mutation", "date_mutation", "code_commune", "type_local",
        "valeur_fonciere",
        F.col("surface_reelle_bati").alias("surface_bati"),
        F.coalesce("surface_terrain", F.lit(0.0)).alias("surface_terrain"),
        "nombre_pieces", "longitude", "latitude", "nature_mutation")


def _sale_ok():
    return ((F.col("nature_mutation") == SALE_NATURE)
            & (F.col("valeur_fonciere") > 0))


def fct_mutation(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sale-grain fact: one row per retained single-dwelling sale.

    There are about as many single ids as sales, so they are never shipped
    whole to every task, however small the planner takes them to be.
    """
    dwellings = filter_dwellings(lines, rules)
    single_ids = (dwellings.groupBy("id_mutation")
                  .agg(F.count(F.lit(1)).alias("nb_locaux_batis"))
                  .where(F.col("nb_locaux_batis") == 1)
                  .select("id_mutation"))
    candidates = with_unit_price(_single_line_sales(dwellings).where(_sale_ok()))
    candidates = dealt_by(candidates.where(in_price_bounds(rules)), "id_mutation")
    kept = candidates.join(single_ids.hint("merge"), "id_mutation")
    return assign_keys(kept)


def fct_mutation_for_rule_sets(lines: DataFrame, rule_sets: Sequence[Rules]) -> DataFrame:
    """The fact under each named rule set, built in one pass over the lines.

    One aggregate counts, per sale id, the dwelling lines under every rule
    set's area minimum at once; each candidate line is then tagged with the
    rule sets under which it is the sale's only dwelling line and its price
    per square metre is in bounds. The rule sets are a short parameter list,
    so the tagging is a small fixed fan-out per line, not a join.
    """
    rule_sets = list(rule_sets)
    if not rule_sets:
        raise ValueError("no rule set given")
    typed = lines.where(F.col("type_local").isin(*DWELLING_TYPES))
    counts = typed.groupBy("id_mutation").agg(*[
        F.count_if(F.col("surface_reelle_bati") > F.lit(r.surface_bati_min)).alias(f"_n{i}")
        for i, r in enumerate(rule_sets)])
    candidates = with_unit_price(_single_line_sales(typed).where(_sale_ok()))
    lower = min(r.surface_bati_min for r in rule_sets)
    candidates = dealt_by(candidates.where(F.col("surface_bati") > F.lit(lower)), "id_mutation")
    joined = candidates.join(counts.hint("merge"), "id_mutation")
    tags = F.array(*[
        F.when((F.col(f"_n{i}") == 1)
               & (F.col("surface_bati") > F.lit(r.surface_bati_min))
               & F.col("prix_m2").between(F.lit(r.prix_m2_min), F.lit(r.prix_m2_max)),
               F.lit(r.name))
        for i, r in enumerate(rule_sets)])
    tagged = joined.select("*", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("rule_set"))
    return assign_keys(tagged, leading=["rule_set"])


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The sales on which two versions of the fact differ, one row each.

    ``change`` is 'added', 'removed' or 'changed' (any column differs; two
    NULLs are equal). The fact columns hold the sale as it is after, or as it
    was when it is removed; the former price and price per square metre follow
    (NULL for an added sale). Sale ids are unique in a fact, so this is one
    join on the id.
    """
    b, a = (df.select("id_mutation", F.struct(*FACT_COLUMNS).alias(side))
            for df, side in ((before, "_before"), (after, "_after")))
    both = dealt_by(b, "id_mutation").join(a, "id_mutation", "full").where(~F.col("_before").eqNullSafe(F.col("_after")))
    change = (F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed")
              .otherwise("changed"))
    return (both.select(change.alias("change"), F.coalesce("_after", "_before").alias("_sale"), "_before")
            .select("change", *[F.col(f"_sale.{c}").alias(c) for c in FACT_COLUMNS],
                    F.col("_before.valeur_fonciere").alias("previous_valeur_fonciere"),
                    F.col("_before.prix_m2").alias("previous_prix_m2")))


# Stages of the retention funnel, in the order the rules apply.
FUNNEL_STAGES = [
    "no_dwelling_line", "several_dwelling_lines", "not_a_sale",
    "price_missing_or_not_positive", "below_min_price_m2", "above_max_price_m2",
    "kept",
]


def retention_funnel(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Transactions counted at the first cleaning rule that removes them.

    One hash aggregate per sale id over all staged lines (counts and one
    price ratio, combined map-side), then a tiny aggregate per stage. The
    counts sum to the number of distinct ids and 'kept' equals the fact size.
    """
    dwelling = is_dwelling(rules)
    per_sale = lines.groupBy("id_mutation").agg(
        F.count_if(dwelling).alias("n_dwellings"),
        F.count_if(dwelling & (F.col("nature_mutation") == SALE_NATURE)).alias("n_sale"),
        F.count_if(dwelling & (F.col("valeur_fonciere") > 0)).alias("n_priced"),
        F.max(F.when(dwelling, safe_ratio("valeur_fonciere", "surface_reelle_bati"))).alias("prix_m2"),
    )
    stage = (F.when(F.col("n_dwellings") == 0, "no_dwelling_line")
             .when(F.col("n_dwellings") >= 2, "several_dwelling_lines")
             .when(F.col("n_sale") == 0, "not_a_sale")
             .when(F.col("n_priced") == 0, "price_missing_or_not_positive")
             .when(F.col("prix_m2").isNull() | (F.col("prix_m2") < rules.prix_m2_min),
                   "below_min_price_m2")
             .when(F.col("prix_m2") > rules.prix_m2_max, "above_max_price_m2")
             .otherwise("kept"))
    return (per_sale.groupBy(stage.alias("stage"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def retention_funnel_by_rule_set(lines: DataFrame, rule_sets: Sequence[Rules]) -> DataFrame:
    """The retention funnel under every rule set, in one pass over the lines:
    one aggregate per sale id computes the counts of every rule set at once."""
    rule_sets = list(rule_sets)
    aggs = []
    for i, r in enumerate(rule_sets):
        dwelling = is_dwelling(r)
        aggs += [
            F.count_if(dwelling).alias(f"_d{i}"),
            F.count_if(dwelling & (F.col("nature_mutation") == SALE_NATURE)).alias(f"_s{i}"),
            F.count_if(dwelling & (F.col("valeur_fonciere") > 0)).alias(f"_p{i}"),
            F.max(F.when(dwelling, safe_ratio("valeur_fonciere", "surface_reelle_bati"))).alias(f"_m{i}"),
        ]
    per_sale = lines.groupBy("id_mutation").agg(*aggs)
    stages = []
    for i, r in enumerate(rule_sets):
        d, s_, p, m = (F.col(f"_{x}{i}") for x in "dspm")
        stage = (F.when(d == 0, "no_dwelling_line").when(d >= 2, "several_dwelling_lines")
                 .when(s_ == 0, "not_a_sale").when(p == 0, "price_missing_or_not_positive")
                 .when(m.isNull() | (m < r.prix_m2_min), "below_min_price_m2")
                 .when(m > r.prix_m2_max, "above_max_price_m2").otherwise("kept"))
        stages.append(F.struct(F.lit(r.name).alias("rule_set"), stage.alias("stage")))
    tagged = per_sale.select(F.explode(F.array(*stages)).alias("t")).select("t.*")
    return tagged.groupBy("rule_set", "stage").agg(F.count(F.lit(1)).alias("transactions"))
