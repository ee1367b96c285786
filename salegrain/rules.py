"""Cleaning rules: the thresholds that decide which sales enter the fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# The two property types that count as a dwelling, exactly as written in the source.
HOUSE = "Maison"
FLAT = "Appartement"
DWELLING_TYPES = (HOUSE, FLAT)

# The only transaction kind that counts as a plain sale.
SALE_NATURE = "Vente"

# The off-plan sale kind ("sale in the state of future completion").
OFF_PLAN_NATURE = "Vente en l'état futur d'achèvement"


@dataclass(frozen=True)
class Rules:
    """Thresholds of one cleaning run.

    surface_bati_min: a dwelling line counts only when its built area is
        strictly above this value.
    prix_m2_min, prix_m2_max: inclusive bounds on price per square metre.
    """

    surface_bati_min: float = 9.0
    prix_m2_min: float = 300.0
    prix_m2_max: float = 20000.0
    name: str = "default"


DEFAULT_RULES = Rules()


def rules_from_table(rule_sets: DataFrame) -> list[Rules]:
    """Read named rule sets from a configuration table.

    The table is a handful of named threshold sets (one row each), so it is
    read on the driver like any other job parameter.
    """
    rows = (rule_sets.select("rule_set", "surface_bati_min", "prix_m2_min", "prix_m2_max")
            .orderBy("rule_set").collect())
    return [Rules(float(r.surface_bati_min), float(r.prix_m2_min),
                  float(r.prix_m2_max), r.rule_set) for r in rows]
