"""Later deliveries: a re-sent sale replaces every earlier line of that sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.functions.frames import checked_broadcast, materialize

# Most updated sale ids shipped whole to every task (about 30 bytes each).
BROADCAST_IDS = 5_000_000


def latest_deliveries(update: DataFrame, delivered: str = "delivered_at") -> DataFrame:
    """The rows of each sale id's latest delivery, with the columns of ``update``; rows without an id are left out."""
    sent = update.where(F.col("id_mutation").isNotNull())
    latest = sent.groupBy(F.col("id_mutation").alias("_id")).agg(F.max(delivered).alias("_latest"))
    return sent.join(latest, (F.col("id_mutation") == F.col("_id")) & (F.col(delivered) == F.col("_latest")), "left_semi")


def apply_vintage_update(lines: DataFrame, update: DataFrame,
                         delivered: str = "delivered_at") -> DataFrame:
    """Merge later deliveries into landed lines.

    For each sale id in the update, the rows of its latest delivery replace
    all its rows in ``lines`` and in older deliveries (rows repeated within
    that delivery stay). Other ids, NULL ids included, keep their rows. The
    output has the columns of ``lines``; applying the same update twice gives
    the same rows.

    Plan: one hash aggregate (latest delivery per id, combined map-side), a
    join to keep that delivery's rows, and an anti-join of the landed lines
    on the updated ids. The updated ids are written once and counted; when
    they are few they are broadcast and the landed lines are filtered where
    they lie, otherwise both sides are shuffled by id.
    """
    columns = lines.columns
    sent = update.where(F.col("id_mutation").isNotNull())
    latest = materialize(sent.groupBy("id_mutation").agg(F.max(delivered).alias("_latest")),
                         "latest-deliveries")
    newest = (sent.join(latest, (sent["id_mutation"] == latest["id_mutation"])
                        & (sent[delivered] == latest["_latest"]), "left_semi")
              .select(*columns))
    updated_ids = checked_broadcast(latest.select("id_mutation"), max_rows=BROADCAST_IDS)
    kept = lines.join(updated_ids, "id_mutation", "left_anti")
    return kept.select(*columns).unionByName(newest)
