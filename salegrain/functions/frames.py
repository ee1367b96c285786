"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.session import scratch_path

# Largest dimension, in rows, that is ever shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark a small side of a join for broadcast, only after counting it.

    The frame is first written once (see :func:`materialize`), so counting it
    costs a metadata read and the join reads the same rows. Above
    ``max_rows`` it is returned unmarked and the planner falls back to a
    shuffled join.
    """
    kept = materialize(df, "dimension")
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table once to the shared checkpoint folder and
    read it back: later steps reuse it instead of recomputing its lineage, and
    a retried task reads the same rows."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by key over all shuffle partitions of the session.

    Adaptive execution merges partitions by their compressed size, and rows
    that compress well take many times that in a task's memory. Partitions
    asked for by number stay apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "left") -> DataFrame:
    """Join two per-group results on their group columns, NULL matching NULL.

    The right side's key columns are dropped, so the result has the left
    side's keys followed by every other column of both sides.
    """
    keys = list(keys)
    if not keys:
        # Ungrouped results have one row each: pair them on a constant key.
        one = F.lit(1).alias("_one")
        return (left.select("*", one).join(right.select("*", one), "_one", how)
                .drop("_one"))
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*[F.col(f"_l.{c}") for c in left.columns], *rest)
