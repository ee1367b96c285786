"""Marts maintained from a stream equal the batch marts, across restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from fixture_lines import fixture_rows
from salegrain.operators import dimensions, sale
from salegrain.operators.staging import stage_lines
from salegrain.sources.landed import align_raw
from salegrain.streaming import maintained


def _land(folder, name, rows):
    """Write rows as one landed parquet file ``name.parquet``, all text."""
    cols = list(rows[0])
    table = pa.table({c: pa.array([r[c] for r in rows], pa.string()) for c in cols})
    pq.write_table(table, f"{folder}/{name}.parquet")


def _batch_fact(spark, rows):
    cols = list(rows[0])
    raw = align_raw(spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                          ", ".join(f"`{c}` string" for c in cols)))
    return sale.fct_mutation(stage_lines(raw))


def test_stream_fact_equals_batch_fact_after_late_lines(spark, scratch):
    rows = [{k: v for k, v in r.items() if k != "case"} for r in fixture_rows()]
    # m01 first arrives alone; a second dwelling line of m01 lands in a later
    # file, so the sale must leave the fact once that file is read.
    late = dict(rows[0])
    first, second = rows[:9], rows[9:] + [late]
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    _land(folder, "part_a", first)
    after_first = maintained.maintain_fact(spark, folder, ["part_*"], name="fact")
    assert sorted(after_first.collect()) == sorted(_batch_fact(spark, first).collect())
    assert "m01" in {r.id_mutation for r in after_first.collect()}

    _land(folder, "part_b", second)
    fact = maintained.maintain_fact(spark, folder, ["part_*"], name="fact", snapshot_every=1)
    expected = _batch_fact(spark, first + second)
    assert sorted(fact.collect()) == sorted(expected.collect())
    assert "m01" not in {r.id_mutation for r in fact.collect()}

    # A restart with nothing new neither loses nor repeats a line.
    again = maintained.maintain_fact(spark, folder, ["part_*"], name="fact")
    assert sorted(again.collect()) == sorted(expected.collect())


def test_stream_communes_equal_batch_dimension(spark, scratch):
    rows = [{k: v for k, v in r.items() if k != "case"} for r in fixture_rows()]
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    _land(folder, "part_a", rows[:12])
    _land(folder, "part_b", rows[12:])
    streamed = maintained.maintain_communes(spark, folder, ["part_*"], files_per_trigger=1)
    cols = list(rows[0])
    raw = align_raw(spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                          ", ".join(f"`{c}` string" for c in cols)))
    batch = dimensions.dim_commune(stage_lines(raw))
    assert sorted(streamed.collect()) == sorted(batch.collect())


class _FailingOnce(maintained.ChangeLog):
    """A change log whose first batch dies after writing its files but before
    committing them, as a lost driver or executor would leave it."""

    failed = False

    def write_batch(self, batch, batch_id):
        if not _FailingOnce.failed:
            _FailingOnce.failed = True
            batch.write.parquet(f"{self.path}/batch={batch_id:012d}/attempt-crashed/changes")
            raise RuntimeError("stopped before the commit")
        super().write_batch(batch, batch_id)


def test_stream_survives_a_stop_between_write_and_commit(spark, scratch):
    rows = [{k: v for k, v in r.items() if k != "case"} for r in fixture_rows()]
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    _land(folder, "part_a", rows[:9])
    _land(folder, "part_b", rows[9:])
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    lines = stage_lines(maintained.stream_landed_tables(spark, folder, ["part_*"]))
    per_sale = sale.collapse_to_sale(sale.filter_dwellings(lines))
    try:
        maintained._run(per_sale, _FailingOnce(spark, out), ckpt)
    except Exception:
        pass
    assert _FailingOnce.failed
    log = maintained.ChangeLog(spark, out)
    maintained._run(per_sale, log, ckpt)
    current = log.current(maintained.SALE_STATE_SCHEMA, ["id_mutation"])
    fact = sale.assign_keys(sale.filter_unit_price(
        sale.with_unit_price(sale.filter_eligible_sales(current))))
    assert sorted(fact.collect()) == sorted(_batch_fact(spark, rows).collect())
