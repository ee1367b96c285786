"""Marts maintained continuously while raw lines arrive as a stream.

Both jobs follow the same pattern:

1. The landed files are read with the streaming file source; its checkpoint
   records which files were consumed, so a restart neither loses nor repeats
   a file.
2. A streaming aggregation keeps, in the checkpointed state store, the
   running aggregate per key (per sale id for the fact; per municipality
   variant for the commune dimension). Lines of one sale may arrive in any
   batch: the state simply accumulates them.
3. In update mode each micro-batch emits the keys it changed. ``foreachBatch``
   appends them to a change log kept beside the query's checkpoint, one
   folder per batch id, written to a fresh attempt folder and marked complete
   last. A batch replayed after a stop is run again: written if its attempt
   never completed, run without output if it did (so its state still
   commits). Readers use one complete attempt per batch.
4. The current table is the newest change per key, filtered and shaped as
   the batch job shapes it. A sale that gains a second dwelling line later
   gets a newer change with a count of two and leaves the fact. Snapshots of
   the newest change per key are written every so many batches, so resolving
   reads one snapshot and the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.operators import dimensions, sale
from salegrain.operators.staging import stage_lines
from salegrain.plans.store import Store, new_version_id
from salegrain.rules import DEFAULT_RULES, Rules
from salegrain.session import checkpoint_root, source_namespace
from salegrain.sources.landed import align_raw, read_table, table_path, union_by_name

BATCH_COLUMN = "_batch"


def stream_landed_tables(spark: SparkSession, folder: str, tables: Sequence[str],
                         files_per_trigger: int = 64) -> DataFrame:
    """The landed tables of a folder as one stream of raw lines, aligned by
    column name like the batch reader. A table is one Parquet file or a folder
    of them, to which files may be added. Each micro-batch takes at most
    ``files_per_trigger`` new files per table, so a large backlog is consumed
    in bounded steps."""
    streams = []
    for t in tables:
        path = table_path(folder, t)
        # The file source takes a single file only as a pattern; braces make
        # the path one that matches just this table.
        parent, name = path.rsplit("/", 1)
        streams.append(spark.readStream.schema(read_table(spark, path).schema)
                       .option("maxFilesPerTrigger", files_per_trigger)
                       .parquet(f"{parent}/{{{name}}}"))
    text = [s.select(*[F.col(c).cast("string").alias(c) for c in s.columns]) for s in streams]
    return align_raw(union_by_name(text))


class ChangeLog:
    """Append-only log of per-key changes, one folder per micro-batch, with
    periodic snapshots of the newest change per key so that resolving the
    current table never rereads the whole history."""

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.store = Store(spark, self.path)
        self.snapshot_every = snapshot_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        group = f"batch={batch_id:012d}"
        if self.store.latest(group) is not None:
            # A replayed batch already in the log: run it without output so
            # the state store still commits this batch's version.
            batch.write.format("noop").mode("overwrite").save()
            return
        attempt = f"{self.path}/{group}/attempt-{uuid.uuid4().hex}"
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("errorifexists").parquet(f"{attempt}/changes"))
        self.store.commit(attempt, ["changes"], count_rows=False)

    def _batches(self) -> list[tuple[int, str]]:
        out = []
        for group in self.store._children(self.path):
            if not group.startswith("batch="):
                continue
            done = self.store.versions(group)
            if done:
                out.append((int(group.split("=")[1]), f"{self.path}/{group}/{done[0]}/changes"))
        return out

    def current(self, schema, keys: Sequence[str]) -> DataFrame:
        """The newest change of every key: the latest snapshot plus the
        batches committed after it. Writes a new snapshot when many batches
        have accumulated since the last one."""
        snap = self.store.latest("snapshots")
        upto = -1
        frames = []
        if snap is not None:
            upto = int(snap.rsplit("upto=", 1)[1])
            frames.append(self.spark.read.parquet(f"{snap}/changes"))
        newer = [(b, p) for b, p in self._batches() if b > upto]
        if newer:
            frames.append(self.spark.read.parquet(*[p for _, p in newer]))
        if not frames:
            return self.spark.createDataFrame([], schema).drop(BATCH_COLUMN)
        changes = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
        latest = _newest(changes, keys)
        if len(newer) >= self.snapshot_every:
            last = max(b for b, _ in newer)
            version = f"{self.path}/snapshots/{new_version_id()}-upto={last}"
            latest.write.mode("errorifexists").parquet(f"{version}/changes")
            self.store.commit(version, ["changes"], count_rows=False)
            latest = self.spark.read.parquet(f"{version}/changes")
        return latest.drop(BATCH_COLUMN)


def _newest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest change of each key (keys may be NULL), batch id kept."""
    others = [c for c in changes.columns if c not in keys]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH_COLUMN).alias("_newest"))
    return newest.select(*keys, "_newest.*").select(*changes.columns)


# State of very many keys (one per sale id) belongs in RocksDB on local disk
# rather than in executor memory; a session that names a provider keeps it.
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Part of the name of each checkpoint. Raise it when the columns or keys of the
# streams' state change: streams then start afresh, from all landed files.
STATE_VERSION = 1


def _run(aggregated: DataFrame, log: ChangeLog, checkpoint: str) -> None:
    spark = aggregated.sparkSession
    chosen = spark.conf.get(STATE_PROVIDER_CONF, None)
    if chosen is None:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        query = (aggregated.writeStream.outputMode("update")
                 .foreachBatch(log.write_batch)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    finally:
        if chosen is None:
            spark.conf.unset(STATE_PROVIDER_CONF)


def _locations(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """The query's checkpoint and its change log, kept together so that a
    lost checkpoint never meets a log of another run."""
    ns = source_namespace(folder)
    ckpt = f"{checkpoint_root(spark)}/salegrain/{ns}/{name}-v{STATE_VERSION}"
    return f"{ckpt}/query", f"{ckpt}/changes"


SALE_STATE_SCHEMA = (
    "id_mutation string, nb_locaux_batis bigint, date_mutation date, nature_mutation string, "
    "valeur_fonciere double, type_local string, surface_bati double, nombre_pieces int, "
    "surface_terrain double, code_commune string, nom_commune string, code_departement string, "
    "longitude double, latitude double, _batch bigint")


def maintain_fact(spark: SparkSession, folder: str, tables: Sequence[str],
                  rules: Rules = DEFAULT_RULES, name: str = "fact_stream",
                  snapshot_every: int = 20, files_per_trigger: int = 64) -> DataFrame:
    """Consume all available landed lines into the per-sale state, then
    return the current fact resolved from the change log."""
    ckpt, changes = _locations(spark, folder, name)
    lines = stage_lines(stream_landed_tables(spark, folder, tables, files_per_trigger))
    per_sale = sale.collapse_to_sale(sale.filter_dwellings(lines, rules))
    log = ChangeLog(spark, changes, snapshot_every)
    _run(per_sale, log, ckpt)
    current = log.current(SALE_STATE_SCHEMA, ["id_mutation"])
    eligible = sale.with_unit_price(sale.filter_eligible_sales(current))
    return sale.assign_keys(sale.filter_unit_price(eligible, rules))


VARIANT_STATE_SCHEMA = (
    "code_commune string, nom_commune string, code_departement string, "
    "ancien_code_commune string, n bigint, first date, last date, _batch bigint")


def maintain_communes(spark: SparkSession, folder: str, tables: Sequence[str],
                      name: str = "commune_stream", files_per_trigger: int = 64) -> DataFrame:
    """Consume all available landed lines into per-variant municipality
    state, then return the current municipality dimension."""
    ckpt, changes = _locations(spark, folder, name)
    lines = stage_lines(stream_landed_tables(spark, folder, tables, files_per_trigger))
    variants = dimensions.commune_variants(lines)
    log = ChangeLog(spark, changes)
    _run(variants, log, ckpt)
    current = log.current(VARIANT_STATE_SCHEMA,
                          ["code_commune", "nom_commune", "code_departement",
                           "ancien_code_commune"])
    return dimensions.dim_commune_from_variants(current)

