"""Session helpers: a tuned SparkSession and the shared folders a job writes to.

Jobs never invent machine-local folders. Lineage cuts go to the folder the
cluster names in ``spark.checkpoint.dir``; stored marts and exports go under the
warehouse folder (``salegrain.warehouse.dir`` when set, otherwise Spark's own
``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "salegrain.warehouse.dir"

# Settings that matter for this workload on any cluster size: adaptive
# execution re-plans joins and partition counts from runtime sizes, splits
# skewed join partitions, and ANSI mode is kept so a bad cast is never silent.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "salegrain",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024,
                   shuffled_share: float = 0.25, minimum: int = 200,
                   maximum: int = 50_000) -> int:
    """Initial shuffle partition count for a landed input of this size.

    The widest shuffles move a narrow projection of the lines, about
    ``shuffled_share`` of the input bytes; one partition per ``target_bytes``
    of that keeps each reducer's share well inside executor memory. The count
    is capped because the driver tracks every map output for every reducer;
    adaptive execution merges partitions that turn out small.
    """
    wanted = -(-int(input_bytes * shuffled_share) // target_bytes)
    return max(minimum, min(maximum, wanted))


def scale_conf(input_bytes: int) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` (landed files)."""
    return {
        "spark.sql.shuffle.partitions": str(partitions_for(input_bytes)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and streaming checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir``. A
    session without one gets a folder inside its warehouse folder, which is
    shared storage too.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    folder = configured or f"{warehouse_dir(spark)}/salegrain/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder as configured, stable across sessions.

    Spark keeps RDD checkpoints in a new sub-folder per application; a
    streaming query that must resume after a restart needs the configured
    folder itself: ``spark.checkpoint.dir``, else the folder the session's
    checkpoint sub-folder lives in, else a folder inside the warehouse.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/").rsplit("/", 1)[0]
    return f"{warehouse_dir(spark)}/salegrain/_checkpoints"


def warehouse_dir(spark: SparkSession) -> str:
    """The folder stored marts and exports live under."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_namespace(*paths: str) -> str:
    """A short stable folder name for outputs built from the given inputs, so
    stores built from different landed folders never mix."""
    digest = hashlib.sha1("\n".join(sorted(p.rstrip("/") for p in paths)).encode()).hexdigest()
    return digest[:12]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint folder for an intermediate table
    that cuts lineage; never reused, so concurrent jobs cannot collide."""
    return f"{checkpoint_dir(spark).rstrip('/')}/salegrain/scratch/{purpose}-{uuid.uuid4().hex}"
