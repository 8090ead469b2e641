"""Session settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every query in this package assumes; readers apply them to the
# session they are given. Duplicate JSON keys are legal JSON (the last one
# wins), so variant parsing must accept them.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "shoplytics",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings this package needs."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    # Checkpointed intermediate tables are removed once nothing references them.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; on a single-machine (local) master one is made if unset.

    A cluster must name a shared folder in ``spark.checkpoint.dir``: local
    temporary folders are not visible to every executor, so none is invented
    there.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="shoplytics-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint directory for one run.

    Streaming state and intermediate tables must live on storage every
    executor can reach, so the folder is derived from ``spark.checkpoint.dir``
    and never from a machine-local temporary directory.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it.

    Used for small results that several later steps read (frequent itemsets),
    so they are computed once and survive the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df, purpose: str):
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    For large tables that several steps read: they neither compute it again nor depend
    on an executor that may be lost, and the planner knows its real size.
    """
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
