"""Session settings, table access and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a screening job expects; a cluster's own settings take precedence.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpointed intermediates (numbering, parse results) are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ownerlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (used by command-line runs and tests)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their snapshots, stream checkpoints and exports below it, so that every
    executor and a restarted driver see the same files.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and spark.sparkContext.master.startswith("local"):
            # In local mode the one machine is the whole cluster, so its scratch space is
            # shared by every task and a fresh folder is safe.
            d = tempfile.mkdtemp(prefix="run-")
        if not d:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder named by the session."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/ownerlens/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint folder and read back, so that Spark
    knows its real size when it plans what follows."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
