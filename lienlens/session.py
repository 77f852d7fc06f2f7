"""Session settings and the shared working folder for written tables.

Jobs that publish tables, cut lineage or keep streaming checkpoints write under
the folder named by ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage and is set by whoever runs the cluster; the library only reads
it. A local session without it gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC dates, adaptive execution with skew
# handling, and a broadcast threshold that stays a hard size check.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "static",  # an overwrite leaves no old partition behind
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "lienlens",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    The number of shuffle partitions stays Spark's own, or the cluster's, unless it is given.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one for local runs.

    A cluster session must name shared storage in ``spark.checkpoint.dir``;
    a machine-local folder would vanish with the executor that wrote it.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage (HDFS, S3, ...)")
        current = tempfile.mkdtemp(prefix="lienlens-checkpoint-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root.rstrip("/"), "lienlens", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame that several steps read to the shared folder, and read it back.

    It is computed once, each reader scans only the columns it needs, and a lost executor costs no
    earlier step.
    """
    path = os.path.join(new_work_dir(df.sparkSession, purpose), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
