"""Spark session defaults and the shared work folder.

Work that must survive lost executors (versioned tables, run logs, stream
checkpoints) goes under the folder named by ``spark.checkpoint.dir``. On a
cluster that setting names shared storage; ``ensure_checkpoint_dir`` only
fills it in when it is unset, as in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

#: Limits what is sent to a Python worker at one time.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sparkcare") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return spark.checkpoint.dir, setting a local one only when unset and only for a local master."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="sparkcare-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into spark.checkpoint.dir, resolving that folder first."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def send_texts_in_parts(spark: SparkSession) -> None:
    """Let Python workers get a few megabytes at a time, unless the session has a limit of its own.

    By rows alone a batch of long texts is tens of megabytes, which every task
    holds in the JVM and again in its worker. Rows and results stay the same.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "2m")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, "sparkcare", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
