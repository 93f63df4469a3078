"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC day boundaries, ANSI arithmetic (overflow raises instead of
# wrapping), adaptive execution for partition coalescing and skewed joins.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillsight",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    # Remove checkpoint files of round-based jobs once their DataFrames are no longer referenced.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings the operators assume to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints below it, so executors on any host can
    read them back after a loss. Raises when the session names none.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and read back from a table in the shared folder.

    Used between the rounds of iterative jobs: it cuts the lineage like a checkpoint, and the plan
    goes on with the real size of the table instead of an estimate multiplied by every join.
    """
    spark = df.sparkSession
    path = run_dir(spark, "step")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
