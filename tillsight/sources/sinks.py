"""Writers and readers for job outputs.

Outputs are Parquet tables below a job's output folder, written append-only: every run adds its
rows under a new ``run=<id>`` partition (ids sort by start time) and never deletes anything.
Readers take the latest run per scope (a batch, an instant, or the whole table), so rerunning a
job for the same batch or instant replaces its earlier output as far as every reader is
concerned, without doubled rows and without removing files of other runs.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN = "run"


def new_run_id() -> str:
    """A run id that sorts by start time (UTC, microseconds) and is unique."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_run(df: DataFrame, path: str, run_id: str, partition_by: list[str] | None = None,
              fixed: dict[str, str] | None = None, together: bool = False) -> None:
    """Write ``df`` as run ``run_id`` of the table at ``path``, touching nothing existing.

    ``fixed`` names constant partition values (a batch, an instant) that come before the run in
    the folder layout: ``path/batch=<b>/run=<id>/``. The run folder is new, so the write never
    replaces files, and an empty result still leaves a file carrying the schema. Rows are
    rebalanced on ``partition_by`` first: adaptive execution then sizes the write tasks from the
    data, so each output partition gets a few well-sized files instead of one per task. With
    ``together`` the rows of each output partition are in few tasks already and are written as they are.
    """
    target = path
    for key, value in (fixed or {}).items():
        target = os.path.join(target, f"{key}={value}")
    target = os.path.join(target, f"{RUN}={run_id}")
    if partition_by:
        rows = df if together else df.hint("rebalance", *partition_by)
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode("errorifexists").parquet(target)


def read_latest(spark: SparkSession, path: str, scope: list[str] | None = None) -> DataFrame:
    """Rows of the latest run of the table at ``path``, per ``scope`` (whole table when empty)."""
    df = spark.read.parquet(path)
    keys = list(scope or [])
    if keys:
        latest = df.groupBy(*keys).agg(F.max(RUN).alias(RUN))
        return df.join(latest, keys + [RUN], "left_semi").drop(RUN)
    return df.filter(F.col(RUN) == df.agg(F.max(RUN)).scalar()).drop(RUN)


def with_day(df: DataFrame, time_col: str | None, name: str = "day") -> tuple[DataFrame, list[str]]:
    """Add the UTC date of ``time_col`` as a partition column (none when there is no column)."""
    if not time_col:
        return df, []
    return df.withColumn(name, F.to_date(F.col(time_col))), [name]


def table_dir(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def read_if_present(spark: SparkSession, path: str, every_run: bool = False) -> DataFrame | None:
    """Rows of the table's latest run (or of every run), or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path) if every_run else read_latest(spark, path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


# One row per finished run of the jobs that change the shop's records.
FINISHED = "finished_runs"


def write_changes(spark: SparkSession, out_dir: str, batch: str, tables: dict[str, DataFrame],
                  partition_by: list[str] | None = None) -> None:
    """Write the records of one run to their tables, and last the row that makes them count.

    A run that stops half-way leaves files that :func:`read_changes` never returns, so its
    requests are still open and the next run applies them.
    """
    run_id = new_run_id()
    for name, df in tables.items():
        write_run(df, table_dir(out_dir, name), run_id, partition_by, fixed={"batch": batch})
    write_run(spark.range(1).select(F.lit(run_id).alias("finished")).coalesce(1), table_dir(out_dir, FINISHED),
              run_id)


def read_changes(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """Rows that finished runs wrote to a table, with their batch and run; None before the first."""
    finished = read_if_present(spark, table_dir(out_dir, FINISHED), every_run=True)
    rows = None if finished is None else read_if_present(spark, table_dir(out_dir, name), every_run=True)
    if rows is None:
        return None
    return rows.join(finished.select(F.col("finished").alias(RUN)), RUN, "left_semi")
