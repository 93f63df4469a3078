"""Stream sources and idempotent sinks."""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.schemas import SCHEMAS
from tillsight.sources.sinks import new_run_id


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A shop table read as a stream of its files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = os.path.join(root, f"{name}.parquet")
    # A glob lets the source take either a single file or a folder of part files.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows to ``path/batch_id=<n>/attempt=<id>``.

    A batch replayed after a restart is written again as a new attempt with the same rows;
    readers keep one attempt per batch, so a restart never duplicates rows and nothing written
    earlier is removed.
    """
    target = os.path.join(path, f"batch_id={batch_id}", f"attempt={new_run_id()}")
    df.write.mode("errorifexists").parquet(target)


def read_batches(spark: SparkSession, path: str, schema: str, where: Column | None = None, parts: list[int] | None = None) -> DataFrame:
    """One attempt of every batch written to ``path`` (empty when nothing was).

    ``schema`` names the written columns; ``batch_id`` is added. ``where`` may restrict partition
    columns. Of a store made by :func:`accept`, only the folders of ``parts`` are listed.

    The chosen attempts, one short row per batch, go to every executor: dealt by batch instead, all
    rows of a large batch would be read by one task.
    """
    full = f"{schema}, batch_id long, attempt string"
    folders = path if parts is None else os.path.join(path, f"part={{{','.join(map(str, parts))}}}")
    try:
        df = spark.read.schema(full).option("basePath", path).parquet(folders)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], full)
    if where is not None:
        df = df.filter(where)
    chosen = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return df.join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi").drop("attempt")


def accept(batch: DataFrame, path: str, batch_id: int, keys: list[str], part: Column) -> tuple[DataFrame, DataFrame]:
    """Store the rows of a micro-batch that no earlier batch delivered.

    Rows equal in ``keys`` are one row delivered again, however much later. ``part`` must be the
    same for them (their week, or a range of ids): it partitions the store, so a batch lists and reads
    only the partitions it touches, however long the stream has run. Returns the new rows and the rows that earlier batches
    stored in those partitions, both read from the store, with the column ``part``. The batch's
    own earlier attempts are left out, so a replayed batch accepts the same rows again.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(keys).withColumn("part", F.coalesce(part.cast("long"), F.lit(-1)))
    # Weeks or ranges of a million ids: a short list even for a long history.
    touched = [r.part for r in rows.select("part").distinct().collect()]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    before = read_batches(spark, path, schema, F.col("batch_id") < batch_id, touched)
    known = before.select(*(F.col(k).alias(f"known_{k}") for k in keys))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys))
    (rows.join(known, same, "left_anti").hint("rebalance", "part").withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(new_run_id())})
     .write.mode("append").partitionBy("part", "batch_id", "attempt").parquet(path))
    # Read anew: the listing of files above is older than the write.
    new = read_batches(spark, path, schema, F.col("batch_id") == batch_id, touched)
    return new.drop("batch_id"), before.drop("batch_id")


def run_to_end(query) -> None:
    """Wait for an availableNow query and surface its failure."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
