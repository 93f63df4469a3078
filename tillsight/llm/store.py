"""Shared helpers of the corpus operators: intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import run_dir


def save(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later stages then depend on files every executor can read, not on shuffle output that is
    lost with an executor.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often lambdas in it refer to it."""
    return F.transform(F.array(value), use)[0]


def small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Bound the Arrow batches that Python workers get: whole texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has columns a and b of one orderable type. Returns (node, component), one row per
    node on any link, where component is the smallest node reachable. Alternates large-star and
    small-star steps: each replaces a node's links by links to its smallest neighbour, found with
    a pre-aggregated minimum, until every component is a star around its smallest node. Null
    ends and self-links are ignored.
    """
    edges = save(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .filter("a <> b").distinct())
        large = save(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        edges = save(small, "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
