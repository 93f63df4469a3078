"""A manifest that proves which rows a dataset holds: hash trees over its rows, one per group.

Every node is labelled with the interval of leaf ranks that it covers, so a parent is the node of the
next level whose interval holds the child's, and a node's siblings are what is left of the parent's
interval without its own. Levels are built from the leaves up, ``FAN`` nodes at a time, and proofs are
handed down from the root: a node gets its parent's proof with its own siblings before it. No step
has more than ``FAN`` rows a key, however many rows a group has.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.store import save

FAN = 8


@dataclass
class Manifest:
    nodes: DataFrame   # tree, level, low, high, digest: every node above the leaves; high is the rank after its last leaf
    proofs: DataFrame  # row (the input row), subroot, root, path: an array of (left, right), from the leaf's level up


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: '-' for null, else the value's length in bytes, ':' and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with low, their rank in their tree from 0, and total, the tree's number of rows.

    Ranks are counted within ranges of keys; then each range adds the sizes of those before it.
    """
    parts = save(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest-leaves")
    sizes = parts.groupBy("tree", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("tree", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
                         F.sum("size").over(Window.partitionBy("tree")).alias("total"))
    inside = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return parts.withColumn("low", inside).join(sizes, ["tree", "part"]).withColumn("low", F.col("low") + F.col("offset")).drop("part", "offset")


def families(leaves: DataFrame) -> list[DataFrame]:
    """Parents of each level with their children, from the leaves' own parents to the roots.

    ``leaves`` has tree, total, low, digest and perhaps more, which stays with the leaves. A tree that
    has come down to one node passes it on unchanged.
    """
    most = leaves.agg(F.coalesce(F.max("total"), F.lit(0))).first()[0]
    levels, width = [], 1
    nodes = leaves.withColumn("high", F.col("low") + 1)
    while not levels or width < most:
        single = F.col("total") <= width
        width *= FAN
        rest = [c for c in nodes.columns if c not in ("tree", "total")]
        children = F.array_sort(F.collect_list(F.struct("low", *(c for c in rest if c != "low"))))
        grouped = nodes.groupBy("tree", "total", (F.floor(F.col("low") / width) * width).alias("first")).agg(children.alias("children"))
        digest = F.when(single, F.col("children")[0]["digest"]).otherwise(F.sha2(F.array_join("children.digest", ""), 256))
        level = save(grouped.select("tree", "total", F.col("first").alias("low"), F.array_max("children.high").alias("high"),
                                    digest.alias("digest"), (~single).alias("hashed"), "children"), "manifest-level")
        levels.append(level)
        nodes = level.select("tree", "total", "low", "high", "digest")
    return levels


def handed_down(tops: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The leaves with their paths and what else their tree's top node has (``tops``: tree, low, path, ...)."""
    for level in reversed(levels):
        more = [c for c in tops.columns if c not in ("tree", "low", "path")]
        each = (level.select("tree", "low", "hashed", "children").join(tops, ["tree", "low"])
                .select("tree", "hashed", "children", "path", *more, F.explode("children").alias("own")))
        digests = lambda side: F.array_join(F.transform(F.filter("children", side), lambda node: node["digest"]), "")
        step = F.struct(digests(lambda node: node["high"] <= F.col("own.low")).alias("left"),
                        digests(lambda node: node["low"] >= F.col("own.high")).alias("right"))
        path = F.when(F.col("hashed"), F.concat(F.array(step), F.col("path"))).otherwise(F.col("path"))
        tops = each.select("tree", "own.low", path.alias("path"), *more, "own")
        if level is not levels[0]:
            tops = tops.drop("own")
    return tops


def build_manifest(rows: DataFrame) -> Manifest:
    """Hash trees over the rows of each group, and one over the groups' roots.

    ``rows`` needs group, doc_id and leaf (the row's digest); all its columns come back in ``row``. Leaves
    stand in order of doc_id (null first), then of leaf, so repeated rows count as often as they occur;
    groups in order of name (null first). An empty table has no nodes and no proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    groups = families(ranked(leaves, ["key", "digest"]).drop("key"))
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    above = families(ranked(roots, ["key"]))
    top = above[-1].select("tree", "low", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("digest").alias("root"))
    subroots = handed_down(top, above).select(F.col("own.key").alias("tree"), F.lit(0).cast("long").alias("low"), "path",
                                              F.col("own.digest").alias("subroot"), "root")
    proofs = handed_down(subroots, groups).select("own.row", "subroot", "root", "path")
    nodes = [level.filter("hashed").select("tree", F.lit(i + 1).alias("level"), "low", "high", "digest")
             for levels in (groups, above) for i, level in enumerate(levels)]
    return Manifest(reduce(DataFrame.unionByName, nodes), proofs)


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all digests that a proof needs, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to; the manifest's own one only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
