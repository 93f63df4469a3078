"""Hash trees against a plain recursive version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillsight.llm.manifest import build_manifest, folded_root, record_digest, siblings_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and the siblings and place of each on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for leaf, i in enumerate(at):
            run = runs[i // 8]
            paths[leaf].append(("".join(run[:i % 8]), "".join(run[i % 8 + 1:])))
            at[leaf] = i // 8
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"de": 1}, {None: 3, "de": 1, "en": 9, "": 8, "é": 65, "zz": 600, "fr": 64}, {f"g{i:02}": i % 3 + 1 for i in range(20)}])
def test_proofs(spark, sizes):
    rows = [(i * 7 % 1009 - 500, g, None if i % 5 == 0 else f"Text {i} é") for g, n in sizes.items() for i in range(n)]
    rows += [(None, next(iter(sizes)), "no id"), rows[0]]  # a missing id and a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, group string, text string")
    leaf = record_digest(F.col("doc_id"), F.col("group"), F.col("text"))
    manifest = build_manifest(docs.withColumn("leaf", leaf).withColumn("low", F.lit("x")))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, sha("".join(map(field, r))))):
        groups.setdefault(r[1], []).append((r, sha("".join(map(field, r)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([d for _, d in groups[g]]) for g in order}
    root, above = climb([tops[g][0] for g in order])
    expected = []
    for g, upper in zip(order, above):
        for (row, digest), path in zip(groups[g], tops[g][1]):
            expected.append((repr(row), digest, tops[g][0], root, sha("".join(a + b for a, b in path + upper)), root))
    found = manifest.proofs.select("row.*", "subroot", "root", siblings_digest(F.col("path")).alias("proof"),
                                   folded_root(F.col("row.leaf"), F.col("path")).alias("folded"),
                                   folded_root(F.sha2(F.lit("other"), 256), F.col("path")).alias("wrong")).collect()
    assert sorted((repr((r.doc_id, r.group, r.text)), r.leaf, r.subroot, r.root, r.proof, r.folded) for r in found) == sorted(expected)
    assert all(r.wrong != root for r in found)
    assert manifest.nodes.filter("low >= high").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, group string, leaf string")
    manifest = build_manifest(docs)
    assert manifest.proofs.count() == 0 and manifest.nodes.count() == 0
