"""Allow and block decisions for URLs from lists of hosts and paths.

Rules are stored as an array of 64-bit hashes in ascending order, in a file that every Python
worker maps into memory. The keys a URL could be listed under are looked up by vectorised binary
search; the full strings, in the same order, confirm each hit.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
# Words that mark a host as unwanted where no rule decides.
BAD_WORDS = ("spam", "casino", "porn", "xxx", "viagra", "escort", "betting", "malware", "phishing", "warez")


@dataclass
class DigestIndex:
    """Sorted hashes of strings in a mapped file, with the strings to confirm hits."""

    name: str
    n: int
    keys: np.ndarray | None = field(default=None, compare=False)
    ends: np.ndarray | None = field(default=None, compare=False)
    strings: np.ndarray | None = field(default=None, compare=False)

    def __getstate__(self) -> dict:
        return {"name": self.name, "n": self.n, "keys": None, "ends": None, "strings": None}

    def find(self, wanted: Sequence[str]) -> np.ndarray:
        """Position of each string in the index, or -1."""
        if not self.n or not len(wanted):
            return np.full(len(wanted), -1)
        if self.keys is None:
            path = SparkFiles.get(self.name)
            self.keys = np.memmap(path, np.uint64, "r", 0, self.n)
            self.ends = np.memmap(path, np.int64, "r", 8 * self.n, self.n + 1)
            self.strings = np.memmap(path, np.uint8, "r", 16 * self.n + 8)
        raw = [w.encode() for w in wanted]
        keys = np.array([xxhash.xxh64_intdigest(w) for w in raw], np.uint64)
        at = np.searchsorted(self.keys, keys)
        out = np.full(len(wanted), -1)
        for i in np.flatnonzero(self.keys[np.minimum(at, self.n - 1)] == keys):
            j = at[i]
            while j < self.n and self.keys[j] == keys[i]:  # colliding strings stand side by side
                if self.strings[self.ends[j]:self.ends[j + 1]].tobytes() == raw[i]:
                    out[i] = j
                    break
                j += 1
        return out


def build_index(spark: SparkSession, strings: Sequence[str]) -> tuple[DigestIndex, list[str]]:
    """Index distinct strings and ship the file to every executor. Also returns them in its order."""
    keyed = sorted((xxhash.xxh64_intdigest(s.encode()), s) for s in set(strings))
    raw = [s.encode() for _, s in keyed]
    name = f"digests-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="digests-"), name)
    with open(path, "wb") as file:
        file.write(np.array([k for k, _ in keyed], np.uint64).tobytes())
        file.write(np.cumsum([0] + [len(r) for r in raw]).astype(np.int64).tobytes())
        file.write(b"".join(raw) + b"\0")
    spark.sparkContext.addFile(path)
    return DigestIndex(name, len(raw)), [s for _, s in keyed]


def judge_urls(pages: DataFrame, url: Column, rules: Sequence[tuple[str, str, str]] = RULES,
               bad_words: Sequence[str] = BAD_WORDS) -> DataFrame:
    """``pages`` with host, path, rule and verdict in place of any columns of these names.

    Rules are (verdict, host, path). One fits its host and all subdomains if the URL's path starts
    with the rule's; of several the longest wins. Without a rule, a URL is blocked if its host has
    a bad word between dots and hyphens, else allowed. A null URL or one without ``://`` has empty
    host and path. A rule given twice counts as first given.
    """
    verdicts: dict[str, str] = {}
    for verdict, host, path in rules:
        verdicts.setdefault(host + path, verdict)
    listed, order = build_index(pages.sparkSession, list(verdicts))
    words, _ = build_index(pages.sparkSession, bad_words)
    outcome = [verdicts[s] for s in order]
    lengths = sorted({len(path) for _, _, path in rules}, reverse=True)

    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        keys, rows, parts, part_rows = [], [], [], []
        for row, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist())):
            labels = host.split(".")
            for i in range(len(labels)):
                suffix = ".".join(labels[i:])
                for n in lengths:
                    if n <= len(path):
                        keys.append(suffix + path[:n])
                        rows.append(row)
            for word in host.replace("-", ".").split("."):
                parts.append(word)
                part_rows.append(row)
        best: list[int] = [-1] * len(hosts)
        found = listed.find(keys)
        for i in np.flatnonzero(found >= 0):
            row, at = rows[i], int(found[i])
            if best[row] < 0 or len(order[at]) > len(order[best[row]]):
                best[row] = at
        bad = set(np.array(part_rows)[words.find(parts) >= 0].tolist()) if parts else set()
        return pa.StructArray.from_arrays(
            [pa.array([order[b] if b >= 0 else None for b in best], pa.string()),
             pa.array([outcome[b] if b >= 0 else "block" if row in bad else "allow" for row, b in enumerate(best)], pa.string())],
            ["rule", "verdict"])

    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.coalesce(F.regexp_extract(url, pattern, 1), F.lit("")), upper, upper.lower())
    path = F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = F.arrow_udf(judge, "struct<rule:string,verdict:string>")
    return pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("judged", judged("host", "path")).select(
        *kept, "host", "path", "judged.rule", "judged.verdict")
