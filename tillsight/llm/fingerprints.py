"""Homomorphic document fingerprints.

A fingerprint is a sum of wide vectors, one hashed from each paragraph, modulo powers of two. It
does not depend on the order of paragraphs, and a paragraph is inserted or deleted by adding or
subtracting its vector. The first 32 lanes (modulo 2**64) come from a cryptographic hash of the
whole paragraph and decide equality. The other 256 (modulo 2**16) count the paragraph's word
triples with random signs, so that the distance of two fingerprints estimates how many they share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.words import SHINGLE_FACTORS, mix, text_chunks, word_hashes

EXACT, COUNTS = 32, 256
WIDTH = EXACT * 8 + COUNTS * 2  # bytes


def fingerprints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts: (texts, EXACT) uint64 and (texts, COUNTS) int16. Blank lines count for nothing."""
    exact = np.zeros((len(column), EXACT), np.uint64)
    counts = np.zeros((len(column), COUNTS), np.int16)
    for row, data, bounds in text_chunks(column):
        ends = np.flatnonzero(data == 10) + 1
        lines = np.unique(np.concatenate((bounds, ends)))
        words, first = word_hashes(data, lines)
        n_words = np.diff(first)
        text = np.searchsorted(bounds, lines[:-1], side="right") - 1
        used = np.flatnonzero(n_words)
        if not len(used):
            continue
        raw = data.tobytes()
        digests = b"".join(hashlib.shake_128(raw[a:b].rstrip(b"\n")).digest(EXACT * 8)
                           for a, b in zip(lines[used].tolist(), lines[used + 1].tolist()))
        vectors = np.frombuffer(digests, "<u8").reshape(-1, EXACT)
        new = np.flatnonzero(np.diff(text[used], prepend=-1))
        exact[row + text[used][new]] = np.add.reduceat(vectors, new, axis=0)
        # Triples within a paragraph; its last two words stand with what follows them there.
        line = np.repeat(np.arange(len(n_words)), n_words)
        triples = words * SHINGLE_FACTORS[0]
        for i in (1, 2):
            inside = line[i:] == line[:-i]
            triples[:-i][inside] += (words[i:] * SHINGLE_FACTORS[i])[inside]
        triples = mix(triples)
        lanes = text[line] * COUNTS + (triples & np.uint64(COUNTS - 1)).astype(np.int64)
        signs = ((triples >> np.uint64(40)) & np.uint64(1)).astype(np.float64) * 2 - 1
        n = len(bounds) - 1
        counts[row:row + n] = np.bincount(lanes, signs, n * COUNTS).reshape(n, COUNTS).astype(np.int64).astype(np.int16)
    return exact, counts


def combine(one: bytes, other: bytes, sign: int = 1) -> bytes:
    """Fingerprint of the paragraphs of both, or with sign -1 of the first without the other's."""
    cut = EXACT * 8
    exact = np.frombuffer(one[:cut], "<u8") + np.frombuffer(other[:cut], "<u8") * np.uint64(sign % 2**64)
    counts = np.frombuffer(one[cut:], "<i2") + np.frombuffer(other[cut:], "<i2") * np.int16(sign)
    return exact.astype("<u8").tobytes() + counts.astype("<i2").tobytes()


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of word triples in common, from 0 to 1; 1 exactly for equal fingerprints."""
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    total = (x * x).sum(axis=1) + (y * y).sum(axis=1)
    share = np.clip(2 * (x * y).sum(axis=1) / np.maximum(total, 1), 0, 1)
    same = (a[0] == b[0]).all(axis=1)
    return np.where(same, 1.0, np.minimum(share, 1 - 2.0**-20))


def packed(fingerprint: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    rows = np.concatenate((fingerprint[0].astype("<u8").view(np.uint8), fingerprint[1].astype("<i2").view(np.uint8)), axis=1)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text), next by ascending doc_id (null first); the last is followed by the first.

    Texts are shuffled once, by ranges of doc_id. The first document of each range also goes to
    the range before, so no task sees more than its own range. Documents that share a doc_id
    follow each other by a hash of their text.
    """
    spark = docs.sparkSession
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), ids.alias("id"))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(np.array(rows.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges), np.float64))
    part = F.arrow_udf(lambda id_: pa.array(np.searchsorted(cuts, id_.to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int32)), "int")
    firsts = sorted((r["part"], r["id"]) for r in rows.select("id").withColumn("part", part("id")).groupBy("part").agg(F.min("id").alias("id")).collect())
    moves = [(id_, firsts[i - 1][0], int(i == 0)) for i, (_, id_) in enumerate(firsts)]  # one row per range
    moves = spark.createDataFrame(moves, "id long, before int, last int")
    own = F.struct(F.col("part").alias("part"), F.lit(0).alias("guest"))
    guest = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), (F.col("last") + 1).alias("guest")))
    placed = rows.withColumn("part", part("id")).join(F.broadcast(moves), "id", "left").select(
        "doc_id", "text", "id", F.explode(F.array_compact(F.array(own, guest))).alias("p")).select("doc_id", "text", "id", "p.*")
    order = Window.partitionBy("part").orderBy("guest", "id", F.xxhash64("text"))
    return placed.withColumn("next_text", F.lead("text").over(order)).filter("guest = 0").select("doc_id", "text", "next_text")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are.

    The edit replaces the last half of a text (rounded down) by as many first characters of the
    next document. ``docs`` needs doc_id and text; null texts are empty. Returns doc_id, n_chars,
    edited_sha256, fingerprint and edited_fingerprint (base64), near_edited and near_next
    (likeness to the edited text and to the next document).
    """
    half = F.floor(F.char_length("text") / 2).cast("int")
    rows = with_next_text(docs).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half)))

    def compare(text: pa.Array, edited: pa.Array, following: pa.Array) -> pa.Array:
        own, changed = fingerprints(text), fingerprints(edited)
        # Mostly, the next document is also the next row.
        known = np.zeros(len(text), bool)
        known[:-1] = pc.fill_null(pc.equal(following[:-1], text[1:]), False).to_numpy(zero_copy_only=False)
        after = tuple(np.roll(x, -1, axis=0) for x in own)
        rest = fingerprints(following.filter(pa.array(~known)))
        for x, y in zip(after, rest):
            x[~known] = y
        return pa.StructArray.from_arrays(
            [packed(own), packed(changed), pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
            ["own", "edited", "near_edited", "near_next"])

    found = F.arrow_udf(compare, "struct<own:binary,edited:binary,near_edited:double,near_next:double>")
    return rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       found("text", "edited", "next_text").alias("f")).select(
        "doc_id", "n_chars", "edited_sha256", F.base64("f.own").alias("fingerprint"), F.base64("f.edited").alias("edited_fingerprint"),
        "f.near_edited", "f.near_next")
