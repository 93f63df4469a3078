"""Near-duplicate documents by SetSketch registers, banding and exact confirmation.

A document is the set of its distinct word shingles. Its sketch has one register per hash
function: the truncated, exponentially spaced minimum of exponentially distributed hashes.
Registers of a union are the element-wise maxima, and two sets agree in a register with a
probability that grows with their similarity. Documents agreeing in a whole band of registers
are compared by their sketches: the counts of larger, smaller and equal registers give a joint
maximum-likelihood estimate that discards clear non-matches, such as pages that share a template.
Only what is likely similar is compared by full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.store import components, save, small_batches
from tillsight.llm.words import shingle_sets, text_chunks

SPACING = 1.02  # base of the exponential spacing between register values
RATE = 20.0
BANDS, ROWS = 32, 5  # 3 in a million pairs at similarity 0.8 agree in no band; fewer above
_random = np.random.default_rng(77)
FACTORS = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
BAND_FACTORS = _random.integers(1, 2**62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GRID = np.linspace(0, 1, 101)
SLACK = 6 * np.sqrt(0.25 / (BANDS * ROWS))  # six standard errors: no true link is lost to the estimate


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty shingle set (int16, one per hash function)."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at:at + 4096, None] * FACTORS + SHIFTS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SPACING)), 0, 32000).astype(np.int16)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers."""
    keys = (values.astype(np.uint64).reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def likely_similarity(one: np.ndarray, n_one: int, others: np.ndarray, n_others: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of one sketch with each of several."""
    more, less = (one > others).sum(axis=1)[:, None], (one < others).sum(axis=1)[:, None]
    share = (n_one / (n_one + n_others))[:, None]
    similarity = GRID[None, :] * np.minimum(share / (1 - share), (1 - share) / share)
    # The difference of each set as a part of the union, and the chance that it decides a register.
    above = share - (1 - share) * similarity
    below = (1 - share) - share * similarity
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)
    p_more, p_less = chance(above), chance(below)
    same = np.clip(1 - p_more - p_less, 1e-9, 1)
    log = more * np.log(p_more) + less * np.log(p_less) + (one.shape[-1] - more - less) * np.log(same)
    return np.take_along_axis(similarity, log.argmax(axis=1)[:, None], axis=1)[:, 0]


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, sketch) per row; set_key names the exact shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, sketches = [], [], [], []
            for _, data, bounds in text_chunks(batch.column(1)):
                for shingles in shingle_sets(data, bounds, shingle_words):
                    sizes.append(len(shingles))
                    keys.append(xxhash.xxh3_128_digest(shingles.data) if len(shingles) else None)
                    values = registers(shingles) if len(shingles) else None
                    bands.append(np.zeros(0, np.int64) if values is None else band_keys(values))
                    sketches.append(None if values is None else values.tobytes())
            ends = np.concatenate(([0], np.cumsum([len(b) for b in bands]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(ends, np.concatenate(bands) if bands else np.zeros(0, np.int64)),
                 pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary")


def likely_links(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between likely similar sketches that join all that such links would connect.

    Walks breadth first: each member is compared with all that nothing has reached yet.
    """
    open_ = np.arange(len(sizes))
    while len(open_):
        queue, open_ = [open_[0]], open_[1:]
        while queue and len(open_):
            at = queue.pop()
            linked = open_[likely_similarity(sketches[at], sizes[at], sketches[open_], sizes[open_]) >= percent / 100 - SLACK]
            for i in linked:
                yield at, i
            queue.extend(linked)
            open_ = np.setdiff1d(open_, linked, assume_unique=True)


def candidate_links(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """(a, b): links between sets that share a band and are likely similar.

    Bands shared by the very same sets are read once. The sets of a common band are compared in
    pairs of blocks of about ``block``; a group handed to Python holds one such pair or many small bands.
    """
    banded = sets.select("set_key", F.explode("bands").alias("band")).distinct()
    members = F.sum(F.xxhash64("set_key").cast("decimal(38,0)"))
    shared = (banded.groupBy("band").agg(F.count("*").alias("n"), F.min("set_key").alias("low"), members.alias("members"))
              .filter("n > 1").groupBy("n", "low", "members").agg(F.min("band").alias("band")))
    shared = save(shared.select("band", "n", F.ceil(F.col("n") / block).cast("int").alias("n_blocks")), "bands")
    cells = (shared.agg(F.sum(F.col("n") * F.col("n_blocks"))).first()[0] or 0) // block + 1
    sketches = sets.groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    own_block = F.pmod(F.xxhash64("set_key"), "n_blocks").cast("int")
    placed = (banded.join(shared, "band").join(sketches, "set_key").withColumn("own", own_block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_key", "n_shingles", "sketch"))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        sketches = np.frombuffer(b"".join(cell["sketch"]), np.int16).reshape(len(cell), -1)
        keys, sizes = cell["set_key"].to_numpy(), cell["n_shingles"].to_numpy()
        found = set()
        for rows in cell.groupby(["band", "i", "j"]).indices.values():
            found.update((keys[rows[a]], keys[rows[b]]) for a, b in likely_links(sizes[rows], sketches[rows], percent))
        return pd.DataFrame(list(found), columns=["a", "b"])

    return placed.groupBy(F.pmod(F.xxhash64("band", "i", "j"), F.lit(cells)).alias("cell")).applyInPandas(link, "a binary, b binary")


def confirmed_links(members: list[bytes], sets: list[np.ndarray], percent: int) -> Iterator[tuple[bytes, bytes]]:
    """Links that join the members into the components that all similar pairs would give.

    Walks each component breadth first: a member is compared with all that no component has yet
    reached, first by likelihood, then by exact intersection.
    """
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    vocabulary, index = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.zeros(len(vocabulary), bool)
    open_ = np.arange(len(sets))
    while len(open_):
        queue, open_ = [open_[0]], open_[1:]
        while queue and len(open_):
            at = queue.pop()
            size = sizes[open_]
            near = np.minimum(size, sizes[at]) * 100 >= percent * np.maximum(size, sizes[at])
            maybe = open_[near]
            maybe = maybe[likely_similarity(sketches[at], sizes[at], sketches[maybe], sizes[maybe]) >= percent / 100 - SLACK]
            own = index[starts[at]:starts[at + 1]]
            mark[own] = True
            common = np.array([np.count_nonzero(mark[index[starts[i]:starts[i + 1]]]) for i in maybe], np.int64)
            mark[own] = False
            linked = maybe[100 * common >= percent * (sizes[at] + sizes[maybe] - common)] if len(maybe) else maybe
            for i in linked:
                yield members[at], members[i]
            queue.extend(linked)
            open_ = np.setdiff1d(open_, linked, assume_unique=True)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, block: int = 1000) -> DataFrame:
    """Near-duplicate class of every document.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of anything but
    ASCII white space, A-Z read as a-z. Two documents are linked when their shingle sets have a
    Jaccard similarity of at least ``percent`` / 100; a class is what links connect. Returns one
    row per input row: doc_id, n_shingles, component_id (smallest doc_id of the class) and kept
    (doc_id = component_id). Texts that are null or without words are linked with nothing.
    Rows repeated with one doc_id get the same result each; a row without
    doc_id joins the class of documents with an equal set, or else stands alone (component_id null).

    Equal sets are first merged into one, so groups of copies cost one sketch comparison. What
    likely links connect is a family, whose full sets are compared in pairs of blocks of about
    ``block`` sets each, so that a family of any size spreads over many tasks; only the links
    needed to connect a class leave a task.
    """
    small_batches(docs.sparkSession)
    sketches = save(sketch_documents(docs, shingle_words), "sketches")
    sets = sketches.filter("n_shingles > 0")
    families = components(candidate_links(sets, percent, block))
    families = save(families, "families")
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("n_blocks"))
    # One document stands for each set; its text travels to every pair of blocks it is part of.
    chosen = (sets.join(families, F.col("set_key") == F.col("node"))
              .groupBy("set_key", "component").agg(F.min("doc_id").alias("doc_id")).join(blocks, "component"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    own_block = F.pmod(F.xxhash64("set_key"), "n_blocks").cast("int")
    members = (chosen.join(texts, "doc_id").withColumn("own", own_block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
               .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       "set_key", "text"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets_of: dict[bytes, np.ndarray] = {}
        wanted = [bytes(key) for key in group["set_key"]]
        for row, data, bounds in text_chunks(pa.array(group["text"], pa.large_string())):
            for i, shingles in enumerate(shingle_sets(data, bounds, shingle_words), row):
                # A doc_id repeated with another text brings that text along; only the chosen set counts.
                if len(shingles) and xxhash.xxh3_128_digest(shingles.data) == wanted[i]:
                    sets_of[wanted[i]] = shingles
        found = list(confirmed_links(list(sets_of), list(sets_of.values()), percent)) if len(sets_of) > 1 else []
        return pd.DataFrame(found, columns=["a", "b"])

    links = members.groupBy("component", "i", "j").applyInPandas(link, "a binary, b binary")
    classes = save(components(links), "classes")
    named = sets.join(classes, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "set_key").alias("class"))
    lowest = named.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    of_set = (classes.select(F.col("node").alias("set_key"), F.col("component").alias("class"))
              .join(lowest, "class").select("set_key", F.col("component_id").alias("joined_id")))
    of_equal = sets.groupBy("set_key").agg(F.min("doc_id").alias("equal_id"))
    ids = of_equal.join(of_set, "set_key", "left").select("set_key", F.coalesce("joined_id", "equal_id").alias("component_id"))
    return (sketches.drop("bands", "sketch").join(save(ids, "class-ids"), "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
