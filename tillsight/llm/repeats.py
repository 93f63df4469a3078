"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is a repeat if it also starts anywhere else, in the same document or
another. Every such string holds an anchor, a short piece picked by its content alone (the least
hash in the string), at the same place in each copy. So texts are compared only where they share
an anchor, aligned at it.

The aligned texts around shared anchors form a collection of short strings whose suffix order is
built column by column: each round inserts one symbol of every string before the suffixes sorted
so far, which updates their order (the collection's Burrows-Wheeler transform) and the common
prefixes of neighbours. A suffix with ``length`` symbols in common with a neighbour is a repeat.
The columns lie in a temporary file that is read once, from its end to its start.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.store import save, small_batches
from tillsight.llm.words import mix, text_chunks

PIECE = 32  # bytes of an anchor; a power of two
_random = np.random.default_rng(41)
SYMBOLS = _random.integers(1, 2**63, 256, dtype=np.uint64)
BLOCK = 4096  # texts around one anchor that are compared in one task
COLLECTION = 16384  # texts whose suffix order is built at a time

ANCHORS = "doc_id long, text_key long, piece long, around long, at int, low int, high int"


def find_anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a chunk of texts: position, hash, and the first and last string start they serve."""
    n, window = len(data), length - PIECE + 1
    none = np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none
    h, span = SYMBOLS[data], 1
    while span < PIECE:
        h = h[:-span] * np.uint64(pow(0x9E3779B97F4A7C15, span, 2**64)) + h[span:]
        span *= 2
    h = mix(h)
    places = np.uint64((1 << int(n).bit_length()) - 1)
    keys = (h & ~places) | np.arange(len(h), dtype=np.uint64)  # equal hashes: the leftmost
    pad = -len(keys) % window
    rows = np.concatenate((keys, np.full(pad, 2**64 - 1, np.uint64))).reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    starts = n - length + 1
    least = np.minimum(behind[:starts], ahead[window - 1:window - 1 + starts])
    ends = np.repeat(bounds[1:], np.diff(bounds))[:starts]
    inside = np.flatnonzero(np.arange(starts) + length <= ends)
    if not len(inside):
        return none, none, none, none
    at = (least[inside] & places).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.concatenate((first[1:], [len(at)])) - 1
    return at[first], h[at[first]].view(np.int64), inside[first], inside[last]


def anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """One row per anchor: its document, hash, hash of the text around it, and the starts it serves."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                at, piece, low, high = find_anchors(data, bounds, length)
                text = np.searchsorted(bounds, at, side="right") - 1
                raw, begin, end = data.tobytes(), bounds[text], bounds[text + 1]
                left, right = np.minimum(at - begin, length - PIECE), np.minimum(end - at, length)
                around = np.array([xxhash.xxh3_64_intdigest(raw[a:b], c) for a, b, c in
                                   zip((at - left).tolist(), (at + right).tolist(), left.tolist())], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + row)), batch.column(2).take(pa.array(text + row)), pa.array(piece),
                     pa.array(around.view(np.int64)), *(pa.array((x - begin).astype(np.int32)) for x in (at, low, high))],
                    ["doc_id", "text_key", "piece", "around", "at", "low", "high"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(scan, ANCHORS)


def repeated_starts(columns: np.ndarray, valid: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """For strings aligned in ``columns`` (column, string): where repeats of ``length`` symbols start.

    ``valid`` has each string's first and last column + 1; ``groups`` (ascending) names strings
    that may match. Returns booleans (column, string) for the columns at which a repeat can start.
    """
    width, n = columns.shape
    found = np.zeros((width - length + 1, n), bool)
    order = np.arange(n)
    common = np.zeros(n, np.int32)  # symbols shared with the suffix before, in order
    base = groups.astype(np.int64) << 8
    for column in range(width - 1, -1, -1):
        keys = base + columns[column][order]
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        same = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        before, after = moved[same - 1] + 1, moved[same] + 1
        shared = common[after - 1]
        apart = np.flatnonzero(after - before > 1)
        if len(apart):
            spans = np.stack((before[apart], after[apart]), axis=1).reshape(-1)
            shared[apart] = np.minimum.reduceat(np.append(common, 0), spans)[::2]
        common = np.zeros(n, np.int32)
        common[same] = shared + 1
        order = order[moved]
        outside = (valid[0][order] > column) | (valid[1][order] <= column)
        common[outside] = 0
        common[1:][outside[:-1]] = 0
        if column < len(found):
            long = common >= length
            long[:-1] |= long[1:]
            found[column, order] = long
    return found


def compare_around(texts: DataFrame, length: int) -> DataFrame:
    """Repeats among texts around shared anchors, as (doc_id, text_key, low, high) of their starts."""
    left, width = length - PIECE, 2 * length - PIECE

    def solve(rows: pa.Table) -> pa.RecordBatch:
        n = len(rows)
        number = {c: rows.column(c).to_numpy() for c in ("text_key", "piece", "i", "j", "at", "low", "high", "single")}
        new = np.ones(n, bool)
        for c in ("piece", "i", "j"):
            new[1:] &= number[c][1:] == number[c][:-1]
        groups = np.cumsum(~new)
        with tempfile.TemporaryFile() as file:
            columns = np.memmap(file, np.uint8, "w+", shape=(width, n))
            valid = np.zeros((2, n), np.int64)
            for i, text in enumerate(rows.column("around").to_pylist()):
                begin = left - min(int(number["at"][i]), left)
                columns[begin:begin + len(text), i] = np.frombuffer(text, np.uint8)
                valid[:, i] = begin, begin + len(text)
            found = repeated_starts(columns, valid, groups, length)
            del columns
        first = number["at"] - left  # document position of column 0
        column = np.arange(len(found))[:, None]
        found &= (column + first >= number["low"]) & (column + first <= number["high"]) & (number["single"] != 0)
        edges = np.diff(np.pad(found, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
        who, low = np.nonzero(edges == 1)
        _, high = np.nonzero(edges == -1)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").combine_chunks().take(pa.array(who)), pa.array(number["text_key"][who]),
             pa.array((low + first[who]).astype(np.int32)), pa.array((high - 1 + first[who]).astype(np.int32))],
            ["doc_id", "text_key", "low", "high"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < COLLECTION:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            piece, i, j = (rows.column(c).to_numpy() for c in ("piece", "i", "j"))
            whole = np.flatnonzero((piece != piece[-1]) | (i != i[-1]) | (j != j[-1]))
            if len(whole):  # all groups but the last, which may go on
                yield solve(rows.slice(0, whole[-1] + 1))
                rows = rows.slice(whole[-1] + 1)
            held = rows.to_batches()
        if held and sum(map(len, held)):
            yield solve(pa.Table.from_batches(held))

    return (texts.repartition("piece", "i", "j").sortWithinPartitions("piece", "i", "j")
            .mapInArrow(stream, "doc_id long, text_key long, low int, high int"))


def repeat_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_key, spans): maximal runs of repeated bytes of each text that has any.

    ``spans`` is an ascending array of (start, end), end exclusive, in bytes of the UTF-8 text.
    Texts repeated as a whole, which hold most anchors of a corpus with copies, need no
    comparison: equal text around an anchor settles every string that the anchor serves.
    """
    small_batches(docs.sparkSession)
    anchors = save(anchor_table(docs, length), "anchors")
    pieces = (anchors.groupBy("piece").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
              .filter("n > 1").select("piece", (F.col("a") != F.col("b")).alias("differ")))
    shared = save(anchors.join(save(pieces, "pieces"), "piece"), "shared")
    # Where all texts around an anchor are equal, every string that it serves is a repeat.
    starts = ["doc_id", "text_key", "low", "high"]
    differ = shared.filter("differ")
    contexts = save(differ.groupBy("piece", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "at", "low", "high")).alias("one")), "contexts")
    several = contexts.filter("n > 1").select("piece", "around")
    whole = shared.filter("not differ").select(*starts).unionByName(differ.join(several, ["piece", "around"]).select(*starts))
    blocks = contexts.groupBy("piece").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("around"), "n_blocks").cast("int")
    placed = (contexts.join(blocks, "piece").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .select("piece", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      (F.col("n") == 1).cast("int").alias("single"), "one.*"))
    wanted = placed.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("piece", "i", "j", "single", "at", "low", "high")).alias("places"))
    start = F.greatest(F.col("at") - (length - PIECE), F.lit(0))
    text = docs.select(F.col("doc_id").cast("long").alias("d"), F.xxhash64("text").alias("k"), F.col("text").cast("binary").alias("bytes"))
    texts = (text.join(wanted, (F.col("k") == F.col("text_key")) & F.col("d").eqNullSafe(F.col("doc_id")))
             .select("doc_id", "text_key", "bytes", F.explode("places").alias("p")).select("doc_id", "text_key", "p.*", "bytes")
             .withColumn("around", F.substring("bytes", start + 1, F.col("at") + length - start)).drop("bytes"))
    found = save(whole.unionByName(compare_around(texts, length)), "repeats")
    # Strings that start in a run cover its bytes and length - 1 more; runs that touch become one.
    ahead = Window.partitionBy("doc_id", "text_key").orderBy("low", "high")
    reached = F.max("high").over(ahead.rowsBetween(Window.unboundedPreceding, -1)) + length
    return (found.withColumn("new", F.coalesce((F.col("low") > reached).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("new").over(ahead.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_key", "run").agg(F.min("low").alias("start"), (F.max("high") + length).alias("end"))
            .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))


CUT_CHARACTER = "^(?:[89AB].){1,3}|(?:[C-F].|E.[89AB].|F.(?:[89AB].){1,2})$"  # in hexadecimal UTF-8


def without(data: Column, spans: Column, whole_characters: bool = False) -> Column:
    """A binary column without the bytes in ``spans``, nor the rest of characters cut through if asked."""
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(data)))
    parts = F.zip_with(begins, ends, lambda a, b: F.hex(F.substring(data, a + 1, b - a)))
    if whole_characters:
        parts = F.transform(parts, lambda part: F.regexp_replace(part, CUT_CHARACTER, ""))
    return F.unhex(F.array_join(parts, ""))


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document with its repeated byte strings found and taken out.

    ``docs`` needs doc_id and text, whatever else it has. Returns one row per input row: row (the
    input row as a struct), spans (see ``repeat_spans``; empty when nothing repeats) and kept (the
    remaining bytes, joined). All copies of a repeated string go, the first one too. Null texts
    are empty, texts shorter than ``length`` stay whole, and a document delivered twice repeats
    itself.
    """
    spans = repeat_spans(docs, length)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("k"))
    joined = rows.join(spans, (F.col("k") == F.col("text_key")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id")), "left")
    data = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return joined.select("row", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                         F.when(F.col("spans").isNull(), data).otherwise(without(data, F.col("spans"))).alias("kept"))
