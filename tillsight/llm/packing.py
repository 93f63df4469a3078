"""Best-fit packing of documents into training sequences of several permitted lengths.

Only the number of pieces of each length matters for a packing, not which documents they are. So
the plan is made from that histogram, which has at most as many rows as the longest sequence has
tokens: longest pieces first, each into the open bin that it fills best, or else into a new bin of
the size that costs least per piece. Documents then take the planned places by their rank among
pieces of equal length, and every bin shrinks to the smallest permitted size that holds it.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.store import save

RANKED_TOGETHER = 200_000  # pieces of one length that are ranked in one task


def plan_bins(counts: dict[int, int], capacities: Sequence[int],
              cost: Callable[[int], float] = float) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, none longer than the largest capacity.

    Returns rows (length, first, last, per_bin, bin): pieces first..last of a length go to
    consecutive bins from ``bin`` on, per_bin to each.
    """
    places, bins = [], 0
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: ranges of bins (first, how many)
    rooms: list[int] = []

    def free(room: int, first: int, n: int) -> None:
        if room and n:
            if not open_[room]:
                bisect.insort(rooms, room)
            open_[room].append((first, n))

    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            else:
                fits = [c for c in capacities if c >= length]
                room = min(fits, key=lambda c: (cost(c) / min(c // length, left), -c))
                first, n = bins, max(1, left // (room // length))
                bins += n
            each = min(room // length, left)
            used = min(n, left // each)
            places.append((length, done, done + used * each - 1, each, first))
            free(room - each * length, first, used)
            free(room, first + used, n - used)
            done, left = done + used * each, left - used * each
    return places


def pack_documents(docs: DataFrame, size: Column, capacities: Sequence[int] = (2048, 4096, 8192),
                   cost: Callable[[int], float] = float) -> DataFrame:
    """Place every document in a bin.

    ``docs`` needs doc_id; ``size`` is its number of tokens. Documents longer than the largest
    capacity are cut into pieces of that capacity and a rest. ``cost`` is what a sequence of a
    capacity costs to train on. Returns one row per piece: bin_id, capacity (of the shrunk bin),
    bin_offset (the piece's first token in the bin), doc_id, start (its first token in the
    document) and length. Documents of no or unknown size need no place and have no row; a
    document delivered twice is packed twice.
    """
    spark, longest = docs.sparkSession, max(capacities)
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.cast("long").alias("size")).filter("size > 0")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long")))
    pieces = save(sizes.select("doc_id", "size", start.alias("start"))
                  .select("doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).cast("int").alias("length")), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``longest`` rows
    plan = spark.createDataFrame(plan_bins(counts, capacities, cost), "length int, first long, last long, per_bin long, bin long")
    shares = spark.createDataFrame([(k, -(-n // RANKED_TOGETHER)) for k, n in counts.items()], "length int, shares int")
    # Ranks among equal lengths: within a share of them, plus the sizes of the shares before.
    shared = pieces.join(F.broadcast(shares), "length").withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), "shares"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shared.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start"))
    ranked = shared.withColumn("within", within).join(offsets, ["length", "share"]).select(
        "doc_id", "start", "length", (F.col("before") + F.col("within") - 1).alias("rank"))
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("first"), F.col("last"))).select(
        (F.col("bin") + F.floor((F.col("rank") - F.col("first")) / F.col("per_bin"))).alias("bin_id"), "doc_id", "start", ranked["length"])
    bin_ = Window.partitionBy("bin_id")
    inside = bin_.orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, 0)
    permitted = F.array(*(F.lit(c) for c in capacities))
    return (placed.withColumn("used", F.sum("length").over(bin_))
            .select("bin_id", F.array_min(F.filter(permitted, lambda c: c >= F.col("used"))).alias("capacity"),
                    (F.sum("length").over(inside) - F.col("length")).alias("bin_offset"), "doc_id", "start", "length"))
