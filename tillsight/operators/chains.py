"""Decisions that each depend on the ones before, made in parallel for one busy key.

The events of a key are cut into segments of time. Every segment is worked through in order by a small
step function that carries a state, such as who is logged in. At first all segments start empty; where a
segment's predecessor ends in another state than it started from, it is worked through again. States
mostly fade (sessions end), so a few passes are enough. In a crowded key they may not, and one early event
can decide all later ones. So each pass carries the state on through longer stretches of segments, 16
times as long from pass to pass: their number grows with the logarithm of the time covered. When nothing
differs any more, the result is that of one pass over all events.

Passes keep only the states between segments. The answers come from a last pass over all segments at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import settled

DAY = 86_400_000_000
State = list[list[int]]  # items that matter until the time in their first place
Step = Callable[[State, int, int, int, int], int | None]
STATE = "array<array<long>>"
STATES = f"key string, segment long, start {STATE}, state {STATE}"
ANSWERS = "key string, kind int, id long, answer long"
_items = pa.list_(pa.list_(pa.int64()))
STATES_ARROW = pa.schema([("key", pa.string()), ("segment", pa.int64()), ("start", _items), ("state", _items)])
ANSWERS_ARROW = pa.schema([("key", pa.string()), ("kind", pa.int32()), ("id", pa.int64()), ("answer", pa.int64())])


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def work_through(step: Step, width: int, answers: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Work through sorted stretches of segments, each segment's events after a row with its states.

    Returns the answers of all events, or else the state that each segment starts from and ends in. For
    states, segments that already started from the right one are not worked through again.
    """
    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (key, _), stretch in groupby(rows, key=lambda row: row[:2]):
            last = None
            for segment, events in groupby(stretch, key=lambda row: row[2]):
                *_, start, state, before = next(events)
                wanted = [item for item in (before if last is None else last) if item[0] > segment * width]
                if answers or wanted != start:
                    start, state = wanted, list(wanted)
                    for _, _, _, at, kind, id_, until, *_ in events:
                        answer = step(state, at, kind, id_, until)
                        if answers:
                            yield key, kind, id_, answer
                if not answers:
                    yield key, segment, start, state
                last = state

    return lambda batches: in_batches(results(batches), ANSWERS_ARROW if answers else STATES_ARROW)


def chained(events: DataFrame, step: Step, width: int = DAY) -> DataFrame:
    """(key, kind, id, answer): what ``step`` answers to each event of a key in order of at, kind and id.

    ``events`` has key (string), at and until (microseconds), kind (int) and id; those without key or time
    are left out. ``step`` gets the state, at, kind, id and until, and may change the state.
    """
    events = settled(events.filter("key is not null and at is not null")
                     .select("key", F.floor(F.col("at") / width).alias("segment"), "at", "kind", "id", "until"))
    nothing = F.array().cast(STATE)
    states = events.select("key", "segment").distinct().select("*", *(F.lit(None).cast(STATE).alias(c) for c in ("start", "state")))

    def run(heads: DataFrame, rows: DataFrame, length: int, answers: bool) -> DataFrame:
        stretches = (heads.unionByName(rows, allowMissingColumns=True).withColumn("stretch", F.floor(F.col("segment") / length))
                     .select("key", "stretch", "segment", "at", "kind", "id", "until", "start", "state", "before"))
        return (stretches.repartition("key", "stretch").sortWithinPartitions("key", "stretch", "segment", "at", "kind", "id")
                .mapInArrow(work_through(step, width, answers), ANSWERS if answers else STATES))

    length, passes = 1, 0
    while True:
        before = F.coalesce(F.lag("state").over(Window.partitionBy("key").orderBy("segment")), nothing)
        wanted = F.filter("before", lambda item: item[0] > F.col("segment") * width)
        heads = settled(states.withColumn("before", before).withColumn("wrong", F.col("start").isNull() | (F.col("start") != wanted)))
        stretch = F.floor(F.col("segment") / length).alias("stretch")
        wrong = heads.filter("wrong").select("key", stretch).distinct()
        if wrong.isEmpty():
            return run(heads.drop("wrong"), events, 1, answers=True)
        due = lambda df, how: df.withColumn("stretch", stretch).join(wrong, ["key", "stretch"], how).drop("stretch")
        again = run(due(heads.drop("wrong"), "left_semi"), due(events, "left_semi"), length, answers=False)
        states = settled(again.unionByName(due(heads, "left_anti").select("key", "segment", "start", "state")))
        passes += 1
        length = 16 ** (passes - 1)
