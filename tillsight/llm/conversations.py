"""Repair of chat conversations with missing, repeated, cut or misattributed turns.

A conversation should be a system turn or none, then pairs of user and assistant turns. It is repaired
by the cheapest edits: keep a turn (K), give it the role that is due (R), delete it (D) or insert an
empty one (I). What a turn's edit costs depends only on its role and fault, so a conversation becomes
a signature of one letter a turn. Signatures are sorted from their last letter on: equal ends then
stand together and form one automaton, in which each node, the end of a signature, has its cost-to-go
and its best next edit worked out once for every place in the pattern (:class:`Automaton`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.store import save

FILLED = r"[^\x20\x09-\x0D]"
# Places in the pattern: nothing yet, after a system, a user and an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
PLACES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
DUE = (USER, USER, ASSISTANT, USER)  # the place after a turn of the role that is due at each place
ENDS = (True, False, False, True)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
REROLE, DELETE, INSERT, CUT = 2, 3, 2, 1  # costs of the edits, and of leaving a cut turn in


class Automaton:
    """Best repairs of signatures that arrive sorted from their last letter on.

    A signature has one letter a turn: s, u or a by role, o for any other, in upper case if the text
    is cut, or x if the turn must go. Only the nodes of the latest signature are held; the next one
    goes on from the longest end they share.
    """

    def __init__(self):
        self.letters: list[str] = []
        self.latest: tuple[str, tuple[int, str]] | None = None
        self.nodes = [self.node("", [0 if end else None for end in ENDS])]

    @staticmethod
    def node(letter: str, after: list[int | None]) -> tuple[list[int], str]:
        """(cost-to-go, best next edit) at each place, from the costs once this turn is done with."""
        options: list[dict[str, int]] = []
        for place in range(4):
            if not letter:
                options.append({"": 0} if after[place] == 0 else {})
                continue
            found = {"D": DELETE + after[place]}
            if letter != "x":
                cut = CUT if letter.isupper() else 0
                kept = PLACES.get(letter.lower())
                if kept == DUE[place] or (kept == SYSTEM and place == BEGIN):
                    found["K"] = cut + after[kept]
                found["R"] = REROLE + cut + after[DUE[place]]
            options.append(found)
        costs = [min(found.values(), default=10 ** 18) for found in options]
        for _ in range(3):  # a turn may be inserted first, at most once for each other place
            costs = [min(cost, INSERT + costs[DUE[place]]) for place, cost in enumerate(costs)]
        edits = ""
        for place, found in enumerate(options):
            best = [edit for edit, cost in found.items() if cost == costs[place]]
            if INSERT + costs[DUE[place]] == costs[place]:
                best.append("I")
            edits += min(best) or "."
        return costs, edits

    def repair(self, backward: str) -> tuple[int, str]:
        """(cost, edits) of the signature with these letters, last one first."""
        if self.latest is None or self.latest[0] != backward:
            self.latest = backward, self.best(backward)
        return self.latest[1]

    def best(self, backward: str) -> tuple[int, str]:
        shared = 0
        for old, new in zip(self.letters, backward):
            if old != new:
                break
            shared += 1
        del self.letters[shared:], self.nodes[shared + 1:]
        for letter in backward[shared:]:
            self.letters.append(letter)
            self.nodes.append(self.node(letter, self.nodes[-1][0]))
        cost, left, place, edits = self.nodes[-1][0][BEGIN], len(backward), BEGIN, []
        # Different edits lead to different places, so the least letter each time gives the least text.
        while (edit := self.nodes[left][1][place]) != ".":
            edits.append(edit)
            if edit != "I":
                left -= 1
            if edit in "IR":
                place = DUE[place]
            elif edit == "K":
                place = PLACES[self.letters[left].lower()]
        return cost, "".join(edits)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows and about 4 million characters."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == size or length > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


SIGNED = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                    ("truncated", pa.int64()), ("illegal", pa.int64()), ("backward", pa.string())])
PLANNED = pa.schema([*list(SIGNED)[:-1], ("cost", pa.int64()), ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                      ("edit", pa.string()), ("sha256_so_far", pa.string())])
DDL = {pa.int64(): "long", pa.string(): "string"}


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {DDL[f.type]}" for f in schema)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and signature of each conversation, from its turns in order: conv_id, turn, initial, fault."""
    def each():
        for conv, turns in groupby(rows_of(batches), key=lambda row: row[0]):
            count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            letters, before, first, last, distinct, illegal = [], None, None, None, 0, 0
            for _, turn, initial, fault in turns:
                if fault == "absent":
                    continue
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                if before is not None and before + initial not in LEGAL:
                    illegal += 1
                before = initial
                if fault:
                    count[fault] += 1
                letter = initial if initial in PLACES else "o"
                letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            gaps = 0 if first is None else last - first + 1 - distinct
            yield conv, gaps, *count.values(), illegal, "".join(reversed(letters))
    return in_batches(each(), SIGNED)


def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of each conversation, from signatures sorted from their last letter on."""
    automaton = Automaton()
    return in_batches(((*row[:-1], *automaton.repair(row[-1])) for row in rows_of(batches)), PLANNED)


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns, from each conversation's edits followed by its turns: conv_id, edits, role, text."""
    def each():
        for conv, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            edits, place, position, digest = next(rows)[1], BEGIN, 0, hashlib.sha256()
            for edit in edits:
                role, text = ("", "") if edit == "I" else next(rows)[2:]
                if edit == "D":
                    continue
                if edit == "K":
                    place = PLACES[role[0]]
                else:
                    place = DUE[place]
                    role = ROLES[place]
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conv, position, role, text, edit, digest.copy().hexdigest()
                position += 1
    return in_batches(each(), REPAIRED)


def turn_rows(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text as needed below, with a key that orders equal turn numbers."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.md5(text).alias("mark"))


def plan_repairs(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the edits that repair it most cheaply.

    ``turns`` needs conv_id, turn, role and text; null roles and texts count as ''. Turns stand in order
    of turn (null first), then of role and a hash of the text. ``expected`` has conv_ids that get a row
    even without turns. Returns one row per conversation: gaps (missing turn numbers), blank (turns
    without text), duplicate (said before), truncated (no sentence end after the last word; each turn
    counts for its first fault), illegal (neighbours whose roles can't follow each other), cost, and
    audit: one letter per edit, the first in the alphabet of those that cost the same.
    """
    text = F.col("text")
    own = (F.when(~F.rlike(text, F.lit(FILLED)), "blank")
           .when(~F.rlike(text, F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "truncated"))
    rows = turn_rows(turns).select("conv_id", "turn", "role", "mark", own.alias("fault"))
    if expected is not None:
        rows = rows.unionByName(expected.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit("absent").alias("fault")), allowMissingColumns=True)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy(F.asc_nulls_first("turn")))
    fault = F.when(F.col("fault").isin("blank", "absent") | (seen == 1), F.col("fault")).otherwise("duplicate")
    # Conversations are brought together once; neither the window nor the sort moves rows again.
    ordered = (rows.repartition("conv_id").withColumn("fault", fault)
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "mark"))
    signed = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(signatures, ddl(SIGNED))
    # The id splits signatures that very many conversations share.
    planned = signed.repartitionByRange("backward", "conv_id").sortWithinPartitions("backward").mapInArrow(plans, ddl(PLANNED))
    return save(planned, "conversation-plans")


def repair_turns(turns: DataFrame, planned: DataFrame) -> DataFrame:
    """The turns after the edits of ``planned``, which :func:`plan_repairs` made for the same turns.

    Returns conv_id, position (from 0), role, text, edit (K, R or I) and sha256_so_far, the hash of the
    conversation up to this turn as lines of role:text. A conversation streams through one task.
    """
    rows = turn_rows(turns).withColumn("edits", F.lit(None).cast("string"))
    heads = planned.select("conv_id", F.col("audit").alias("edits"), *(F.lit(None).cast(t).alias(c) for c, t in (
        ("turn", "long"), ("role", "string"), ("text", "string"), ("mark", "string"))))
    together = rows.unionByName(heads).repartition("conv_id")
    return (together.sortWithinPartitions("conv_id", F.desc_nulls_last("edits"), F.asc_nulls_first("turn"), "role", "mark")
            .select("conv_id", "edits", "role", "text").mapInArrow(edited, ddl(REPAIRED)))
