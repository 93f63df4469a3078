"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import itertools
import random
import re

from tillsight.llm.conversations import Automaton, plan_repairs, repair_turns

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def cheapest(turns):
    """(cost, edits, turns left) of the best edits, by trying them in order of cost and letters.

    ``turns`` are (role, text, fault); every way to continue is tried, so only short ones can be searched.
    """
    best, queue, seen = None, [(0, "", 0, ())], set()
    while queue:
        cost, edits, at, left = heapq.heappop(queue)
        if at == len(turns) and LEGAL.match("".join(r[:1] or "?" for r, _ in left)):
            return cost, edits, left
        state = (at, "".join(r[:1] for r, _ in left[-1:]), bool(left))
        if state in seen:
            continue
        seen.add(state)
        grow = lambda edit, more, step, turn: heapq.heappush(queue, (cost + more, edits + edit, at + step, left + turn))
        fits = lambda role: re.match(r"(s?(ua)*u?)?\Z", "".join(r[:1] or "?" for r, _ in left) + (role[:1] or "?"))
        for role in ("user", "assistant"):
            if fits(role):
                grow("I", 2, 0, ((role, ""),))
        if at < len(turns):
            role, text, fault = turns[at]
            grow("D", 3, 1, ())
            if fault not in ("blank", "duplicate"):
                if fits(role):
                    grow("K", fault == "truncated", 1, ((role, text),))
                for other in ("user", "assistant"):
                    if fits(other):
                        grow("R", 2 + (fault == "truncated"), 1, ((other, text),))
    return best


def test_repairs_of_all_short_signatures():
    faults = {"s": ("system", None), "u": ("user", None), "a": ("assistant", None), "o": ("tool", None),
              "U": ("user", "truncated"), "A": ("assistant", "truncated"), "x": ("user", "blank")}
    words = ["".join(w) for n in range(5) for w in itertools.product(faults, repeat=n)]
    automaton = Automaton()
    for word in sorted(w[::-1] for w in words):
        turns = [(faults[c][0], "", faults[c][1]) for c in reversed(word)]
        assert automaton.repair(word) == cheapest(turns)[:2], word


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def test_conversations(spark):
    pick, rows = random.Random(2), []
    for conv in range(120):  # made-up chat turns, many of them faulty on purpose
        for turn in range(pick.randrange(1, 8)):
            role = pick.choice(["system", "user", "user", "assistant", "assistant", None, "tool", ""])
            text = pick.choice([f"Is {turn} right?", f"It is {turn}.", f"It is {turn}. ", "Yes.", "no end", "", " \n", None, "été \n."])
            rows.append((conv, turn + (turn > 3), role, text))
    rows += [(200, None, "user", "Hello."), (200, 3, "assistant", "Hi."), (200, 3, "user", "Hi."), (201, 5, "user", "x." * 50000)]
    turns = spark.createDataFrame([(*r, 1, "a") for r in rows], "conv_id long, turn long, role string, text string, cost int, mark string")
    planned = plan_repairs(turns, spark.createDataFrame([(1,), (500,)], "conv_id long"))
    found = {r.conv_id: r for r in planned.collect()}
    left = {}
    for r in repair_turns(turns, planned).orderBy("conv_id", "position").collect():
        left.setdefault(r.conv_id, []).append(r)
    assert (found[500].gaps, found[500].cost, found[500].audit) == (0, 0, "") and set(found) == {r[0] for r in rows} | {500}
    md5 = lambda text: hashlib.md5(text.encode()).hexdigest()
    for conv, group in itertools.groupby(rows, key=lambda r: r[0]):
        ordered = sorted(((t, r or "", x or "") for _, t, r, x in group), key=lambda r: (r[0] is not None, r[0] or 0, r[1], md5(r[2])))
        faults, r = faults_of(ordered), found[conv]
        cost, edits, kept = cheapest([(role, text, fault) for (_, role, text), fault in zip(ordered, faults)])
        numbers = {t for t, _, _ in ordered if t is not None}
        pairs = ["".join(p) for p in zip([o[1][:1] for o in ordered], [o[1][:1] for o in ordered][1:])]
        assert (r.cost, r.audit) == (cost, edits), ordered
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        repaired = left.get(conv, [])
        assert [(t.role, t.text) for t in repaired] == list(kept)
        if repaired:
            assert repaired[-1].sha256_so_far == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    planned = plan_repairs(none)
    assert planned.count() == 0 and repair_turns(none, planned).count() == 0
