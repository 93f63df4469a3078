"""Logins replayed against session limits, compared with a loop over single events."""

import datetime as dt
import os
import random

import pytest

from tillsight.operators import chains
from tillsight.operators.sessions import replay_logins
from tillsight.session import settled
from tillsight.sources import load
from tillsight.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def expected(sessions, audit, staff):
    by_id = {s["id"]: s for s in sessions}
    mine = {}
    for s in by_id.values():
        mine.setdefault((s["user_id"], s["ip_address"]), []).append(s)
    ended = {}
    for a in sorted({a["id"]: a for a in audit if a["action"] == "LOGOUT"}.values(), key=lambda a: (a["created_at"], a["id"])):
        live = [(s["login_at"], s["id"]) for s in mine.get((a["user_id"], a["ip_address"]), [])
                if s["id"] not in ended and s["login_at"] <= a["created_at"] < s["expires_at"]]
        if live:
            ended[max(live)[1]] = a["created_at"]
    roles, admitted, out = {p["id"]: p["role"] for p in staff if p["is_active"]}, {}, {}
    for s in sorted(by_id.values(), key=lambda s: (s["login_at"], s["id"])):
        role = roles.get(s["user_id"])
        if role is None:
            continue
        live = [end for end in admitted.get(role, []) if end > s["login_at"]]
        ok = len(live) < (2 if role == "admin" else 15)
        admitted[role] = live + ([ended.get(s["id"], s["expires_at"])] if ok else [])
        out[s["id"]] = (s["user_id"], role, s["login_at"], ended.get(s["id"]), len(live), ok)
    return out


def check(tables):
    found = replay_logins(*tables).collect()
    wanted = expected(*[[r.asDict() for r in t.collect()] for t in tables])
    assert {r.session_id: tuple(r)[1:] for r in found} == wanted and len(found) == len(wanted)
    return wanted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    check([load(spark, root, n) for n in ("staff_sessions", "audit_logs", "staff")])


def test_crowded_role_without_quiet_hours(spark):
    """Sessions that overlap day and night, so that every decision hangs on long chains of earlier ones."""
    pick = random.Random(5)
    staff = [(i, f"user{i}", "x", ["admin", "cashier", "guest"][i % 3], i != 7, T0, T0) for i in range(30)]
    sessions, audit = [], []
    for i in range(1500):
        login = T0 + dt.timedelta(minutes=10 * pick.randrange(2000))
        user, ip = pick.randrange(32), pick.choice([None, "10.0.0.1"])
        sessions.append((i, user, login, login, login + dt.timedelta(hours=pick.choice([8, 12, 40])), ip, None))
        if pick.random() < 0.6:
            audit.append((i, user, pick.choice(["LOGOUT", "LOGOUT", "logout"]), None, None, None, ip, login + dt.timedelta(minutes=10 * pick.randrange(90))))
    make = lambda rows, name: spark.createDataFrame(rows + rows[:50], SCHEMAS[name])
    wanted = check([make(sessions, "staff_sessions"), make(audit, "audit_logs"), spark.createDataFrame(staff, SCHEMAS["staff"])])
    assert 100 < sum(ok for *_, ok in wanted.values()) < len(wanted) - 100


def test_early_events_that_decide_all_later_ones(spark, monkeypatch):
    """Nothing ends within 150 days, so each day hangs on all days before; passes must stay few."""
    tables = []
    monkeypatch.setattr(chains, "settled", lambda df: tables.append(1) or settled(df))
    day, far = chains.DAY, 10**18

    def count(live, at, kind, id_, until):
        live.append([until])
        return len(live) - 1

    events = spark.range(150).selectExpr("'till' key", f"id * {day} at", "0 kind", "id", f"{far} until")
    assert {r.id: r.answer for r in chains.chained(events, count).collect()} == {i: i for i in range(150)}
    assert len(tables) < 20
