"""Client address derivation against a plain-Python version on built rows."""

import datetime as dt

from tillsight.operators.sessions import client_ip
from tillsight.sources.schemas import AUDIT_LOGS, STAFF_SESSIONS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 30, 8, tzinfo=UTC)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def model(sessions, audit):
    out = {}
    for s in sessions:
        out[("session", s[0])] = first_entry(s[5])
    for a in audit:
        rid, user, when, recorded = a[0], a[1], a[7], a[6]
        logins = [s for s in sessions if s[1] == user and s[2] <= when]
        peer = max(logins, key=lambda s: s[2])[5] if logins else None
        out[("audit", rid)] = first_entry(recorded) or first_entry(peer)
    return out


def first_entry(value):
    if value is None:
        return None
    head = value.split(",")[0].strip(" ")
    return head or None


def test_client_ip_matches_model(spark):
    # Made-up addresses from documentation ranges, for the test only.
    sessions = [
        (1, 7, at(0), at(5), at(720), "203.0.113.5, 10.0.0.1", None),
        (2, 7, at(60), at(65), at(780), "198.51.100.9", None),
        (3, 8, at(10), at(12), at(730), None, None),
        (4, 9, at(20), at(25), at(740), " , 10.1.1.1", None),
    ]
    audit = [
        (10, 7, "CREATE_SALE", "sale", 1, "x", None, at(30)),           # peer: session 1
        (11, 7, "CREATE_SALE", "sale", 2, "x", None, at(90)),           # peer: session 2 (latest login)
        (12, 7, "LOGOUT", None, None, "x", "2001:db8::7, 203.0.113.5", at(95)),
        (13, 8, "LOGIN", None, None, "x", None, at(11)),                # peer has no address
        (14, 9, "LOGIN", None, None, "x", "   ", at(21)),
        (16, 7, "LOGIN", None, None, "x", "", at(40)),                  # peer recorded a list
        (15, None, "LOGIN", None, None, "x", None, at(22)),
    ]
    got = {(r.source, r.row_id): r.client_ip for r in client_ip(
        spark.createDataFrame(sessions, STAFF_SESSIONS), spark.createDataFrame(audit, AUDIT_LOGS)).collect()}
    assert got == model(sessions, audit)
    fam = {(r.source, r.row_id): r.ip_family for r in client_ip(
        spark.createDataFrame(sessions, STAFF_SESSIONS), spark.createDataFrame(audit, AUDIT_LOGS)).collect()}
    assert fam[("session", 1)] == "ipv4" and fam[("audit", 12)] == "ipv6" and fam[("session", 3)] is None
