"""Staff session queries: live sessions, expiry, activity, concurrency against login limits.

A session is live on [login_at, expires_at): at its expiry instant it is already gone.
Sessions are counted, not people. Repeated deliveries of a session (equal ids) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.network import client_address
from tillsight.functions.params import ts, utc_date
from tillsight.operators.chains import State, chained
from tillsight.operators.running import hour_bucket, running
from tillsight.operators.sales_reports import live_sessions
from tillsight.session import settled

# Concurrent-session limits per role enforced at login.
SESSION_LIMITS = {"admin": 2, "cashier": 15}


def _limit_of(role_col: str = "role"):
    expr = F.lit(None).cast("bigint")
    for role, n in SESSION_LIMITS.items():
        expr = F.when(F.col(role_col) == role, F.lit(n)).otherwise(expr)
    return expr


def _active_staff_roles(staff: DataFrame) -> DataFrame:
    return staff.filter(F.col("is_active")).select(F.col("id").alias("user_id"), "role")


def role_session_count(sessions: DataFrame, staff: DataFrame, as_of) -> DataFrame:
    """Live sessions and distinct users per role of active staff, with the limit flag."""
    roles = staff.filter(F.col("is_active")).select("role").distinct()
    live = live_sessions(sessions, as_of).select("id", "user_id").join(_active_staff_roles(staff), "user_id")
    counts = live.groupBy("role").agg(F.count("*").alias("sessions"),
                                      F.count_distinct("user_id").alias("distinct_users"))
    j = roles.join(counts, "role", "left")
    n = F.coalesce("sessions", F.lit(0))
    return j.select("role", n.alias("sessions"),
                    F.coalesce("distinct_users", F.lit(0)).alias("distinct_users"),
                    (n >= _limit_of()).alias("limit_reached"))


def session_list(sessions: DataFrame, staff: DataFrame, as_of) -> DataFrame:
    """Live sessions with who, role, login and expiry; newest login first."""
    s = live_sessions(sessions, as_of).select(
        F.col("id").alias("session_id"), "user_id", "login_at", "last_activity", "expires_at", "ip_address")
    u = staff.select(F.col("id").alias("user_id"), "username", "full_name", "role")
    return (s.join(u, "user_id")
            .select("session_id", "user_id", "username", "full_name", "role", "login_at",
                    "last_activity", "expires_at", "ip_address")
            .orderBy(F.desc("login_at"), F.desc("session_id")))


def expire_sessions(sessions: DataFrame, as_of) -> DataFrame:
    """Sessions removed (expired before as_of), live, and kept at as_of. One row."""
    t = ts(as_of)
    s = sessions.select("id", "login_at", "expires_at").distinct()
    return s.agg(F.count_if(F.col("expires_at") < t).alias("removed"),
                 F.count_if((F.col("login_at") <= t) & (F.col("expires_at") > t)).alias("live"),
                 F.count_if(F.col("expires_at") >= t).alias("kept"))


def login_activity(audit: DataFrame, staff: DataFrame) -> DataFrame:
    """Logins and logouts per (user, UTC day) from the audit trail."""
    a = (audit.filter(F.col("action").isin("LOGIN", "LOGOUT"))
         .select("id", "user_id", "action", "created_at").distinct())
    login = F.col("action") == "LOGIN"
    g = a.groupBy("user_id", utc_date("created_at").alias("activity_date")).agg(
        F.count_if(login).alias("logins"), F.count_if(~login).alias("logouts"),
        F.min(F.when(login, F.col("created_at"))).alias("first_login"),
        F.max(F.when(~login, F.col("created_at"))).alias("last_logout"))
    u = staff.select(F.col("id").alias("user_id"), "username")
    return g.join(u, "user_id", "left").select(
        "user_id", "activity_date", "username", "logins", "logouts", "first_login", "last_logout")


def _role_sessions(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    s = sessions.select("id", "user_id", "login_at", "expires_at").distinct()
    return s.join(_active_staff_roles(staff), "user_id")


def concurrent_sessions(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """Live sessions per role at every instant some session starts or ends.

    Each session contributes +1 at login and -1 at expiry; the deltas are summed per
    (role, instant) and a running sum over instants gives the live count. The running sum is
    bucketed by hour, since a role is a key with very few values.
    """
    s = _role_sessions(sessions, staff)
    events = s.select("role", F.col("login_at").alias("at"), F.lit(1).alias("d")).unionByName(
        s.select("role", F.col("expires_at").alias("at"), F.lit(-1).alias("d")))
    per_instant = events.groupBy("role", "at").agg(F.sum("d").alias("d"))
    live = running(per_instant, ["role"], ["at"], "d", "live", hour_bucket("at"))
    return live.select("role", "at", F.col("live").cast("bigint").alias("live"),
                       F.coalesce(F.col("live") > _limit_of(), F.lit(False)).alias("over_limit"))


def session_capacity_breaches(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """Logins that found their role already at its concurrent-session limit.

    live_before(s) = sessions of the role started before s (by login_at, then id) minus
    sessions of the role that expired at or before s's login. One sweep over start and end
    events per role, ends ordered before starts at the same instant.
    """
    s = _role_sessions(sessions, staff)
    starts = s.select("role", F.col("login_at").alias("t"), F.lit(1).alias("kind"), "id",
                      "user_id", F.lit(1).alias("st"), F.lit(0).alias("en"))
    ends = s.select("role", F.col("expires_at").alias("t"), F.lit(0).alias("kind"), "id",
                    "user_id", F.lit(0).alias("st"), F.lit(1).alias("en"))
    ev = starts.unionByName(ends)
    order = ["t", "kind", "id"]
    ev = running(ev, ["role"], order, ["st", "en"], ["starts_before", "ends_before"], hour_bucket("t"),
                 inclusive=False)
    out = ev.filter(F.col("kind") == 1).select(
        F.col("id").alias("session_id"), "user_id", "role", F.col("t").alias("login_at"),
        (F.coalesce("starts_before", F.lit(0)) - F.coalesce("ends_before", F.lit(0)))
        .cast("bigint").alias("live_before"))
    return out.filter(F.col("live_before") >= _limit_of())


def touch_sessions(sessions: DataFrame, audit: DataFrame) -> DataFrame:
    """Each session's last activity raised to its user's latest audited action in the session.

    The latest action in [login_at, expires_at) is the latest action of the user before
    expires_at, if that is not before login_at: an as-of lookup done as a running max over the
    user's merged timeline (actions ordered after session ends at equal instants), bucketed by
    hour so a busy shared account is spread over many tasks.
    """
    s = sessions.select("id", "user_id", "login_at", "expires_at", "last_activity").distinct()
    a = (audit.filter(F.col("user_id").isNotNull()).select("id", "user_id", "created_at")
         .distinct())
    ev = s.select("user_id", F.col("expires_at").alias("t"), F.lit(0).alias("kind"),
                  F.col("id").alias("session_id"), F.lit(None).cast("timestamp").alias("act")).unionByName(
        a.select("user_id", F.col("created_at").alias("t"), F.lit(1).alias("kind"),
                 F.lit(None).cast("bigint").alias("session_id"), F.col("created_at").alias("act")))
    ev = running(ev, ["user_id"], ["t", "kind"], "act", "last_act", hour_bucket("t"), how="max")
    found = ev.filter(F.col("kind") == 0).select("session_id", "last_act")
    j = s.join(found, s["id"] == found["session_id"]).drop("session_id")
    latest = F.when(F.col("last_act") >= F.col("login_at"), F.col("last_act"))
    new = F.greatest("last_activity", latest)
    return j.select(F.col("id").alias("session_id"), "user_id", "last_activity",
                    latest.alias("latest_action"), new.alias("last_activity_new"),
                    (new > F.col("last_activity")).alias("changed"))


def client_ip(sessions: DataFrame, audit: DataFrame) -> DataFrame:
    """Client address of each login session and audited request.

    The recorded address is read as a forwarded-for list: its first entry, trimmed, is the
    client; an empty list falls back to the address of the login session the request belongs
    to (the peer). The family ('ipv4' / 'ipv6') is null when the text is not an address.
    """
    s = sessions.select(F.lit("session").alias("source"), F.col("id").alias("row_id"), "user_id",
                        F.col("login_at").alias("at"), F.col("ip_address").alias("recorded")
                        ).distinct()
    a = audit.select(F.lit("audit").alias("source"), F.col("id").alias("row_id"), "user_id",
                     F.col("created_at").alias("at"), F.col("ip_address").alias("recorded")
                     ).distinct()
    # Peer of an audited request: address of the user's latest login at or before it.
    sess_ip = s.select("user_id", "at", F.lit(0).alias("kind"), "recorded")
    ev = sess_ip.unionByName(a.select("user_id", "at", F.lit(1).alias("kind"),
                                      F.lit(None).cast("string").alias("recorded")))
    ev = ev.withColumn("_login_us", F.when(F.col("kind") == 0, F.unix_micros("at")))
    ev = running(ev.filter(F.col("user_id").isNotNull()), ["user_id"], ["at", "kind"], "_login_us",
                 "_peer_us", hour_bucket("at"), how="max")
    peers = (ev.filter(F.col("kind") == 0).select("user_id", F.col("_login_us").alias("_peer_us"),
                                                 F.col("recorded").alias("peer"))
             .dropDuplicates(["user_id", "_peer_us"]))
    audit_peer = (ev.filter(F.col("kind") == 1).select("user_id", "at", "_peer_us").distinct()
                  .join(peers, ["user_id", "_peer_us"], "left").select("user_id", "at", "peer"))
    a2 = a.join(audit_peer, ["user_id", "at"], "left")
    rows = s.withColumn("peer", F.lit(None).cast("string")).unionByName(a2)
    client = client_address(F.col("recorded"), F.col("peer"))
    family = (F.when(client.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "ipv4")
              .when(client.rlike(r"^[0-9A-Fa-f:]*:[0-9A-Fa-f:.]*$"), "ipv6"))
    return rows.select("source", "row_id", "user_id", "at", "recorded", client.alias("client_ip"),
                       family.alias("ip_family"))


def end_session(live: State, at: int, kind: int, id_: int, until: int) -> int | None:
    """A login (kind 0) opens a session; a logout answers with the latest one that is still open."""
    if kind == 0:
        live.append([until, id_])
        return None
    while live and live[-1][0] <= at:
        live.pop()
    return live.pop()[1] if live else None


def admit_session(live: State, at: int, limit: int, id_: int, until: int) -> int:
    """Number of admitted sessions still live at a login, which joins them if that is below the limit."""
    live[:] = [item for item in live if item[0] > at]
    found = len(live)
    if found < limit:
        live.append([until])
        live.sort()
    return found


def sessions_with_logout(sessions: DataFrame, audit: DataFrame) -> DataFrame:
    """Sessions with logout_at: when a logout ended them early, else null.

    Each logout, in order of time and id, ends one session of its user and address that is live then
    and not ended yet, the latest (by login, then id); or none.
    """
    key = F.concat(F.col("user_id").cast("string"), F.coalesce(F.concat(F.lit(" "), "ip_address"), F.lit("")))
    s = sessions.select("id", "user_id", "ip_address", "login_at", "expires_at").distinct()
    out = (audit.filter((F.col("action") == "LOGOUT") & F.col("user_id").isNotNull())
           .select("id", "user_id", "ip_address", "created_at").distinct())
    events = s.select(key.alias("key"), F.unix_micros("login_at").alias("at"), F.lit(0).alias("kind"), "id",
                      F.unix_micros("expires_at").alias("until")).unionByName(
        out.select(key.alias("key"), F.unix_micros("created_at").alias("at"), F.lit(1).alias("kind"), "id", F.lit(0).cast("long").alias("until")))
    ended = chained(events, end_session).filter("answer is not null").select("id", "answer")
    ended = ended.join(out.select("id", F.col("created_at").alias("logout_at")), "id").select(F.col("answer").alias("id"), "logout_at")
    return s.join(ended, "id", "left")


def replay_logins(sessions: DataFrame, audit: DataFrame, staff: DataFrame) -> DataFrame:
    """Every login of active staff decided against its role's limit, in order of time and id.

    A logout frees its place early and a refused login takes none. Roles without a limit of their own
    have the cashiers'.
    """
    limit = F.when(F.col("role") == "admin", SESSION_LIMITS["admin"]).otherwise(SESSION_LIMITS["cashier"])
    s = settled(sessions_with_logout(sessions, audit).join(_active_staff_roles(staff), "user_id"))
    events = s.select(F.col("role").alias("key"), F.unix_micros("login_at").alias("at"), limit.alias("kind"), "id",
                      F.unix_micros(F.coalesce("logout_at", "expires_at")).alias("until"))
    decided = chained(events, admit_session).select("id", F.col("answer").alias("live_before"), (F.col("answer") < F.col("kind")).alias("admitted"))
    return s.join(decided, "id").select(F.col("id").alias("session_id"), "user_id", "role", "login_at", "logout_at", "live_before", "admitted")
