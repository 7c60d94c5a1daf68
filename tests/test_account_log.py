"""The account log against a plain model that works through it row by row.  All accounts are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from stockroom.plans import accounts
from stockroom.sources.tables import TABLES, read_table
from tests.helpers import frame

AS_OF = dt.datetime(2026, 1, 1)


def low(value):
    return None if value is None else value.lower()


def replay(users, requests, updates):
    """Statuses by ``seq``, and the users by id as ``(username, email, firstname, lastname, role)``."""
    known = {u["id"] for u in users}
    now = {u["id"]: [u.get(c) for c in ("username", "email", "firstname", "lastname", "role")] for u in users}
    waiting = {r["id"]: r for r in requests if r["processed"] is False}
    next_id, lowest, out = max(known, default=0) + 1, min((u["seq"] for u in updates), default=0), {}

    def holders(place, value):
        return {i for i, u in now.items() if value is not None and low(u[place]) == low(value)}

    for u in sorted(updates, key=lambda u: u["seq"]):
        action, role, who, email = (u.get(c) for c in ("action", "role", "user_id", "email"))
        status = "applied"
        if action == "approve":
            asked = waiting.get(u.get("request_id"))
            if role not in ("admin", "staff"):
                status = "invalid"
            elif asked is None:
                status = "not_found"
            elif holders(0, asked["username"]) or holders(1, asked["email"]):
                status = "conflict"
            else:
                del waiting[asked["id"]]
                now[next_id + u["seq"] - lowest] = [asked["username"], asked["email"], None, None, role]
        elif action == "profile":
            if who is None or not email:
                status = "invalid"
            elif holders(1, email) - {who}:
                status = "conflict"
            elif who not in known:
                status = "not_found"
            else:
                now[who][1:4] = [email, u.get("firstname") or None, u.get("lastname") or None]
        elif action == "role":
            if role not in ("admin", "staff", "user"):
                status = "invalid"
            elif who not in known:
                status = "not_found"
            else:
                now[who][4] = role
        else:
            status = "invalid"
        out[u["seq"]] = status
    return out, {i: tuple(u) for i, u in now.items()}, set(waiting)


def check(spark, location, scratch):
    users, requests, updates = ([r.asDict() for r in read_table(spark, location, t).collect()] for t in ("users", "user_requests", "account_updates"))
    statuses, after, waiting = replay(users, requests, updates)
    got = accounts.replay_account_updates(spark, location, AS_OF, f"{scratch}/after").collect()
    assert [r.seq for r in got] == sorted(statuses) and {r.seq: r.status for r in got} == statuses
    written = read_table(spark, f"{scratch}/after", "users").collect()
    assert len(written) == len(after) and {r.id: (r.username, r.email, r.firstname, r.lastname, r.role) for r in written} == after
    assert {r.id for r in read_table(spark, f"{scratch}/after", "user_requests").collect() if r.processed is False} == waiting
    return statuses


def test_sample_log(spark, medium, scratch):
    assert {"applied", "conflict", "not_found", "invalid"} == set(check(spark, medium, scratch).values())


def test_few_emails_that_change_hands_often(spark, scratch):
    draw = random.Random(4)
    emails = [None, "", *(f"{c}@example.org" for c in "aAbBcCd")]
    tables = {
        "users": [{"id": i, "username": draw.choice(["x", "X", None, f"u{i}"]), "email": draw.choice(emails), "role": "user"} for i in range(1, 7)],
        "user_requests": [{"id": i, "username": draw.choice(["x", "n", "N", None, f"r{i}"]), "email": draw.choice(emails), "processed": draw.choice([False, False, True, None])} for i in range(1, 15)],
        "account_updates": [
            {
                "seq": 10 + 3 * i, "action": draw.choice(["approve", "profile", "profile", "profile", "role", None, "other"]), "request_id": draw.choice([None, *range(1, 16)]),
                "user_id": draw.choice([None, *range(1, 9), 13]), "email": draw.choice(emails), "firstname": draw.choice(["", None, "Ann"]), "role": draw.choice(["admin", "staff", "user", "Staff", None]),
            }
            for i in range(70)
        ],
    }
    for table in TABLES:
        frame(spark, table, tables.get(table, [])).write.parquet(f"{scratch}/start/{table}.parquet")
    check(spark, f"{scratch}/start", scratch)


def test_no_log(spark, scratch):
    for table in TABLES:
        frame(spark, table, []).write.parquet(f"{scratch}/start/{table}.parquet")
    assert check(spark, f"{scratch}/start", scratch) == {}
