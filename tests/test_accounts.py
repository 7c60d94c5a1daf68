"""Account screening, approvals, imports and edits against sequential models of the same rules.

All names, e-mail addresses and password hashes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockroom.operators import accounts
from tests.helpers import frame

AS_OF = dt.datetime(2024, 1, 30)
USERNAME = re.compile(r"[A-Za-z0-9_-]+")
EMAIL = re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+", re.UNICODE)


def user(id, username, email, role="user"):
    return {"id": id, "username": username, "password": "hash", "email": email, "role": role, "created_at": AS_OF}


def queued(id, username, email, processed):
    return {"id": id, "username": username, "password": "hash", "email": email, "processed": processed, "created_at": AS_OF}


def shape(r):
    if any(r.get(c) in (None, "") for c in ("username", "password", "email")):
        return "missing"
    if not USERNAME.fullmatch(r["username"]) or len(r["username"]) > 50:
        return "bad_username"
    if not EMAIL.fullmatch(r["email"]) or len(r["email"]) > 100:
        return "bad_email"
    return None


def sequential_screen(users, queue, rows):
    names = {u["username"] for u in users} | {q["username"] for q in queue}
    emails = {u["email"] for u in users} | {q["email"] for q in queue if q["processed"] is False}
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        s = shape(r)
        if s is None:
            if r["username"] in names or r["email"] in emails:
                s = "taken"
            else:
                s = "accepted"
                names.add(r["username"])
                emails.add(r["email"])
        out[r["seq"]] = s
    return out


def sequential_import(users, rows):
    names = {u["username"].lower() for u in users}
    emails = {u["email"].lower() for u in users}
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        s = shape(r)
        if s is None and any(r.get(c) is not None and len(r[c]) > 100 for c in ("firstname", "lastname")):
            s = "bad_name"
        if s is None and r.get("role") is not None and r["role"] not in ("admin", "staff", "user"):
            s = "bad_role"
        if s is None:
            if r["username"].lower() in names or r["email"].lower() in emails:
                s = "taken"
            else:
                s = "created"
                names.add(r["username"].lower())
                emails.add(r["email"].lower())
        out[r["seq"]] = s
    return out


def reg(seq, username, email, action="register", **kw):
    return {"seq": seq, "batch_id": 1, "action": action, "username": username, "password": "hash", "email": email, **kw}


USERS = [user(1, "alice", "alice@example.com"), user(2, "Bob", "bob@example.com")]
QUEUE = [queued(1, "carol", "carol@example.com", True), queued(2, "dave", "dave@example.com", False), queued(3, "erin", "erin@example.com", None)]
names = st.sampled_from(["alice", "ALICE", "carol", "dave", "erin", "frank", "frank", "gina", "bad name", "x" * 51, "", None])
emails = st.sampled_from(["alice@example.com", "carol@example.com", "dave@example.com", "erin@example.com", "f@x.io", "F@X.IO", "g@x.io", "no-at", "a@b@c.d", None])


def test_processed_request_blocks_its_name_but_not_its_email(spark):
    rows = [reg(1, "carol", "new@example.com"), reg(2, "newbie", "carol@example.com")]
    outcomes, queued_rows = accounts.screen_registrations(
        frame(spark, "users", USERS), frame(spark, "user_requests", QUEUE), frame(spark, "account_requests", rows), 10, AS_OF
    )
    assert {r.seq: r.status for r in outcomes.collect()} == {1: "taken", 2: "accepted"}
    (q,) = queued_rows.collect()
    assert (q.username, q.processed, q.processed_at, q.created_at) == ("newbie", False, None, AS_OF)


def test_email_pattern_is_anchored_at_the_very_end(spark):
    rows = [reg(1, "u1", "a@b.co\n"), reg(2, "u2", "a@b.co"), reg(3, "u3", "a b@c.de")]
    outcomes, _ = accounts.screen_registrations(
        frame(spark, "users", USERS), frame(spark, "user_requests", QUEUE), frame(spark, "account_requests", rows), 10, AS_OF
    )
    assert {r.seq: r.status for r in outcomes.collect()} == {1: "bad_email", 2: "accepted", 3: "bad_email"}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(names, emails), min_size=1, max_size=20))
def test_screening_equals_sequential_model(spark, pairs):
    rows = [reg(i + 1, u, e) for i, (u, e) in enumerate(pairs)]
    outcomes, _ = accounts.screen_registrations(
        frame(spark, "users", USERS), frame(spark, "user_requests", QUEUE), frame(spark, "account_requests", rows), 10, AS_OF
    )
    assert {r.seq: r.status for r in outcomes.collect()} == sequential_screen(USERS, QUEUE, rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(names, emails, st.sampled_from([None, "admin", "staff", "user", "manager", "ADMIN"])), min_size=1, max_size=20))
def test_imports_equal_sequential_model(spark, triples):
    rows = [reg(i + 1, u, e, action="import", role=r) for i, (u, e, r) in enumerate(triples)]
    outcomes, created = accounts.import_users(frame(spark, "users", USERS), frame(spark, "account_requests", rows), 10, AS_OF)
    want = sequential_import(USERS, rows)
    assert {r.seq: r.status for r in outcomes.collect()} == want
    assert created.count() == sum(1 for s in want.values() if s == "created")


def test_import_defaults_role_and_blanks_names(spark):
    rows = [reg(1, "nina", "nina@example.com", action="import", firstname="", lastname="Nyx", role=None)]
    _, created = accounts.import_users(frame(spark, "users", USERS), frame(spark, "account_requests", rows), 10, AS_OF)
    (u,) = created.collect()
    assert (u.role, u.firstname, u.lastname, u.id) == ("user", None, "Nyx", 10)


def approval(seq, request_id, role):
    return {"seq": seq, "action": "approve", "request_id": request_id, "role": role, "issued_at": AS_OF}


def test_approvals(spark):
    queue = QUEUE + [queued(4, "DAVE", "dave2@example.com", False), queued(5, "alice", "zed@example.com", False)]
    decisions = [
        approval(1, 2, "staff"),
        approval(2, 2, "admin"),
        approval(3, 4, "staff"),
        approval(4, 1, "staff"),
        approval(5, 3, "staff"),
        approval(6, 99, "admin"),
        approval(7, 2, "user"),
        approval(8, 5, "admin"),
    ]
    outcomes, new_users, new_queue = accounts.approve_requests(
        frame(spark, "users", USERS), frame(spark, "user_requests", queue), frame(spark, "account_updates", decisions), 3, AS_OF
    )
    assert {r.seq: r.status for r in outcomes.collect()} == {
        1: "approved",
        2: "not_found",
        3: "conflict",
        4: "not_found",
        5: "not_found",
        6: "not_found",
        7: "invalid_role",
        8: "conflict",
    }
    assert [(u.username, u.role, u.id) for u in new_users.collect()] == [("dave", "staff", 3)]
    processed = {r.id: (r.processed, r.processed_at) for r in new_queue.collect()}
    assert processed[2] == (True, AS_OF) and processed[4] == (False, None) and processed[3][0] is None


def edit(seq, user_id, email, firstname="F", lastname="L"):
    return {"seq": seq, "action": "profile", "user_id": user_id, "email": email, "firstname": firstname, "lastname": lastname, "issued_at": AS_OF}


def test_profile_edits(spark):
    edits = [
        edit(1, 1, "BOB@example.com"),
        edit(2, 1, "new@example.com", firstname="", lastname="  "),
        edit(3, 2, "NEW@example.com"),
        edit(4, 9, "lost@example.com"),
        edit(5, None, "x@example.com"),
        edit(6, 2, "bob@example.com"),
        edit(7, 9, "new@example.com"),
    ]
    outcomes, new_users = accounts.update_profiles(frame(spark, "users", USERS), frame(spark, "account_updates", edits))
    assert {r.seq: r.status for r in outcomes.collect()} == {
        1: "email_taken",
        2: "updated",
        3: "email_taken",
        4: "not_found",
        5: "invalid",
        6: "updated",
        7: "email_taken",
    }
    users = {u.id: (u.email, u.firstname, u.lastname) for u in new_users.collect()}
    assert users[1] == ("new@example.com", None, "  ")
    assert users[2] == ("bob@example.com", "F", "L")


def test_roles_and_tokens(spark):
    changes = [
        {"seq": 1, "action": "role", "user_id": 1, "role": "Staff"},
        {"seq": 2, "action": "role", "user_id": 1, "role": "staff"},
        {"seq": 3, "action": "role", "user_id": 1, "role": "admin"},
        {"seq": 4, "action": "role", "user_id": 7, "role": "admin"},
    ]
    outcomes, new_users = accounts.update_roles(frame(spark, "users", USERS), frame(spark, "account_updates", changes))
    assert {r.seq: r.status for r in outcomes.collect()} == {1: "invalid_role", 2: "updated", 3: "updated", 4: "not_found"}
    assert {u.id: u.role for u in new_users.collect()} == {1: "admin", 2: "user"}
    resets = frame(
        spark,
        "password_resets",
        [
            {"id": 1, "user_id": 1, "token_hash": "0" * 64, "expires_at": AS_OF - dt.timedelta(hours=1), "used": True},
            {"id": 2, "user_id": 1, "token_hash": "1" * 64, "expires_at": AS_OF, "used": None},
            {"id": 3, "user_id": 5, "token_hash": "2" * 64, "expires_at": AS_OF - dt.timedelta(seconds=1), "used": False},
        ],
    )
    assert {r.id: r.status for r in accounts.reset_token_status(resets, AS_OF).collect()} == {1: "used", 2: "valid", 3: "expired"}
