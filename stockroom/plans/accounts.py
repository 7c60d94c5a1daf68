"""Account jobs: listings, token audit and the account-changing jobs.

Changing jobs write their outcomes and new tables under ``output`` (a new
folder under ``spark.checkpoint.dir`` when not given) and return the outcomes.
A snapshot makes ``output`` a location that the next job or report can run on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import account_log, accounts
from stockroom.operators.posting import next_id
from stockroom.session import new_work_dir
from stockroom.sources.tables import read_table, write_snapshot
from stockroom.sources.writers import write_table

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def _out(spark: SparkSession, output: str | None, label: str) -> str:
    return output.rstrip("/") if output else new_work_dir(spark, label)


def pending_requests(spark: SparkSession, location: str) -> DataFrame:
    return accounts.pending_requests(read_table(spark, location, "user_requests"))


def list_users(spark: SparkSession, location: str) -> DataFrame:
    return accounts.list_users(read_table(spark, location, "users"))


def lookup_users(spark: SparkSession, location: str, ids=None) -> DataFrame:
    """Profiles of ``ids``; by default of every user that a password-reset token names."""
    users = read_table(spark, location, "users")
    if ids is None:
        ids = read_table(spark, location, "password_resets").select("user_id")
    return accounts.lookup_users(users, ids).orderBy("id")


def reset_token_status(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return accounts.reset_token_status(read_table(spark, location, "password_resets"), as_of)


def screen_registrations(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Screen registrations; appends the accepted ones to ``user_requests`` as pending."""
    out = _out(spark, output, "screen-registrations")
    users = read_table(spark, location, "users")
    queue = read_table(spark, location, "user_requests")
    outcomes, queued = accounts.screen_registrations(
        users, queue, read_table(spark, location, "account_requests"), next_id(queue), as_of
    )
    outcomes = write_table(outcomes, f"{out}/outcomes")
    write_table(queue.unionByName(queued), f"{out}/user_requests")
    write_snapshot(spark, location, out, changed=["user_requests"])
    return outcomes.orderBy("seq")


def approve_requests(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Approve pending requests; writes the new users and the requests marked processed."""
    out = _out(spark, output, "approve-requests")
    users = read_table(spark, location, "users")
    queue = read_table(spark, location, "user_requests")
    outcomes, new_users, new_queue = accounts.approve_requests(
        users, queue, read_table(spark, location, "account_updates"), next_id(users), as_of
    )
    outcomes = write_table(outcomes, f"{out}/outcomes")
    write_table(users.unionByName(new_users), f"{out}/users")
    write_table(new_queue, f"{out}/user_requests")
    write_snapshot(spark, location, out, changed=["users", "user_requests"])
    return outcomes.orderBy("seq")


def import_users(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Create users directly from import rows; writes the users table with the created users."""
    out = _out(spark, output, "import-users")
    users = read_table(spark, location, "users")
    outcomes, created = accounts.import_users(users, read_table(spark, location, "account_requests"), next_id(users), as_of)
    outcomes = write_table(outcomes, f"{out}/outcomes")
    write_table(users.unionByName(created), f"{out}/users")
    write_snapshot(spark, location, out, changed=["users"])
    return outcomes.orderBy("seq")


def update_profiles(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Apply profile edits; writes users with the winning edits merged in."""
    out = _out(spark, output, "update-profiles")
    outcomes, new_users = accounts.update_profiles(
        read_table(spark, location, "users"), read_table(spark, location, "account_updates")
    )
    outcomes = write_table(outcomes, f"{out}/outcomes")
    write_table(new_users, f"{out}/users")
    write_snapshot(spark, location, out, changed=["users"])
    return outcomes.orderBy("seq")


def update_roles(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Apply role changes; writes users with the merged roles."""
    out = _out(spark, output, "update-roles")
    outcomes, new_users = accounts.update_roles(
        read_table(spark, location, "users"), read_table(spark, location, "account_updates")
    )
    outcomes = write_table(outcomes, f"{out}/outcomes")
    write_table(new_users, f"{out}/users")
    write_snapshot(spark, location, out, changed=["users"])
    return outcomes.orderBy("seq")


def replay_account_updates(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Apply approvals, profile edits and role changes in the order of the log; writes users and requests as they are afterwards."""
    out = _out(spark, output, "replay-account-updates")
    users, queue, updates = (read_table(spark, location, t) for t in ("users", "user_requests", "account_updates"))
    outcomes = write_table(account_log.replay_updates(users, queue, updates, next_id(users)), f"{out}/outcomes")
    new_users, new_queue = account_log.updated_tables(users, queue, updates, outcomes, as_of)
    write_table(new_users, f"{out}/users")
    write_table(new_queue, f"{out}/user_requests")
    write_snapshot(spark, location, out, changed=["users", "user_requests"])
    return outcomes.select("seq", "action", "status").orderBy("seq")


def ingest_accounts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Read the three account tables with declared schemas, normalise roles and write them.

    Returns the written users table.
    """
    out = _out(spark, output, "ingest-accounts")
    users = write_table(accounts.normalise_users(read_table(spark, location, "users")), f"{out}/users")
    write_table(read_table(spark, location, "user_requests"), f"{out}/user_requests")
    write_table(read_table(spark, location, "password_resets"), f"{out}/password_resets")
    write_snapshot(spark, location, out, changed=["users", "user_requests", "password_resets"])
    return users.orderBy(F.col("id"))
