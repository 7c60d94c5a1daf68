"""Account tables: listings, token audit, registration screening, approvals, imports and edits.

Only table work is done here: validation, de-duplication, merging and listing.
``password`` is an opaque, already-hashed value that is carried along and
never reported.  Unique keys (username, email) clash case-insensitively when
the target table enforces them; registration screening compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import as_timestamp
from stockroom.functions.sequencing import first_come_first_served
from stockroom.schemas import column_names

ROLES = ("admin", "staff", "user")
APPROVAL_ROLES = ("admin", "staff")
USERNAME_PATTERN = r"^[A-Za-z0-9_-]+\z"
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def pending_requests(user_requests: DataFrame) -> DataFrame:
    """Requests still waiting for approval (``processed`` false; NULL is not pending), oldest first."""
    return (
        user_requests.where(F.col("processed") == F.lit(False))
        .select("id", "username", "email", "created_at")
        .orderBy(F.col("created_at").asc_nulls_first(), "id")
    )


def list_users(users: DataFrame) -> DataFrame:
    """All users with their stored role, newest first; never the password."""
    return users.select("id", "username", "email", "role", "created_at").orderBy(
        F.col("created_at").desc_nulls_last(), F.col("id").desc()
    )


def lookup_users(users: DataFrame, ids) -> DataFrame:
    """Profiles of the listed user ids; repeats give one row, unknown ids none."""
    from stockroom.operators.valuation import ids_frame

    wanted = ids_frame(users, ids)
    return users.join(wanted.distinct(), users["id"] == wanted["__wanted"], "left_semi").select(
        "id", "username", "email", "role", "created_at", "firstname", "lastname", "profile_picture"
    )


def reset_token_status(resets: DataFrame, as_of) -> DataFrame:
    """Each reset token as ``used``, else ``expired`` (expiry strictly before ``as_of``), else ``valid``."""
    status = (
        F.when(F.coalesce(F.col("used"), F.lit(False)), F.lit("used"))
        .when(F.col("expires_at") < as_timestamp(as_of), F.lit("expired"))
        .otherwise(F.lit("valid"))
    )
    return resets.select("id", "user_id", status.alias("status"))


def normalise_users(users: DataFrame) -> DataFrame:
    """Users with ``role`` lower-cased and trimmed (NULL stays NULL); nothing else changes."""
    return users.withColumn("role", F.lower(F.trim(F.col("role")))).select(*column_names("users"))


def _shape_checks(extra=None):
    """The shared field checks of registrations and imports, in checking order."""
    status = (
        F.when(_blank("username") | _blank("password") | _blank("email"), F.lit("missing"))
        .when(~F.col("username").rlike(USERNAME_PATTERN) | (F.length("username") > 50), F.lit("bad_username"))
        .when(~F.col("email").rlike(EMAIL_PATTERN) | (F.length("email") > 100), F.lit("bad_email"))
    )
    if extra:
        for cond, label in extra:
            status = status.when(cond, F.lit(label))
    return status


def _flag(df: DataFrame, left: str, keys: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: whether ``df[left]`` is among the distinct values of ``keys``' only column."""
    k = keys.select(F.col(keys.columns[0]).alias(f"__{name}")).where(F.col(f"__{name}").isNotNull()).distinct()
    return df.join(k.withColumn(name, F.lit(True)), F.col(left) == F.col(f"__{name}"), "left").drop(f"__{name}").fillna(
        False, [name]
    )


def screen_registrations(users: DataFrame, user_requests: DataFrame, rows: DataFrame, first_id: int, as_of):
    """Screen registrations; returns ``(outcomes, queued)`` where ``queued`` are new pending requests.

    Checks: ``missing``, ``bad_username``, ``bad_email``, then ``taken`` when the
    username equals (exactly) any user's or any request's username, the email
    equals any user's or a pending request's email, or either equals that of
    an accepted row with a smaller ``seq``.
    """
    regs = rows.where(F.col("action") == "register").withColumn("__shape", _shape_checks())
    regs = _flag(regs, "username", users.select("username"), "__u_user")
    regs = _flag(regs, "username", user_requests.select("username"), "__u_req")
    regs = _flag(regs, "email", users.select("email"), "__e_user")
    pending = user_requests.where(F.col("processed") == F.lit(False)).select("email")
    regs = _flag(regs, "email", pending, "__e_pending")
    static_taken = F.col("__u_user") | F.col("__u_req") | F.col("__e_user") | F.col("__e_pending")
    regs = regs.withColumn("__local", F.coalesce(F.col("__shape"), F.when(static_taken, F.lit("taken"))))
    candidates = first_come_first_served(regs.where(F.col("__local").isNull()), "seq", [F.col("username"), F.col("email")])
    decided = candidates.select("seq", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("taken")).alias("status"))
    outcomes = regs.where(F.col("__local").isNotNull()).select("seq", F.col("__local").alias("status")).unionByName(decided)
    accepted = regs.join(decided.where(F.col("status") == "accepted"), "seq", "left_semi")
    lowest = rows.agg(F.min("seq")).first()[0] or 0
    queued = accepted.select(
        (F.lit(int(first_id)) + F.col("seq") - F.lit(int(lowest))).cast("bigint").alias("id"),
        "username",
        "password",
        "email",
        F.lit(False).alias("processed"),
        F.lit(None).cast("timestamp_ntz").alias("processed_at"),
        as_timestamp(as_of).alias("created_at"),
    )
    return outcomes, queued


def import_users(users: DataFrame, rows: DataFrame, first_id: int, as_of):
    """Create users directly; returns ``(outcomes, created_users)``.

    Checks: ``missing``, ``bad_username``, ``bad_email``, ``bad_name`` (a name over
    100 characters), ``bad_role`` (set but not one of the three), then ``taken``
    when username or email equals, ignoring case, a user's or an accepted
    row's with a smaller ``seq``.
    """
    imports = rows.where(F.col("action") == "import")
    shape = _shape_checks(
        [
            ((F.length("firstname") > 100) | (F.length("lastname") > 100), "bad_name"),
            (F.col("role").isNotNull() & ~F.col("role").isin(*ROLES), "bad_role"),
        ]
    )
    imports = imports.withColumn("__shape", shape)
    imports = _flag(imports.withColumn("__lu", F.lower("username")), "__lu", users.select(F.lower("username")), "__u_user")
    imports = _flag(imports.withColumn("__le", F.lower("email")), "__le", users.select(F.lower("email")), "__e_user")
    static_taken = F.col("__u_user") | F.col("__e_user")
    imports = imports.withColumn("__local", F.coalesce(F.col("__shape"), F.when(static_taken, F.lit("taken"))))
    candidates = first_come_first_served(imports.where(F.col("__local").isNull()), "seq", [F.col("__lu"), F.col("__le")])
    decided = candidates.select("seq", F.when(F.col("accepted"), F.lit("created")).otherwise(F.lit("taken")).alias("status"))
    outcomes = imports.where(F.col("__local").isNotNull()).select("seq", F.col("__local").alias("status")).unionByName(decided)
    created = imports.join(decided.where(F.col("status") == "created"), "seq", "left_semi")
    lowest = rows.agg(F.min("seq")).first()[0] or 0
    new_users = created.select(
        (F.lit(int(first_id)) + F.col("seq") - F.lit(int(lowest))).cast("bigint").alias("id"),
        "username",
        "password",
        "email",
        F.when(F.col("firstname") == "", None).otherwise(F.col("firstname")).alias("firstname"),
        F.when(F.col("lastname") == "", None).otherwise(F.col("lastname")).alias("lastname"),
        F.coalesce(F.col("role"), F.lit("user")).alias("role"),
        as_timestamp(as_of).alias("created_at"),
        F.lit(None).cast("string").alias("profile_picture"),
    )
    return outcomes, new_users


def approve_requests(users: DataFrame, user_requests: DataFrame, decisions: DataFrame, first_id: int, as_of):
    """Approve pending requests into users; returns ``(outcomes, new_users, new_user_requests)``.

    Checks: ``invalid_role`` (not exactly admin or staff), ``not_found`` (unknown
    or not pending request, or one approved by an earlier ``seq``), ``conflict``
    (username or email equal, ignoring case, to a user's or to one approved
    earlier in this job).  A conflicted request stays pending.
    """
    approvals = decisions.where(F.col("action") == "approve").select("seq", "request_id", "role")
    reqs = user_requests.select(
        F.col("id").alias("__rid"), "username", "password", "email", F.col("processed").alias("__processed")
    )
    rows = approvals.join(reqs, approvals["request_id"] == reqs["__rid"], "left")
    rows = rows.withColumn("__lu", F.lower("username")).withColumn("__le", F.lower("email"))
    rows = _flag(rows, "__lu", users.select(F.lower("username")), "__u_user")
    rows = _flag(rows, "__le", users.select(F.lower("email")), "__e_user")
    pending = F.col("__rid").isNotNull() & F.coalesce(F.col("__processed") == F.lit(False), F.lit(False))
    rows = rows.withColumn(
        "__local",
        F.when(~F.coalesce(F.col("role").isin(*APPROVAL_ROLES), F.lit(False)), F.lit("invalid_role")).when(
            ~pending, F.lit("not_found")
        ),
    )
    live = rows.where(F.col("__local").isNull())
    static = F.col("__u_user") | F.col("__e_user")
    fcfs = first_come_first_served(
        live.where(~static), "seq", [F.col("request_id"), F.col("__lu"), F.col("__le")]
    ).select(
        "seq",
        F.when(F.col("accepted"), F.lit("approved"))
        .when(F.col("blocked_by") == 0, F.lit("not_found"))
        .otherwise(F.lit("conflict"))
        .alias("status"),
    )
    approved_seq = live.join(fcfs.where(F.col("status") == "approved"), "seq", "left_semi").groupBy(
        F.col("request_id").alias("__ar")
    ).agg(F.min("seq").alias("__approved_seq"))
    static_rows = live.where(static).join(approved_seq, F.col("request_id") == F.col("__ar"), "left").select(
        "seq",
        F.when(F.coalesce(F.col("__approved_seq") < F.col("seq"), F.lit(False)), F.lit("not_found"))
        .otherwise(F.lit("conflict"))
        .alias("status"),
    )
    statuses = rows.where(F.col("__local").isNotNull()).select("seq", F.col("__local").alias("status"))
    statuses = statuses.unionByName(fcfs).unionByName(static_rows)
    outcomes = approvals.join(statuses, "seq").select("seq", "request_id", "status")
    approved = rows.join(fcfs.where(F.col("status") == "approved"), "seq", "left_semi")
    lowest = decisions.agg(F.min("seq")).first()[0] or 0
    new_users = approved.select(
        (F.lit(int(first_id)) + F.col("seq") - F.lit(int(lowest))).cast("bigint").alias("id"),
        "username",
        "password",
        "email",
        F.lit(None).cast("string").alias("firstname"),
        F.lit(None).cast("string").alias("lastname"),
        "role",
        as_timestamp(as_of).alias("created_at"),
        F.lit(None).cast("string").alias("profile_picture"),
    )
    done = approved.select(F.col("request_id").alias("__done")).distinct()
    marked = user_requests.join(done, user_requests["id"] == done["__done"], "left")
    hit = F.col("__done").isNotNull()
    new_requests = marked.select(
        *[
            F.when(hit, F.lit(True)).otherwise(F.col("processed")).alias("processed")
            if c == "processed"
            else F.when(hit, as_timestamp(as_of)).otherwise(F.col("processed_at")).alias("processed_at")
            if c == "processed_at"
            else user_requests[c]
            for c in column_names("user_requests")
        ]
    )
    return outcomes, new_users, new_requests


def update_profiles(users: DataFrame, updates: DataFrame):
    """Apply profile edits; returns ``(outcomes, new_users)``.

    Checks: ``invalid`` (user id or email missing), ``email_taken`` (the email,
    ignoring case, belongs to another user before the job or to an accepted
    edit of another user with a smaller ``seq``), ``not_found``.  Per user the
    accepted edit with the largest ``seq`` sets email and names (an empty name
    becomes NULL).
    """
    edits = updates.where(F.col("action") == "profile").select("seq", "user_id", "email", "firstname", "lastname")
    holders = users.groupBy(F.lower("email").alias("__le")).agg(F.min("id").alias("__min_id"), F.max("id").alias("__max_id"))
    ids = users.select(F.col("id").alias("__uid"))
    rows = (
        edits.withColumn("__le", F.lower("email"))
        .join(holders, "__le", "left")
        .join(ids, F.col("user_id") == F.col("__uid"), "left")
    )
    invalid = F.col("user_id").isNull() | _blank("email")
    held = F.col("__min_id").isNotNull() & ~((F.col("__min_id") == F.col("user_id")) & (F.col("__max_id") == F.col("user_id")))
    rows = rows.withColumn("__local", F.when(invalid, F.lit("invalid")).when(held, F.lit("email_taken")))
    candidates = rows.where(F.col("__local").isNull() & F.col("__uid").isNotNull())
    firsts = candidates.groupBy("__le").agg(F.min("seq").alias("__first_seq"), F.min_by("user_id", "seq").alias("__first_id"))
    rows = rows.join(firsts, "__le", "left")
    other_first = F.coalesce((F.col("__first_seq") < F.col("seq")) & (F.col("__first_id") != F.col("user_id")), F.lit(False))
    status = F.coalesce(
        F.col("__local"),
        F.when(other_first, F.lit("email_taken")).when(F.col("__uid").isNull(), F.lit("not_found")).otherwise(F.lit("updated")),
    )
    rows = rows.withColumn("status", status)
    outcomes = rows.select("seq", "user_id", "status")
    winners = (
        rows.where(F.col("status") == "updated")
        .groupBy(F.col("user_id").alias("__wid"))
        .agg(F.max_by(F.struct("email", "firstname", "lastname"), "seq").alias("w"))
    )
    joined = users.join(winners, users["id"] == winners["__wid"], "left")
    hit = F.col("__wid").isNotNull()

    def blank_to_null(c):
        return F.when(F.col(c) == "", None).otherwise(F.col(c))

    cols = []
    for c in column_names("users"):
        if c == "email":
            cols.append(F.when(hit, F.col("w.email")).otherwise(users["email"]).alias(c))
        elif c in ("firstname", "lastname"):
            cols.append(F.when(hit, blank_to_null(f"w.{c}")).otherwise(users[c]).alias(c))
        else:
            cols.append(users[c])
    return outcomes, joined.select(*cols)


def update_roles(users: DataFrame, updates: DataFrame):
    """Set roles from role-change rows; returns ``(outcomes, new_users)``.

    ``invalid_role`` unless the role is exactly one of the three, then
    ``not_found`` for an unknown user; per user the last accepted row wins.
    """
    changes = updates.where(F.col("action") == "role").select("seq", "user_id", "role")
    ids = users.select(F.col("id").alias("__uid"))
    rows = changes.join(ids, F.col("user_id") == F.col("__uid"), "left")
    status = (
        F.when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), F.lit("invalid_role"))
        .when(F.col("__uid").isNull(), F.lit("not_found"))
        .otherwise(F.lit("updated"))
    )
    rows = rows.withColumn("status", status)
    winners = rows.where(F.col("status") == "updated").groupBy(F.col("user_id").alias("__wid")).agg(
        F.max_by("role", "seq").alias("__role")
    )
    joined = users.join(winners, users["id"] == winners["__wid"], "left")
    new_users = joined.select(
        *[
            F.when(F.col("__wid").isNotNull(), F.col("__role")).otherwise(users["role"]).alias("role") if c == "role" else users[c]
            for c in column_names("users")
        ]
    )
    return rows.select("seq", "user_id", "status"), new_users
