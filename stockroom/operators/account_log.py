"""Approvals, profile edits and role changes applied together, in the order of the log.

Whether a row applies depends on who holds its username and email at that moment, so on which
earlier rows applied.  All rows are decided at once under a guess, and again under the outcome,
until nothing changes.  Each pass settles at least the first row that was still wrong, so the
result is that of working through the log row by row; real logs settle in a few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import as_timestamp
from stockroom.operators.accounts import APPROVAL_ROLES, ROLES
from stockroom.schemas import column_names
from stockroom.session import new_work_dir
from stockroom.sources.writers import write_table

ALWAYS = -(2**63)


def _known(users: DataFrame, column: str, name: str) -> DataFrame:
    return users.where(F.col(column).isNotNull()).select(F.lower(column).alias(name) if column != "id" else F.col("id").alias(name)).distinct()


def _checked_rows(users: DataFrame, requests: DataFrame, updates: DataFrame, first_id: int) -> DataFrame:
    """Every log row with the keys it claims, and a ``verdict`` where the row alone or the tables as given decide it.

    ``holder`` is the user that would hold the email: the edited one, or the one that an approval would create.
    """
    lowest = updates.agg(F.min("seq")).first()[0] or 0
    waiting = requests.select(F.col("id").alias("request_id"), F.lower("username").alias("name"), F.lower("email").alias("asked"), (F.coalesce("processed", F.lit(True)) == F.lit(False)).alias("open"))
    rows = (
        updates.select("seq", "action", "request_id", "user_id", "email", "role")
        .join(waiting, "request_id", "left")
        .join(_known(users, "id", "user_id").withColumn("exists", F.lit(True)), "user_id", "left")
        .join(_known(users, "username", "name").withColumn("name_held", F.lit(True)), "name", "left")
    )
    approve, profile, role = (F.col("action") == a for a in ("approve", "profile", "role"))

    def outside(allowed):
        return ~F.coalesce(F.col("role").isin(*allowed), F.lit(False))

    verdict = (
        F.when(approve & outside(APPROVAL_ROLES), "invalid")
        .when(approve & ~F.coalesce("open", F.lit(False)), "not_found")
        .when(approve & F.col("name_held"), "conflict")
        .when(profile & (F.col("user_id").isNull() | (F.coalesce("email", F.lit("")) == "")), "invalid")
        .when(role & outside(ROLES), "invalid")
        .when(role & F.col("exists").isNull(), "not_found")
        .when(role, "applied")
        .when(~F.coalesce(approve | profile, F.lit(False)), "invalid")
    )
    return rows.select(
        "seq",
        "action",
        "request_id",
        "name",
        F.when(approve, F.col("asked")).otherwise(F.lower("email")).alias("email"),
        F.when(approve, F.col("seq") - lowest + first_id).otherwise(F.col("user_id")).alias("holder"),
        F.coalesce("exists", F.lit(False)).alias("exists"),
        verdict.alias("verdict"),
    )


def _decide(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Each row's status if exactly the rows with ``applied`` took effect; ``held`` lists who held which email at first."""
    done = rows.where("applied")
    edits = done.where("action = 'profile'").select("email", "holder", "seq")
    until = F.lead("seq").over(Window.partitionBy("holder").orderBy("seq"))
    first_edit = edits.groupBy("holder").agg(F.min("seq").alias("until"))
    spans = (
        edits.withColumn("until", until)
        .unionByName(done.where("action = 'approve'").select("email", "holder", "seq", F.lit(None).cast("bigint").alias("until")))
        .unionByName(held.withColumn("seq", F.lit(ALWAYS)).join(first_edit, "holder", "left"))
        .where("email is not null")
    )
    steps = spans.select("email", "holder", "seq", F.lit(1).alias("step")).unionByName(spans.where("until is not null").select("email", "holder", F.col("until").alias("seq"), F.lit(-1).alias("step")))
    asked = rows.where("email is not null").select("email", "holder", "seq", F.lit(0).alias("step"))
    # a row sees what was held before it, so it sorts before its own effects
    order = [F.col("seq"), F.col("step") != 0]
    holders = F.sum("step").over(Window.partitionBy("email").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    own = F.sum("step").over(Window.partitionBy("email", "holder").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    taken = steps.unionByName(asked).select("seq", "step", (holders - own > 0).alias("email_held")).where("step = 0").drop("step")

    def earlier(key: str):
        first = F.min(F.when(F.col("applied"), F.col("seq"))).over(Window.partitionBy(key))
        return F.coalesce(F.col(key).isNotNull() & (first < F.col("seq")), F.lit(False))

    approvals = rows.where("action = 'approve'").select("seq", earlier("request_id").alias("used"), earlier("name").alias("name_taken"))
    conflict = F.coalesce("email_held", F.lit(False)) | F.coalesce("name_taken", F.lit(False))
    status = F.when(F.col("used"), "not_found").when(conflict, "conflict").when((F.col("action") == "profile") & ~F.col("exists"), "not_found").otherwise("applied")
    decided = rows.join(taken, "seq", "left").join(approvals, "seq", "left").withColumn("status", status)
    now = F.col("status") == "applied"
    return decided.select(*[c for c in rows.columns if c not in ("applied", "status", "moved")], "status", now.alias("applied"), (now != F.col("applied")).alias("moved"))


def replay_updates(users: DataFrame, requests: DataFrame, updates: DataFrame, first_id: int) -> DataFrame:
    """The outcome of every log row: ``seq, action, status, holder`` (the user concerned, new ones included).

    The first failing check gives the status.  An approval is ``invalid`` (role neither admin nor staff), ``not_found`` (no such
    request, or not waiting any more) or a ``conflict`` (username or email in use).  A profile edit is ``invalid`` (no user or
    email), a ``conflict`` (another user has the email) or ``not_found``.  A role change is ``invalid`` (unknown role) or ``not_found``.  Any other
    action is ``invalid``, and all else is ``applied``.  An email that its user gave up is free for later rows.  Case is ignored.
    """
    work = new_work_dir(users.sparkSession, "account-updates")
    rows = write_table(_checked_rows(users, requests, updates, first_id), f"{work}/checked")
    live = rows.where("verdict is null").drop("verdict").withColumn("applied", F.col("exists") | (F.col("action") == "approve"))
    held = users.select(F.lower("email").alias("email"), F.col("id").alias("holder")).distinct().join(live.select("email").distinct(), "email", "left_semi")
    held = write_table(held, f"{work}/held")
    number, moved = 0, True
    while moved:
        live = write_table(_decide(live, held), f"{work}/pass-{number}")
        number, moved = number + 1, not live.where("moved").isEmpty()
    settled = rows.where("verdict is not null").withColumnRenamed("verdict", "status")
    columns = ["seq", "action", "status", "holder"]
    return settled.select(columns).unionByName(live.select(columns))


def updated_tables(users: DataFrame, requests: DataFrame, updates: DataFrame, outcomes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """``users`` and ``requests`` after the applied rows: last edit and last role of each user, approved requests as new users."""
    applied = outcomes.where("status = 'applied'").select("seq", "holder").join(updates, "seq")

    def last(action: str, value, name: str) -> DataFrame:
        return applied.where(F.col("action") == action).groupBy(F.col("holder").alias("id")).agg(F.max_by(value, "seq").alias(name))

    names = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("firstname", "lastname")]
    changed = users.join(last("profile", F.struct("email", *names), "edit"), "id", "left").join(last("role", F.col("role"), "new_role"), "id", "left")
    edited = {c: F.when(F.col("edit").isNotNull(), F.col(f"edit.{c}")).otherwise(F.col(c)) for c in ("email", "firstname", "lastname")}
    # fields of the edit are read before any column is replaced
    changed = changed.withColumns({**edited, "role": F.coalesce("new_role", "role")}).select(column_names("users"))
    approved = applied.where("action = 'approve'").select(F.col("holder").alias("new_id"), F.col("request_id").alias("id"), F.col("role").alias("new_role"))
    now = as_timestamp(as_of)
    created = requests.join(approved, "id").select(F.col("new_id").alias("id"), "username", "password", "email", F.col("new_role").alias("role"), now.alias("created_at"))
    marked = requests.join(approved, "id", "left").withColumns(
        {"processed": F.col("new_id").isNotNull() | F.col("processed"), "processed_at": F.when(F.col("new_id").isNotNull(), now).otherwise(F.col("processed_at"))}
    )
    return changed.unionByName(created, allowMissingColumns=True), marked.select(column_names("user_requests"))
