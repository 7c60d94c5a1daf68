"""The skew-safe ordering helpers equal their brute-force definitions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.functions.sequencing import first_come_first_served, index_rows, running_sum


def test_running_sum_with_chunks(spark):
    rows = [(k, s, (s * 7) % 11 - 5) for k in ("a", "b", "hot") for s in range(1, 300 if k == "hot" else 20)]
    df = spark.createDataFrame(rows, "k STRING, s BIGINT, v BIGINT")
    got = {(r.k, r.s): r.run for r in running_sum(df, ["k"], ["s"], F.col("v"), F.floor(F.col("s") / 16), "run").collect()}
    excl = {(r.k, r.s): r.run for r in running_sum(df, ["k"], ["s"], F.col("v"), F.floor(F.col("s") / 16), "run", inclusive=False).collect()}
    total = {}
    for k, s, v in sorted(rows):
        assert excl[(k, s)] == total.get(k, 0)
        total[k] = total.get(k, 0) + v
        assert got[(k, s)] == total[k]


def test_index_rows_numbers_consecutively(spark):
    df = spark.range(0, 5000, 7).repartition(9).withColumnRenamed("id", "x")
    got = sorted((r.position, r.x) for r in index_rows(df, ["x"]).collect())
    assert got == [(i, x) for i, x in enumerate(range(0, 5000, 7))]


def brute_force(rows):
    accepted = []
    out = {}
    for seq, a, b in sorted(rows):
        clash = any((a is not None and a == x) or (b is not None and b == y) for _, x, y in accepted)
        out[seq] = not clash
        if not clash:
            accepted.append((seq, a, b))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", None]), st.sampled_from(["e1", "e2", "e3", None])), min_size=1, max_size=25))
def test_first_come_first_served_equals_brute_force(spark, pairs):
    rows = [(i + 1, a, b) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "seq BIGINT, a STRING, b STRING")
    got = {r.seq: r.accepted for r in first_come_first_served(df, "seq", [F.col("a"), F.col("b")]).collect()}
    assert got == brute_force(rows)
