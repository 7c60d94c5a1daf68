"""Types suggested from names: accuracy on given types, and the laws that suggestions keep."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockroom.operators.type_suggestions import suggest_types
from stockroom.plans import reports
from stockroom.sources.tables import read_table
from tests.helpers import frame, product


def test_suggestions_match_most_given_types(spark, medium):
    canonical = {r.type.lower().rstrip(" "): r.type for r in read_table(spark, medium, "products").select("type").distinct().orderBy(F.desc("type")).collect()}
    rows = reports.suggest_missing_types(spark, medium).collect()
    named = read_table(spark, medium, "product_requests").where("name <> ''").count()
    assert len(rows) == named and all(r.suggested_type in canonical.values() and 0 <= r.score <= 1 for r in rows)
    known = [(canonical[r.given_type.lower().rstrip(" ")], r.suggested_type) for r in rows if r.given_type and r.given_type.lower().rstrip(" ") in canonical]
    assert sum(a == b for a, b in known) > 0.8 * len(known) > 0


def test_suggestions_depend_on_names_alone(spark):
    names = ["red paint", "blue paint", "paint brush", "steel nail", "long nail"]
    catalog = frame(spark, "products", [product(i, name=n, type="Paint" if "paint" in n else "Nails ") for i, n in enumerate(names)])
    asked = ["green PAINT 7", "nail", "unheard of", "7", "green PAINT 7", "", None]
    requests = frame(spark, "product_requests", [{"seq": i, "name": n, "type": "Nails" if i else None} for i, n in enumerate(asked)])
    found = {r.seq: (r.suggested_type, round(r.score, 6)) for r in suggest_types(catalog, requests).collect()}
    assert [found[i][0] for i in range(5)] == ["Paint", "Nails ", "Paint", "Paint", "Paint"] and found[0] == found[4] and len(found) == 5
    assert found[3][1] == 0.6
