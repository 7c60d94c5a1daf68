"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of an edge (``a``, ``b``): the smallest id that it reaches.

    Every round gives each node the smallest label among its neighbours and then
    the label of its label, so chains shrink by half or more.  State is written
    to shared storage between rounds.
    """
    one_way = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    both = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b")))
    state = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "components")
    while True:
        around = both.join(state.select(F.col("id").alias("b"), "component"), "b").groupBy("a").agg(F.min("component").alias("near"))
        parents = state.select(F.col("id").alias("component"), F.col("component").alias("above"))
        after = materialize(
            state.join(around.withColumnRenamed("a", "id"), "id")
            .join(parents, "component")
            .select("id", F.least("component", "near", "above").alias("component"), (F.least("near", "above") < F.col("component")).alias("moved")),
            "components",
        )
        state = after.select("id", "component")
        if after.where("moved").isEmpty():
            return state
