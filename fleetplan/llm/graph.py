"""Connected components of an edge table, by label propagation with pointer jumping.

Every node takes the smallest label among its neighbours and then the label
of that label, so a chain halves with each round. Each round's labels are
written to the shared checkpoint folder; no link and no component is ever
gathered in one task or on Spark's driver. Grouping pre-aggregates before it
shuffles, and skewed joins are split by Spark, so one node may touch a large
share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.llm.tables import saved


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    Rows with a null end are left out, repeated edges and loops do no harm,
    and an empty table gives an empty result.
    """
    one = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = saved(one.unionByName(one.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    labels = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("component"))
    labels = saved(_jump(labels))
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node").agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        labels = saved(_jump(moved))
        if labels.where("component < old").isEmpty():
            return labels.select("node", "component")


def merged_components(labels: DataFrame, edges: DataFrame, a: str, b: str) -> DataFrame:
    """The components ``labels`` after more ``edges``, which may name nodes that it lacks.

    Only the components that the new edges join are worked on, not the edges
    that made them.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    for end in ("a", "b"):
        ends = ends.join(labels.select(F.col("node").alias(end), F.col("component").alias("_in")), end, "left").withColumn(end, F.coalesce("_in", end)).drop("_in")
    joined = components(ends, "a", "b")
    moved = labels.join(joined.select(F.col("node").alias("component"), F.col("component").alias("_to")), "component", "left")
    moved = moved.select("node", F.coalesce("_to", "component").alias("component"))
    return saved(moved.unionByName(joined.join(labels, "node", "left_anti")))


def _jump(labels: DataFrame) -> DataFrame:
    """Replace each label by the label of the node it names."""
    up = labels.select(F.col("node").alias("component"), F.col("component").alias("up"))
    return labels.join(up, "component").withColumn("component", F.col("up")).drop("up")
