"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.workspace import Workspace


def connected(links: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Smallest reachable id of every node in ``links`` (a, b): node, component.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so paths shorten by half at least.  Labels are stored
    after every round; no links or labels pass through the driver.
    """
    both = workspace.write(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}_both_ways")
    labels = workspace.write(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")), f"{name}_labels_0")
    number, changed = 0, True
    while changed:
        number += 1
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("component").alias("before"), F.least("component", "near").alias("low")))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = lower.join(jump, "low").select("node", "before", F.least("low", "next").alias("component"))
        stored = workspace.write(moved, f"{name}_labels_{number}")
        changed = not stored.where("component <> before").isEmpty()
        labels = stored.select("node", "component")
    return labels
