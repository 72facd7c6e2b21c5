"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that has a link; `component` is the smallest node reachable.

    Every node keeps a parent no larger than itself. In each round a node's parent is lowered to the
    smallest grandparent among its neighbours, the same offer is made to the parent it had, and chains of
    parents are halved. The rounds end when no parent changes, which is when each component hangs flat
    under its smallest node; a chain of n nodes needs about log n rounds. Links with a null end and links
    of a node to itself are ignored. Links and parents are checkpointed, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b")
    both = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    parents = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent")).checkpoint()
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        state = parents.join(above, "parent")
        offers = both.join(state.select(F.col("node").alias("b"), "grand"), "b").groupBy("a").agg(F.min("grand").alias("offer"))
        state = state.join(offers.withColumnRenamed("a", "node"), "node")
        passed_on = state.groupBy(F.col("parent").alias("node")).agg(F.min("offer").alias("passed"))
        lowered = (
            state.join(passed_on, "node", "left")
            .select("node", F.least("grand", "offer", "passed").alias("parent"), (F.least("grand", "offer", "passed") < F.col("parent")).alias("moved"))
            .checkpoint()
        )
        parents = lowered.select("node", "parent")
        if lowered.where("moved").isEmpty():
            return parents.withColumnRenamed("parent", "component")
