"""Connected components of a large graph, by repeated contraction.

In every round each node points to its smallest neighbour, pointers are
followed to their roots, and links are rewritten between roots; at least half
of the nodes that still have links disappear.  No task ever holds a component.
Rounds write their small tables to the shared folder, so a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for the nodes of ``links``.

    ``links`` has integer columns ``a`` and ``b`` in either order; repeated
    links and loops do no harm.  Nodes without a link to another are left out.
    """
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    roots: DataFrame | None = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = materialize(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other"))
            .select("node", F.least("node", "other").alias("root")), "parents"
        )
        parents = _follow(parents)
        after = parents.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        before = parents.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        contracted = links.join(after, "a").join(before, "b").filter("new_a <> new_b")
        links = materialize(
            contracted.select(F.greatest("new_a", "new_b").alias("a"), F.least("new_a", "new_b").alias("b")).distinct(),
            "links",
        )
        if roots is None:
            roots = parents
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = materialize(
                roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots"
            )
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return roots.withColumnRenamed("root", "component")


def _follow(parents: DataFrame) -> DataFrame:
    """Replace every node's parent by the root above it, doubling the distance each time."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = materialize(
            parents.join(above, "root").select("node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")),
            "parents",
        )
        parents = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return parents
