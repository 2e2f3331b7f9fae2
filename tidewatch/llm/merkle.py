"""A Merkle manifest of a dataset: one root digest, and a proof for every record.

Records form one binary hash tree per group (a language, say), and the groups'
roots form a tree above them.  Only every ``STORED_EVERY``-th level of a tree is
written.  A proof needs the digests between, so every aligned subtree is hashed
again from its stored nodes, hands each of them the siblings on its way up and is
forgotten.  Tasks hold one subtree of 256 nodes at a time, however large a group is.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.session import materialize, ship_package

STORED_EVERY = 8


def record_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a record: ``-`` for a null, else the value's bytes behind their count and a colon."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(digests: list[str]) -> list[str]:
    """The level above: a digest per two neighbours, the last one alone if their number is odd."""
    return [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


@F.pandas_udf(T.StringType())
def _top(digests: pd.Series, levels: pd.Series) -> pd.Series:
    """The digest ``levels`` levels above the nodes of a subtree."""

    def climb(nodes: list[str], height: int) -> str:
        for _ in range(height):
            nodes = _parents(nodes)
        return nodes[0]

    return pd.Series([climb(list(nodes), height) for nodes, height in zip(digests, levels)], dtype=object)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _siblings(digests: pd.Series, levels: pd.Series) -> pd.Series:
    """Per node of a subtree and level from below: the digest left and the one right of its ancestor, empty if none."""

    def collect(nodes: list[str], height: int) -> list[list[str]]:
        found: list[list[str]] = [[] for _ in nodes]
        for level in range(height):
            for i, path in enumerate(found):
                place = i >> level
                path += [nodes[place - 1], ""] if place % 2 else ["", nodes[place + 1] if place + 1 < len(nodes) else ""]
            nodes = _parents(nodes)
        return found

    return pd.Series([collect(list(nodes), height) for nodes, height in zip(digests, levels)], dtype=object)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the leaf's place in its ``tree``, and ``height``, the levels above the tree's leaves.

    Rows are sorted in ranges, and only the ranges' counts per tree are added up,
    so no task holds a whole tree.
    """
    in_order = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(in_order.withColumn("_row", F.monotonically_increasing_id()), "merkle-leaves")
    rows = rows.withColumn("_range", F.shiftright("_row", 33))
    ranges = rows.groupBy("tree", "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size = F.sum("_n").over(tree)
    # The binary digits of the last leaf's place are the levels above it.
    height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    ranges = ranges.select("tree", "_range", (before - F.col("_first")).alias("_shift"), height.cast("int").alias("height"))
    return rows.join(ranges, ["tree", "_range"]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_range", "_row", "_shift")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Write the nodes of one stored level, those of an aligned subtree together.

    ``height`` is the number of levels above the nodes, ``levels`` how many of
    them belong to the subtree.
    """
    kept = [c for c in nodes.columns if c not in ("tree", "height")]
    grouped = nodes.groupBy("tree", "height", F.shiftright("pos", STORED_EVERY).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", *[c for c in kept if c != "pos"]))).alias("nodes")  # at most 2^STORED_EVERY
    )
    return materialize(grouped.withColumn("levels", F.least(F.lit(STORED_EVERY), "height")), "merkle-level")


def _stored_levels(leaves: DataFrame, order: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of every tree from below, and the trees' roots (``tree``, ``digest``)."""
    levels, roots = [_subtrees(_numbered(leaves, order))], None
    while True:
        above = levels[-1].select(
            "tree", (F.col("height") - F.col("levels")).alias("height"), F.col("block").alias("pos"),
            _top(F.col("nodes.digest"), F.col("levels")).alias("digest"),
        )
        above = materialize(above, "merkle-nodes")
        done = above.filter("height = 0").select("tree", "digest")
        roots = done if roots is None else roots.unionByName(done)
        above = above.filter("height > 0")
        if above.isEmpty():
            return levels, roots
        levels.append(_subtrees(above))


def _with_proofs(levels: list[DataFrame], roots: DataFrame, carried: list[str]) -> DataFrame:
    """Every leaf with its ``siblings`` up to the top.

    ``roots`` has each ``tree`` with the siblings above its root and the columns
    ``carried`` down to its leaves.
    """
    tops = roots.select("tree", F.lit(0).cast("bigint").alias("block"), "siblings", *carried)
    above = None
    for level in reversed(levels):
        # Trees whose root this level reaches begin here; the others go on from the level above.
        reached = level.filter(F.col("height") == F.col("levels")).join(tops, ["tree", "block"])
        placed = reached
        if above is not None:
            going = level.filter(F.col("height") > F.col("levels"))
            placed = reached.unionByName(going.join(above.withColumnRenamed("pos", "block"), ["tree", "block"]))
        own = placed.withColumn("_own", _siblings(F.col("nodes.digest"), F.col("levels")))
        pairs = own.select("tree", "siblings", *carried, F.explode(F.arrays_zip("nodes", F.col("_own").alias("own"))).alias("_node"))
        above = pairs.select(
            "tree", "_node.nodes.*", F.concat("_node.own", "siblings").alias("siblings"), *carried
        )
        if level is not levels[0]:
            above = above.drop("digest")
    return above


def prove_records(records: DataFrame, group_col: str = "lang", order_col: str = "doc_id", digest_col: str = "leaf",
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Build the manifest of all records and return a proof for each.

    ``digest_col`` holds the records' digests (see ``record_digest``).  A group's
    records are its leaves by rising ``order_col``, equal ones by digest, so a
    repeated record has a leaf of its own; groups follow each other bytewise, null
    first.  Returns the order and digest columns, those named in ``carry``,
    ``subroot`` (the group's root), ``root`` and ``siblings``: per level from below
    the digest to the left and the one to the right, empty where there is none.
    An empty table gives no rows.
    """
    ship_package(records.sparkSession)
    # A mark before the names keeps null apart from any text, and first in order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    record = F.struct(*[F.col(c) for c in carry], F.col(order_col).alias("_order"))
    leaves = records.select(tree.alias("tree"), F.col(order_col).alias("_key"), F.col(digest_col).alias("digest"), record.alias("_record"))
    groups, subroots = _stored_levels(leaves, ["_key", "digest"])
    top = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    over_groups, root = _stored_levels(top, ["group"])
    start = root.select("tree", F.array().cast("array<string>").alias("siblings"), F.col("digest").alias("root"))
    proved = _with_proofs(over_groups, start, ["root"])
    proved = materialize(proved.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "siblings", "root"), "merkle-groups")
    found = _with_proofs(groups, proved, ["subroot", "root"])
    return found.select(
        F.col("_record._order").alias(order_col), F.col("digest").alias(digest_col), *[F.col("_record")[c].alias(c) for c in carry],
        "subroot", "root", "siblings",
    )


def folded_root(digest: Column, siblings: Column) -> Column:
    """The root that a record's digest leads to with the siblings of its proof.

    It equals the manifest's root only for the record that the proof was made for.
    """
    levels = F.sequence(F.lit(0), (F.size(siblings) / 2).cast("int"))  # one more than there are
    return F.aggregate(
        levels, digest,
        lambda below, i: F.when(i * 2 < F.size(siblings), F.sha2(F.concat(
            F.get(siblings, i * 2), below, F.get(siblings, i * 2 + 1)), 256)).otherwise(below),
    )


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of a proof's digests from the record to the root."""
    return F.sha2(F.array_join(siblings, ""), 256)


def verify_records(proved: DataFrame, received_col: str) -> DataFrame:
    """Check the digests of received records against their proofs (see ``prove_records``).

    Replaces ``siblings`` and ``received_col`` by ``proof_sha256``, ``folded_root``
    and ``verified``, which is false for a record that differs from the manifest's.
    """
    checked = proved.withColumns({
        "proof_sha256": proof_digest(F.col("siblings")), "folded_root": folded_root(F.col(received_col), F.col("siblings"))
    })
    return checked.withColumn("verified", F.col("folded_root") == F.col("root")).drop("siblings", received_col)
