"""The manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def whole_tree(nodes):
    """The root, and per leaf the digests left and right of its ancestors."""
    paths, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            place = i >> level
            path += [nodes[place - 1], ""] if place % 2 else ["", *nodes[place + 1 : place + 2]] if place + 1 < len(nodes) else ["", ""]
        nodes, level = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], level + 1
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 2, "": 3}, {"a": 256, "b": 257, None: 5}, {"a": 600, "\u00e9": 1, "z": 513}])
def test_proofs_equal_those_of_whole_trees(spark, sizes):
    rows = [(i * 3 % 1009, group, sha(str(i))) for group, size in sizes.items() for i in range(size)]
    rows.append(rows[0])  # a repeated record has a leaf of its own
    records = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(7)
    groups = {g: sorted((r[0], r[2]) for r in rows if r[1] == g) for g in sizes}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: whole_tree([leaf for _, leaf in groups[g]]) for g in order}
    root, above = whole_tree([trees[g][0] for g in order])
    expected = [
        (doc, leaf, trees[g][0], root, path + up)
        for g, up in zip(order, above) for (doc, leaf), path in zip(groups[g], trees[g][1])
    ]
    found = merkle.prove_records(records)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert found.filter(merkle.folded_root(F.col("leaf"), F.col("siblings")) != F.col("root")).isEmpty()


def test_an_altered_record_does_not_verify(spark):
    rows = [(i, "en", f"text {i}") for i in range(9)]
    records = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({
        "leaf": merkle.record_digest(F.col("doc_id"), F.col("text")),
        "received": merkle.record_digest(F.col("doc_id"), F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text"))),
    })
    checked = merkle.verify_records(merkle.prove_records(records, carry=("received",)), "received")
    assert [r["doc_id"] for r in checked.filter("not verified").collect()] == [4]
    assert checked.count() == 9


def test_digests_tell_nulls_empty_texts_and_borders_apart(spark):
    rows = [(None, None), ("", None), ("-", None), ("ab", "c"), ("a", "bc"), ("\u00e9", None)]
    digests = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.record_digest(F.col("a"), F.col("b"))).collect()]
    assert digests == [sha("--"), sha("0:-"), sha("1:--"), sha("2:ab1:c"), sha("1:a2:bc"), sha("2:\u00e9-")]


def test_no_records(spark):
    assert merkle.prove_records(spark.createDataFrame([], "doc_id long, lang string, leaf string")).isEmpty()
