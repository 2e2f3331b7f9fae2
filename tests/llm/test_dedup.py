"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewatch.llm import exact_dedup, near_dedup, queries
from tidewatch.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, group_size string"


def rows_of(df):
    return {row["doc_id"]: row.asDict() for row in df.collect()}


def test_exact_duplicates_match_reference_sql(spark, medium):
    assert_same(queries.exact_duplicate_documents(spark, medium), exact_dedup.EXACT_DUPLICATES_SQL, medium)


@pytest.mark.parametrize("fingerprint", [exact_dedup.content_hash, lambda text: F.substring(text, 1, 1).cast("binary")])
def test_texts_that_share_a_hash_stay_apart(spark, fingerprint):
    texts = {1: "apple", 2: "avocado", 3: "apple", 4: None, 5: "", 6: "fig", 7: "avocado", 8: "apple", 9: "Apple", 10: "apple "}
    table = spark.createDataFrame([(i, t, None, "extra") for i, t in texts.items()], SCHEMA)
    found = rows_of(exact_dedup.exact_duplicates(table, fingerprint=fingerprint))
    assert {i: r["keep_id"] for i, r in found.items()} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 4, 6: 6, 7: 2, 8: 1, 9: 9, 10: 10}
    assert found[8]["group_size"] == 3 and found[6]["group_size"] == 1
    assert found[4]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert sorted(i for i, r in found.items() if r["kept"]) == [1, 2, 4, 6, 9, 10]


def test_dropping_exact_duplicates_keeps_the_columns(spark):
    table = spark.createDataFrame([(2, "same", "x", "a"), (1, "same", None, "b"), (3, None, "y", None)], SCHEMA)
    left = exact_dedup.drop_exact_duplicates(table)
    assert left.columns == table.columns
    assert sorted(tuple(r) for r in left.collect()) == [(1, "same", None, "b"), (3, None, "y", None)]
    assert exact_dedup.drop_exact_duplicates(table.limit(0)).count() == 0


def shingles(text, words):
    split = (text or "").encode().lower().split()
    if not split:
        return set()
    return {tuple(split[i : i + words]) for i in range(max(1, len(split) - words + 1))}


def test_long_texts_have_the_same_shingles_in_slices(monkeypatch):
    chance = random.Random(3)
    texts = ["", " \n ", "one", "one two\t", "x" * 90, "a b c d " * 30, "a b c d e  \n"]
    texts += [" ".join(chance.choice(["ab", "c", "dé", "E\n"]) for _ in range(n)) + " " * (n % 5) for n in range(40)]
    for words in (1, 4, 5):
        whole, ends = near_dedup.shingle_sets(texts, words)
        for size in (1, 9, 50):
            with monkeypatch.context() as patch:
                patch.setattr(near_dedup, "SLICE_BYTES", size)
                found, stops = near_dedup.shingle_sets(texts, words)
            assert found.tolist() == whole.tolist() and stops.tolist() == ends.tolist()


def components_by_hand(texts, words, percent=80):
    sets = {i: shingles(t, words) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where = {}
    for i, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(i)
    pairs = {p for ids in where.values() for p in itertools.combinations(sorted(ids), 2)}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def edited_copies(seed, count, edits, length=60):
    """Made-up texts: one base with a few words replaced in every copy."""
    rng = random.Random(seed)
    base = [f"w{seed}x{rng.randrange(10**6)}" for _ in range(length)]
    out = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(edits)):
            words[rng.randrange(length)] = f"e{rng.randrange(10**9)}"
        out.append(" ".join(words))
    return out


def test_near_duplicates_match_brute_force(spark):
    texts = ["", None, "one two", "ONE\ttwo", "one two three", " \n", "É a b c d", "é a b c d"]
    for seed in range(12):
        texts += edited_copies(seed, 2 + seed, 5)
    texts += edited_copies(99, 90, 6)  # more classes than are compared pair by pair
    texts += ["word " * 30_000, "word " * 29_000]
    numbered = dict(enumerate(texts, 5))
    expected = components_by_hand(numbered, 4)
    table = spark.createDataFrame([(i, t, None, "extra") for i, t in numbered.items()], SCHEMA)
    found = near_dedup.near_duplicates(table, words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(texts)


def test_near_duplicates_of_the_corpus(spark, medium):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()}
    found = queries.near_duplicate_documents(spark, medium).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components_by_hand(texts, 4)


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_dedup, "PAIRED_CLASSES", 4)
    numbered = dict(enumerate(edited_copies(3, 70, 9)))
    table = spark.createDataFrame([(i, t, None, None) for i, t in numbered.items()], SCHEMA)
    found = near_dedup.near_duplicates(table, words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components_by_hand(numbered, 4)


@pytest.mark.parametrize("turned", [False, True])
def test_repeated_ids_with_other_texts_lose_no_link(spark, turned):
    a, near_a = edited_copies(21, 2, 2)
    b, near_b = edited_copies(22, 2, 2)
    rows = [(5, a), (5, b), (6, near_b), (7, near_a), (5, a), (9, "alone in here"), (3, near_b)]
    table = spark.createDataFrame([(i, t, None, None) for i, t in (rows[::-1] if turned else rows)], SCHEMA).coalesce(1)
    found = near_dedup.near_duplicates(table, words=4).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(3, 3), (5, 3), (5, 5), (5, 5), (6, 3), (7, 5), (9, 9)]
    left = near_dedup.drop_near_duplicates(table, words=4).collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == sorted([(3, near_b), (5, a), (5, a), (9, "alone in here")])


def test_dropping_near_duplicates(spark):
    table = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(edited_copies(1, 5, 2) + [None, "alone"])], SCHEMA)
    left = near_dedup.drop_near_duplicates(table)
    assert left.columns == table.columns and sorted(r["doc_id"] for r in left.collect()) == [0, 5, 6]
    assert near_dedup.drop_near_duplicates(table.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(i, 3) for i in range(10, 40)] + [(7, 7), (3, 10)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 3 for i in range(10, 40)} | {3: 3}
