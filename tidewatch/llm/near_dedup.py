"""Near-duplicate documents: SuperMinHash, banding, exact verification, components.

1. Each document becomes the set of its word shingles, and the set a
   SuperMinHash signature: every shingle deals its hash values over the
   signature's slots without repeating one, so slots are negatively correlated
   and the estimate varies less than with independent hashes.  Dealing stops
   as soon as no slot can get smaller.
2. Documents with equal sets share a class.  Classes that agree in a whole band
   of slots are candidates.
3. Candidates are verified on their full shingle sets.  Small buckets are
   checked pair by pair.  Buckets with many classes are joined to groups and
   compared in blocks, of which each task sees one or two; a block returns a
   spanning forest of its links, never all pairs.  Blocks meet each other only
   for classes that are not yet joined to most of their group.
4. Verified links are joined to components.

With ``BANDS`` bands of ``ROWS`` slots a pair at similarity 0.8 is missed by
all bands in about one of 10^5 cases, more similar pairs far less often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.texts import in_batches
from tidewatch.session import materialize

BANDS = 30
ROWS = 5
SLOTS = BANDS * ROWS
# Buckets with more classes than this are compared in blocks instead of pair by pair.
PAIRED_CLASSES = 24
BLOCK_TEXTS = 1024
BLOCK_BYTES = 8 << 20
# Texts of a large group that are compared with all others of it.
LEADERS = 8
# Shingles that draw hash values at the same time; bounds the working memory.
DEALT_TOGETHER = 100_000
# Bytes of a text whose shingles are hashed at a time; a word is never cut.
SLICE_BYTES = 4 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BYTE_VALUES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is many times faster here than numpy's hash table."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the distinct shingles of all texts, and where each text's set ends.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words than a shingle has one, its whole sequence; a text without
    words has none.
    """
    coded = [t.encode("utf-8", "replace").lower() for t in texts]
    if all(len(c) <= SLICE_BYTES for c in coded):
        return _hashed_sets([c.split() for c in coded], words)
    sets = [_sliced_set(c, words) for c in coded]
    return np.concatenate(sets), np.cumsum([len(s) for s in sets], dtype=np.int64)


def _sliced_set(coded: bytes, words: int) -> np.ndarray:
    """The set of one text from slices that share the words of the shingles between them."""
    found, held, at = [], [], 0
    while at < len(coded):
        space = _SPACE.search(coded, at + SLICE_BYTES)
        stop = space.start() if space else len(coded)
        held += coded[at:stop].split()
        at = stop
        if len(held) >= words or (at == len(coded) and not found):
            found.append(_hashed_sets([held], words)[0])
            held = held[len(held) - words + 1 :]
    return _distinct(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint64)


def _hashed_sets(split: list[list[bytes]], words: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` of texts that are split into words."""
    data = np.frombuffer(b" ".join(b" ".join(w) for w in split if w) or b" ", dtype=np.uint8)
    counts = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.append(np.flatnonzero(data == 32), len(data)) if counts.sum() else np.zeros(0, np.int64)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    powers = np.full(len(data), _BASE, dtype=np.uint64).cumprod()
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * powers, dtype=np.uint64)))
    inverse = np.full(len(data), _INVERSE, dtype=np.uint64).cumprod()
    shingles = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(split)), shingles)
    first_word, first_shingle = np.cumsum(counts) - counts, np.cumsum(shingles) - shingles
    word = np.arange(len(owner)) - first_shingle[owner] + first_word[owner]
    last = word + np.minimum(words, counts[owner]) - 1
    if len(owner):
        hashes = _mixed((sums[ends[last]] - sums[starts[word]]) * inverse[starts[word]])
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    sets = [_distinct(hashes[a : a + n]) for a, n in zip(first_shingle, shingles)]
    return (np.concatenate(sets) if sets else hashes), np.cumsum([len(s) for s in sets], dtype=np.int64)


def super_minhash(hashes: np.ndarray, owner: np.ndarray, texts: int, slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` values per text; texts without shingles keep the largest value.

    In step j a shingle draws slot j of its own random order of the slots and a
    value between j and j + 1, so earlier steps always win.
    """
    signature = np.full(texts * slots, np.uint32(0xFFFFFFFF))
    state, order, identity = hashes.copy(), None, np.arange(slots, dtype=np.uint8)
    for step in range(slots):
        state = _mixed(state + np.uint64(0x9E3779B97F4A7C15))
        value = np.uint32(step << 24) | (state & np.uint64(0xFFFFFF)).astype(np.uint32)
        pick = step + ((state >> np.uint64(32)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(order))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(signature, owner * slots + slot, value)
        worst = signature.reshape(texts, slots).max(1)
        going = worst[owner] >= np.uint32(min((step + 1) << 24, 0xFFFFFFFF))
        if not going.any():
            break
        if order is None:
            order = np.repeat(identity[None, :], np.count_nonzero(going), axis=0)
            order[np.arange(len(order)), pick[going]] = 0  # slot 0 moved to where the first pick was
        elif not going.all():
            order = order[going]
        state, owner = state[going], owner[going]
    return signature.reshape(texts, slots)


def _signatures(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Signatures of many sets, a bounded number of shingles at a time."""
    out, begin = [], 0
    starts = np.concatenate(([0], ends[:-1]))
    while begin < len(ends):
        stop = max(begin + 1, int(np.searchsorted(ends, starts[begin] + DEALT_TOGETHER, side="right")))
        sizes = ends[begin:stop] - starts[begin:stop]
        part = hashes[starts[begin] : ends[stop - 1]]
        out.append(super_minhash(part, np.repeat(np.arange(stop - begin), sizes), stop - begin))
        begin = stop
    return np.concatenate(out) if out else np.zeros((0, SLOTS), np.uint32)


def describe_sets(rows: DataFrame, words: int) -> DataFrame:
    """Per row of (id, key, text): ``n_shingles``, ``set_hash`` (16 bytes) and ``bands``; the last two null for empty sets."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            at = 0
            for texts in in_batches(frame["text"]):
                hashes, ends = shingle_sets(texts, words)
                sizes = np.diff(ends, prepend=0)
                signature = _signatures(hashes, ends).astype(np.uint64).reshape(len(texts), BANDS, ROWS)
                bands = np.zeros((len(texts), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    bands = _mixed(bands * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, row])
                totals = [np.concatenate(([np.uint64(0)], np.cumsum(h, dtype=np.uint64))) for h in (hashes, _mixed(hashes))]
                starts = ends - sizes
                names = np.stack([t[ends] - t[starts] for t in totals], axis=1)
                own = frame.iloc[at : at + len(texts)]
                at += len(texts)
                yield pd.DataFrame(
                    {
                        "id": own["id"].to_numpy(),
                        "key": own["key"].to_numpy(),
                        "n_shingles": sizes,
                        "set_hash": [names[i].tobytes() if sizes[i] else None for i in range(len(texts))],
                        "bands": [bands[i].view(np.int64) if sizes[i] else None for i in range(len(texts))],
                    }
                )

    return rows.mapInPandas(describe, "id long, key long, n_shingles long, set_hash binary, bands array<long>")


def _paired_links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the (a, b) pairs of classes whose shingle sets are similar enough.

    ``row_a`` and ``row_b`` tell the rows of ``texts`` that stand for the classes.
    """

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            kept = []
            for a, b, left, right in zip(frame["a"], frame["b"], frame["text_a"], frame["text_b"]):
                hashes, ends = shingle_sets([left, right], words)
                common = len(hashes) - len(_distinct(hashes))
                if 100 * common >= percent * (len(hashes) - common):
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["a", "b"], dtype="int64")

    left = texts.select(_row().alias("row_a"), F.col("text").alias("text_a"))
    right = texts.select(_row().alias("row_b"), F.col("text").alias("text_b"))
    return pairs.join(left, "row_a").join(right, "row_b").select("a", "b", "text_a", "text_b").mapInPandas(verify, "a long, b long")


def link_block(ids: np.ndarray, hashes: np.ndarray, ends: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among a block of sets, from exact intersection sizes."""
    n, sizes = len(ids), np.diff(ends, prepend=0)
    _, column, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(uses > 1)  # what only one set has is in no intersection
    place = np.full(len(uses), -1)
    place[shared] = np.arange(len(shared))
    row, column = np.repeat(np.arange(n), sizes), place[column]
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for low in range(0, len(shared), width):
        a, b = np.searchsorted(column, [low, low + width])
        used = np.zeros((n, min(width, len(shared) - low)), dtype=np.float32)
        used[row[a:b], column[a:b] - low] = 1
        common += used @ used.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, unseen = [], np.ones(n, dtype=bool)
    for root in range(n):
        if not unseen[root]:
            continue
        unseen[root] = False
        edge = [root]
        while edge:
            found = np.flatnonzero(linked[edge.pop()] & unseen)
            unseen[found] = False
            edge.extend(found.tolist())
            links.extend((int(ids[root]), int(ids[other])) for other in found)
    return links


def _blocks() -> Column:
    """How many blocks of bounded number and bytes the grouped texts fill."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int")


def _elsewhere(rows: DataFrame) -> DataFrame:
    """The rows once for every block of their group but their own."""
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("block"))
    return rows.withColumn("block", F.explode(others))


def _grouped_links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join the classes of each group to the components which all its links would give.

    ``members`` has ``group``, the class as ``id`` and the ``row`` that stands for it.  A group is dealt into blocks of
    bounded number and bytes of texts.  Each block is compared within itself and with a few leaders, which meet all blocks
    of their group and so join what is alike across them.  Pairs within one component need no more comparing: only
    the classes outside their group's largest component meet the other blocks.
    """

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        hashes, ends = shingle_sets(frame["text"].tolist(), words)
        return pd.DataFrame(link_block(frame["id"].to_numpy(), hashes, ends, percent), columns=["a", "b"], dtype="int64")

    named = texts.select(_row().alias("row"), "text")
    sized = materialize(members.join(named, "row").select("group", "id", "text").dropDuplicates(["group", "id"]), "grouped-texts")
    blocks = materialize(sized.groupBy("group").agg(_blocks().alias("blocks")), "group-blocks")
    dealt = sized.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    several = dealt.filter("blocks > 1")
    leaders = several.groupBy("group", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(LEADERS))).agg(F.min("id").alias("id")).select("group", "id")
    met = dealt.unionByName(_elsewhere(several.join(leaders, ["group", "id"])).select(dealt.columns))
    links = materialize(met.select("group", "block", "id", "text").groupBy("group", "block").applyInPandas(link, "a long, b long"), "block-links")

    joined = connected_components(links).withColumnRenamed("node", "id")
    placed = several.select("group", "id").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = materialize(placed, "group-components")
    largest = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    outside = placed.join(largest, "group").filter("component <> largest").select("group", "id")
    apart = materialize(several.join(outside, ["group", "id"]), "classes-apart")
    if apart.isEmpty():
        return links
    parts = materialize(apart.groupBy("group").agg(_blocks().alias("parts")), "apart-blocks")
    visiting = _elsewhere(apart.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), F.col("parts")).cast("int")))
    visited = several.join(parts, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    squares = visited.unionByName(visiting.select(visited.columns)).select("group", "part", "block", "id", "text")
    return links.unionByName(squares.groupBy("group", "part", "block").applyInPandas(link, "a long, b long"))


def _row() -> Column:
    """What tells rows apart: ids may repeat with other texts, so the text's hash belongs to it."""
    return F.struct("id", "key")


def _components(documents: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per document: ``id``, ``key`` (its text's hash), ``n_shingles`` and ``component_id``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    sets = materialize(describe_sets(texts, words), "shingle-sets")
    filled = sets.filter(F.col("set_hash").isNotNull() & F.col("id").isNotNull())
    # Equal sets form a class, which gets a number here and the row with the smallest id to stand for it.
    equal = filled.groupBy("set_hash").agg(F.min(_row()).alias("row"), F.count(F.lit(1)).alias("members"))
    equal = materialize(equal.withColumn("class", F.monotonically_increasing_id()), "classes")
    standing = filled.withColumn("row", _row()).join(equal.select("row", "class"), "row")
    leaders = standing.select(F.col("class").alias("id"), "row", "n_shingles", "bands").dropDuplicates(["id"])
    banded = leaders.select("id", F.explode("bands").alias("band"))
    buckets = materialize(
        banded.groupBy("band").agg(F.count(F.lit(1)).alias("classes"), F.min("id").alias("low"), F.max("id").alias("high"))
        .filter("classes > 1"), "buckets",
    )
    wide = banded.join(buckets.filter("classes > 2"), "band")
    wide = materialize(wide.select("band", "id", "classes", "low"), "bucket-members")
    few = wide.filter(F.col("classes") <= PAIRED_CLASSES)
    together = few.groupBy("band").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    pairs = together.select("ids", F.posexplode("ids").alias("at", "a")).select(
        "a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("b")
    )
    pairs = pairs.unionByName(buckets.filter("classes = 2").select(F.col("low").alias("a"), F.col("high").alias("b"))).distinct()
    sized = pairs
    for side in ("a", "b"):
        sized = sized.join(leaders.select(
            F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("row").alias(f"row_{side}")), side)
    # The intersection is no larger than the smaller set, nor the union smaller than the larger one.
    possible = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    candidates = materialize(sized.filter(possible).select("a", "b", "row_a", "row_b"), "candidate-pairs")
    links = _paired_links(candidates, texts, words, percent)
    many = wide.filter(F.col("classes") > PAIRED_CLASSES)
    if not many.isEmpty():
        groups = connected_components(many.select(F.col("id").alias("a"), F.col("low").alias("b")))
        members = groups.select(F.col("component").alias("group"), F.col("node").alias("id"))
        members = members.join(equal.select(F.col("class").alias("id"), "row"), "id")
        links = links.unionByName(_grouped_links(members, texts, words, percent))
    components = connected_components(links).withColumnRenamed("node", "class")
    linked = materialize(components.join(equal.select("class", "set_hash", F.col("row.id").alias("smallest")), "class"), "linked-classes")
    smallest = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    moved = linked.join(smallest, "component").select("set_hash", "component_id").unionByName(
        equal.filter("members > 1").join(linked, "set_hash", "left_anti").select("set_hash", F.col("row.id").alias("component_id")))
    return sets.join(materialize(moved, "set-components"), "set_hash", "left").select(
        "id", "key", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles have at
    least ``percent`` per cent of their union in common.  ``component_id`` is the
    smallest id that links lead to, and the document with that id is the one
    kept.  Empty and null texts have no shingles and are linked with nothing.
    Ids are integers; rows without one stay and have no component.  Rows that
    repeat an id with another text are documents of their own.
    """
    found = _components(documents, id_col, text_col, words, percent)
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id").withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near duplicates, with its own columns."""
    found = _components(documents, "doc_id", "text", words, percent)
    gone = materialize(found.filter("id <> component_id").select("id", "key").distinct(), "near-duplicates")
    key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("id"), key.alias("key"), F.struct(*documents.columns).alias("document"))
    return rows.join(gone, ["id", "key"], "left_anti").select("document.*")
