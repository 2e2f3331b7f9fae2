"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is cut by the split pattern, and each piece is merged on its own.  A
segment tree over the byte positions of the piece holds, in every node, the
leftmost pair of lowest rank; a merge changes three leaves, so a piece of n
bytes takes O(n log n) steps even when it is one very long run of letters.
Words are short and many: their trees are the rows of one array and take their
merges together.  Pieces repeat, so each worker remembers those it has merged.

Token ids travel as packed little-endian unsigned 32-bit integers, the layout
that training jobs map into memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.texts import in_batches

# The pattern that byte-level vocabularies of this kind are made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 100_000
LONGEST_TOGETHER = 64
_NO_PAIR = 1 << 62


def read_ranks(path: str) -> bytes:
    """The content of a rank file: per line a token in base64, a space and its rank."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece: merge the leftmost pair of lowest rank until none is left."""
    whole = ranks.get(piece)
    if whole is not None:
        return (whole,)
    n = len(piece)
    ends = list(range(1, n + 1))  # part i holds bytes i to ends[i]
    before = list(range(-1, n - 1))
    leaves = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank * n + i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(i: int, value: int) -> None:
        node = leaves + i
        tree[node] = value
        while node > 1:
            node >>= 1
            low = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == low:
                break
            tree[node] = low

    def pair(i: int) -> int:
        middle = ends[i]
        rank = ranks.get(piece[i : ends[middle]]) if middle < n else None
        return _NO_PAIR if rank is None else rank * n + i

    while tree[1] != _NO_PAIR:
        i = tree[1] % n
        gone = ends[i]
        ends[i] = ends[gone]
        if ends[i] < n:
            before[ends[i]] = i
        put(gone, _NO_PAIR)
        put(i, pair(i))
        if before[i] >= 0:
            put(before[i], pair(before[i]))
    parts, i = [], 0
    while i < n:
        parts.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return tuple(parts)


class PieceMerger:
    """Merges many pieces of up to ``LONGEST_TOGETHER`` bytes at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.base = max(ranks.values()) + 1
        joins = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    joins[left * self.base + right] = rank
        self.pairs = np.array(sorted(joins), dtype=np.int64)
        self.joined = np.array([joins[pair] for pair in self.pairs.tolist()], dtype=np.int64)

    def leaf_values(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, leaves: int) -> np.ndarray:
        """Rank and position of each pair of tokens in one number, so that the smallest is the next merge."""
        pair = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at] * leaves + place, _NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece."""
        out: list[bytes] = [b""] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        low = 0
        for leaves in (8, 16, 32, LONGEST_TOGETHER):
            chosen = np.flatnonzero((lengths > low) & (lengths <= leaves))
            low = leaves
            if len(chosen):
                for i, packed in zip(chosen.tolist(), self._merge_rows([pieces[i] for i in chosen], lengths[chosen], leaves)):
                    out[i] = packed
        for i in np.flatnonzero(lengths > low).tolist():
            out[i] = np.array(merge_piece(pieces[i], self.ranks), dtype="<u4").tobytes()
        return out

    def _merge_rows(self, pieces: list[bytes], lengths: np.ndarray, leaves: int) -> list[bytes]:
        text = np.frombuffer(b"".join(piece.ljust(leaves, b"\0") for piece in pieces), dtype=np.uint8)
        ids = self.byte_ids[text].reshape(len(pieces), leaves)
        places = np.arange(leaves)
        alive = places < lengths[:, None]
        after = np.tile(np.arange(1, leaves + 2), (len(pieces), 1))
        before = after - 2
        tree = np.full((len(pieces), 2 * leaves), _NO_PAIR)
        first = self.leaf_values(ids[:, :-1], ids[:, 1:], places[:-1], leaves)
        tree[:, leaves:-1] = np.where(alive[:, 1:], first, _NO_PAIR)
        node = leaves
        while node > 1:
            tree[:, node // 2 : node] = np.minimum(tree[:, node : 2 * node : 2], tree[:, node + 1 : 2 * node : 2])
            node //= 2
        rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(rows):
            at, token = tree[rows, 1] % leaves, tree[rows, 1] // leaves
            gone = after[rows, at]
            following = after[rows, gone]
            after[rows, at], before[rows, following] = following, at
            ids[rows, at], alive[rows, gone] = token, False
            more = following < lengths[rows]
            right = ids[rows, np.where(more, following, at)]
            changed = np.where(more, self.leaf_values(token, right, at, leaves), _NO_PAIR)
            previous = before[rows, at]
            left = np.maximum(previous, 0)
            earlier = np.where(previous >= 0, self.leaf_values(ids[rows, left], token, left, leaves), changed)
            for leaf, value in ((gone, _NO_PAIR), (at, changed), (np.where(previous >= 0, previous, at), earlier)):
                node = leaf + leaves
                tree[rows, node] = value
                while node[0] > 1:
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] != _NO_PAIR]
        packed = ids[alive].astype("<u4").tobytes()
        ends = np.cumsum(alive.sum(1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class ByteBpe:
    """Encoder and decoder for one vocabulary and split pattern."""

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN):
        import regex

        self.ranks = parse_ranks(content)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.merger = PieceMerger(self.ranks)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of every text."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = [piece for piece in set(chain.from_iterable(split)) if piece not in self.known]
        coded = [piece.encode("utf-8") for piece in new]
        whole = [self.ranks.get(piece) for piece in coded]
        self.known.update((p, np.uint32(rank).tobytes()) for p, rank in zip(new, whole) if rank is not None)
        open_pieces = [i for i, rank in enumerate(whole) if rank is None]
        self.known.update(zip([new[i] for i in open_pieces], self.merger.merge([coded[i] for i in open_pieces])))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(content: bytes, pattern: str) -> ByteBpe:
    """One codec per worker process and vocabulary."""
    return ByteBpe(content, pattern)


def encoder(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
    """A function from a text column to its packed token ids.

    The rank file is read here and broadcast (a vocabulary has a fixed size).
    A null text gives no tokens, as an empty one does.
    """
    content = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(content.value, pattern)
        for batch in batches:
            for texts in in_batches(batch):
                yield pd.Series(codec.encode(texts), dtype=object)

    return lambda text: encode(F.coalesce(text, F.lit("")))


def decoder(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
    """A function from packed token ids to the text's UTF-8 bytes; null ids give null."""
    content = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(content.value, pattern)
        for batch in batches:
            yield pd.Series([None if ids is None else codec.decode(ids) for ids in batch], dtype=object)

    return decode


def round_trip(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
    """A function from a text column to a struct of its packed ``ids`` and the bytes ``decoded`` from them.

    Both directions run in one Python worker, which halves the workers of a task.
    """
    content = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("ids binary, decoded binary")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(content.value, pattern)
        for batch in batches:
            for texts in in_batches(batch):
                ids = codec.encode(texts)
                yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(packed) for packed in ids]}, dtype=object)

    return lambda text: convert(F.coalesce(text, F.lit("")))


def token_count(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("bigint")
