"""Toxicity scores from subword-bag embeddings.

A text is cut into passages of a few words.  Every passage is the average of
the embeddings of its words' character n-grams, and a linear softmax turns
that average into a probability of being toxic; a text is as toxic as its most
toxic passage, so one insult in a long text counts as much as in a short one.
Embeddings and softmax are trained together by stochastic gradient steps in
numpy.  A misspelt insult shares most n-grams with the known spelling and so
lands close to it.

Training uses at most ``MAX_TRAINING_ROWS`` labelled texts per class, the ones
with the smallest hashed ids; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.texts import BATCH_CHARACTERS, in_batches, labelled_sample

MAX_TRAINING_ROWS = 2000
PASSAGE_WORDS = 4
GRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
EPOCHS = 12
BATCH_TEXTS = 64
LEARNING_RATE = 0.05
TABLE_STEP = 10
WORDLESS_LOGIT = -5.0

# Bytes that belong to words: ASCII letters and digits and all non-ASCII bytes.
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


@dataclass
class Passages:
    """Character n-grams of a batch of texts and the passages they lie in."""

    grams: np.ndarray  # bucket of every n-gram
    owner: np.ndarray  # passage of every n-gram
    text: np.ndarray  # text of every passage, ascending


def split_passages(texts: list[str]) -> Passages:
    """Hash the n-grams of all words, passage by passage."""
    coded = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(coded) + b"\n\n", dtype=np.uint8)
    inside = _WORD_BYTE[data]
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if inside[0]:
        begins = np.concatenate(([0], begins))
    if not len(begins):
        none = np.zeros(0, dtype=np.int64)
        return Passages(none, none, none)
    ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) + 1)
    text = np.searchsorted(ends, begins, side="right")
    in_text = np.arange(len(begins)) - np.searchsorted(text, text)
    opens = (in_text % PASSAGE_WORDS == 0)
    passage = np.cumsum(opens) - 1
    # Separators read as one mark, so "idiot." and "idiot " have the same edge.
    marked = np.concatenate(([32], np.where(inside, data, 32))).astype(np.uint32)
    stops = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    lengths = stops - begins
    word = np.repeat(np.arange(len(begins)), lengths)
    place = np.flatnonzero(inside)  # one n-gram of each size may start just before each byte of a word
    left = np.repeat(stops, lengths) - place  # bytes of the word from here on
    grams, at = _hash_grams(marked, place, left)
    return Passages(grams, passage[word[at]], text[opens])


def _hash_grams(marked: np.ndarray, place: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at ``place`` and end at most one byte behind their word, and which place each has.

    ``left`` counts the bytes of the word from the n-gram's second byte on.
    """
    grams, places = [], []
    mixed = np.zeros(len(marked), dtype=np.uint32)
    for size in range(1, max(GRAM_SIZES) + 1):
        mixed = mixed[: len(marked) - size + 1] * np.uint32(0x01000193) + marked[size - 1 :]
        if size in GRAM_SIZES:
            at = np.flatnonzero(left + 2 >= size)
            at = at[place[at] < len(mixed)]
            value = mixed[place[at]] * np.uint32(0x9E3779B1) + np.uint32(size)
            value ^= value >> np.uint32(15)
            grams.append((value * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS))
            places.append(at)
    return np.concatenate(grams).astype(np.int64), np.concatenate(places)


def _means(values: np.ndarray, parts: Passages) -> np.ndarray:
    """Average of the values of each passage's n-grams (0 without any)."""
    total = np.bincount(parts.owner, values, len(parts.text))
    return total / np.maximum(np.bincount(parts.owner, minlength=len(parts.text)), 1)


@dataclass
class ToxicityModel:
    """``weights`` holds every n-gram's embedding times the softmax direction."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of being toxic per text; one without words has nothing toxic in it."""
        logits = np.full(len(texts), WORDLESS_LOGIT)
        long = [i for i, text in enumerate(texts) if len(text) > BATCH_CHARACTERS]
        for i in long:
            logits[i] = self.long_text_logit(texts[i])
        parts = split_passages(["" if len(text) > BATCH_CHARACTERS else text for text in texts] if long else texts)
        if len(parts.text):
            passage = self.bias + _means(self.weights[parts.grams], parts)
            first = np.flatnonzero(np.diff(parts.text, prepend=-1))
            logits[parts.text[first]] = np.maximum.reduceat(passage, first)
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -30, 30)))

    def long_text_logit(self, text: str, slice_bytes: int = BATCH_CHARACTERS) -> float:
        """The logit of the most toxic passage, from slices of the text.

        Slices may cut words and passages: each sees the bytes around it, and the
        sums of a passage go on in the next slice.
        """
        beyond = max(GRAM_SIZES)
        data = np.frombuffer(b"\n" + text.lower().encode("utf-8", "replace") + b"\n" * beyond, dtype=np.uint8)
        words, total, count, top = 0, 0.0, 0, -np.inf
        for start in range(1, len(data) - beyond, slice_bytes):
            size = min(slice_bytes, len(data) - beyond - start)
            around = data[start - 1 : start + size + beyond]
            inside = _WORD_BYTE[around]
            place = np.flatnonzero(inside[1 : size + 1])
            if not len(place):
                continue
            word = words + np.cumsum(inside[1 : size + 1] & ~inside[:size])[place] - 1
            left, going = np.ones(len(place), dtype=np.int64), np.ones(len(place), dtype=bool)
            for ahead in range(2, beyond - 1):
                going &= inside[place + ahead]
                left += going
            grams, at = _hash_grams(np.where(inside, around, 32).astype(np.uint32), place, left)
            # The open passage comes first, with what earlier slices added to it.
            current = max(words - 1, 0) // PASSAGE_WORDS
            passage = word[at] // PASSAGE_WORDS - current
            totals, counts = np.bincount(passage, self.weights[grams]), np.bincount(passage)
            totals[0] += total
            counts[0] += count
            top = max(top, (totals[:-1] / np.maximum(counts[:-1], 1)).max(initial=-np.inf))
            words, total, count = int(word[-1]) + 1, totals[-1], counts[-1]
        return self.bias + max(top, total / count) if words else WORDLESS_LOGIT


def train(texts: list[str], labels: list[int], seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax jointly; classes weigh the same in total.

    Only the most toxic passage of a text carries its gradient.  Without texts
    of both classes the model returns the share of toxic ones for every text.
    """
    y_all = np.asarray(labels, dtype=np.float64)
    if len(y_all) == 0 or y_all.min() == y_all.max():
        share = float(np.clip(y_all.mean(), 0.01, 0.99)) if len(y_all) else 0.01
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    table = np.zeros((BUCKETS, DIMENSIONS), dtype=np.float32)  # n-grams never seen stay neutral
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    weight = np.where(y_all == 1, 0.5 / y_all.mean(), 0.5 / (1 - y_all.mean()))
    steps = max(1, len(texts) // BATCH_TEXTS)
    epochs = max(EPOCHS, 300 // steps)
    batches = {}
    for epoch in range(epochs):
        rate = LEARNING_RATE * (1 - epoch / epochs)
        for number in rng.permutation(steps):
            if number not in batches:
                rows = np.arange(number, len(texts), steps)
                batches[number] = rows, split_passages([texts[i] for i in rows])
            rows, parts = batches[number]
            if not len(parts.text):
                continue
            means = _means((table @ (softmax[:, 1] - softmax[:, 0]))[parts.grams], parts)
            last = np.flatnonzero(np.diff(parts.text, append=-1))
            top = np.lexsort((means, parts.text))[last]
            place = np.full(len(parts.text), -1)
            place[top] = np.arange(len(top))
            chosen = rows[parts.text[top]]
            owner = place[parts.owner]
            order = np.argsort(owner, kind="stable")[np.count_nonzero(owner < 0) :]
            grams, owner = parts.grams[order], owner[order]
            sizes = np.bincount(owner, minlength=len(top))
            offsets = np.cumsum(sizes) - sizes
            hidden = np.add.reduceat(table[grams], offsets) / sizes[:, None]
            logits = hidden @ softmax + bias
            logits -= logits.max(1, keepdims=True)
            error = np.exp(logits) / np.exp(logits).sum(1, keepdims=True)
            error[np.arange(len(top)), y_all[chosen].astype(int)] -= 1
            error *= weight[chosen][:, None]
            back = (error @ softmax.T / sizes[:, None] * sizes.mean())[owner]
            used, slot = np.unique(grams, return_inverse=True)
            step = np.stack([np.bincount(slot, back[:, k], len(used)) for k in range(DIMENSIONS)], axis=1)
            # Plain steps: n-grams that many texts share learn fastest, chance ones hardly move.
            table[used] -= rate * TABLE_STEP * step
            softmax -= rate * hidden.T @ error / len(top) * 5
            bias -= rate * error.mean(0) * 5
    return ToxicityModel((table @ (softmax[:, 1] - softmax[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def score_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """Every row of ``documents`` with one more column, ``score``: how likely it is toxic.

    The model learns from the rows of ``labels`` given here, so leave out those
    held back for a test.  A null text counts as empty; rows with a null label
    teach nothing.  An existing column named ``score`` is replaced.
    """
    texts, known = labelled_sample(documents, labels, id_col, text_col, label_col, MAX_TRAINING_ROWS)
    model = train(texts, known)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(model.scores(t) for t in in_batches(batch))]))

    return documents.withColumn("score", score(F.coalesce(F.col(text_col), F.lit(""))))
