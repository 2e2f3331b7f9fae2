"""Document quality from attention over passages.

Only whole documents carry quality labels, but what makes a document bad is
often a part of it: a shouted block, a link list, a run of symbols.  Every
passage of a document is encoded by how its characters follow each other
(letters, capitals, digits and the single punctuation marks, not the words
themselves, so the score holds in any language).  Gated attention, learned from
the document labels alone, weighs the passages, and a logistic output scores
the weighted mean of their encodings.  The model is trained in numpy.

Training uses at most ``MAX_TRAINING_ROWS`` labelled documents per class, the
ones with the smallest hashed ids; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.texts import BATCH_CHARACTERS, in_batches, labelled_sample

MAX_TRAINING_ROWS = 1000
PASSAGE_BYTES = 400
FEATURES = 1024
HIDDEN = 16
STEPS = 300
LEARNING_RATE = 0.01


def _byte_kinds() -> np.ndarray:
    """One kind each for capitals, small letters, digits, white space, other control bytes
    and non-ASCII bytes; every punctuation mark is a kind of its own."""
    kinds = np.zeros(256, dtype=np.uint32)
    for byte in range(256):
        char = chr(byte)
        if byte >= 128:
            kinds[byte] = 1
        elif char.isupper():
            kinds[byte] = 2
        elif char.islower():
            kinds[byte] = 1
        elif char.isdigit():
            kinds[byte] = 3
        elif char == "\n":
            kinds[byte] = 4
        elif char.isspace():
            kinds[byte] = 5
        elif char.isprintable():
            kinds[byte] = byte
        else:
            kinds[byte] = 6
    return kinds


_KINDS = _byte_kinds()


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Frequencies of three-character patterns per passage, and each passage's text.

    An empty text has one passage of zeros.
    """
    return _encode([t.encode("utf-8", "replace") for t in texts], b"  ")


def _encode(coded: list[bytes], behind: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The passages of texts that the two bytes ``behind`` follow."""
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    owner = np.repeat(np.arange(len(coded)), counts)
    first = np.cumsum(counts) - counts
    kinds = _KINDS[np.frombuffer(behind.join(coded) + behind, dtype=np.uint8)]
    code = (kinds[:-2] * np.uint32(16381) + kinds[1:-1]) * np.uint32(16381) + kinds[2:]
    bucket = ((code * np.uint32(0x9E3779B1)) >> np.uint32(22)).astype(np.int64)
    bucket = bucket[np.arange(lengths.sum()) + np.repeat(2 * np.arange(len(coded)), lengths)]
    start = np.cumsum(lengths) - lengths
    offset = np.arange(len(bucket)) - np.repeat(start, lengths)
    passage = np.repeat(first, lengths) + offset // PASSAGE_BYTES
    found = np.bincount(passage * FEATURES + bucket, minlength=len(owner) * FEATURES)
    found = found.reshape(len(owner), FEATURES).astype(np.float32)
    return np.sqrt(found / np.maximum(found.sum(1, keepdims=True), 1)), owner


@dataclass
class QualityModel:
    """Weights of the encoder, the two attention gates and the output."""

    encoder: np.ndarray
    gate_tanh: np.ndarray
    gate_sigmoid: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: float

    def parameters(self) -> list[np.ndarray]:
        return [self.encoder, self.gate_tanh, self.gate_sigmoid, self.attention, self.output]

    def attend(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encoding, both gates and the attention logit of every passage."""
        hidden = np.tanh(passages @ self.encoder)
        left = np.tanh(hidden @ self.gate_tanh)
        right = 1 / (1 + np.exp(-(hidden @ self.gate_sigmoid)))
        return hidden, left, right, (left * right) @ self.attention

    def forward(self, passages: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
        """All intermediate values for passages whose texts are numbered ascending from 0."""
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        hidden, left, right, logits = self.attend(passages)
        weight = np.exp(logits - np.maximum.reduceat(logits, first)[owner])
        weight /= np.add.reduceat(weight, first)[owner]
        pooled = np.add.reduceat(hidden * weight[:, None], first)
        return {"hidden": hidden, "left": left, "right": right, "weight": weight, "pooled": pooled, "score": self.rate(pooled)}

    def rate(self, pooled: np.ndarray) -> np.ndarray:
        """Scores of texts from the weighted means of their passages."""
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30)))

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality per text."""
        if not texts:
            return np.zeros(0)
        long = [i for i, text in enumerate(texts) if len(text) > BATCH_CHARACTERS]
        found = self.forward(*encode_passages(["" if len(text) > BATCH_CHARACTERS else text for text in texts] if long else texts))["score"]
        for i in long:
            found[i] = self.long_text_score(texts[i])
        return found

    def long_text_score(self, text: str, slice_passages: int = BATCH_CHARACTERS // PASSAGE_BYTES) -> float:
        """The score of a text from slices of whole passages, whose attention is summed up."""
        coded, step = text.encode("utf-8", "replace"), slice_passages * PASSAGE_BYTES
        peak, weights, pooled = -np.inf, 0.0, np.zeros(HIDDEN)
        for start in range(0, len(coded), step):
            behind = coded[start + step : start + step + 2].ljust(2)
            hidden, _, _, logits = self.attend(_encode([coded[start : start + step]], behind)[0])
            highest = max(peak, float(logits.max()))
            weight, earlier = np.exp(logits - highest), np.exp(peak - highest)
            weights = weights * earlier + weight.sum(dtype=np.float64)
            pooled = pooled * earlier + weight @ hidden
            peak = highest
        return float(self.rate(pooled / weights))


def train(texts: list[str], labels: list[int], seed: int = 11) -> QualityModel:
    """Fit encoder, attention and output together from document labels (1 is good).

    Both classes weigh the same in total.  Without texts of both classes the
    model returns the share of good ones for every text.
    """
    rng = np.random.default_rng(seed)
    shapes = [(FEATURES, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,)]
    model = QualityModel(*[rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for s in shapes], 0.0)
    y = np.asarray(labels, dtype=np.float32)
    if len(y) == 0 or y.min() == y.max():
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.99
        model.output[:] = 0
        model.bias = float(np.log(share / (1 - share)))
        return model
    passages, owner = encode_passages(texts)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    momentum = [np.zeros_like(p) for p in [*model.parameters(), np.zeros(1)]]
    squares = [np.zeros_like(p) for p in momentum]
    for step in range(1, STEPS + 1):
        v = model.forward(passages, owner)
        error = (v["score"] - y) * balance
        to_pooled = error[:, None] * model.output
        to_hidden = v["weight"][:, None] * to_pooled[owner]
        to_weight = (v["hidden"] * to_pooled[owner]).sum(1)
        mean = np.add.reduceat(v["weight"] * to_weight, first)
        to_logit = v["weight"] * (to_weight - mean[owner])
        gated = to_logit[:, None] * model.attention
        to_left = gated * v["right"] * (1 - v["left"] ** 2)
        to_right = gated * v["left"] * v["right"] * (1 - v["right"])
        to_hidden = to_hidden + to_left @ model.gate_tanh.T + to_right @ model.gate_sigmoid.T
        gradients = [
            passages.T @ (to_hidden * (1 - v["hidden"] ** 2)),
            v["hidden"].T @ to_left,
            v["hidden"].T @ to_right,
            (v["left"] * v["right"]).T @ to_logit,
            v["pooled"].T @ error,
            np.array([error.sum()]),
        ]
        bias = np.array([model.bias])
        for p, g, m, s in zip([*model.parameters(), bias], gradients, momentum, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        model.bias = float(bias[0])
    return model


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Every row of ``documents`` with one more column, ``score``: how likely its quality is good.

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


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns."""
    scored = score_quality(documents.withColumn("_row", F.struct(*documents.columns)), labels)
    return scored.filter(F.col("score") >= threshold).select("_row.*")
