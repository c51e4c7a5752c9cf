"""Document quality by a small convolutional network over bytes, trained and run in numpy.

A text is cut into overlapping chunks that cover it all. Learned filters slide over the bytes of each chunk, each keeps
its strongest response, and a linear layer makes those one score. The mean over the chunks gives the probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK, OVERLAP = 512, 64
EMBEDDED, WIDTH, STEP, FILTERS = 6, 8, 2, 32


def chunks(data: bytes) -> np.ndarray:
    """Overlapping chunks of ``CHUNK`` bytes that cover the data; the last is filled up with zeros."""
    n = max(1, -(-(len(data) - OVERLAP) // (CHUNK - OVERLAP)))
    padded = np.zeros((n - 1) * (CHUNK - OVERLAP) + CHUNK, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[:: CHUNK - OVERLAP]


@dataclass
class ByteNetwork:
    """Weights: byte embedding, filters and their bias, output layer, and the calibration of a document's mean."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def start(cls, seed: int) -> ByteNetwork:
        r = np.random.default_rng(seed)
        normal = lambda scale, *shape: r.normal(0, scale, shape).astype(np.float32)
        return cls(normal(0.5, 256, EMBEDDED), normal(0.2, WIDTH * EMBEDDED, FILTERS), np.zeros(FILTERS, np.float32), normal(0.1, FILTERS + 1), np.zeros(1, np.float32))

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """(chunk, position, features): the embedded bytes under a filter at each of its positions."""
        embedded = self.embedding[rows].reshape(len(rows), -1)
        return np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDED, axis=1)[:, :: STEP * EMBEDDED]

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each chunk, and the share of the chunk that is empty."""
        out = np.empty((len(rows), FILTERS), np.float32)
        for i in range(0, len(rows), 64):  # a bounded piece at a time
            w = self.windows(rows[i : i + 64])
            out[i : i + 64] = (np.ascontiguousarray(w).reshape(-1, w.shape[2]) @ self.filters).reshape(*w.shape[:2], -1).max(1)
        return self.features(rows, out)

    def features(self, rows: np.ndarray, strongest: np.ndarray) -> np.ndarray:
        return np.column_stack([np.maximum(strongest + self.bias, 0), (rows == 0).mean(1, dtype=np.float32)])

    def document_scores(self, texts: list[str | None]) -> np.ndarray:
        """Mean score over each document's chunks, before calibration."""
        out, held, counts = [], [], []
        for last, text in zip([False] * (len(texts) - 1) + [True], texts):
            found = chunks((text or "").encode("utf-8", "replace"))
            held.append(found)
            counts.append(len(found))
            if last or sum(counts) >= 512:
                scores = np.concatenate([self.pooled(h) for h in held] if len(counts) == 1 else [self.pooled(np.concatenate(held))]) @ self.output
                out.append(np.add.reduceat(scores, np.cumsum([0, *counts[:-1]])) / counts + self.offset)
                held, counts = [], []
        return np.concatenate(out) if out else np.zeros(0)

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.document_scores(texts) + self.shift, -30, 30)))


def train(texts: list[str | None], labels: list[int], steps: int = 2000, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled texts by Adam on batches that hold both classes alike, then calibrate it.

    With no labelled texts, or only one class of them, the score is the share of label 1 (a half without any).
    """
    net, y = ByteNetwork.start(seed), np.array(labels, dtype=np.float32)
    if len(set(labels)) < 2:
        share = min(max(float(y.mean()), 0.001), 0.999) if labels else 0.5
        net.scale, net.shift = 0.0, float(np.log(share / (1 - share)))
        return net
    rng = np.random.default_rng(seed)
    pieces = [chunks((t or "").encode("utf-8", "replace")) for t in texts]
    classes = [np.flatnonzero(y == c) for c in (0, 1)]
    weights = [net.embedding, net.filters, net.bias, net.output, net.offset]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        picked = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        rows = np.stack([pieces[i][rng.integers(len(pieces[i]))] for i in picked])
        # Some are cut short, so that the network also knows brief texts.
        kept = np.where(rng.random(len(rows)) < 0.4, rng.integers(16, CHUNK, len(rows)), CHUNK)
        rows = np.where(np.arange(CHUNK) < kept[:, None], rows, 0).astype(np.uint8)
        w = net.windows(rows)
        response = (np.ascontiguousarray(w).reshape(-1, w.shape[2]) @ net.filters).reshape(*w.shape[:2], -1)
        at = response.argmax(1)
        hidden = net.features(rows, np.take_along_axis(response, at[:, None], 1)[:, 0])
        error = 1 / (1 + np.exp(-np.clip(hidden @ net.output + net.offset, -30, 30))) - y[picked]
        back = (error[:, None] * net.output[:-1]) * (hidden[:, :-1] > 0) / len(picked)  # only the strongest positions learn
        seen = w[np.arange(len(rows))[:, None], at]
        to_bytes = (back[..., None] * net.filters.T).reshape(*back.shape, WIDTH, EMBEDDED)
        under = rows[np.arange(len(rows))[:, None, None], at[..., None] * STEP + np.arange(WIDTH)]
        embedding = np.zeros_like(net.embedding)
        np.add.at(embedding, under, to_bytes)
        gradients = [embedding, np.einsum("bf,bfk->kf", back, seen), back.sum(0), error @ hidden / len(picked), error.mean(keepdims=True)]
        rate = 0.01 * min(1, 3 * (1 - step / (steps + 1)))
        for x, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            x -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    scores = net.document_scores(texts)
    even = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    for _ in range(25):  # Newton steps of a logistic regression on the documents' means
        p = 1 / (1 + np.exp(-np.clip(net.scale * scores + net.shift, -30, 30)))
        x = np.stack([scores, np.ones_like(scores)])
        curve = (x * (even * p * (1 - p))) @ x.T + 1e-4 * np.eye(2)
        change = np.linalg.solve(curve, x @ (even * (p - y)) + 1e-4 * np.array([net.scale - 1, net.shift]))
        net.scale, net.shift = net.scale - change[0], net.shift - change[1]
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, largest: int, text: str = "text", doc_id: str = "doc_id") -> list[tuple[str, int]]:
    """About ``per_class`` texts for each of the labels 0 and 1, of up to ``largest`` bytes each, picked by hash of the id."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("__id"), F.col(label).cast("int").alias("__label")).distinct()
    counts = {r[0]: r[1] for r in known.groupBy("__label").count().collect()}
    rows: list[tuple[str, int]] = []
    for value, n in sorted(counts.items()):
        picked = known.where((F.col("__label") == value) & (F.pmod(F.xxhash64("__id"), F.lit(n)) < per_class)).limit(2 * per_class)
        found = docs.join(picked, F.col(doc_id) == F.col("__id")).where(F.octet_length(text) <= largest)
        rows += [(r[0], value) for r in found.select(text, doc_id).orderBy(doc_id, text).limit(2 * per_class).collect()]
    return rows


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500, largest: int = 1 << 15, text: str = "text", doc_id: str = "doc_id"
) -> Column:
    """A column that scores texts from 0 to 1: how likely ``label`` is 1.

    Only the ``labels`` given are learned from, joined by id, and only texts are looked at. The network is fitted on
    about ``per_class`` texts of each class (see ``labelled_sample``); every text is then scored whole. Null texts
    count as empty ones, and both get a score.
    """
    rows = labelled_sample(docs, labels, label, per_class, largest, text, doc_id)
    network = train([t for t, _ in rows], [y for _, y in rows])

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(network.probabilities(list(texts)), dtype="float64")

    return scores(F.col(text))
