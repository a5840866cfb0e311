"""Text quality by a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it.  Learned filters
slide over the bytes of every chunk and keep their strongest response; the
document's strongest and mean responses give one probability.  The network is
trained and applied in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics.llm.samples import fold, labelled_sample

TRAINING_DOCUMENTS = 6000
FOLDS, HELD_OUT_FOLD = 5, 0
THRESHOLD = 0.3
CHUNK, WIDTH, STRIDE, CHANNELS, FILTERS = 512, 8, 4, 8, 32
STEPS, RATE, DOCUMENTS_A_STEP = 900, 0.01, 32
PADDING = 256
CHUNKS_AT_ONCE = 256


def cut(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' chunks as rows of byte values, and the text that each belongs to."""
    step = CHUNK - WIDTH + STRIDE
    rows, owner = [], []
    for k, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        count = max(1, -(-(len(data) - WIDTH + STRIDE) // step))
        padded = np.full(step * (count - 1) + CHUNK, PADDING, np.int16)
        data = data[: len(padded)]
        padded[: len(data)] = data
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step])
        owner += [k] * count
    return np.concatenate(rows), np.array(owner)


class ByteNetwork:
    """Byte vectors, filters over windows of bytes, and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.bytes = rng.normal(0, 0.5, (PADDING + 1, CHANNELS)).astype(np.float32)
        self.bytes[PADDING] = 0  # windows beyond the end of a text respond with zero
        self.filters = rng.normal(0, 0.2, (WIDTH * CHANNELS, FILTERS)).astype(np.float32)
        self.weights = rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def responses(self, chunks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response in every chunk, at least zero, and where it was."""
        best, at = np.empty((len(chunks), FILTERS), np.float32), np.empty((len(chunks), FILTERS), np.int64)
        for k in range(0, len(chunks), CHUNKS_AT_ONCE):
            vectors = self.bytes[chunks[k : k + CHUNKS_AT_ONCE]].reshape(-1, CHUNK * CHANNELS)
            windows = np.lib.stride_tricks.sliding_window_view(vectors, WIDTH * CHANNELS, axis=1)[:, :: STRIDE * CHANNELS]
            found = (windows.reshape(-1, WIDTH * CHANNELS) @ self.filters).reshape(len(vectors), -1, FILTERS)
            best[k : k + len(found)] = found.max(axis=1)
            if places:
                at[k : k + len(found)] = found.argmax(axis=1)
        return np.maximum(best, 0), at if places else None

    @staticmethod
    def pool(found: np.ndarray, owner: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        counts = np.diff(np.r_[starts, len(owner)])[:, None]
        return np.hstack([np.maximum.reduceat(found, starts), np.add.reduceat(found, starts) / counts])

    def output(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        chunks, owner = cut(texts)
        return self.output(self.pool(self.responses(chunks)[0], owner)).astype(np.float64)

    def gradients(self, texts: list[str], labels: np.ndarray) -> list[np.ndarray]:
        chunks, owner = cut(texts)
        found, at = self.responses(chunks, places=True)
        pooled = self.pool(found, owner)
        error = ((self.output(pooled) - labels) / len(texts)).astype(np.float32)
        top = found == pooled[owner, :FILTERS]
        counts = np.bincount(owner)[owner, None]
        back = error[owner, None] * (self.weights[:FILTERS] * top + self.weights[FILTERS:] / counts) * (found > 0)
        # Only the windows with the strongest responses pass an error back.
        row, column = np.nonzero(back)
        back = back[row, column][:, None]
        codes = chunks[row[:, None], at[row, column][:, None] * STRIDE + np.arange(WIDTH)]
        order = np.argsort(column, kind="stable")
        present, starts = np.unique(column[order], return_index=True)
        filters = np.zeros((FILTERS, WIDTH * CHANNELS), np.float32)
        if len(present):
            filters[present] = np.add.reduceat((back * self.bytes[codes].reshape(-1, WIDTH * CHANNELS))[order], starts)
        passed = (back * self.filters.T[column]).reshape(-1, CHANNELS)
        vectors = np.stack([np.bincount(codes.ravel(), passed[:, c], PADDING + 1) for c in range(CHANNELS)], axis=1)
        vectors[PADDING] = 0
        return [vectors, filters.T, pooled.T @ error, error.sum(keepdims=True)]

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 0) -> ByteNetwork:
        """Minimise the log loss by Adam steps."""
        rng = np.random.default_rng(seed)
        params = [self.bytes, self.filters, self.weights, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-STEPS * DOCUMENTS_A_STEP // len(texts)))])
        for step in range(1, STEPS + 1):
            part = order[(step - 1) * DOCUMENTS_A_STEP : step * DOCUMENTS_A_STEP]
            rate = RATE * (1 - (step - 1) / STEPS)
            for p, a, b, g in zip(params, first, second, self.gradients([texts[i] for i in part], labels[part]), strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Train on at most ``rows`` labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "quality", fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD, rows).toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    network = ByteNetwork()
    return network.fit(sample["text"].tolist(), sample["label"].to_numpy()) if len(sample) else network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``quality_score``, the probability that a whole text is good, to every row.

    Null texts score as empty ones; a column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)  # a fixed number of weights

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = texts.where(texts.notna(), None).tolist()
            yield pd.Series(np.concatenate([shared.value.score(values[k : k + 500]) for k in range(0, len(values), 500)])
                            if values else np.zeros(0), index=texts.index)

    return docs.withColumn("quality_score", score("text"))
