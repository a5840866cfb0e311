"""Approximate nearest vectors by multi-index hashing.

Vectors are turned into binary codes by a learned rotation.  Codes are split
into substrings, each with an index of its own.  Two codes within a radius
agree in at least one substring up to the radius divided by the number of
substrings, so looking up near values of each substring retrieves every code
within the radius.  What is found is ranked by its real inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_analytics.llm.vector_tiles import Scorer, search_tiles, usable

SAMPLE_VECTORS = 10_000  # vectors that the rotation and the radius are learned from
SAMPLE_QUERIES = 500
TURNS = 30
BITS = 64
SUBSTRINGS = 4
COVERED = 0.96  # share of true neighbours within the radius, on the sample


@dataclass
class Codes:
    """A centre, a rotation and the search radius in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)
        out = np.zeros((len(vectors), BITS // 8), np.uint8)
        out[:, : bits.shape[1]] = bits
        return out.view(np.uint64).ravel()


def learn_codes(sample: np.ndarray, k: int, seed: int = 0) -> Codes:
    """Rotate the principal directions so that signs lose least, and find the radius that covers true neighbours."""
    centre = sample.mean(axis=0)
    _, directions = np.linalg.eigh(np.cov((sample - centre).T, ddof=0).reshape(sample.shape[1], -1))
    directions = directions[:, ::-1][:, :BITS]
    plane = (sample - centre) @ directions
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(plane.shape[1],) * 2))[0]
    for _ in range(TURNS):
        u, _, v = np.linalg.svd(np.where(plane @ turn > 0, 1.0, -1.0).T @ plane)
        turn = (u @ v).T
    codes = Codes(centre, directions @ turn)
    coded = codes.encode(sample)
    distances = []
    for i in range(min(SAMPLE_QUERIES, len(sample))):
        near = sample @ sample[i]
        near[i] = -np.inf
        best = np.argsort(-near)[: min(k, len(sample) - 1)]
        distances.append(np.bitwise_count(coded[best] ^ coded[i]))
    spread = np.concatenate(distances)
    codes.radius = int(np.quantile(spread, COVERED, method="higher")) if len(spread) else BITS
    return codes


class SubstringIndex:
    """One block's codes, to be found by the values of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = [np.unique(p, return_inverse=True) for p in self.split(codes)]

    @staticmethod
    def split(codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint16).reshape(len(codes), SUBSTRINGS).T

    def within(self, asked: np.ndarray, radius: int) -> np.ndarray:
        """Which codes lie within ``radius`` of each code asked for."""
        found = np.zeros((len(asked), len(self.codes)), bool)
        for (values, bucket), wanted in zip(self.parts, self.split(asked), strict=True):
            near = np.bitwise_count(wanted[:, None] ^ values) <= radius // SUBSTRINGS
            found |= near[:, bucket]
        row, column = np.nonzero(found)
        found[row, column] = np.bitwise_count(asked[row] ^ self.codes[column]) <= radius
        return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every query's ``k`` nearest of all other vectors by inner product, nearly all of them the true ones.

    Vectors that are null, empty, zero or hold a null or non-finite component
    take no part, nor do rows without a key.  A repeated key counts once, with
    its smallest vector.  ``is_query`` is a condition on the column ``id``.
    Where a block holds fewer than ``k`` codes within the radius, all of it is
    compared, so a query gets ``k`` neighbours whenever there are as many.
    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    sample = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").collect()]
    length = max((len(v) for v in sample), default=0)
    codes = learn_codes(np.array([v for v in sample if len(v) == length]), k) if sample else None

    def scorer(candidates: np.ndarray) -> Scorer:
        known = codes is not None and candidates.shape[1] == len(codes.centre)  # other lengths are compared in full
        index = SubstringIndex(codes.encode(candidates)) if known else None

        def score(queries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if index is not None:
                near = index.within(codes.encode(queries), codes.radius) & counts
                counts = np.where(near.sum(axis=1, keepdims=True) < k, counts, near)
            scores = np.zeros(counts.shape)
            for i, found in enumerate(counts):
                at = np.flatnonzero(found)
                scores[i, at] = candidates[at] @ queries[i]
            return scores, counts

        return score

    return search_tiles(rows, is_query, k, scorer, "double")
