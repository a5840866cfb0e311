"""Exact nearest vectors by tiled matrix products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_analytics.llm.vector_tiles import Scorer, search_tiles, usable

EXACT = 2.0**53  # products and sums of whole numbers below this are exact in doubles


def integer_products(candidates: np.ndarray) -> Scorer:
    limit = EXACT / max(1.0, float(np.abs(candidates).max(initial=0))) / candidates.shape[1]

    def score(queries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if np.abs(queries).max(initial=0) < limit:
            return (queries @ candidates.T).astype(np.int64), counts
        return queries.astype(np.int64) @ candidates.T.astype(np.int64), counts

    return score


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, scale: float, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every query's ``k`` highest integer inner products with all other vectors.

    Components are turned into floor(scale * x).  Vectors that are null, empty
    or hold a null or non-finite component take no part, nor do rows without a
    key.  A repeated key counts once, with its smallest vector.  ``is_query``
    is a condition on the column ``id``.  Scores are exact within a long.
    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector")))
    coded = rows.select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    return search_tiles(coded, is_query, k, integer_products, "long")
