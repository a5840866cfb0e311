"""Search of a query set against all vectors, tile by tile.

Queries and candidates are dealt into blocks of bounded size, and every pair of
blocks meets in a task of its own.  A tile returns each query's best matches
among its candidates; these short lists are merged in a tree.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
QUERIES_AT_ONCE = 128
FAN_IN = 16

# Takes queries and the pairs that may count; returns all pairs' scores and the pairs that do count.
Scorer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def read_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; of a repeated id the smallest vector."""
    ids = block.column("id").to_numpy()
    vectors = block.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) > 0]]
    return ids[order], vectors[order]


def best_pairs(scores: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores, ties to the smaller column."""
    kept = counts
    if scores.shape[1] > k:
        floor = np.where(counts, scores, scores.min() - 1)
        least = np.partition(floor, -k, axis=1)[:, -k]
        kept = counts & (scores >= least[:, None])
    row, column = np.nonzero(kept)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    short = np.arange(len(row)) - first < k
    return row[short], column[short]


def search_tiles(vectors: DataFrame, is_query: Column, k: int, scorer: Callable[[np.ndarray], Scorer], score_type: str) -> DataFrame:
    """The ``k`` best candidates of every query among ``vectors`` (id, vector).

    All rows are candidates but the query's own id.  ``scorer`` takes a block
    of candidates and returns what scores queries against it.  Only vectors of
    equal length are compared.  Returns query_id, rank, vec_id and score.
    """
    total, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    across, down = (max(1, -(-n // BLOCK_VECTORS)) for n in (total, queries))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    left = vectors.where(is_query).select("id", "vector", length, deal(down).alias("down"), all_of(across).alias("across"))
    right = vectors.select(F.col("id").alias("id"), F.col("vector").alias("vector"), length, deal(across).alias("across"), all_of(down).alias("down"))

    def tile(key: tuple, asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float64))]
        if len(asked) and len(offered):
            query_ids, questions = read_block(asked)
            ids, candidates = read_block(offered)
            score = scorer(candidates)
            for at in range(0, len(query_ids), QUERIES_AT_ONCE):
                own = query_ids[at : at + QUERIES_AT_ONCE]
                scores, counts = score(questions[at : at + QUERIES_AT_ONCE], own[:, None] != ids)
                row, column = best_pairs(scores, counts, k)
                found.append((own[row], ids[column], scores[row, column]))
        columns = [np.concatenate(c) for c in zip(*found[len(found) > 1 :], strict=True)]
        kind = pa.int64() if score_type == "long" else pa.float64()
        return pa.table([pa.array(columns[0]), pa.array(np.full(len(columns[0]), key[1].as_py())), pa.array(columns[1]),
                         pa.array(columns[2]).cast(kind)], names=["query_id", "part", "vec_id", "score"])

    keys = ["length", "across", "down"]
    lists = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        tile, f"query_id long, part long, vec_id long, score {score_type}")
    while True:
        across = -(-across // FAN_IN)
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN))
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if across == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")
