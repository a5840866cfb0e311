"""Vector searches against comparisons of all pairs. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from transit_analytics.llm import exact_search, hamming_search, vector_tiles

SCHEMA = "vec_id long, embedding array<float>, id string, score int"


def made_rows(n=700, d=16, seed=4):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, d)).astype(np.float32)
    vectors[50:80] = vectors[10]  # ties
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * d, [None] + [1.0] * (d - 1), [float("nan")] * d, [float("inf")] * d, [9.0] * (d - 1)]
    rows += [(10_000 + 100 * i, v, None, 1) for i, v in enumerate(odd)]
    return rows + [(None, [1.0] * d, "no key", 1), rows[0], rows[100]]


def brute(rows, every, k, value, zero):
    kept = {}
    for i, v, *_ in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and (zero or any(v)):
            kept[i] = np.array([value(x) for x in v])
    out = {}
    for q in [i for i in kept if i % every == 0]:
        scores = [(-float(kept[q] @ kept[c]), c) for c in kept if c != q and len(kept[c]) == len(kept[q])]
        out[q] = [(c, -s) for s, c in sorted(scores)[:k]]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("block", [8192, 40])
def test_exact_search_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_tiles, "BLOCK_VECTORS", block)
    rows = made_rows()
    got = exact_search.exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("id") % 50 == 0, 5, 256).collect()
    want = brute(rows, 50, 5, lambda x: np.floor(256 * float(x)), zero=True)
    assert by_query(got) == {q: v for q, v in want.items() if v}


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2**20 + i), float(2**21)], "", 0) for i in range(3)]
    got = exact_search.exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0, 5, 256).collect()
    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [
        (i, 2**28 * (2**28 + 256 * i) + 2**58) for i in (2, 1)]


def test_hashed_search_finds_true_neighbours(spark):
    rows = made_rows(2500, 32)
    got = by_query(hamming_search.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0, 20).collect())
    want = {q: v for q, v in brute(rows, 20, 20, float, zero=False).items() if v}
    assert got.keys() == want.keys()
    vectors = {r[0]: np.array(r[1]) for r in rows if r[0] in range(2500)}
    for q, found in got.items():
        assert len(found) == 20 and q not in dict(found)
        assert all(s == pytest.approx(float(vectors[q] @ vectors[c]), abs=1e-9) for c, s in found)
    assert np.mean([len({c for c, _ in got[q]} & {c for c, _ in want[q]}) / 20 for q in want]) >= 0.9


def test_index_retrieves_every_code_within_the_radius():
    codes = np.random.default_rng(0).integers(0, 2**64, 3000, dtype=np.uint64)
    index = hamming_search.SubstringIndex(codes)
    for radius in (0, 3, 20, 27):
        want = np.bitwise_count(codes[:50, None] ^ codes) <= radius
        assert (index.within(codes[:50], radius) == want).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_search.exact_top_k(none, F.col("id") % 50 == 0, 5, 256).count() == 0
    assert hamming_search.nearest_vectors(none, F.col("id") % 20 == 0, 20).count() == 0
