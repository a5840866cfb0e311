"""Periodic runs against a search over all periods. All texts are made up."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from transit_analytics.llm.periodic_runs import collapse_runs, solve, tiles, z_function


def plain_runs(words):
    """(start, length, period) of all runs, by trying every period."""
    n, out = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(24, 3 * q) and (start, length) not in out:
                out[start, length] = q
    return sorted((s, n, q) for (s, n), q in out.items())


def looped(rng, n, letters):
    """Random words with loops of random periods laid over them."""
    words = rng.choices(letters, k=n)
    for _ in range(rng.randint(0, 4) if n else 0):
        a, q = rng.randrange(n), rng.choice([1, 2, 3, 5, 7, 8, 15, 16, 17, 31, 32, 40, 64, 100])
        for i in range(a + q, min(n, a + q * rng.randint(2, 9) + rng.randint(0, q))):
            words[i] = words[i - q]
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    sizes = [0, 1, 23, 24, 25, 60, 200, 700, 1500]
    found = [" ".join(looped(rng, rng.choice(sizes), rng.choice(["ab", "abc", "abcdefghijklmnop"]))) for _ in range(250)]
    return [*found, None, "", " \t\n", "a " * 5000, "x y " * 40, *found[:5]]


def test_runs_equal_a_search_over_all_periods(spark, texts):
    rows = [(i if i % 20 else None, t, "clashing name") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)
    got = sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect())
    want = []
    for key, text, _ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        want.append((key or 0, " ".join(w.decode() for i, w in enumerate(words) if i not in gone), runs))
    assert got == sorted(want)


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=200, deadline=None)
@given(s=st.lists(st.integers(0, 1), min_size=1, max_size=40))
def test_z_function(s):
    assert z_function(s) == [next((k for k in range(len(s) - i) if s[k] != s[i + k]), len(s) - i) for i in range(len(s))]


def test_plain_text_gives_no_tiles_and_stretches_have_their_smallest_period():
    import numpy as np

    assert not list(tiles(np.arange(5000) % 4999))
    assert solve([1, 2] * 24, 16, 16) == [(0, 48, 2)]
