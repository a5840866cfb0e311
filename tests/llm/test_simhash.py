"""Near-duplicate groups against a comparison of all pairs. All rows are made up."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from transit_analytics.llm import simhash


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    spans = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_distance=3):
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in combinations(parent, 2):
        if (a ^ b).bit_count() <= max_distance:
            parent[root(a)] = root(b)
    return {p: root(p) for p in parent}


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, node int")
    got = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    roots = plain_components(set(prints))
    smallest = {}
    for r, p in zip(rows, prints):
        if r[0] is not None:
            smallest[roots[p]] = min(r[0], smallest.get(roots[p], r[0]))
    want = [(r[0], f"{p:016x}", smallest.get(roots[p])) for r, p in zip(rows, prints)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for t in texts[:20]:  # copies with one word changed, added or in capitals
        for _ in range(5):
            w = t.split()
            w[rng.randrange(len(w))] = rng.choice(words)
            texts.append(" ".join(w).upper() if rng.random() < 0.3 else " \n".join(w))
    texts += [None, "", "  \t", "one", "One two", "é É word", "long " * 3_000, texts[0], texts[0]]
    check(spark, [(1000 - i, t, "x", i) for i, t in enumerate(texts)] + [(None, "one", None, None), (3, "one", None, 1)])


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_posting_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = np.random.default_rng(1)
    prints = set()
    for centre in rng.integers(0, 2**64, 12, dtype=np.uint64).tolist():
        for _ in range(30):
            bits = rng.choice(64, rng.integers(0, 7), replace=False)
            prints.add(centre ^ sum(1 << int(b) for b in bits))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "print long")
    labels = {r.node: r.label for r in simhash.components(simhash.links(df, 3)).collect()}
    nodes = dict(zip(prints, simhash.scramble(np.array(signed, np.int64)).tolist()))
    groups = {}
    for p, root in plain_components(prints).items():
        groups.setdefault(root, set()).add(labels.get(nodes[p], nodes[p]))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


def test_chains_and_rings_connect(spark):
    ids = random.Random(2).sample(range(10**6), 207)
    chain, ring = ids[:200], ids[200:]
    ends = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    labels = {r.node: r.label for r in simhash.components(spark.createDataFrame(ends, "a long, b long")).collect()}
    assert labels == dict.fromkeys(chain, min(chain)) | dict.fromkeys(ring, min(ring))
