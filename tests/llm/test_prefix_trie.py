"""The trie of conversations against plain Python. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from transit_analytics.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(talks):
    """Nodes and ends by following every prefix of every conversation."""
    members = defaultdict(list)
    for c, said in sorted(talks.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children, below = defaultdict(set), defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].add(p)
        for d in range(len(p) + 1):
            below[p[:d]].append(p)
    saved = {p: (len(m) - 1) * len(p[-1][1]) if p else 0 for p, m in members.items()}
    nodes = {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), sum(not children[q] for q in below[p]),
              sum(saved[q] for q in below[p])) for p, m in members.items()}
    return nodes, {(c, members[tuple(said)][0], len(said)) for c, said in talks.items()}


@pytest.mark.parametrize("counters", [1 << 24, 1 << 5])
def test_trie_equals_plain_python(spark, monkeypatch, counters):
    monkeypatch.setattr(trie, "SKETCH_COUNTERS", counters)  # a small sketch proves hardly anything, and nothing may change
    rng = random.Random(8)
    rows = []
    for c in range(3, 300):
        said = [(rng.choice(["user", None]), rng.choice(["hi", "né", None, "how are you"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
        rows += [(c, k or None, *t, "clashing name") for k, t in enumerate(said)]
    rows += [(7, 100, "user", "hi", ""), (7, 100, "user", "hi", ""), (None, 1, "user", "hi", "")]  # repeated and without id
    talks = {c: [] for c in range(3, 300)}
    for c, _, role, text, _ in sorted((r for r in rows if r[0]), key=lambda r: (r[0], r[1] or 0, r[2] or "", r[3] or "")):
        talks[c].append((role or "", text or ""))
    nodes, ends = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    want_nodes, want_ends = plain_trie(talks)
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(want_nodes) and set(found) == want_nodes
    assert {tuple(r) for r in ends.collect()} == want_ends
    lists = defaultdict(list)
    for c, *node in sorted(want_ends):
        lists[tuple(node)].append(str(c))
    got = {(r.end_conv_id, r.end_depth): r.ends_sha256 for r in trie.end_digests(ends).collect()}
    assert got == {k: hashlib.sha256(",".join(v).encode()).hexdigest() for k, v in lists.items()}


def test_no_conversations(spark):
    nodes, ends = trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == trie.end_digests(ends).count() == 0
