"""The language models against plain Python and the rules of probability. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from transit_analytics.llm.language_model import DEPTH, END, GramTable, context_tree, log_gamma, score_grams, score_texts

ODD = [None, "", " \t\n", "word " * 3000, "É ñandú\x00 \x1c 漢字 🙂", "the the the", "the the the"]


def plain(texts, learned, depth):
    """Both scores by recursion over the tree of each binary decision."""
    coded = [[*(t or "").translate({c: c + 32 for c in range(65, 91)}).encode().split(), END] for t in texts]
    tokens = Counter(w for c, y in zip(coded, learned, strict=True) if y for w in c)
    base = math.log10(sum(tokens.values()) + len(tokens) + 1)
    counts, asked = Counter(), []
    for c, y in zip(coded, learned, strict=True):
        data, steps = bytes(depth) + b" ".join(c), []
        for i in range(depth, len(data)):
            for k in range(8):
                steps.append((data[i - depth : i], (1 << k) | data[i] >> 8 - k, data[i] >> 7 - k & 1))
        asked.append(steps)
        if y:
            for ctx, node, bit in steps:
                for d in range(depth + 1):
                    counts[ctx[depth - d :], node, bit] += 1
    children = {}
    for steps in asked:
        for ctx, node, _ in steps:
            for d in range(depth):
                children.setdefault((ctx[depth - d :], node), set()).add(ctx[depth - d - 1 :])

    def own(ctx, node):
        a, b = counts[ctx, node, 0], counts[ctx, node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    known = {}

    def weighted(ctx, node):
        if (ctx, node) not in known:
            e = own(ctx, node)
            if len(ctx) < depth:
                s = sum(weighted(c, node) for c in children[ctx, node])
                e = max(e, s) + math.log(math.exp(e - max(e, s)) + math.exp(s - max(e, s))) - math.log(2)
            known[ctx, node] = e
        return known[ctx, node]

    def chance(ctx, node):
        total, left = 0.0, 1.0
        for d in range(depth + 1):
            c = ctx[depth - d :]
            share = 1 if d == depth else math.exp(own(c, node) - math.log(2) - weighted(c, node))
            total += left * share * (counts[c, node, 1] + 0.5) / (counts[c, node, 0] + counts[c, node, 1] + 1)
            left *= 1 - share
        return total

    return [(len(c), sum(w in tokens for w in c), sum(tokens.values()), sum(math.log10(tokens[w] + 1) - base for w in c),
             sum(math.log10(p if bit else 1 - p) for ctx, node, bit in s for p in [chance(ctx, node)]))
            for c, s in zip(coded, asked, strict=True)]


def test_scores_equal_plain_recursion(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["The", "then", "other", "tha", "é", "is"], k=rng.randint(1, 25))) for _ in range(30)] + ODD
    rows = [(i if i % 9 else None, t, i % 3 != 0, f"{i}", "clashing name") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, use boolean, row string, learned string").repartition(3)
    got = score_texts(docs.withColumn("text", F.col("text")), F.col("use"), key="row").collect()
    want = plain(texts, [r[2] for r in rows], DEPTH)
    assert len(got) == len(rows)
    for r in got:
        tokens, known, trained, base, score = want[int(r.row)]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.learned) == (tokens, known, trained, rows[int(r.row)][2])
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.score == pytest.approx(score, rel=1e-9, abs=1e-6)


def test_chances_of_all_bytes_add_up_to_one(spark):
    counts = F.when(F.col("id") == 98, 5).otherwise(0).cast("long")  # "abcb", five times
    grams = spark.range(256).select((F.col("id") + 0x61626300).alias("gram"), counts.alias("n"))
    total = context_tree(grams, 3).agg(F.sum(F.pow(F.lit(10.0), "log10p")), F.max("log10p")).first()
    assert total[0] == pytest.approx(1) and 10 ** total[1] > 0.3


def test_without_rows_or_learning_texts(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    got = {r.doc_id: r for r in score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert got[None].score == pytest.approx(-8 * math.log10(2)) and got[None].n_known == 0 and got[1].train_tokens == 0


def test_log_gamma():
    values = np.array([0.5, 1.0, 1.5, 7.5, 1e4 + 0.5, 1e9])
    assert log_gamma(values) == pytest.approx([math.lgamma(v) for v in values], rel=1e-10, abs=1e-9)


def test_slices_of_the_table_add_up(spark):
    rng = random.Random(2)
    texts = spark.createDataFrame([(i, " ".join(rng.choices(["ab", "b", "cab"], k=i)).encode()) for i in range(40)], "row long, text binary")
    table = spark.createDataFrame([(a << 8 | b, float(a + b), 1) for a in (0, 32, 97, 98, 99) for b in (32, 97, 98, 99, 255)],
                                  "gram long, log10p double, n long")
    assert sorted(score_grams(texts, table, 1, slice_grams=4).collect()) == sorted(score_grams(texts, table, 1).collect())


def test_gram_table():
    grams = np.random.default_rng(1).choice(1 << 48, 20_000, replace=False)
    table = GramTable(grams[:10_000], np.arange(10_000) + 1.0, np.arange(10_000))
    assert (table(grams) == np.r_[np.arange(10_000) + 1.0, np.zeros(10_000)]).all()
    assert (GramTable(grams[:0], np.zeros(0), grams[:0])(grams) == 0).all()
