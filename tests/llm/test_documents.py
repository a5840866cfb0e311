"""Classifiers, packing and the pipeline on small made-up documents."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from transit_analytics.llm import jobs, packing, quality, toxicity

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnoprstu", k=2 + i % 8)) for i in range(300)]
INSULTS = ["blorgan", "snivelt", "crudwick"]  # made up for the test
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def made_documents(n=500):
    rng = random.Random(7)
    docs, labels = [], []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(5, 150))
        good, toxic = rng.random() > 0.25, rng.random() < 0.3
        if toxic:
            for _ in range(rng.randint(2, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        text = (" " if good else " ### || ").join(words)
        docs.append((i, text, "en", f"s{i % 5}", len(text)))
        labels.append((i, int(good), int(toxic)))
    odd = [None, "", "   ", "x" * 100_000, "\x00 é 漢字 🙂"]
    docs += [(n + i, t, None, None, None) for i, t in enumerate(odd)] + [(None, "no key", "en", "s1", 6), docs[0]]
    return docs, labels + [(n, None, None), (10**6, 1, 1), (None, 0, 0)]


@pytest.fixture(scope="module")
def tables(spark):
    docs, labels = made_documents()
    return spark.createDataFrame(docs, SCHEMA).cache(), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def held_out_accuracy(scored, labels, score, label, folds, held_out):
    rows = scored.where(quality.fold(F.col("doc_id"), folds) == held_out).join(labels.where(F.col(label).isNotNull()), "doc_id")
    return rows.agg(F.avg((F.col(score) >= 0.3).cast("int").eqNullSafe(F.col(label)).cast("int"))).first()[0]


def test_quality_on_held_out_documents(spark, tables):
    docs, labels = tables
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    assert scored.columns == [*docs.columns, "quality_score"] and scored.count() == docs.count()
    assert scored.where("quality_score is null or quality_score < 0 or quality_score > 1").isEmpty()
    assert held_out_accuracy(scored, labels, "quality_score", "quality", quality.FOLDS, quality.HELD_OUT_FOLD) > 0.95


def test_toxicity_on_held_out_documents(spark, tables):
    docs, labels = tables
    docs = docs.withColumn("features", F.lit("clashing name"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert scored.columns == [*docs.columns, "toxicity_score"] and scored.count() == docs.count()
    assert scored.where("toxicity_score is null or toxicity_score < 0 or toxicity_score > 1").isEmpty()
    assert held_out_accuracy(scored, labels, "toxicity_score", "toxic", toxicity.FOLDS, toxicity.HELD_OUT_FOLD) > 0.95


def test_classifiers_without_labels(spark, tables):
    docs, labels = tables[0].limit(5), tables[1].limit(0)
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).where("quality_score is not null").count() == 5
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("toxicity_score is not null").count() == 5
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs, labels)).count() == 0


def test_network_sees_every_byte():
    network = quality.ByteNetwork()
    chunks, owner = quality.cut(["a" * 3000 + "\x01" + "a" * 100, "", None])
    assert 1 in chunks[owner == 0] and (chunks[owner > 0] == quality.PADDING).all()
    assert network.score(["a" * 5000 + "#" * 16]) != network.score(["a" * 5016])


def test_packing_keeps_all_tokens_and_conflicts_apart(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([1, 5, 30, 90, 99, 100, 101, 350]), rng.choice(["a", "b", "c", "a", None]),
             rng.choice([1, 2, None, 10 + i, 10 + i]), "x") for i in range(900)]
    rows += [(5000, 0, "a", 1, "x"), (5001, None, "a", 1, "x"), (None, 7, "b", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens int, source string, cluster long, bin string")
    got = packing.pack_documents(docs, capacity=100, group_documents=300).toPandas()
    kept = pd.DataFrame([r for r in rows if r[1]], columns=["doc_id", "size", "source", "cluster", "x"])
    assert got.groupby("doc_id", dropna=False).n_tokens.sum().sort_index().tolist() == kept.groupby(
        "doc_id", dropna=False)["size"].sum().sort_index().tolist()
    assert got.groupby("bin_id").n_tokens.sum().max() <= 100
    assert not got.duplicated(["bin_id", "place"]).any()
    both = got.merge(kept, on="doc_id")
    assert not both.assign(source=both.source.fillna("none")).duplicated(["bin_id", "source"]).any()
    assert not both[both.cluster.notna()].duplicated(["bin_id", "cluster"]).any()
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_tightest_compatible_bin_is_found():
    bins = packing.Bins(10)
    assert bins.put(7, 1) == (0, 0) and bins.put(6, 2) == (1, 0)
    assert bins.put(3, 1) == (1, 1)  # bin 0 fits better but holds this source
    assert bins.put(3, 4) == (0, 1) and bins.put(1, 1) == (2, 0)


def test_pipeline_stages(spark, tables, tmp_path):
    import corpus_pipeline

    docs, labels = tables
    copies = docs.where("doc_id < 40").withColumn("doc_id", F.col("doc_id") + 10_000)
    folder = str(tmp_path)
    docs.union(copies).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).where("doc_id is not null").collect()}
    truth = {r.doc_id: r for r in labels.collect()}
    assert not packed & set(range(10_000, 10_040))
    known = [i for i in packed if i in truth and i < 500]
    assert sum(truth[i].quality and not truth[i].toxic for i in known) > 0.95 * len(known)
    clean = [i for i, r in truth.items() if i is not None and i < 500 and r.quality and not r.toxic]
    assert len(packed & set(clean)) > 0.95 * len(clean)


def test_packing_counts_tokens_once(spark, sf0001):
    plan = jobs.packing_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_near_copies_are_packed_apart(spark, tmp_path):
    rng = random.Random(5)
    text = rng.choices(WORDS, k=400)
    docs = [(i, " ".join([*text[:-1], f"end{i}"]), "en", f"s{i}", 0) for i in range(6)]  # made-up near copies, each of its own source
    docs += [(100 + i, " ".join(rng.choices(WORDS, k=20)), "en", f"t{i}", 0) for i in range(6)]
    spark.createDataFrame([(i, t[:1500] + t[-5:] if i < 6 else t, *rest) for i, t, *rest in docs], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet")
    near = jobs.near_duplicates_job(spark, str(tmp_path)).where("doc_id < 6").toPandas()
    clusters = near.set_index("doc_id").component_id
    assert clusters.nunique() < 6
    got = jobs.packing_job(spark, str(tmp_path)).toPandas()
    assert set(got.doc_id) == {d[0] for d in docs}
    both = got[got.doc_id < 6].assign(cluster=lambda x: x.doc_id.map(clusters))
    assert not both.groupby("bin_id").doc_id.nunique().gt(both.groupby("bin_id").cluster.nunique()).any()
