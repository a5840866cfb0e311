"""Toxicity scores by boosted trees over a few dense measures of a text.

The lexicon of toxic words is learned from labelled documents.  A text is then
described by how densely and how variedly it uses that lexicon, how often such
a word stands near the second person, its capitals and punctuation, and how
often letters are disguised as digits or signs.  Gradient-boosted trees turn
the measures into a score, and isotonic regression into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics.functions.frames import cut_lineage
from transit_analytics.llm.samples import fold, labelled_sample

TRAINING_DOCUMENTS = 12_000
FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3
TEXTS_AT_ONCE = 100  # whose distinct words a task holds
PARTS = 3  # parts of the training sample; each is measured with a lexicon learned from the others
LEAST_DOCUMENTS = 3  # toxic documents in which a word must occur to count
LEAST_ODDS = 8.0  # and how much more often than in others
LEXICON_WORDS = 2000
NEAR = 4  # words
WORD = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"[^\W\d_]+[0134578@$!*][0134578@$!*\w]*[^\W\d_]")
PLAIN = str.maketrans("0134578@$!", "oieastbasi")
# The second person in English, German, French and Spanish.
YOU = {"you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te",
       "toi", "ton", "ta", "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros"}


def measures(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one whole text."""
    text = text or ""
    words = WORD.findall(text.lower())
    n = len(words) or 1
    hits = [i for i, w in enumerate(words) if w in lexicon]
    disguised = DISGUISED.findall(text)
    unmasked = [w for w in (d.lower().translate(PLAIN) for d in disguised) if w in lexicon]
    found = {words[i] for i in hits} | {*unmasked}
    near = sum(not YOU.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    size = len(data) or 1
    weights = [lexicon[w] for w in found]
    return [
        (len(hits) + len(unmasked)) / n, float(len(found)), sum(weights), max(weights, default=0.0),
        sum(lexicon[words[i]] for i in hits) / n, near / n,
        np.count_nonzero((data >= 65) & (data <= 90)) / size, text.count("!") / size, text.count("?") / size,
        len(disguised) / n,
    ]


def learn_lexicon(words: DataFrame) -> list[dict[str, float]]:
    """For each part of the sample a lexicon learned from the other parts, then one learned from all.

    ``words`` has a row (part, label, word) for each distinct word of a
    document.  A word's weight is its log odds times the share of toxic
    documents that use it, so that chance finds weigh little.
    """
    sizes = {(r.part, r.label): r.n for r in words.where("word = ''").groupBy("part", "label").agg(F.count("*").alias("n")).collect()}
    columns = [F.count(F.when((F.col("part") == p) & (F.col("label") == y), 1)).alias(f"{y}_{p}")
               for y in (0, 1) for p in range(PARTS)]
    toxic = sum((F.col(f"1_{p}") for p in range(PARTS)), F.lit(0))
    # A word that is common enough in toxic documents for any part is so at least once here.
    likely = F.lit(False)
    for left_out in range(PARTS + 1):
        used = [p for p in range(PARTS) if p != left_out]
        bad, good = (sum((F.col(f"{y}_{p}") for p in used), F.lit(0)) for y in (1, 0))
        n_bad, n_good = (sum(sizes.get((p, y), 0) for p in used) for y in (1, 0))
        likely |= (bad + 0.5) / (n_bad + 1) >= 0.99 * LEAST_ODDS * (good + 0.5) / (n_good + 1)
    counts = (words.where("word != ''").groupBy("word").agg(*columns).where((toxic >= LEAST_DOCUMENTS) & likely)
              .orderBy(toxic.desc(), "word").toPandas())
    out = []
    for left_out in range(PARTS + 1):
        used = [p for p in range(PARTS) if p != left_out]
        bad, good = (sum(counts[f"{y}_{p}"] for p in used) for y in (1, 0))
        n_bad, n_good = (sum(sizes.get((p, y), 0) for p in used) for y in (1, 0))
        odds = (bad + 0.5) / (n_bad + 1) / ((good + 0.5) / (n_good + 1))
        kept = counts["word"][(bad >= LEAST_DOCUMENTS) & (odds >= LEAST_ODDS)].index
        weight = (np.log(odds) * bad / max(n_bad, 1)).loc[kept].sort_values(ascending=False, kind="stable")[:LEXICON_WORDS]
        out.append(dict(zip(counts["word"].loc[weight.index], weight.astype(float), strict=True)))
    return out


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None  # None: the sample held one label only
    bounds: list[float]
    chances: list[float]


def measured(docs: DataFrame, lexicons: list[dict[str, float]], part: str | None = None) -> DataFrame:
    """Add the column ``features``; ``part`` names the column that chooses the lexicon."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)  # bounded by LEXICON_WORDS

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, parts in batches:
            yield pd.Series([measures(t, shared.value[p]) for t, p in zip(texts, parts, strict=True)], dtype=object)

    return docs.withColumn("features", features("text", F.col(part) if part else F.lit(len(lexicons) - 1)))


def distinct_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row (part, label, word) for each distinct word of a text, and one with '' to count the texts."""
    for frame in frames:
        for at in range(0, len(frame), TEXTS_AT_ONCE):
            some = frame.iloc[at : at + TEXTS_AT_ONCE]
            found = [[*{*WORD.findall(t.lower())}, ""] for t in some["text"]]
            yield some[["part", "label"]].assign(word=found).explode("word")


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents outside the held-out fold."""
    chosen = labelled_sample(docs, labels, "toxic", fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD, rows)
    sample = cut_lineage(chosen.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int")))

    lexicons = learn_lexicon(sample.mapInPandas(distinct_words, "part int, label int, word string"))
    train = cut_lineage(measured(sample, lexicons, "part").select("part", F.col("label").cast("double").alias("label"),
                                                                   array_to_vector("features").alias("features")).coalesce(4))
    if train.select("label").distinct().count() < 2:
        only = train.agg(F.avg("label")).first()[0]
        return ToxicityModel(lexicons[-1], None, [0.0], [0.0 if only is None else only])
    # The last part calibrates what trees grown on the other parts say.
    grow = train.where(F.col("part") < PARTS - 1)
    if grow.select("label").distinct().count() < 2:
        grow = train
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(grow)
    scored = trees.transform(train).where(F.col("part") == PARTS - 1).select("label", vector_to_array("probability")[1].alias("score"))
    if scored.isEmpty():
        scored = trees.transform(train).select("label", vector_to_array("probability")[1].alias("score"))
    curve = IsotonicRegression(featuresCol="score").fit(scored)
    return ToxicityModel(lexicons[-1], trees, curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score``, the probability that a whole text is toxic, to every row.

    Null texts score as empty ones; a column of that name is replaced.
    """
    if model.trees is None:
        return docs.withColumn("toxicity_score", F.lit(float(model.chances[0])))
    own = "__toxicity"
    rows = measured(docs.select(F.struct("*").alias(own), F.col("text")), [model.lexicon])
    scored = model.trees.transform(rows.withColumn("features", array_to_vector("features")))
    bounds, chances = model.bounds, model.chances

    @F.pandas_udf("double")
    def calibrated(score: pd.Series) -> pd.Series:
        return pd.Series(np.interp(score, bounds, chances), index=score.index)

    return scored.select(f"{own}.*", calibrated(vector_to_array("probability")[1]).alias("__score")).withColumn(
        "toxicity_score", F.col("__score")).drop("__score")
