"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept and returns rows with the same
columns; the last returns the sequences.  Stages are written as Parquet and
read again, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_analytics.llm import quality, toxicity
from transit_analytics.llm.jobs import table, with_lengths
from transit_analytics.llm.packing import pack_documents
from transit_analytics.llm.simhash import near_duplicates
from transit_analytics.session import new_work_dir


def aside(docs: DataFrame) -> DataFrame:
    """Texts to score, with the whole row in one column, so that no name of a document's column clashes with a score."""
    return docs.select(F.struct("*").alias("document"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are scored like any other; repeated rows fare alike.
    """
    scored = quality.score_quality(aside(docs), quality.fit_quality(docs, table(spark, sf_dir, "labels")))
    return scored.where(F.col("quality_score") >= quality.THRESHOLD).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic.

    Null and empty texts are scored like any other; repeated rows fare alike.
    """
    scored = toxicity.score_toxicity(aside(docs), toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels")))
    return scored.where(F.col("toxicity_score") < toxicity.THRESHOLD).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-equal texts: that with the smallest doc_id.

    Rows without a doc_id come last, and of rows that repeat one the first in
    the table stays.  ``docs`` is read twice and must give its rows in the same
    order, as a written table does.
    """
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    groups = near_duplicates(numbered.select(place.alias("place"), "text"), key="place")
    others = groups.where("place != component_id").select("place.__row")
    return numbered.join(others, "__row", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; null and empty texts take the room of an end token."""
    return pack_documents(with_lengths(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
