"""Jobs that run the operators of this package over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_analytics.functions.frames import bounded_broadcast, cut_lineage
from transit_analytics.llm import quality, toxicity
from transit_analytics.llm.bpe import encode_documents
from transit_analytics.llm.exact_search import exact_top_k
from transit_analytics.llm.hamming_search import nearest_vectors
from transit_analytics.llm.language_model import score_texts
from transit_analytics.llm.packing import pack_documents
from transit_analytics.llm.samples import fold
from transit_analytics.llm.simhash import near_duplicates
from transit_analytics.llm.token_shards import count_tokens, read_token_shards, write_token_shards
from transit_analytics.llm.warc import read_warc, write_warc
from transit_analytics.session import new_work_dir

END_ID = 1


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again: token counts and digests of both."""
    return encode_documents(table(spark, folder, "documents"), vocabulary_file(), digests=True)


def token_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, read them back and give each one's place and checksum."""
    path = f"{new_work_dir(spark, 'token-shards')}/shards"
    write_token_shards(table(spark, folder, "documents"), path, vocabulary_file(), END_ID)
    return read_token_shards(spark, path, checksums=True)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near-equal text."""
    return near_duplicates(table(spark, folder, "documents"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents; the held-out fold shows how far to trust it."""
    docs = table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, table(spark, folder, "labels")))
    held_out = quality.fold(F.col("doc_id"), quality.FOLDS) == quality.HELD_OUT_FOLD
    return with_prediction(scored, held_out, "quality_score", quality.THRESHOLD)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all documents; the held-out fold shows how far to trust it."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")))
    held_out = toxicity.fold(F.col("doc_id"), toxicity.FOLDS) == toxicity.HELD_OUT_FOLD
    return with_prediction(scored, held_out, "toxicity_score", toxicity.THRESHOLD)


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under models that have not seen a seventh of them."""
    seen = fold(F.col("doc_id"), 7) != 2
    scored = score_texts(table(spark, folder, "documents"), seen)
    return scored.withColumn("held_out", ~F.col("learned")).drop("learned")


def with_prediction(scored: DataFrame, held_out: Column, score: str, threshold: float) -> DataFrame:
    rows = scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def with_lengths(docs: DataFrame) -> DataFrame:
    """What packing needs of each document: tokens with the end token, source, and cluster of equal texts."""
    counted = count_tokens(docs.select("doc_id", "source", "text"), vocabulary_file())
    return counted.select("doc_id", "source", F.xxhash64("text").alias("cluster"), (F.col("n_tokens") + 1).alias("n_tokens"))


def join_near_copies(lengths: DataFrame, docs: DataFrame) -> DataFrame:
    """Put documents of near-equal texts, and not only of equal ones, into one cluster."""
    # Grouped by text, not by doc_id, which rows may lack or repeat.
    groups = near_duplicates(docs.select(F.xxhash64("text").alias("cluster"), "text"), key="cluster")
    others = bounded_broadcast(cut_lineage(groups.where("cluster != component_id").select("cluster", "component_id").distinct()))
    return lengths.join(others, "cluster", "left").withColumn("cluster", F.coalesce("component_id", "cluster")).drop("component_id")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences that hold no near copies of each other."""
    docs = table(spark, folder, "documents")
    return pack_documents(join_near_copies(with_lengths(docs), docs))


def exact_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all, by integer inner product."""
    return exact_top_k(table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5, scale=256)


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read them back."""
    path = f"{new_work_dir(spark, 'archive')}/warc"
    write_warc(table(spark, folder, "pages"), path, date="2025-01-01T00:00:00Z")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    number = lambda c: F.when(page(c) != "", page(c).cast("long"))
    return read_warc(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
