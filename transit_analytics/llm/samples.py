"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters of the texts in a training sample, all together.
SAMPLE_CHARACTERS = 60_000_000


def fold(key: Column, folds: int) -> Column:
    """The part, from 0, in which a row falls by the CRC-32 of its key as text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int,
                    characters: int = SAMPLE_CHARACTERS) -> DataFrame:
    """At most ``rows`` labelled documents (doc_id, text, label) for which ``learn`` holds.

    The choice follows a hash of the key, so it is the same in every run.  The
    sample ends early, after whole texts, where it would hold more than
    ``characters``; a text of any length can be part of it.  Rows without a
    label, a key or a text teach nothing and are left out.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    chosen = (labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label")).orderBy(*order).limit(rows))
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    # No more rows than were chosen, so one window holds their lengths.
    held = F.sum(F.length("text")).over(Window.orderBy(*order, "text"))
    first = F.row_number().over(Window.orderBy(*order, "text")) == 1
    return texts.withColumns({"held": held, "first": first}).where((F.col("held") <= characters) | F.col("first")).select("doc_id", "text", "label")
