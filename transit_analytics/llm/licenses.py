"""Licences of files: from their text, or else from the directories above them.

Files that may state a licence are compared, whole, with licence texts, notices
and titles by TF-IDF weights, joined term by term; terms are pairs of words.
What surrounds a notice does not count against it.  An SPDX identifier is taken
as it stands.  A file without a licence of its own takes that of the nearest
directory above it that holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_analytics.functions.frames import cut_lineage
from transit_analytics.llm.license_templates import FILLERS, notices, weighted_pairs, whole_texts

# Some of this is in every licence text and notice.
NOTICE = (r"(?i)\b(licen[cs]\w*|copying|spdx|redistribut\w+|public\s+domain|unlicense|permission|warrant(y|ies)|creative\s+commons"
          r"|[al]?gpl(v\d)?|under\W+((the|an?|terms|and|conditions|of)\W+)*(mit|expat|isc|zlib|cc|cc0|0?bsd|apache|(\w+\W+){1,2}bsd))\b")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
# The share of a licence text, by weight, that a file must hold; notices must be complete.
LEAST_SHARE = 0.75
NAME = r"\(*(?!NONE\b|NOASSERTION\b)\w(?:[-+.:\w]*[+\w])?\)*"
IDENTIFIER = rf"(?i)\bSPDX-License-Identifier:[ \t]*({NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{NAME})*)"


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: (t != "") & ~t.isin(*FILLERS))


def stated_identifier(text: Column) -> Column:
    """The SPDX expression that a text declares; several declarations hold together."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(1)))
    joined = F.array_join(F.transform(found, lambda x: F.when(x.rlike(r"(?i)\sOR\s"), F.concat(F.lit("("), x, F.lit(")"))).otherwise(x)), " AND ")
    return F.when(F.size(found) == 1, found[0]).when(F.size(found) > 1, joined)


def match_templates(texts: DataFrame, least: float) -> DataFrame:
    """The template that says most of each text (id, words): (id, license, score, rank), if it is there."""
    rows = weighted_pairs([*whole_texts()], [*notices()])
    models = texts.sparkSession.createDataFrame(
        rows, "template int, license string, place int, term string, weight double, total double")
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = texts.select("id", F.posexplode(F.zip_with("words", following, lambda a, b: F.concat(a, F.lit(" "), b))).alias("at", "term"))
    # The words of a notice follow each other, so all its pairs give the same start.
    found = pairs.join(F.broadcast(models), "term").select(
        "id", "template", "license", "total", "weight", "term", "place", (F.col("at") - F.col("place")).alias("start")).distinct()
    shares = found.groupBy("id", "template", "license", "total", "start", F.col("place").isNull().alias("whole")).agg(
        (F.sum("weight") / F.col("total")).alias("score"))
    close = shares.where(F.col("score") >= F.when(F.col("whole"), least).otherwise(1 - 1e-9))
    # Of texts that hold each other's words, the closest has the largest projection.
    rank = F.col("score") * F.sqrt("total")
    return close.groupBy("id").agg(F.max(F.struct(rank.alias("rank"), F.least("score", F.lit(1.0)).alias("score"), "license")).alias("own"))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", key: str = "doc_id",
                  least: float = LEAST_SHARE) -> DataFrame:
    """The licence of every file.

    All of a text is looked at.  An SPDX identifier counts before all else, and
    then the licence text or notice that the file holds most of, of equals the
    one whose identifier comes last.  GNU licences are named by their version
    alone, and notices that leave the version open give no licence.  Returns,
    per row, the key, the path, ``license``, ``score`` (the share of the licence
    text or notice that is there), and ``inherited_from``, the directory that a
    licence was taken from ("" is the top).  A file without a notice and
    without a licensed directory above it, or without a path, has no licence.
    Null and empty texts have no notices.
    """
    def name_in(p: Column) -> Column:
        return F.element_at(F.split(p, "/"), -1)

    directory = F.regexp_replace(F.col("path"), "/?[^/]*$", "")
    rows = files.select(F.col(key).alias("key"), F.col(path).alias("path"), F.col(text).alias("text")).withColumn("directory", directory)
    noticed = cut_lineage(rows.where(F.col("text").rlike(NOTICE)).select(
        F.monotonically_increasing_id().alias("id"), "key", "path", "directory",
        stated_identifier(F.col("text")).alias("stated"), terms(F.col("text")).alias("words")))
    matched = match_templates(noticed.where("stated is null").select("id", "words"), least)
    stated = F.when(F.col("stated").isNotNull(), F.struct(
        F.lit(float("inf")).alias("rank"), F.lit(1.0).alias("score"), F.col("stated").alias("license")))
    own = (noticed.drop("words").join(matched, "id", "left").withColumn("own", F.coalesce(stated, "own"))
           .where("own is not null").groupBy("key", "path", "directory").agg(F.max("own").alias("own")))
    top = (own.where(name_in(F.col("path")).rlike(LICENCE_FILE)).groupBy("directory")
           .agg(F.max("own").alias("given")).select(F.col("directory").alias("above"), "given"))
    parts = F.split("directory", "/")
    above = F.when(F.col("directory") == "", F.array(F.lit(""))).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = (rows.select("directory").where("directory is not null").distinct()
               .select("directory", F.explode(above).alias("above")).join(top, "above")
               .groupBy("directory").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("near")))
    plain = rows.select("key", "path", "directory")
    same = (F.col("r.key").eqNullSafe(F.col("o.key"))) & (F.col("r.path").eqNullSafe(F.col("o.path")))
    known = plain.alias("r").join(own.select("key", "path", "own").alias("o"), same, "left").select("r.*", "o.own")
    inherits = F.col("own").isNull()
    return known.join(nearest, "directory", "left").select(
        F.col("key").alias(key), F.col("path").alias(path),
        F.coalesce("own.license", "near.given.license").alias("license"),
        F.coalesce("own.score", "near.given.score").alias("score"),
        F.when(inherits, F.col("near.above")).alias("inherited_from"))
