"""The trie of conversations: which openings they share, and what storing those once would save.

A node is a distinct sequence of first turns.  Prefixes are told apart by
128-bit digests.  A count-min sketch of all digests screens them first: a
prefix that it has seen once belongs to one conversation, and so does all that
follows, so such tails need no grouping.  Only prefixes that may be shared are
shuffled and counted exactly.

The smallest conversation of a node owns it.  Ownership begins at one depth of a
conversation and holds to its end, so sums over subtrees become sums over
conversations, and no task ever holds a subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_analytics.functions.frames import cut_lineage

SKETCH_COUNTERS = 1 << 24  # at most, in each of two rows; a fuller sketch lets more prefixes through to be grouped
BLOCK = 4096


def slots(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """The counters of each digest in both rows of a sketch, numbered through."""
    return np.stack([a & width - 1, width + (b & width - 1)])


def sketch(digests: DataFrame, width: int) -> np.ndarray:
    """How often each counter was met, up to 2, for a table with the columns a and b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(2 * width, np.uint8)
        for batch in batches:
            at, times = np.unique(slots(*(c.to_numpy() for c in batch.columns), width), return_counts=True)
            met[at] = np.minimum(2, met[at] + times)
        blocks = met.reshape(-1, min(BLOCK, width))
        number = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array([blocks[k].tobytes() for k in number], pa.binary())], ["block", "met"])

    @F.pandas_udf("binary")
    def added(met: pd.Series) -> bytes:
        total = np.zeros(len(met.iloc[0]), np.uint8)
        for one in met:
            total = np.minimum(2, total + np.frombuffer(one, np.uint8))
        return total.astype(np.uint8).tobytes()

    out = np.zeros((2 * width // min(BLOCK, width), min(BLOCK, width)), np.uint8)
    for r in digests.select("a", "b").mapInArrow(run, "block long, met binary").groupBy("block").agg(added("met").alias("met")).collect():
        out[r.block] = np.frombuffer(r.met, np.uint8)
    return out.ravel()


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every prefix of every conversation: its depth and digest (a, b), the length of its
    last text and of those before (``before``), and the conversation's turns (``size``) and length (``total``)."""
    spoken = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far, whole = order.rowsBetween(Window.unboundedPreceding, Window.currentRow), Window.partitionBy("conv_id")
    one = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))]
    rows = spoken.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv_id", "turn", "role", "text", "depth", F.length("text").cast("long").alias("chars"), *one).select(
        "conv_id", "depth", F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"),
        (F.sum("chars").over(so_far) - F.col("chars")).alias("before"),
        F.count("*").over(whole).alias("size"), F.sum("chars").over(whole).alias("total"))
    # The empty prefix of every conversation, with turns or without.
    zero = F.lit(0).cast("long")
    roots = rows.where("depth = 1").select("conv_id", "size", "total").unionByName(
        conversations.where("conv_id is not null").select("conv_id", zero.alias("size"), zero.alias("total"))).groupBy("conv_id").agg(
        F.max("size").alias("size"), F.max("total").alias("total"))
    return rows.unionByName(roots.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("before"), "size", "total"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; turns go by number, null first,
    then by role and text, so repeated rows are repeated turns.  Null roles and
    texts count as empty; rows without conv_id are left out.  Conversations
    without turns are known only from ``conversations`` (conv_id) and end at the
    root.  Without any conversation there are no nodes.

    A node is named by its smallest conversation and its depth.  Nodes:
    ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree) and
    ``saved_tokens``, the characters that its subtree saves if each node's last
    text is stored once.  Ends: ``conv_id``, ``end_conv_id`` and ``end_depth``.
    """
    rows = cut_lineage(prefixes(turns, turns.select("conv_id") if conversations is None else conversations))
    width = 1 << min(SKETCH_COUNTERS.bit_length() - 1, (4 * rows.count() + 16).bit_length())
    met = rows.sparkSession.sparkContext.broadcast(sketch(rows.where("depth > 0"), width))

    @F.pandas_udf("boolean")
    def once(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series((met.value[slots(a.to_numpy(), b.to_numpy(), width)] < 2).any(axis=0), index=a.index)

    alone = rows.where("depth > 0").where(once("a", "b")).groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("alone"))
    rows = cut_lineage(rows.join(alone, "conv_id", "left"))
    shared, tails = rows.where("alone is null or depth < alone.depth"), rows.where("depth >= alone.depth")

    node = ["depth", "a", "b"]
    groups = cut_lineage(shared.groupBy(*node).agg(F.min("conv_id").alias("owner"), F.max("size").alias("longest"), F.first("before").alias("before")))
    owners = groups.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min(F.struct("depth", "before")).alias("first"), F.max((F.col("depth") == F.col("longest")).cast("long")).alias("ends"))
    convs = rows.where("depth = 0").select("conv_id", "alone", "total").join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("first.depth", "alone.depth").alias("own"),  # null: it owns no node
        F.coalesce("first.before", "alone.before", "total").alias("not_own"),
        F.when(F.col("alone").isNotNull(), 1).otherwise(F.coalesce("ends", F.lit(0))).cast("long").alias("leaf"))
    known = cut_lineage(shared.join(convs, "conv_id"))
    # The node above the first that a conversation owns belongs to another one; the root's owner is the smallest of all.
    least = groups.where("depth = 0").agg(F.min("owner")).first()[0]
    above = known.where("depth = own - 1 and depth > 0").join(groups.select(*node, "owner"), node).select("conv_id", F.col("owner").alias("above"))
    heads = cut_lineage(convs.where("own is not null").join(above, "conv_id", "left").select(
        "conv_id", "own", F.coalesce("above", F.lit(least).cast("long")).alias("above")))

    counted = known.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.count(F.when((F.col("own") <= F.col("depth") + 1) & (F.col("depth") < F.col("size")), 1)).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.lit(0), F.col("not_own") - F.col("before"))).alias("saved_tokens"))
    count = lambda c: F.lit(c).cast("long")
    single = tails.select("conv_id", "depth", count(1).alias("n_convs"), (F.col("depth") < F.col("size")).cast("long").alias("n_children"),
                          count(1).alias("n_leaves"), count(0).alias("saved_tokens"))
    parent = F.when(F.col("depth") > F.col("own"), F.col("conv_id")).when(F.col("depth") > 0, F.col("above"))
    nodes = counted.drop("a", "b").unionByName(single).join(heads, "conv_id").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    ends = tails.where("depth = size").select("conv_id", F.col("conv_id").alias("end_conv_id"), F.col("depth").alias("end_depth")).unionByName(
        shared.where("depth = size").join(groups.select(*node, "owner"), node).select(
            "conv_id", F.col("owner").alias("end_conv_id"), F.col("depth").alias("end_depth")))
    return nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, ``ends_sha256`` of their ids, ascending and joined by commas.

    Each range of ids is joined where it lies; the hash then runs over the
    joined pieces in order, so however many conversations end at a node, no
    task holds their list.
    """
    node = ["end_conv_id", "end_depth"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.to_pandas().groupby(node, sort=False)["conv_id"].agg([("first", "first"), ("ids", lambda x: ",".join(map(str, x)))])
            yield pa.RecordBatch.from_pandas(found.reset_index(), preserve_index=False)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, hashlib.sha256()
        for batch in batches:
            out = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in (*node, "ids")), strict=True):
                if now == (conv, depth):
                    digest.update(b",")
                else:
                    if now:
                        out.append((*now, digest.hexdigest()))
                    now, digest = (conv, depth), hashlib.sha256()
                digest.update(ids.encode())
            yield table(out)
        if now:
            yield table([(*now, digest.hexdigest())])

    def table(out: list[tuple]) -> pa.RecordBatch:
        conv, depth, digest = zip(*out, strict=True) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())],
                                          [*node, "ends_sha256"])

    pieces = ends.repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id").select(*node, "conv_id").mapInArrow(
        joined, "end_conv_id long, end_depth long, first long, ids string")
    return pieces.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(
        hashed, "end_conv_id long, end_depth long, ends_sha256 string")
