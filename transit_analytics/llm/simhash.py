"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within three bits of each other differ in at most three of their
eight bytes, so they share at least five bytes in place.  An inverted index
over fourteen sets of four byte places is enough to bring every such pair
together at least once.  Within a posting list the shared bytes of each pair
are tallied, pairs with fewer than the guaranteed matches are set aside, and
the distance of the rest is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics.functions.frames import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Sets of four places such that any three places miss at least one set.
PLACES = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Longer posting lists are compared block by block, each pair of blocks in a group of its own.
BLOCK = 1024
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The text's SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle, len(words))
    n = len(words) - width + 1
    spans = map(b" ".join, zip(*(words[k : k + n] for k in range(width)), strict=True))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 100_000):
        part = hashes[at : at + 100_000].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mapping that puts similar fingerprints far apart in order."""
    x = x.view(np.uint64)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ x >> np.uint64(29)).view(np.int64)


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints), pa.array(scramble(prints))],
                                             ["key", "print", "node"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, print long, node long")


def link(group: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within reach in each group: every member to its smallest.

    ``group`` numbers the groups in ascending order.  All pairs of a group are
    compared, a bounded number at a time.
    """
    end = np.searchsorted(group, group, side="right")
    partners = end - np.arange(len(group)) - 1
    total = np.cumsum(partners)
    edges = [np.zeros((2, 0), np.int64)]
    at = 0
    while at < len(group):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
        n = partners[at:to]
        a = np.repeat(np.arange(at, to), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        apart = prints[a] ^ prints[b]
        shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        kept = np.flatnonzero(shared >= 8 - max_distance)
        kept = kept[np.bitwise_count(apart.view(np.uint64)[kept]) <= max_distance]
        edges.append(np.stack([a[kept], b[kept]]))
        at = to
    a, b = np.concatenate(edges, axis=1)
    node = scramble(prints)
    order = np.argsort(node, kind="stable")
    place = np.empty(len(node), np.int64)
    place[order] = np.arange(len(node))
    label = place.copy()
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[order[label]]
        if np.array_equal(before, label):
            break
    moved = np.flatnonzero(label != place)
    return node[moved], node[order[label[moved]]]


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of nodes that connect all fingerprints within ``max_distance`` bits."""
    masks = [sum(0xFF << 8 * p for p in places) for places in PLACES]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select("print", F.posexplode(F.array(*[
        F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("places", "bytes"))
    sizes = postings.groupBy("places", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    tiles = (
        postings.join(sizes, ["places", "bytes"])
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or own != other")  # a block is compared with itself beside any other block
        .select("places", "bytes", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def out(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)] if len(rows) else np.zeros(0, bool)
            a, b = link(np.cumsum(new), np.ascontiguousarray(rows[:, 4]), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1))
            rows = np.concatenate(held)
            whole = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
            cut = int(whole[-1]) + 1 if len(whole) else 0  # the last group may go on in the next batch
            held = [rows[cut:]]
            if cut:
                yield out(rows[:cut])
        if held:
            yield out(np.concatenate(held))

    key = ["places", "bytes", "low", "high"]
    return tiles.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge list (a, b) is connected with: (node, label).

    Every round sends each node to its smallest neighbour and puts the edges
    between those, so the graph shrinks until no edge is left.  Few rounds are
    enough if the nodes' order has nothing to do with the edges (``scramble``).
    """
    edges, labels = cut_lineage(edges), None
    while True:
        both = edges.union(edges.select("b", "a"))
        step = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "at"))
        if labels is None:
            labels = step.select(F.col("at").alias("node"), F.col("to").alias("label"))
        else:
            labels = cut_lineage(labels.join(step, F.col("label") == F.col("at"), "left")
                                 .select("node", F.coalesce("to", "label").alias("label")))
        edges = cut_lineage(
            edges.join(step, F.col("a") == F.col("at")).select(F.col("to").alias("x"), "b")
            .join(step, F.col("b") == F.col("at")).select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
            .where("a != b").distinct())
        if edges.isEmpty():
            return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Words are what stands between ASCII white space, with A-Z lower-cased.  A
    text of fewer words than a shingle is one shingle; one without words, null
    or empty, has the fingerprint zero and is linked like any other.  Returns,
    per row, the key, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key of the group (null if none of its rows has a key).  Repeated
    rows are kept; other columns are not read.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    rows = cut_lineage(fingerprints(docs, key, text, shingle))
    distinct = cut_lineage(rows.groupBy("print", "node").agg(F.min("key").alias("first")))
    labels = components(links(distinct.select("print"), max_distance))
    labelled = distinct.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = labelled.join(smallest, "label").select("print", "component_id")
    return rows.join(groups, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
