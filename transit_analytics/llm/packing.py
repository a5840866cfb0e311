"""Packing of documents into training sequences of a fixed number of tokens.

Documents go, longest first, into the bin that they fill best.  Bins carry the
sources and duplicate clusters of what they hold as bitmaps: a sequence never
holds two documents of one source or of one cluster.  From the tightest bin
that is large enough, the search goes on to the next larger room until a
compatible bin is found.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
GROUP_DOCUMENTS = 4096
GROUPS_A_TASK = 64


class Bins:
    """Open bins in the order of their room."""

    def __init__(self, capacity: int):
        self.rooms: dict[int, list[int]] = {}  # bins by room
        self.occupied = 0  # bit r is set if some bin has room r
        self.capacity, self.marks, self.sizes = capacity, [], []

    def put(self, tokens: int, marks: int) -> tuple[int, int]:
        """Place a piece; returns its bin and its place there."""
        left = self.occupied >> tokens << tokens
        while left:
            room = (left & -left).bit_length() - 1
            for at, b in enumerate(self.rooms[room]):
                if not self.marks[b] & marks:
                    self.rooms[room].pop(at)
                    if not self.rooms[room]:
                        self.occupied ^= 1 << room
                    return self.add(b, room - tokens, marks)
            left &= left - 1
        self.marks.append(0)
        self.sizes.append(0)
        return self.add(len(self.marks) - 1, self.capacity - tokens, marks)

    def add(self, b: int, room: int, marks: int) -> tuple[int, int]:
        self.marks[b] |= marks
        self.sizes[b] += 1
        if room:
            self.rooms.setdefault(room, []).append(b)
            self.occupied |= 1 << room
        return b, self.sizes[b] - 1


def pack_group(frame: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack the documents of one group."""
    frame = frame.sort_values(["tokens", "key"], ascending=[False, True], kind="stable")
    sources, _ = pd.factorize(frame["source"], use_na_sentinel=False)
    # A cluster needs a bit only if several of its documents are here.
    several = frame["cluster"].notna() & frame["cluster"].duplicated(keep=False)
    clusters = pd.Series(-1, index=frame.index)
    clusters[several] = pd.factorize(frame["cluster"][several])[0]
    shift = int(sources.max(initial=-1)) + 1
    pieces = []
    for key, tokens, source, cluster in zip(frame["key"], frame["tokens"], sources, clusters, strict=True):
        marks = 1 << int(source) | (1 << shift + int(cluster) if cluster >= 0 else 0)
        pieces += [(key, at, min(capacity, tokens - at), marks) for at in range(0, tokens, capacity)]
    bins, rows = Bins(capacity), []
    for key, at, tokens, marks in sorted(pieces, key=lambda p: -p[2]):
        b, place = bins.put(tokens, marks)
        rows.append((b, place, key, at, tokens))
    return pd.DataFrame(rows, columns=["bin", "place", "key", "start", "tokens"])


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, key: str = "doc_id", tokens: str = "n_tokens",
                   source: str = "source", cluster: str = "cluster", group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Documents are dealt by key into groups of about ``group_documents``, and
    each group is packed on its own.  A document longer than a sequence is cut
    into pieces.  Null sources count as one source, null clusters as none; a
    null or non-positive number of tokens takes no room and gives no row.

    Returns a row for each piece: ``bin_id``, ``place`` in the bin, the key,
    ``start`` in the document and ``n_tokens``.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(tokens).cast("long").alias("tokens"),
                       F.col(source).cast("string").alias("source"), F.col(cluster).cast("string").alias("cluster"))
    groups = -(-max(docs.count(), 1) // group_documents)
    dealt = rows.where("tokens > 0").withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups)))

    def run(names: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        packed = pack_group(frame.astype({"key": "Int64"}), capacity)
        return packed.assign(bin=packed["bin"] + (int(names[0]) << 32))

    # The rows are small but take time to pack, so tasks follow the number of groups, not of bytes.
    dealt = dealt.repartition(-(-groups // GROUPS_A_TASK), "group")
    packed = dealt.groupBy("group").applyInPandas(run, "bin long, place int, key long, start long, tokens long")
    return packed.select(F.col("bin").alias("bin_id"), "place", F.col("key").alias(key), "start", F.col("tokens").alias("n_tokens"))
