"""Web archives: writing pages as WARC records and reading archives in parallel.

An archive is read in blocks, and a task cannot tell from the marks it sees
whether one starts a record or stands inside a page.  Every record gives the
place of its successor, so tasks emit each candidate with the place where its
chain leaves the block.  Pointer jumping from the start of the file then finds
where the true chain enters each block, and only records on it are returned.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_analytics.functions.frames import bounded_broadcast, cut_lineage

END = "\r\n\r\n"
MARK = "WARC/1.0\r\n"
BORDER = (END + "WARC/").encode()  # of records of any version
VERSION = re.compile(rb"(WARC/)?\d+\.\d+\r\n")  # a file's first record still has the whole mark
LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", re.I)
BATCH_BYTES = 8 << 20
RECORD = ("file string, at long, record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")


def base32(hexadecimal: Column) -> Column:
    """A SHA-1 in upper-case base 32, from its 40 hex digits: ten of them make eight."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", body: str = "html",
               revisit_bytes: int = 0) -> None:
    """Write a record for every page, one archive for each task.

    Of pages with equal bodies of at least ``revisit_bytes`` bytes, those with
    the smallest key are written in full and the others as revisits of it.  A
    null body is empty and a null url is left out.  A row without a key is a
    revisit where it can be, and else written in full.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(body).cast("string"), F.lit("")).alias("body"))
    rows = rows.withColumn("sha", F.sha1(F.col("body").cast("binary"))).withColumn("size", F.octet_length("body"))
    # Where few bodies repeat, the pages themselves need no shuffle.
    repeated = bounded_broadcast(cut_lineage(rows.where(F.col("size") >= revisit_bytes).groupBy("sha")
                .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")))
    rows = rows.join(repeated, "sha", "left").withColumn(
        "again", F.col("first").isNotNull() & (F.col("key").isNull() | (F.col("key") > F.col("first"))))
    name = lambda k: F.concat(F.lit("<urn:page:"), F.coalesce(k.cast("string"), F.lit("")), F.lit(">"))
    line = lambda field, value: F.concat(F.lit(f"{field}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.octet_length(http) + F.when(F.col("again"), 0).otherwise(F.col("size"))
    head = F.concat(
        F.lit(MARK),
        line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("key"))),
        line("WARC-Date", F.lit(date)),
        F.when(F.col("url").isNull(), "").otherwise(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha")))),
        F.when(F.col("again"), F.concat(
            line("WARC-Refers-To", name(F.col("first"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", block.cast("string")), F.lit("\r\n"))
    record = F.concat(head, http, F.when(F.col("again"), "").otherwise(F.col("body")))
    # The text writer stores bytes as they are and ends each record as the format asks.
    rows.select(record).write.option("lineSep", END).text(path)


def extent(piece: bytes) -> tuple[int, int] | None:
    """The lengths of a record's header and block, if the piece starts with a header."""
    end = piece.find(b"\r\n\r\n")
    found = LENGTH.search(piece, 0, end + 2) if end >= 0 and VERSION.match(piece) else None
    return (end + 4, int(found[1])) if found else None


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, bytes]]:
    """What stands between record marks: (block, place in the block, bytes)."""
    block, at = None, 0
    for batch in batches:
        for value, *names in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if names != block:
                block, at = names, 0
            for piece in value.split(BORDER):
                yield block, at, piece
                at += len(piece) + len(BORDER)


def chain_exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each candidate of a block with the place where its chain of successors leaves the block."""
    def out(block: list, rows: list[tuple[int, int]], size: int) -> pa.RecordBatch:
        at, leads = np.array(rows, np.int64).reshape(-1, 2).T
        while True:  # pointer jumping within the block
            to = np.minimum(np.searchsorted(at, leads), len(at) - 1)
            further = np.where((at[to] == leads) & (leads > at), leads[to], leads)
            if np.array_equal(further, leads):
                break
            leads = further
        same = [pa.array([v] * len(at)) for v in block[:2]]
        return pa.RecordBatch.from_arrays([*same, pa.array(at), pa.array(leads), pa.array([size] * len(at), pa.int64())],
                                          ["file", "block", "place", "leads", "size"])

    last, rows, size = None, [], 0
    for block, at, piece in pieces(batches):
        if block != last:
            if rows:
                yield out(last, rows, size)
            last, rows = block, []
        found = extent(piece)
        rows.append((at, at + sum(found) + len(BORDER) if found else -1))
        size = at + len(piece) + len(BORDER)
    if rows:
        yield out(last, rows, size)


def records(found: Iterator[tuple[list, int, bytes]]) -> Iterator[tuple]:
    """Follow the chain from each block's entry; what lies between two records belongs to the first."""
    last, start, parts, sizes, following = None, 0, [], None, None
    for block, at, piece in found:
        if block != last:
            if parts:
                yield parsed(last, start, parts, sizes)
            last, parts, following = block, [], block[2]
        if at == following:
            if parts:
                yield parsed(last, start, parts, sizes)
            sizes = extent(piece)
            start, parts, following = at, [piece] if sizes else [], at + sum(sizes) + len(BORDER) if sizes else None
        elif parts:
            parts.append(piece)
    if parts:
        yield parsed(last, start, parts, sizes)


def parsed(block: list, at: int, parts: list[bytes], sizes: tuple[int, int]) -> tuple:
    """A record in the columns of RECORD."""
    whole = BORDER.join(parts)
    head, content = whole[: sizes[0]], whole[sizes[0] : sum(sizes)]
    fields = dict(reversed([(k.strip().lower(), v.strip()) for k, _, v in (
        x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))]))
    kind, payload, size = fields.get("warc-type"), content, len(content)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = content.partition(b"\r\n\r\n")
        length = LENGTH.search(http + b"\r\n")
        size = len(payload) if kind != "revisit" or not length else int(length[1])
    if kind == "revisit":
        payload = None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (block[0], at + block[3], kind, fields.get("warc-record-id"), fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), digest, size, payload)


def to_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORD.split(", ")]
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row[-1] or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)


def block_entries(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where the chain from each file's start enters its blocks, and files with a page torn between blocks."""
    blocks = candidates.groupBy("file", "block").agg(F.first("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", F.coalesce(before, F.lit(0)).alias("base"))
    placed = cut_lineage(candidates.join(blocks, ["file", "block"]).select(
        "file", "block", "base", (F.col("base") + F.col("place")).alias("at"),
        F.when(F.col("leads") >= 0, F.col("base") + F.col("leads")).alias("leads")))
    exits = placed.select("file", F.col("leads").alias("at")).distinct()
    starts = placed.where("at = 0").select("file", "at")
    jump = cut_lineage(placed.join(exits.union(starts).distinct(), ["file", "at"], "left_semi").select("file", "at", "leads"))
    nodes, reached = jump.select("file", "at"), starts
    count = reached.count()
    while True:  # each round reaches twice as far
        onward = reached.join(jump, ["file", "at"]).select("file", F.col("leads").alias("at"))
        reached = cut_lineage(reached.union(onward.join(nodes, ["file", "at"], "left_semi")).distinct())
        if (now := reached.count()) == count:
            break
        count = now
        far = jump.select("file", F.col("at").alias("leads"), F.col("leads").alias("further"))
        jump = cut_lineage(jump.join(far, ["file", "leads"]).select("file", "at", F.col("further").alias("leads")))
    entries = placed.join(reached, ["file", "at"]).groupBy("file", "block").agg(
        F.min("at").alias("entry"), F.first("base").alias("base"))
    # Marks before a block's entry, or in a block without one, stand inside a page that began earlier.
    torn = placed.join(entries.select("file", "block", "entry"), ["file", "block"], "left").where(
        F.col("entry").isNull() | (F.col("at") < F.col("entry"))).select("file").distinct()
    return entries, torn


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed archives under ``path``.

    Returns for each the file and its place ``at``, type, id, target URI and
    the id it refers to as written, and the payload with its size and SHA-1 in
    base 32; a revisit has no payload, and its size and digest are those that
    it states.  For HTTP records the payload is what follows the HTTP header.
    A chain ends at a record without a readable header.
    """
    text = spark.read.option("pathGlobFilter", "[!_.]*")
    blocks = text.text(path, lineSep=BORDER.decode()).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))
    candidates = cut_lineage(blocks.mapInArrow(chain_exits, "file string, block long, place long, leads long, size long"))
    entries, torn = block_entries(candidates)
    torn_files = [r.file for r in torn.collect()]  # paths of whole files, which the reader lists anyway
    entries = entries.where(~F.col("file").isin(torn_files)) if torn_files else entries
    known = bounded_broadcast(cut_lineage(entries.select("file", "block", (F.col("entry") - F.col("base")).alias("entry"), "base")))
    run = lambda batches: to_batches(records(pieces(batches)))
    order = ["value", "file", "block", "entry", "base"]
    found = blocks.join(known, ["file", "block"]).select(*order).mapInArrow(run, RECORD)
    if torn_files:  # a page with marks of its own across blocks: such a file is followed in one piece
        whole = text.text(torn_files, wholetext=True).select(
            F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
            *(F.lit(0).cast("long").alias(c) for c in ("block", "entry", "base")))
        found = found.union(whole.select(*order).mapInArrow(run, RECORD))
    return found
