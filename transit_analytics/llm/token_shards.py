"""Token-id files with keyed access.

Documents are encoded and written in ascending key order into shard files.  A
shard holds the raw ids of its documents, one after the other, behind an index:
a minimal perfect hash sends a key to its slot, where a stored fingerprint
confirms the key and an offset leads to its ids.  Finding one document takes a
fixed number of steps however many the shard holds.

A shard is a header, four arrays and a line feed::

    header       magic, documents, index levels, ids, order of the shard, bytes an id takes
    bit sizes    one unsigned 64-bit integer for each index level
    index bits   the levels' bit fields, packed, with the number of ones before each byte
    documents    key, validity and end offset of every document; row and fingerprint of every slot
    ids          little-endian unsigned integers of 2 or 4 bytes
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise, repeat
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_analytics.functions.frames import cut_lineage
from transit_analytics.llm.bpe import ragged, share_file, split_rule

if TYPE_CHECKING:
    from tokenizers import Tokenizer

MAGIC = b"TOKSHARD"
HEADER = struct.Struct("<8sIIQQI4x")
SHARD_BYTES = 32 << 20
CACHE_BYTES = 80 << 20
COUNT_CACHE_BYTES = 80 << 20  # where only numbers of tokens are wanted, beside other work in the same workers
ENTRY_BYTES = 200  # of a known word
SLICE_CHARACTERS = 4 << 20
WORDS_AT_ONCE = 32
# Goes to the library in one piece: marks of special tokens, white space beyond ASCII, the one letter here whose small
# form is two characters, and letters beyond those that every Unicode version knows alike.
UNUSUAL = r"<\||[^\x{00}-\x{84}\x{86}-\x{9f}\x{a1}-\x{12f}\x{131}-\x{24f}]"
LOAD = 2  # bits in an index level for each key that it receives


def mix(keys: np.ndarray, level: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, another one for every level."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Sends n distinct integer keys to the numbers below n.

    Each level has a field of bits; a key that has a bit to itself stays there,
    and the others go on to the next level.  A key's number is the count of
    ones before its bit.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.cumsum(sizes) - sizes
        ones = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, fields = [], []
        while len(keys):
            size = -(-LOAD * len(keys) // 8) * 8
            at = (mix(keys, len(sizes) + 1) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            fields.append(alone)
            keys = keys[~alone[at]]
        bits = np.packbits(np.concatenate(fields), bitorder="little") if fields else np.zeros(0, np.uint8)
        return cls(np.array(sizes, np.int64), bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that was not indexed gets -1 or another key's number."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = self.starts[level] + (mix(keys[left], level + 1) % np.uint64(size)).astype(np.int64)
            byte, bit = at >> 3, (at & 7).astype(np.uint8)
            hit = (self.bits[byte] >> bit & 1) == 1
            below = np.bitwise_count(self.bits[byte] & ((1 << bit.astype(np.uint16)) - 1).astype(np.uint8))
            out[left[hit]] = (self.before[byte] + below)[hit]
            left = left[~hit]
        return out


class Shard:
    """One shard file's documents."""

    def __init__(self, data: bytes):
        magic, n, levels, self.n_ids, self.order, width = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        sizes = take("<i8", levels)
        self.index = PerfectHash(sizes, take("u1", int(sizes.sum()) // 8))
        self.keys, self.valid, ends = take("<i8", n), take("?", n), take("<i8", n)
        distinct = int(np.bitwise_count(self.index.bits).sum())
        self.rows, self.prints = take("<u4", distinct), take("<u8", distinct)
        self.ids = take(f"<u{width}", self.n_ids)
        self.bounds = np.r_[0, ends]

    @staticmethod
    def pack(keys: list[int | None], docs: list[np.ndarray], order: int, width: int) -> bytes:
        valid = np.array([k is not None for k in keys], bool)
        plain = np.array([k or 0 for k in keys], np.int64)
        distinct, first = np.unique(plain[valid], return_index=True)
        rows = np.flatnonzero(valid)[first]
        index = PerfectHash.build(distinct)
        slot = index(distinct)
        row_of, print_of = np.empty(len(slot), "<u4"), np.empty(len(slot), "<u8")
        row_of[slot], print_of[slot] = rows, mix(distinct)
        ends = np.cumsum([len(d) for d in docs], dtype=np.int64)
        ids = np.concatenate(docs).astype(f"<u{width}")
        head = HEADER.pack(MAGIC, len(keys), len(index.sizes), len(ids), order, width)
        return b"".join([head, index.sizes.tobytes(), index.bits.tobytes(), plain.tobytes(), valid.tobytes(),
                         ends.tobytes(), row_of.tobytes(), print_of.tobytes(), ids.tobytes()])

    def document(self, row: int) -> np.ndarray:
        return self.ids[self.bounds[row] : self.bounds[row + 1]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key's first document, or -1: one slot and one fingerprint to look at per key."""
        slot = self.index(keys)
        known = np.flatnonzero(slot >= 0)
        known = known[self.prints[slot[known]] == mix(keys[known])]
        out = np.full(len(keys), -1, np.int64)
        out[known] = self.rows[slot[known]]
        return out


class LibraryEncoder:
    """The tokenizers library, asked once for each distinct word.

    Texts are cut into chunks between white space, distinct chunks into words, and
    distinct words are looked up, each step over many texts at once in Arrow.
    Keeps the ids of words, or with ``counts`` only how many there are, in about
    ``CACHE_BYTES`` or ``COUNT_CACHE_BYTES``.
    """

    def __init__(self, path: str, counts: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer, pre_tokenizers

        self.library, self.counts = Tokenizer.from_file(path), counts
        self.library.no_truncation()
        self.library.no_padding()
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        self.rule = split_rule(json.loads(self.library.to_str()))
        # For words that are already in lower case and cut by the vocabulary's rule.
        self.of_words = Tokenizer.from_file(path)
        self.of_words.no_truncation()
        self.of_words.no_padding()
        self.of_words.normalizer = None
        self.of_words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        ids = self.library.get_vocab()
        self.last = np.zeros(max(ids.values()) + 1, bool)
        self.last[[i for token, i in ids.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        """Start anew with the empty word, which has no ids."""
        self.known, self.held = {"": 0}, 0
        self.sizes, self.ids = np.zeros(1, np.int64), np.zeros(0, f"<u{self.width}")

    def ask(self, library: Tokenizer, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of all lines, one after the other, and how many each line has."""
        ids = [e.ids for e in library.encode_batch_fast(lines, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), self.ids.dtype, int(sizes.sum())), sizes

    def learn(self, words: pa.StringArray) -> np.ndarray:
        """The numbers of distinct words; what was known before may be forgotten for them."""
        if self.held > (COUNT_CACHE_BYTES if self.counts else CACHE_BYTES):
            self.forget()
        every = words.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.known.get, every, repeat(-1)), np.int64, len(every))
        new = numbers < 0
        if new.any():
            odd = new & pc.match_substring_regex(words, UNUSUAL).to_numpy(zero_copy_only=False)
            whole, plain = ([every[k] for k in np.flatnonzero(x).tolist()] for x in (odd, new & ~odd))
            whole_ids, whole_sizes = self.ask(self.library, whole)
            # Many words at a time; the last token of a word tells that it is the last.
            ids, _ = self.ask(self.of_words, [" ".join(plain[k : k + WORDS_AT_ONCE]) for k in range(0, len(plain), WORDS_AT_ONCE)])
            sizes = np.diff(np.flatnonzero(self.last[ids]), prepend=-1)
            start = len(self.known)
            numbers[odd], numbers[new & ~odd] = np.split(np.arange(start, start + len(whole) + len(plain)), [len(whole)])
            self.known.update(zip(chain(whole, plain), range(start, start + len(whole) + len(plain)), strict=True))
            self.sizes = np.concatenate([self.sizes, whole_sizes, sizes])
            if not self.counts:
                self.ids = np.concatenate([self.ids, whole_ids, ids])
            self.held += ENTRY_BYTES * (len(whole) + len(plain)) + sum(map(len, whole))
        return numbers

    def split(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The chunk numbers of all texts and where each text ends; the word numbers of all chunks and where each chunk ends."""
        # Letters A-Z become small at once where no mark of a special token can come of it, which leaves fewer distinct chunks.
        whole = pc.fill_null(pa.array(texts, pa.string()), "")
        whole = pc.if_else(pc.match_substring_regex(whole, r"<\|"), whole, pc.ascii_lower(whole))
        parts = pc.ascii_split_whitespace(whole)
        found = parts.flatten().dictionary_encode()
        distinct = found.dictionary
        words = pc.replace_substring_regex(pc.utf8_lower(distinct), self.rule, r"\0 ")
        pieces = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(distinct, UNUSUAL), distinct, words))
        named = pieces.flatten().dictionary_encode()
        return (found.indices.to_numpy(), parts.offsets.to_numpy()[1:],
                self.learn(named.dictionary)[named.indices.to_numpy()], pieces.offsets.to_numpy()[1:])

    def encode(self, texts: list[str | None], end_id: int) -> Iterator[np.ndarray]:
        found, text_ends, words, chunk_ends = self.split(texts)
        sizes = self.sizes[words]
        ids = self.ids[ragged(sizes, (np.cumsum(self.sizes) - self.sizes)[words])]
        ends = np.r_[0, np.cumsum(sizes)][np.r_[0, chunk_ends]]
        sizes = np.diff(ends)[found]
        ids = ids[ragged(sizes, ends[found])]
        ends = np.r_[0, np.cumsum(sizes)][np.r_[0, text_ends]].tolist()
        end = np.array([end_id], ids.dtype)
        for start, stop in pairwise(ends):
            yield np.concatenate([ids[start:stop], end])

    def count(self, texts: list[str | None]) -> list[int]:
        found, text_ends, words, chunk_ends = self.split(texts)
        sizes = np.diff(np.r_[0, np.cumsum(self.sizes[words])][np.r_[0, chunk_ends]])
        return np.diff(np.r_[0, np.cumsum(sizes[found])][np.r_[0, text_ends]]).tolist()


@lru_cache(maxsize=1)
def encoder_from(name: str, counts: bool = False) -> LibraryEncoder:
    """One encoder for all tasks of a Python worker."""
    return LibraryEncoder(SparkFiles.get(name), counts)


def slices(sizes: list[int]) -> Iterator[slice]:
    """Runs of texts of at most ``SLICE_CHARACTERS`` in all, or of one longer text."""
    start, held = 0, 0
    for k, size in enumerate(sizes):
        if held and held + size > SLICE_CHARACTERS:
            yield slice(start, k)
            start, held = k, 0
        held += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of every whole text, to every row."""
    name = share_file(docs, vocabulary)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_from(name, counts=True)
        for texts in batches:
            values = texts.tolist()
            sizes = [n for part in slices([len(t or "") for t in values]) for n in encoder.count(values[part])]
            yield pd.Series(sizes, index=texts.index, dtype="int64")

    # Marked so that a later filter on the number does not make Spark count everything twice.
    return docs.withColumn("n_tokens", count.asNondeterministic()(text))


def write_token_shards(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id",
                       text: str = "text", shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every whole text, add ``end_id`` to each, and write shard files under ``path``.

    ``vocabulary`` is a file of the tokenizers library whose words end at white
    space.  Keys are integers; rows are written in ascending order of the key,
    rows without a key first.  Null and empty texts hold the end id alone.
    Repeated keys keep all their rows, and a lookup finds the first.  No rows
    give no shards.  A shard is cut once it holds ``shard_bytes`` of ids, so a
    longer document has a shard to itself and its neighbours.
    """
    name = share_file(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_from(name)
        order = TaskContext.get().partitionId() << 32
        keys, rows, held = [], [], 0
        for batch in batches:
            every, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in slices([len(t or "") for t in texts]):
                for k, ids in zip(every[part], encoder.encode(texts[part], end_id), strict=True):
                    if held * encoder.width >= shard_bytes and k != keys[-1]:
                        yield pa.RecordBatch.from_arrays([pa.array([Shard.pack(keys, rows, order, encoder.width)])], ["data"])
                        keys, rows, held, order = [], [], 0, order + 1
                    keys.append(k)
                    rows.append(ids)
                    held += len(ids)
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array([Shard.pack(keys, rows, order, encoder.width)])], ["data"])

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions(F.col("key").asc_nulls_first()))
    # The text writer stores a string's bytes as they are, through Spark's commit of task output.
    (ordered.mapInArrow(run, "data binary").select(F.col("data").cast("string"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", 1).text(path))


def shard_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")


def read_token_shards(spark: SparkSession, path: str, key: str = "doc_id", checksums: bool = False) -> DataFrame:
    """Every document of the shards under ``path``.

    Returns the key, ``start`` (the number of ids of all documents before it),
    ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers, or with
    ``checksums`` their CRC-32 as ``ids_crc32``.
    """
    value = "ids_crc32" if checksums else "ids"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                shard = Shard(data.as_py())
                found = shard.find(shard.keys)
                # A lookup finds a key's first row; its further rows, and those without a key, are taken by place.
                again = ~shard.valid | np.r_[False, (shard.keys[1:] == shard.keys[:-1]) & shard.valid[:-1]]
                found[again] = np.flatnonzero(again)
                for at in range(0, len(shard.keys), 5000):
                    rows = range(at, min(at + 5000, len(shard.keys)))
                    raw = [shard.document(r).astype("<u4").tobytes() for r in found[at : rows.stop].tolist()]
                    cut = slice(rows.start, rows.stop)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shard.keys[cut], mask=~shard.valid[cut]),
                        pa.array([shard.order] * len(rows), pa.int64()),
                        pa.array([shard.n_ids] * len(rows), pa.int64()),
                        pa.array(shard.bounds[:-1][cut]), pa.array(np.diff(shard.bounds)[cut]),
                        pa.array([zlib.crc32(x) for x in raw], pa.int64()) if checksums else pa.array(raw, pa.binary()),
                    ], ["key", "shard", "shard_ids", "at", "n_tokens", value])

    schema = f"key long, shard long, shard_ids long, at long, n_tokens long, {value} {'long' if checksums else 'binary'}"
    rows = shard_files(spark, path).mapInArrow(run, schema)
    if checksums:
        rows = cut_lineage(rows)  # small rows, wanted twice
    # One row for each shard file.
    totals = rows.groupBy("shard").agg(F.first("shard_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select("shard", before.alias("before"))
    return rows.join(starts, "shard").select(F.col("key").alias(key), (F.col("before") + F.col("at")).alias("start"), "n_tokens", value)


def find_documents(spark: SparkSession, path: str, keys: list[int], key: str = "doc_id") -> DataFrame:
    """Look up a given list of keys: one row with ``ids`` for each that a shard holds."""
    wanted = np.array(sorted(set(keys)), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                shard = Shard(data.as_py())
                rows = shard.find(wanted)
                hit = np.flatnonzero(rows >= 0)
                raw = [shard.document(r).astype("<u4").tobytes() for r in rows[hit].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(wanted[hit]), pa.array(raw, pa.binary())], ["key", "ids"])

    return shard_files(spark, path).mapInArrow(run, "key long, ids binary").withColumnRenamed("key", key)
