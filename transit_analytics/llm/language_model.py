"""Log-probabilities of whole texts under a context-tree weighting model.

A text is coded as its words in lower case, each followed by a blank, and an
end mark.  Every byte is taken apart into eight binary decisions.  For each
decision there is a tree of contexts, from none to the last ``depth`` bytes;
every node estimates the decision by Krichevsky and Trofimov's rule from all
that the learning texts did there, and the tree weights the estimates of all
depths by how well each one coded the learning texts.

Spark deals the trees' branches to tasks by the last bytes of context; only the
few nodes with shorter contexts are put together in one place.  A unigram model
of words is scored beside it for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_analytics.functions.frames import cut_lineage
from transit_analytics.session import new_work_dir

DEPTH = 5
END = b"\xff"  # occurs in no UTF-8 text
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
POSITIONS_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 1000
GRAMS_HELD = 1 << 22
GRAMS_WEIGHED = 1 << 17
SUFFIX = 2
SLICE_GRAMS = 4_000_000  # of the table that a task holds at once
DOCUMENTS_AT_ONCE = 4096
COUNT_BITS = 4  # of a posting, beside 12 for the document


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LOWER).split()


def coded(texts: list[bytes | None], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coded bytes of many texts, each text behind ``depth`` zeros; where each ends; and which bytes are no such zeros."""
    parts = [b" ".join([*words(t), END]) for t in texts]
    raw = np.frombuffer(b"".join(chain.from_iterable((bytes(depth), p) for p in parts)), np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    real = np.repeat(np.tile([False, True], len(parts)), np.stack([np.full(len(parts), depth), sizes], axis=1).ravel())
    return raw, np.cumsum(sizes + depth), real


def grams_between(raw: np.ndarray, depth: int, at: int, to: int) -> np.ndarray:
    """Each byte from ``at`` to ``to`` behind its ``depth`` bytes of context, packed into one integer."""
    gram = raw[at:to].astype(np.int64)
    for back in range(1, depth + 1):
        gram |= raw[at - back : to - back].astype(np.int64) << 8 * back
    return gram


def gram_counts(texts: DataFrame, depth: int) -> DataFrame:
    """How often each gram occurs in all the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, held = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, at = np.unique(np.concatenate(keys), return_inverse=True)
            return found, np.bincount(at, np.concatenate(times), len(found)).astype(np.int64)

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                raw, _, real = coded(batch.column(0).slice(first, TEXTS_AT_ONCE).to_pylist(), depth)
                for at in range(depth, len(raw), POSITIONS_AT_ONCE):
                    to = min(at + POSITIONS_AT_ONCE, len(raw))
                    gram, n = np.unique(grams_between(raw, depth, at, to)[real[at:to]], return_counts=True)
                    keys.append(gram)
                    times.append(n)
                    held += len(gram)
                    if held > GRAMS_HELD:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, merged())], ["gram", "n"])
                        keys, times, held = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([*map(pa.array, merged())], ["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The natural logarithm of the gamma function, for x above 0: Stirling's series at x + 8."""
    z = x + 8
    r = 1 / (z * z)
    series = (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680))) / z
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + series - np.log(math.prod(x + k for k in range(8)))


@dataclass
class Level:
    """Nodes of one context length: their decisions so far and, as logarithms, how well they coded them."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    children: np.ndarray | None = None  # how well the nodes below coded them; None: there are none
    up: np.ndarray | None = None  # where the node above stands in its level

    def __post_init__(self) -> None:
        own = log_gamma(self.zeros + 0.5) + log_gamma(self.ones + 0.5) - log_gamma(self.zeros + self.ones + 1) - math.log(math.pi)
        if self.children is None:
            self.weighted, self.share = own, np.ones(len(own))
        else:  # half the weight for the node's own estimate and half for its children's
            self.weighted = np.logaddexp(own, self.children) - math.log(2)
            self.share = np.exp(own - math.log(2) - self.weighted)

    def above(self, context: int) -> Level:
        """The level whose contexts have ``context`` bytes."""
        node, self.up = np.unique(self.node & (1 << 8 * (context + 1)) - 1, return_inverse=True)
        return Level(node, *(np.bincount(self.up, x, len(node)) for x in (self.zeros, self.ones, self.weighted)))

    def mix(self, chance: np.ndarray | float, rest: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Add these nodes' estimates of a one to what the levels above said; returns that and the weight that is left."""
        own = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        return chance + rest * self.share * own, rest * (1 - self.share)


class Branch:
    """The levels from whole grams up to contexts of ``SUFFIX`` bytes."""

    def __init__(self, gram: np.ndarray, n: np.ndarray, depth: int):
        at, byte = np.arange(8), (gram & 255)[:, None]
        self.bit = byte >> 7 - at & 1
        # A node is its context and the byte's bits so far, led by a one.
        node, leaf = np.unique((gram[:, None] & -256) + (1 << at | byte >> 8 - at), return_inverse=True)
        self.leaf = leaf.reshape(-1, 8)
        ones = np.bincount(leaf.ravel(), (n[:, None] * self.bit).ravel(), len(node))
        self.levels = [Level(node, np.bincount(leaf.ravel(), np.repeat(n, 8), len(node)) - ones, ones)]
        for context in range(depth - 1, SUFFIX - 1, -1):
            self.levels.append(self.levels[-1].above(context))

    def log10_chances(self, chance: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Each gram's probability, given what the contexts shorter than ``SUFFIX`` say."""
        for level in reversed(self.levels):
            chance, rest = level.mix(chance, rest) if level is self.levels[-1] else level.mix(chance[level.up], rest[level.up])
        chance = chance[self.leaf]
        return np.log10(np.where(self.bit == 1, chance, 1 - chance)).sum(axis=1)


def context_tree(grams: DataFrame, depth: int) -> DataFrame:
    """``gram``, ``n`` and ``log10p``, the probability of its last byte behind the others.

    ``grams`` has every gram that will be asked for, with ``n``, how often the
    learning texts hold it (0 for grams that only other texts hold).  Grams that
    share the last ``SUFFIX`` bytes of context are weighted together, first to
    see how well they are coded and then, once the few shorter contexts are
    known, for their probabilities.
    """
    suffix = F.expr(f"gram div 256 % {1 << 8 * SUFFIX}")
    dealt = cut_lineage(grams.select("gram", "n", suffix.alias("suffix")).repartition("suffix").sortWithinPartitions("suffix", "gram"))

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Branch]]:
        held = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            # The last suffix may go on in the next batch.
            cut = held.shape[1] if batch is None else int(np.searchsorted(held[2], held[2, -1])) if held.shape[1] else 0
            if cut and (batch is None or cut >= GRAMS_WEIGHED):
                yield held[0, :cut], held[1, :cut], Branch(held[0, :cut], held[1, :cut], depth)
                held = held[:, cut:]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, branch in branches(batches):
            top = branch.levels[-1]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (top.node, top.zeros, top.ones, top.weighted))], ["node", "zeros", "ones", "weighted"])

    # At most 65,536 contexts of two bytes.
    tops = dealt.mapInArrow(summed, "node long, zeros double, ones double, weighted double").toArrow().sort_by("node")
    node, zeros, ones, weighted = (tops[c].to_numpy() for c in tops.column_names)
    lowest = Level(node, zeros, ones)
    lowest.weighted = weighted
    levels = [lowest]
    for context in range(SUFFIX - 1, -1, -1):
        levels.append(levels[-1].above(context))
    chance, rest = np.zeros(1), np.ones(1)
    for level in reversed(levels[1:]):
        chance, rest = level.mix(chance, rest) if level is levels[-1] else level.mix(chance[level.up], rest[level.up])
    shared = grams.sparkSession.sparkContext.broadcast((node, chance[lowest.up], rest[lowest.up]))

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chance, rest = shared.value
        for gram, n, branch in branches(batches):
            at = np.searchsorted(known, branch.levels[-1].node)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n), pa.array(branch.log10_chances(chance[at], rest[at]))],
                                             ["gram", "n", "log10p"])

    return dealt.mapInArrow(chances, "gram long, n long, log10p double")


class GramTable:
    """Looks up the values of many grams at once; grams that it lacks give 0."""

    def __init__(self, grams: np.ndarray, values: np.ndarray, times: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(2 * len(grams)).bit_length()))
        slots = 1 << 64 - int(self.shift)
        self.keys, self.values = np.full(slots, -1), np.zeros(slots)
        order = np.argsort(times, kind="stable")  # of those that share a slot the most frequent gets it
        self.keys[self.slot(grams[order])], self.values[self.slot(grams[order])] = grams[order], values[order]
        rest = np.flatnonzero(self.keys[self.slot(grams)] != grams)
        rest = rest[np.argsort(grams[rest])]
        self.other_keys, self.other_values = np.r_[grams[rest], np.int64(2**62)], np.r_[values[rest], 0.0]

    def slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        slot = self.slot(grams)
        out = self.values[slot]
        missed = np.flatnonzero(self.keys[slot] != grams)
        at = np.searchsorted(self.other_keys, grams[missed])
        out[missed] = np.where(self.other_keys[at] == grams[missed], self.other_values[at], 0.0)
        return out


def score_grams(texts: DataFrame, table: DataFrame, depth: int, slice_grams: int = SLICE_GRAMS) -> DataFrame:
    """``score`` and ``n_tokens`` of every text, by ``row``.

    The table goes to the tasks in slices of about ``slice_grams``; each slice
    adds what its grams are worth, in one more pass over the texts.
    """
    slices, parts = max(1, -(-table.count() // slice_grams)), []
    for number in range(slices):
        own = table.where(F.pmod(F.xxhash64("gram"), F.lit(slices)) == number).toArrow()
        shared = texts.sparkSession.sparkContext.broadcast(GramTable(*(own[c].to_numpy() for c in ("gram", "log10p", "n"))))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, counts=number == 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    rows = batch.column(0).slice(first, TEXTS_AT_ONCE)
                    raw, ends, real = coded(batch.column(1).slice(first, TEXTS_AT_ONCE).to_pylist(), depth)
                    score, tokens = np.zeros(len(ends)), np.zeros(len(ends), np.int64)
                    for at in range(depth, len(raw), POSITIONS_AT_ONCE):
                        to = min(at + POSITIONS_AT_ONCE, len(raw))
                        texts_here = slice(*np.searchsorted(ends, [at, to - 1], side="right") + [0, 1])
                        cuts = np.r_[at, ends[texts_here][:-1]] - at
                        score[texts_here] += np.add.reduceat(shared.value(grams_between(raw, depth, at, to)) * real[at:to], cuts)
                        if counts:  # a blank follows each word, and the end is a token too
                            tokens[texts_here] += np.add.reduceat((raw[at:to] == 32).astype(np.int64), cuts)
                    yield pa.RecordBatch.from_arrays([rows, pa.array(score), pa.array(tokens + counts)], ["row", "score", "n_tokens"])

        parts.append(texts.select("row", "text").mapInArrow(run, "row long, score double, n_tokens long"))
    if slices == 1:
        return parts[0]
    return reduce(DataFrame.union, parts).groupBy("row").agg(F.sum("score").alias("score"), F.sum("n_tokens").alias("n_tokens"))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all the texts; the empty word is a text's end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                texts = batch.column(0).slice(at, DOCUMENTS_AT_ONCE).to_pylist()
                names, codes = numbered([*chain.from_iterable(map(words, texts)), *[b""] * len(texts)])
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(np.bincount(codes))], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def numbered(tokens: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    names = [*dict.fromkeys(tokens)]
    return names, np.fromiter(map(dict(zip(names, range(len(names)), strict=True)).__getitem__, tokens), np.int64, len(tokens))


def postings(texts: DataFrame) -> DataFrame:
    """Each word with the texts that hold it and how often, packed for up to ``DOCUMENTS_AT_ONCE`` texts from ``first`` on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            breaks = np.flatnonzero(np.diff(rows) != 1) + 1
            for start, stop in zip([0, *breaks], [*breaks, len(rows)], strict=True):
                for at in range(start, stop, DOCUMENTS_AT_ONCE):
                    split = [[*words(t), b""] for t in batch.column(1).slice(at, min(DOCUMENTS_AT_ONCE, stop - at)).to_pylist()]
                    names, codes = numbered([*chain.from_iterable(split)])
                    owner = np.repeat(np.arange(len(split)), [*map(len, split)])
                    both, times = np.unique(codes * DOCUMENTS_AT_ONCE + owner, return_counts=True)
                    # A count too large for its bits is dealt out over several postings.
                    most = (1 << COUNT_BITS) - 1
                    parts = -(-times // most)
                    last = np.cumsum(parts) - 1
                    both, count = np.repeat(both, parts), np.full(int(parts.sum()), most)
                    count[last] = times - most * (parts - 1)
                    packed = ((both % DOCUMENTS_AT_ONCE) << COUNT_BITS | count).astype("<u2")
                    ends = np.searchsorted(both, np.arange(len(names) + 1) * DOCUMENTS_AT_ONCE) * 2
                    places = pa.BinaryArray.from_buffers(pa.binary(), len(names), [
                        None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(packed)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.binary()), pa.array(np.full(len(names), rows[at])), places], ["word", "first", "places"])

    return texts.select("row", "text").mapInArrow(run, "word binary, first long, places binary")


def score_words(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """By ``row``, how many tokens are known and the sum of log10(n + 1) over them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(1)
            packed = np.frombuffer(b"".join(places.to_pylist()), "<u2").astype(np.int64)
            owner = np.repeat(np.arange(len(places)), [len(p.as_buffer()) // 2 for p in places])
            times = packed & (1 << COUNT_BITS) - 1
            row, at = np.unique(batch.column(0).to_numpy()[owner] + (packed >> COUNT_BITS), return_inverse=True)
            weight = np.log10(batch.column(2).to_numpy() + 1.0)[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(np.bincount(at, times, len(row)).astype(np.int64)),
                 pa.array(np.bincount(at, times * weight, len(row)))], ["row", "known", "weight"])

    met = postings(texts).join(vocabulary, "word").select("first", "places", "n")
    return met.mapInArrow(run, "row long, known long, weight double").groupBy("row").agg(
        F.sum("known").alias("known"), F.sum("weight").alias("weight"))


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """Score every whole text by models learned from the rows for which ``learn`` holds.

    Returns, per row, the key, ``learned`` (whether the row was learned from),
    ``n_tokens`` (words and the end), ``n_known`` (tokens that the learning
    texts hold), ``train_tokens`` (all of theirs), and two log10 probabilities
    of the text: ``base_score`` by single words with add-one smoothing and
    ``score`` by the context tree.

    Null texts count as empty and consist of their end.  Repeated rows and null
    keys are kept as they come and learned from as often; other columns are not
    read.  Without rows to learn from every decision is even.
    """
    if not SUFFIX < depth <= 5:
        raise ValueError("depth must be from 3 to 5 bytes")
    folder = new_work_dir(docs.sparkSession, "language-model")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learned"),
                 F.col(text).cast("string").cast("binary").alias("text")), "texts")
    learning = texts.where("learned")
    vocabulary = stored(word_counts(learning), "words")
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    grams = gram_counts(learning, depth).unionByName(gram_counts(texts.where("not learned"), depth).withColumn("n", F.lit(0).cast("long")))
    table = stored(context_tree(grams.groupBy("gram").agg(F.sum("n").alias("n")), depth), "grams")
    scored = score_grams(texts, table, depth).join(score_words(texts, vocabulary), "row", "left")
    return texts.select("row", "key", "learned").join(scored, "row").select(
        F.col("key").alias(key), "learned", F.col("n_tokens").cast("long"), F.coalesce("known", F.lit(0)).cast("long").alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.coalesce("weight", F.lit(0.0)) - F.col("n_tokens") * math.log10(size.tokens + size.words + 1)).alias("base_score"), "score")
