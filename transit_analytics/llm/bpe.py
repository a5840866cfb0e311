"""Byte-pair encoding and decoding of whole documents.

Words are encoded by proposing and checking.  Greedy longest match proposes a
word's tokens; the proposal is the true encoding exactly when no adjacent pair
of tokens would have merged across its border, and that test runs over all
pairs of a batch at once in NumPy.  Only words that fail it are merged step by
step.  Each distinct chunk of text is encoded once per task and then reused.

Supported vocabularies are those of the ``tokenizers`` JSON format with a BPE
model, byte-level symbols, an end-of-word suffix and lower-cased text split
into words, such as ``word_bpe_49k.json``.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that Python's str.split() takes for white space and Unicode does not.
_NOT_SPACE = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")
_SUFFIX = "</w>"
_NEVER = np.int64(1) << 40
CACHE_CHUNKS = 400_000
BATCH_DOCUMENTS = 1000


def chunks(text: str) -> list[str]:
    """The text's runs of characters between white space.

    The vocabularies here ignore case.  Where lower case is one letter for one
    and no special token can come of it, it is applied at once to the whole
    text, which leaves fewer distinct chunks to encode.
    """
    if "<|" not in text:
        try:
            text.encode("latin-1")
            text = text.lower()
        except UnicodeEncodeError:
            pass
    if _NOT_SPACE.search(text):
        return [c for c in _SPACE.split(text) if c]
    return text.split()


def split_rule(spec: dict) -> str:
    """The regular expression by which a vocabulary finds the words of lower-cased text."""
    return next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")


def word_pattern(spec: dict) -> regex.Pattern:
    """Finds the words, and line feeds between them, of lower-cased text by a vocabulary's own rule."""
    return regex.compile(split_rule(spec).replace(r"\s", r"\p{White_Space}") + r"|\n")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def ragged(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of many slices, one after the other, given where each starts."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PairTable:
    """Look up the value of many pairs of small integers at once; absent pairs give ``missing``."""

    BITS = 20

    def __init__(self, a: np.ndarray, b: np.ndarray, values: np.ndarray, missing: int):
        keys = a.astype(np.int64) << 32 | b
        order = np.argsort(keys)
        self.keys, self.values, self.missing = keys[order], values[order], missing
        slot = self.slot(self.keys)
        self.slot_key, self.slot_value = np.full(1 << self.BITS, -1), np.full(1 << self.BITS, missing, np.int64)
        self.slot_key[slot], self.slot_value[slot] = self.keys, self.values
        self.crowded = np.bincount(slot, minlength=1 << self.BITS) > 1

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        slot = self.slot(keys)
        out = np.where(self.slot_key[slot] == keys, self.slot_value[slot], self.missing)
        again = np.flatnonzero(self.crowded[slot])
        if len(again):  # several pairs share the slot
            at = np.minimum(np.searchsorted(self.keys, keys[again]), len(self.keys) - 1)
            out[again] = np.where(self.keys[at] == keys[again], self.values[at], self.missing)
        return out


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, spec: str | dict):
        spec = json.loads(spec) if isinstance(spec, str) else spec
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != _SUFFIX:
            raise ValueError("needs a BPE model with the end-of-word suffix </w>")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        self.name_length = np.zeros(max(self.names) + 1, np.int64)
        self.name_length[list(self.names)] = [len(t.encode()) for t in self.names.values()]
        marks = "|".join(map(regex.escape, self.special))
        self.words = word_pattern(spec)
        self.cut = regex.compile(f"({marks})") if marks else None
        letters = byte_alphabet()
        self.inner = np.array([ids[c] for c in letters])  # the symbol of each byte inside a word
        self.final = np.array([ids[c + _SUFFIX] for c in letters])  # and at its end

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        a, b, made = np.array([[ids[x], ids[y], ids[x + y]] for x, y in merges], dtype=np.int64).T
        self.made = made
        self.merge_rank = PairTable(a, b, np.arange(len(merges)), _NEVER)
        # How each token comes about: at which merge (-1: a single symbol) and from which two parts.
        size = len(self.name_length)
        self.rank, self.left, self.right = np.full(size, -1, np.int64), np.arange(size), np.arange(size)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), a, b

        # A tree of the tokens' symbols, to find the longest token from any place.
        spelled: dict[int, tuple[int, ...]] = {i: (i,) for i in [*self.inner.tolist(), *self.final.tolist()]}
        for x, y, m in zip(a.tolist(), b.tolist(), made.tolist(), strict=True):
            spelled[m] = spelled[x] + spelled[y]
        edges: dict[tuple[int, int], int] = {}
        token_at = {}
        for token, symbols in spelled.items():
            node = 0
            for symbol in symbols:
                node = edges.setdefault((node, symbol), len(edges) + 1)
            token_at[node] = token
        self.child = PairTable(*np.array(list(edges)).T, np.array(list(edges.values())), -1)
        self.token_at = np.full(len(edges) + 1, -1, np.int64)
        self.token_at[list(token_at)] = list(token_at.values())

    def propose(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match from the left, in all words at once: (word, token), in order."""
        word = np.arange(len(ends))
        at = np.r_[0, ends[:-1]]
        node, best, best_end = np.zeros(len(ends), np.int64), np.full(len(ends), -1), at.copy()
        found = [(word[:0], best[:0])]
        while len(word):
            inside = at < ends[word]
            step = np.where(inside, self.child(node, symbols[np.where(inside, at, 0)]), -1)
            stuck = step < 0
            found.append((word[stuck], best[stuck]))
            node = np.where(stuck, 0, step)
            at = np.where(stuck, best_end, at + 1)
            token = self.token_at[node]
            best_end = np.where(token >= 0, at, best_end)
            best = np.where(token >= 0, token, best)
            live = ~stuck | (at < ends[word])
            word, at, node, best, best_end = word[live], at[live], node[live], best[live], best_end[live]
        return in_order(found)

    def compatible(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """For every pair of neighbouring tokens, whether merging leaves their border alone.

        Undoes the merges that made the two tokens, latest first.  While two
        parts x|y touch at the border, they would merge if their own merge
        comes before the merges that took x and y up (of equal merges the
        leftmost goes first).
        """
        ok, live = np.ones(len(x), bool), np.arange(len(x))
        x_until, y_until = np.full(len(x), _NEVER), np.full(len(x), _NEVER)
        while len(live):
            rank = self.merge_rank(x, y)
            merges = (rank < x_until) & (rank <= y_until) & (rank < _NEVER)
            ok[live[merges]] = False
            rx, ry = self.rank[x], self.rank[y]
            keep = ~merges & ((rx >= 0) | (ry >= 0))
            undo_x = rx > ry
            x_until, y_until = np.where(undo_x, rx, x_until)[keep], np.where(undo_x, y_until, ry)[keep]
            x, y = np.where(undo_x, self.right[x], x)[keep], np.where(undo_x, y, self.left[y])[keep]
            live = live[keep]
        return ok

    def merge(self, word: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words at once, from their symbols.

        In every step each word merges its earliest-learned pair, the leftmost
        of equals; words without a pair left are done.
        """
        done = [(word[:0], token[:0])]
        while len(token):
            rank = np.full(len(token), _NEVER)
            rank[:-1] = np.where(word[1:] == word[:-1], self.merge_rank(token[:-1], token[1:]), _NEVER)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(token)]))
            over = least == _NEVER
            done.append((word[over], token[over]))
            at = np.flatnonzero((rank == least) & ~over)
            if len(at):  # in a run of overlapping pairs, as in aaaa, every other one merges
                first = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], at, 0))
                at = at[(at - first) % 2 == 0]
            token[at] = self.made[rank[at]]
            keep = ~over
            keep[at + 1] = False
            word, token = word[keep], token[keep]
        return in_order(done)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each word has."""
        raw = "\n".join([*words, ""]).encode("utf-8", "replace")
        data = np.frombuffer(raw, np.uint8)
        stop = np.flatnonzero(data == 10)
        last = np.zeros(len(data), bool)
        last[stop - 1] = True
        symbols = np.where(last, self.final[data], self.inner[data])[data != 10]
        ends = stop - np.arange(len(stop))
        word, token = self.propose(symbols, ends)
        inside = np.flatnonzero(word[1:] == word[:-1])
        failed = np.zeros(len(words), bool)
        failed[word[inside[~self.compatible(token[inside], token[inside + 1])]]] = True
        owner = np.repeat(np.arange(len(words)), np.diff(np.r_[0, ends]))
        again = failed[owner]
        right = ~failed[word]
        word, token = in_order([(word[right], token[right]), self.merge(owner[again], symbols[again])])
        return token, np.bincount(word, minlength=len(words))

    def encode_chunks(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, one after the other, and how many each chunk has."""
        lines, marks, owners = [], [], []
        for k, part in enumerate(parts):
            if "<" in part and self.cut and self.cut.search(part):
                for piece in self.cut.split(part):
                    lines.append("" if piece in self.special else piece)
                    marks.append(self.special.get(piece, -1))
                    owners.append(k)
            else:
                lines.append(part)
                marks.append(-1)
                owners.append(k)
        # Lower case letter by letter: a final sigma is no special case.
        plain = unicodedata.normalize("NFC", "\n".join([*lines, ""])).replace("Σ", "σ").lower()
        found = self.words.findall(plain)
        distinct = {w: k for k, w in enumerate(dict.fromkeys(found)) if w != "\n"}
        names = [*distinct]
        distinct = {w: k for k, w in enumerate(names)} | {"\n": -1}
        index = np.fromiter(map(distinct.__getitem__, found), np.int64, len(found))
        line = np.cumsum(index < 0) - (index < 0)
        flat, lengths = self.encode_words(names) if names else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        index, line = index[index >= 0], line[index >= 0]
        marks_at = np.flatnonzero(np.array(marks, np.int64) >= 0)
        starts = np.cumsum(lengths) - lengths
        ids = flat[ragged(lengths[index], starts[index])]
        owner, ids = in_order([(np.repeat(line, lengths[index]), ids), (marks_at, np.array(marks, np.int64)[marks_at])])
        return ids, np.bincount(np.array(owners, np.int64)[owner], minlength=len(parts))

    def encode(self, text: str) -> list[int]:
        parts = chunks(text)
        return self.encode_chunks(parts)[0].tolist() if parts else []

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' names joined by spaces, as for a vocabulary without a decoder."""
        return " ".join(map(self.names.__getitem__, ids))


def in_order(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Join (owner, value) arrays and sort them by owner, keeping the order within each."""
    owner, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(owner, kind="stable")
    return owner[order], value[order]


class ChunkCache:
    """Ids of chunks already met, as little-endian 32-bit integers, with their decoded text."""

    def __init__(self, codec: WordBpe, limit: int = CACHE_CHUNKS):
        self.codec, self.limit, self.ids, self.texts = codec, limit, {}, {}

    def learn(self, parts: set[str]) -> None:
        """Make sure that all these chunks are known."""
        new = [*parts.difference(self.ids)]
        if len(self.ids) + len(new) > self.limit:
            self.ids.clear()
            self.texts.clear()
            new = [*parts]
        if not new:
            return
        ids, lengths = self.codec.encode_chunks(new)
        raw, text = ids.astype("<u4").tobytes(), (self.codec.decode(ids.tolist()) + " ").encode()
        ends = np.cumsum(lengths)
        cuts = np.r_[0, np.cumsum(self.codec.name_length[ids] + 1)][np.r_[0, ends]].tolist()
        ends = [0, *(4 * ends).tolist()]
        self.ids.update(zip(new, map(raw.__getitem__, map(slice, ends, ends[1:])), strict=True))
        self.texts.update(zip(new, map(text.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def encode(self, parts: list[str]) -> bytes:
        return b"".join(map(self.ids.__getitem__, parts))

    def decode(self, parts: list[str]) -> bytes:
        """What decoding the ids of these chunks gives, in UTF-8."""
        return b"".join(map(self.texts.__getitem__, parts))[:-1]


def share_file(df: DataFrame, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name to open it by."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=1)
def cache_from(name: str) -> ChunkCache:
    """One cache for all tasks of a Python worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return ChunkCache(WordBpe(f.read()))


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                     digests: bool = False) -> DataFrame:
    """Encode every whole text; null and empty texts have no tokens.

    Returns, per row, the key, ``n_tokens``, and ``ids`` (little-endian unsigned
    32-bit integers) with ``decoded`` (what decoding those ids gives).  With
    ``digests`` the two come as SHA-256 in hex, ``ids_sha256`` and
    ``decoded_sha256``, so that no long value leaves the task.  Repeated rows
    and null keys are kept as they come; other columns are not read.
    """
    name = share_file(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = cache_from(name)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(at, BATCH_DOCUMENTS)
                split = [chunks(t or "") for t in batch.column(1).to_pylist()]
                cache.learn(set().union(*split))
                sizes, ids, texts = [], [], []
                for parts in split:
                    coded, decoded = cache.encode(parts), cache.decode(parts)
                    sizes.append(len(coded) // 4)
                    ids.append(hashlib.sha256(coded).hexdigest() if digests else coded)
                    texts.append(hashlib.sha256(decoded).hexdigest() if digests else decoded.decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()),
                     pa.array(ids, pa.string() if digests else pa.binary()), pa.array(texts, pa.string())], names=names)

    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "n_tokens"] + (["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])
    schema = f"key {kind}, n_tokens long, {names[2]} {'string' if digests else 'binary'}, {names[3]} string"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)
