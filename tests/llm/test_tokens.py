"""Byte-pair encoding and token shards against the tokenizers library. All texts are made up."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from transit_analytics.llm import bpe, token_shards

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [
    "The thonthly report, it's we've I'LL O'Brien's", "", None, "   \t\n", "ΑΣ ΣΑΣ İstanbul ß", "aaaa aaaaa aaaaaaaaaaaaa",
    "a\x1cb c\x85d\xa0e　f", "x<|endoftext|>y <|startoftext|> <|END|> </w> a</w>b", "你好世界 123 🙂🙂👍 !!!???",
    "word " * 20_000, "The thonthly report, it's we've I'LL O'Brien's",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as f:
        return bpe.WordBpe(f.read())


@pytest.fixture(scope="module")
def encoders():
    return token_shards.LibraryEncoder(VOCABULARY), token_shards.LibraryEncoder(VOCABULARY, counts=True)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("abcdefghilnorstTHE '.,<>/w|09éßΣ\ń"), max_size=80))
def test_encoding_equals_the_library(codec, library, text):
    want = library.encode(text, add_special_tokens=False).ids
    assert codec.encode(text) == want
    assert codec.decode(want) == library.decode(want, skip_special_tokens=False)


def test_documents_encode_and_decode(spark, library):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "no key", 7)]
    got = bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), VOCABULARY).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_shards_round_trip_and_lookup(spark, library, tmp_path):
    rows = [(1000 - 7 * i, t) for i, t in enumerate(TEXTS)] + [(None, "no key"), (1000, "a second row of this key")]
    path = str(tmp_path / "shards")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    token_shards.write_token_shards(docs, path, VOCABULARY, end_id=1, shard_bytes=200)
    want = {}
    for k, t in rows:
        want.setdefault(k, []).append(np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
    got = token_shards.read_token_shards(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *sorted(k for k, _ in rows if k is not None)]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert all(bytes(r.ids) in want[r.doc_id] and r.n_tokens == len(r.ids) // 4 for r in got)
    sums = token_shards.read_token_shards(spark, path, checksums=True).collect()
    assert sorted(r.ids_crc32 for r in sums) == sorted(zlib.crc32(x) for v in want.values() for x in v)
    found = token_shards.find_documents(spark, path, [k for k in want if k] + [5, -1, 999]).collect()
    assert {r.doc_id for r in found} == {k for k in want if k}
    assert all(bytes(r.ids) in want[r.doc_id] for r in found)


def test_empty_table_gives_no_shards(spark, tmp_path):
    path = str(tmp_path / "none")
    token_shards.write_token_shards(spark.createDataFrame([], "doc_id long, text string"), path, VOCABULARY, end_id=1)
    assert token_shards.read_token_shards(spark, path).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).choice(10**12, 20_000, replace=False) - 5 * 10**11
    assert sorted(token_shards.PerfectHash.build(keys)(keys)) == list(range(len(keys)))


def test_encoder_keeps_its_bound(library, monkeypatch):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"Wörd{i:x}-{i % 7}'s" for i in rng.integers(0, 10**6, 300)) for _ in range(60)] + TEXTS
    monkeypatch.setattr(token_shards, "CACHE_BYTES", 1 << 20)
    monkeypatch.setattr(token_shards, "COUNT_CACHE_BYTES", 1 << 20)
    ids, counts = token_shards.LibraryEncoder(VOCABULARY), token_shards.LibraryEncoder(VOCABULARY, counts=True)
    for text in texts:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert next(ids.encode([text], 1)).tolist() == [*want, 1] and counts.count([text]) == [len(want)]
        assert max(len(ids.known), len(counts.known)) * token_shards.ENTRY_BYTES < 2 << 20


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("abelstvSTEİȺΣßé\u0301中'’.,!<|>²½09 \n\t\x0b\x1c\x85\xa0"), max_size=60), min_size=1, max_size=4))
def test_encoder_equals_the_library(library, encoders, texts):
    ids, counts = encoders
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in ids.encode(texts, 1)] == [[*w, 1] for w in want]
    assert counts.count(texts) == [*map(len, want)]


def test_encoder_keeps_a_word_once():
    """However many marks stand beside it in the texts."""
    encoder = token_shards.LibraryEncoder(VOCABULARY, counts=True)
    encoder.count(["report report, (Report) report? 'report' report; report: <report>"])
    assert sum("report" in word for word in encoder.known) == 1


def test_slices_are_whole():
    sizes = [0, 5 << 20, 1, 2 << 20, 3 << 20, 0]
    assert [sizes[s] for s in token_shards.slices(sizes)] == [[0, 5 << 20], [1, 2 << 20], [3 << 20, 0]]
