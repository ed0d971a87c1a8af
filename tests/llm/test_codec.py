"""Byte-pair encoding against the tokenizer library, and round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelscore.llm import bpe_codec, queries

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: missing and empty ones, repeats, runs of one letter, special
# strings, odd white space, several scripts and a very long one.
TEXTS = [
    None, "", " ", "the", "the the", "aaaaaaaaaaa", "a" * 5000, "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "<|endoftext|",
    "naïve Straße 东京 😀 12345 don't we'll", "  wide\x85space\x1c\n\n\t x", "1 2 3 !!", "\x00\x01",
    " ".join(random.Random(1).choices("water there would about people first after which".split(), k=40_000)),
    "".join(map(chr, random.Random(2).choices([*range(32, 127), *range(0xC0, 0x250), *range(0x4E00, 0x4E80)], k=3000))),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", [1]) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None)], "doc_id bigint, text string, id string, ids array<int>").repartition(3)


def test_ids_and_texts_match_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    rows = bpe_codec.decode_texts(bpe_codec.encode_texts(docs, BYTE_BPE), BYTE_BPE).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert r["ids"] == ids, text[:50]
        assert r["text"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_decoding_ids_that_no_text_gives(spark):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    lists = [None, [], [50256, 50256], [158], [158, 250, 300], [7, 99_999, 8]]
    encoded = spark.createDataFrame(list(enumerate(lists)), "doc_id int, ids array<int>")
    got = {r["doc_id"]: r["text"] for r in bpe_codec.decode_texts(encoded, BYTE_BPE).collect()}
    assert got == {i: tokenizer.decode(ids or [], skip_special_tokens=False) for i, ids in enumerate(lists)}


def test_memory_is_given_back(monkeypatch):
    monkeypatch.setattr(bpe_codec, "MAX_REMEMBERED", 3)
    codec, tokenizer = bpe_codec.Codec(BYTE_BPE), Tokenizer.from_file(BYTE_BPE)
    for text in ["one two", "three four five", "one six"]:
        numbers = np.array(codec.piece_numbers(text))
        codec.encode_new_pieces()
        assert codec.ids_of(numbers, np.array([0, len(numbers)]))[0].tolist() == tokenizer.encode(text).ids
        codec.forget_when_full()
    assert len(codec.index) <= 3


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe_codec.decode_texts(bpe_codec.encode_texts(empty, BYTE_BPE), BYTE_BPE).count() == 0


def test_checksums_of_a_table(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.document_codec_round_trip(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = (",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))
        assert got[i] == (len(ids), *(hashlib.sha256(d.encode()).hexdigest() for d in digests))
