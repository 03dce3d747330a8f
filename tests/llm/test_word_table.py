"""Encoding by distinct words and decoding by pieces, against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from velocast.llm import word_table
from velocast.llm.word_table import decode_ids, encode_texts

#: Texts made up for the test: special tokens, white space of all kinds, new characters, contractions.
ODD = [
    None,
    "",
    "   ",
    "  a  b \n\n c\t\t<|endoftext|>  x<|endoftext|><|endoftext|> ",
    "՘ a࢏ b　　c \x1c\x1d d\x85\x85e",
    "it's we'll ''s  'd'd 12a３４½",
    "᠎​﻿ \U0001f600\U0001f600 ",
    "word " * 5000,
    "word " * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_texts_equal_the_library(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(word_table, "BLOCK_WORDS", 500)  # many blocks
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab c'sé1\n.<|", k=rng.randrange(60))) for _ in range(300)]
    rows = [(i if i % 7 else None, t, b"x", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary, decoded string").repartition(3)
    found = decode_ids(encode_texts(docs)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    order = lambda r: (r[0] is None, r[0] or 0, bytes(r[2]))
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def test_partial_characters_and_unknown_ids(spark, tokenizer):
    ids = tokenizer.encode("\U0001f600 ok", add_special_tokens=False).ids
    rows = [np.array(ids[1:], "<u4").tobytes(), np.array([*ids, 10**6], "<u4").tobytes(), None]
    found = decode_ids(spark.createDataFrame([(r,) for r in rows], "ids binary")).collect()
    assert [r.decoded for r in found] == [tokenizer.decode(ids[1:]), "\U0001f600 ok", ""]


def test_empty_table(spark):
    assert decode_ids(encode_texts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
