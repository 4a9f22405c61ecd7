"""Encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from sqlcheck import data_dir
from tokenizers import Tokenizer

from wardstat.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def own():
    return bpe.tables(bpe.tokenizer_source(FILE))


def test_all_kinds_of_characters(own, library):
    texts = [f"a{chr(c)}1 {chr(c)}{chr(c)} b" for c in [*range(0x3100), *range(0x3100, 0xD800, 97), *range(0xE000, 0x1F700, 31)]]
    ids, ends = own.encode(texts)
    for text, start, end in zip(texts, ends, ends[1:]):
        assert ids[start:end].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz", "the", "0123456789", "a", "日本語中文字", "éèàaiou", "=-*#", "a b\n"])
def test_long_runs_pass_through_a_bounded_window(own, library, letters):
    text = "".join(random.Random(1).choice(letters) for _ in range(20_000))
    assert own.lookahead < 1000
    assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_any_ids_decode(own, library):
    rng = random.Random(2)
    for _ in range(500):
        ids = [rng.randrange(50257) for _ in range(12)]
        assert own.decode(np.array(ids, dtype=np.int32)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_come_back(spark, library, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text")
    rows = bpe.decode(bpe.encode(docs), out="decoded").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids and r.decoded == (r.text or "")


def test_special_tokens_nulls_and_columns(spark, library):
    texts = [None, "", "x<|endoftext|> y  <|endoftext|>", " \n\n  ", "word " * 300_000]
    df = spark.createDataFrame([(t, "kept", "old") for t in texts], "text string, other string, token_ids string")
    rows = bpe.encode(df).collect()
    assert [r.token_ids for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {r.other for r in rows} == {"kept"} and bpe.encode(df.limit(0)).count() == 0
