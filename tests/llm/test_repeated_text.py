"""Repeated text against looking up every string."""

import hashlib
import random

import pytest
from sqlcheck import data_dir

from wardstat.llm import repeated_text


def plain(docs, length=100):
    seen, out = set(), {}
    for key, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\x01" * length
            else:
                seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[key] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    return out


def check(docs, rows):
    want = plain(docs)
    assert len(rows) == len(docs)
    for r in rows:
        assert tuple(r)[1:4] == want[r[0]][:3] and (r.kept_sha256 if "kept_sha256" in r else hashlib.sha256(r.kept).hexdigest()) == want[r[0]][3], r[0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale):
    folder = data_dir(scale)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    check(docs, repeated_text.dedup_document_text(spark, folder).collect())


@pytest.mark.parametrize("group_rows", [20_000, 7])
def test_shared_passages_in_many_places(spark, monkeypatch, group_rows):
    # Made-up texts: passages of 95 to 400 characters between random ones, self-repeats, edits and odd texts.
    monkeypatch.setattr(repeated_text, "GROUP_ROWS", group_rows)
    rng = random.Random(group_rows)
    noise = lambda n: "".join(rng.choice("abcdefgh ij\né") for _ in range(n))
    passages = [noise(n) for n in (95, 99, 100, 101, 130, 250, 400)]
    docs = {}
    for k in range(150):
        parts = [p if rng.random() < 0.6 else p[:rng.randrange(len(p))] + "#" + p[rng.randrange(len(p)):]
                 for p in rng.sample(passages, 3)]
        docs[3 * k] = "".join(x + noise(rng.randrange(60)) for x in parts)
    docs |= {1: None, 2: "", 4: "x" * 99, 5: "x" * 100, 7: "x" * 350, 8: "ab" * 300, 10: docs[0], 11: docs[0] + docs[0], 13: noise(200_000)}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    check(docs, repeated_text.remove_repeated_text(df).collect())
    assert repeated_text.remove_repeated_text(df.limit(0)).count() == 0


def test_null_and_repeated_keys_keep_one_copy(spark):
    rng = random.Random(3)
    text, other = ("".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(2))
    rows = [(2, text), (2, text), (None, text), (None, other), (1, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, bytes(r.kept).decode()) for r in repeated_text.remove_repeated_text(df).collect())
    assert got == sorted([(2, 0, text), (2, 400, ""), (0, 400, ""), (0, 0, other), (1, 0, "short")])
