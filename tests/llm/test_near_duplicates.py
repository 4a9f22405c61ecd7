"""Near duplicates against all pairs, and components against a plain search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from sqlcheck import data_dir

from wardstat.llm import near_duplicates
from wardstat.llm.components import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reachable(nodes, links):
    """The smallest node reachable from each."""
    least = {n: n for n in nodes}

    def root(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {n: root(n) for n in nodes}


def shingle_set(text, words):
    found = WORDS.findall((text or "").translate(LOWER))
    if 0 < len(found) < words:
        return {tuple(found)}
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def check(docs, rows, words, percent):
    sets = {k: shingle_set(t, words) for k, t in docs.items()}
    holders = {}
    for k, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(k)
    common = {}
    for keys in holders.values():
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                common[a, b] = common.get((a, b), 0) + 1
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    group = reachable(docs, links)
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id), r
    return links


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    folder = data_dir(scale)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert check(docs, near_duplicates.group_documents(spark, folder).collect(), 3, 85)


def test_hot_group_of_near_copies(spark, monkeypatch):
    # Made-up copies of one text, each with its own changes, so that many are linked only through others.
    monkeypatch.setattr("wardstat.llm.blocks.BLOCK_ROWS", 64)
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    docs = {}
    for k in range(400):
        words = list(base)
        for i in rng.sample(range(150), rng.randrange(0, 12)):
            words[i] = f"x{rng.randrange(10 ** 6)}"
        docs[k * 7] = " ".join(words)
    docs |= {1: None, 2: "", 3: " \n", 4: "One", 5: "one", 6: "one two", 8: "É one", 9: "é one", 10: "word " * 20_000}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    for words, similarity in ((3, 0.85), (5, 0.8)):
        rows = near_duplicates.near_duplicate_groups(df, words=words, similarity=similarity).collect()
        check(docs, rows, words, round(100 * similarity))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, component_id string")
    assert near_duplicates.near_duplicate_groups(df).collect() == []


def test_estimate_of_whole_sets_is_exact():
    pack = lambda *x: np.array(x, dtype=">u4").tobytes()
    a = pa.array([pack(1, 2, 3), pack(5), pack(1, 2), pack(0, 9)], pa.binary())
    b = pa.array([pack(2, 3, 4), pack(5), pack(3, 4), pack(0, 9)], pa.binary())
    assert near_duplicates.estimated_similarity(a, b).tolist() == [0.5, 1, 0, 1]


@pytest.mark.parametrize("others_size", [64, 300])
def test_similar_pair_in_a_list_full_of_others(spark, others_size):
    pack = lambda first: np.arange(first, first + 64, dtype=">u4").tobytes()
    rows = [(i, others_size, [7], pack(1000 * i)) for i in range(1, 700)]
    rows += [(k, 64, [7], pack(5)) for k in (1001, 1002)]
    df = spark.createDataFrame(rows, "rep long, n_shingles long, lists array<long>, sketch binary")
    assert {r.node: r.component for r in near_duplicates.clusters(df, 0.8).collect()} == {1001: 1001, 1002: 1001}


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 80)] + [(2000 + i, 2100) for i in range(80)]
    links += [(rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(250)]
    df = spark.createDataFrame([*links, *links[:20], (7, 7), (None, 5), (5, None)], "a long, b long")
    want = reachable({n for link in links if link[0] != link[1] for n in link}, links)
    assert {r.node: r.component for r in components(df, "a", "b").collect()} == want
    assert components(df.limit(0), "a", "b").count() == 0
