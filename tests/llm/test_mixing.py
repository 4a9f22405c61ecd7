"""Mixing: targets, whole documents, repeats, order and reruns."""

import re
from collections import defaultdict

import pytest
from sqlcheck import data_dir

from wardstat.llm import mixing

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shared_out(sizes, weights, total, most=3):
    """Targets by moving the excess of full sources to the others until there is none."""
    full = set()
    while True:
        spent = sum(most * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        target = {s: most * sizes[s] if s in full else (total - spent) * w / weight for s, w in weights.items()}
        over = {s for s in weights if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_come_near_their_targets(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    rows = {r.doc_id: r for r in mixing.mix_documents(spark, folder).collect()}
    assert len(rows) == len(docs)
    sizes, largest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for d in docs:
        n = len(WORDS.findall(d.text or ""))
        r = rows[d.doc_id]
        assert r.size == n and r.taken <= 3 * n and r.taken == n * len(r.positions)
        sizes[d.source] += n
        largest[d.source] = max(largest[d.source], n)
        taken[d.source] += r.taken
    names = sorted(sizes, key=lambda s: (s is None, s))
    target = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, sum(sizes.values()))
    for d in docs:
        r = rows[d.doc_id]
        assert r.source_size == sizes[d.source]
        assert r.target == pytest.approx(target[d.source])
    for s in names:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1
    again = {r.doc_id: r for r in mixing.mix_documents(spark, folder).collect()}
    assert again == rows


def test_small_sources_repeat_and_weights_move(spark):
    docs = spark.createDataFrame(
        [(i, "a b c d", "big") for i in range(400)] + [(1000 + i, "a b c d", "tiny") for i in range(10)],
        "doc_id long, text string, source string")
    sized = mixing.sized_documents(docs)
    sources = spark.createDataFrame([("big", 1600, 1.0, 1.0, 1.0), ("tiny", 40, 1.0, 0.0, 2.0)],
                                    "source string, source_size long, weight double, "
                                    "start_weight double, end_weight double")
    placed = mixing.assign_positions(sized, mixing.share_out(sources, 1640.0))
    rows = mixing.in_training_order(docs, placed).collect()
    tiny = [i / len(rows) for i, r in enumerate(rows) if r.source == "tiny"]
    assert len(tiny) == 30 and len(rows) == 410
    # A weight that rises from nothing puts a quarter of the words into the first half.
    assert sum(t < 0.5 for t in tiny) == pytest.approx(7.5, abs=2)


def test_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, " ", "a")],
                                 "doc_id long, text string, source string")
    for df, n in ((docs, 3), (docs.limit(0), 0)):
        sized = mixing.sized_documents(df)
        placed = mixing.assign_positions(sized, mixing.standard_recipe(sized))
        assert placed.count() == n
