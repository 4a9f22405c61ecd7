"""The manifest against a plain construction level by level, with blocks of four leaves."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wardstat.llm import manifest as m

ROWS = ([("a", i, f"text {i}") for i in range(37)] + [(None, 5, None), (None, None, ""), ("b", 1, "é")]
        + [("c", 3, "same"), ("c", 3, "same"), ("c", None, "x")] + [("", i, "y") for i in range(4)])


def h(text):
    return sha256(text.encode()).hexdigest()


def plain(nodes):
    """The last node left, and the siblings of every leaf."""
    where, found = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            found[leaf] += nodes[at ^ 1:(at ^ 1) + 1]
        nodes = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        where = [at // 2 for at in where]
    return nodes[0], found


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:4], ROWS[:5]])
def test_roots_and_proofs(spark, monkeypatch, rows):
    monkeypatch.setattr(m, "LEVELS", 2)
    df = spark.createDataFrame([(*r, "other") for r in rows], "lang string, id long, text string, root string")
    leaf = m.row_digest(F.col("id"), F.col("text"))
    got = (m.manifest(df.withColumn("leaf", leaf), "lang", "id")
           .withColumns({"folded": m.folded(F.col("leaf"), F.col("witness")), "proof": m.siblings(F.col("witness"))}).collect())

    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for lang, i, text in rows:
        groups.setdefault(lang, []).append((-1 if i is None else i, h(part(i) + part(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = [plain([leaf for _, leaf in sorted(groups[g])]) for g in order]
    root, above = plain([top for top, _ in tops])
    want = sorted((leaf, top, root, "".join(own + up)) for g, (top, found), up in zip(order, tops, above)
                  for (_, leaf), own in zip(sorted(groups[g]), found))
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got) == want
    assert all(r["folded"] == root for r in got)


@pytest.mark.parametrize("n", range(1, 34))
def test_any_number_of_leaves(n):
    leaves = [h(str(i)) for i in range(n)]
    top, witness = m.append_all(leaves, (n - 1).bit_length())
    assert (top, [[part[1:] for part in parts if part] for parts in witness]) == plain(leaves)


def test_changed_leaf_misses_the_root(spark):
    df = spark.createDataFrame([("a", i) for i in range(9)], "lang string, id long").withColumn("leaf", m.row_digest(F.col("id")))
    found = m.manifest(df, "lang", "id").where("id = 4")
    assert found.where(m.folded(F.sha2("leaf", 256), F.col("witness")) == F.col("root")).count() == 0


def test_empty_table(spark):
    assert m.manifest(spark.createDataFrame([], "lang string, id long, leaf string"), "lang", "id").count() == 0
