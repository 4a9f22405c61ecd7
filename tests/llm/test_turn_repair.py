"""Repair of conversations against a search through all edits; texts and roles are made up for the test."""

import random
from hashlib import sha256

from wardstat.llm.turn_repair import Repair, repaired_turns, summaries


def cheapest(turns):
    """Lowest cost and the first of its edit strings; ``turns`` are (role's initial, must go, breaks off)."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = []

    def search(i, last, cost, edits, inserted):
        if best and cost > best[0][0]:
            return
        if i == len(turns) and last in ("", "a"):
            best[:] = [min([*best, (cost, edits)])]
        if inserted < 3:
            for role in after[last].strip("s"):
                search(i, role, cost + 3, edits + "I", inserted + 1)
        if i < len(turns):
            initial, must_go, breaks_off = turns[i]
            search(i + 1, last, cost + 4, edits + "D", 0)
            for role in "" if must_go else after[last]:
                if role == initial:
                    search(i + 1, role, cost + 3 * breaks_off, edits + "K", 0)
                if role != "s":
                    search(i + 1, role, cost + 3 + 3 * breaks_off, edits + "R", 0)

    search(0, "", 0, "", 0)
    return best[0]


def test_edits_are_the_cheapest(spark):
    rng = random.Random(6)
    for _ in range(600):
        turns = [(rng.choice("suaua "), rng.random() < .15, rng.random() < .2) for _ in range(rng.randint(0, 6))]
        repair, edits = Repair(), ""
        for initial, must_go, breaks_off in turns:
            edits += "".join(n.edit for n in repair.add((), initial, must_go, breaks_off))
        cost, left = repair.end()
        assert (cost, edits + "".join(n.edit for n in left)) == cheapest(turns), turns


def test_only_a_short_end_stays_open():
    rng, repair, final = random.Random(7), Repair(), 0
    for i in range(20_000):
        final += sum(1 for _ in repair.add((i,), rng.choice("uaua s"), rng.random() < .1, rng.random() < .2))
        assert all(len(repair._open(node)) < 60 for _, node in repair.ways.values())
    assert final >= 19_900


ROWS = [(1, 0, "system", "Be short."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So it is."),
        (2, 0, "user", "One."), (2, 3, "user", "  "), (2, 3, "user", "One."), (2, 4, "assistant", "Two"),
        (3, None, None, None), (4, 5, "assistant", "Hm!\n"), (4, 5, "assistant", "Hm!\n"), (None, 1, "user", "Lost?")]


def test_summaries(spark):
    df = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, fault string")
    got = {r["conv_id"]: tuple(r)[1:] for r in summaries(repaired_turns(df)).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    # gaps, blank, duplicate, truncated, illegal, cost, edits, repaired text
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be short.\nuser:Why?\nassistant:So it is.")),
        2: (2, 1, 1, 1, 2, 11, "KDDK", digest("user:One.\nassistant:Two")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        4: (0, 0, 1, 0, 1, 7, "IKD", digest("user:\nassistant:Hm!\n")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Lost?\nassistant:"))}


def test_long_conversation_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 5001)]
    got = summaries(repaired_turns(spark.createDataFrame(rows, schema))).collect()
    assert len(got) == 1 and got[0]["audit"] == "K" * 5000
    assert summaries(repaired_turns(spark.createDataFrame([], schema))).count() == 0
