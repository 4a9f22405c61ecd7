"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Each turn may be kept, deleted or given another role, and
turns without text may be inserted, at a cost.  Viterbi's algorithm keeps the
cheapest way to every state; ways are branches of one tree of edits.  Nodes
count what hangs on them, so that as soon as all surviving ways share a node,
the edits down to it are final, leave the tree and are written out.  Memory
holds only the part still open, whatever a conversation's length.  Equally cheap
ways are compared by their whole open parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.joins import spread_join

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3  # more for a turn that stays though its text breaks off
#: After nothing, a system, a user and an assistant turn: the state that each next role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
NAMES = {"u": "user", "a": "assistant"}
#: What a way from the first state can at most save later on over one from the second.
LEAD = {(START, ASSISTANT): COST[DELETE], (SYSTEM, ASSISTANT): 0}
NOT_BLANK = "[^\\x20\\x09-\\x0D]"
ROWS = 2048


class Node:
    """An edit, hanging on the one before it; ``hanging`` counts edits and surviving ways on it."""

    __slots__ = ("before", "edit", "role", "turn", "hanging")

    def __init__(self, before: Node | None, edit: str, role: str | None, turn: tuple | None):
        self.before, self.edit, self.role, self.turn, self.hanging = before, edit, role, turn, 0


class Repair:
    """The cheapest edits of one conversation, found turn by turn."""

    def __init__(self):
        self.root = Node(None, "", None, None)
        self.ways: dict[int, tuple[int, Node]] = {START: (0, self.root)}
        self.root.hanging = 1
        self._insert(self.ways)

    def _open(self, node: Node) -> list[Node]:
        """Edits below the root, in order."""
        path = []
        while node is not self.root:
            path.append(node)
            node = node.before
        return path[::-1]

    def _offer(self, ways: dict, state: int, cost: int, node: Node) -> bool:
        """Take ``node`` as the way to ``state`` if it is cheaper, or as cheap and first in order of its edits."""
        known = ways.get(state)
        if known and (cost > known[0] or cost == known[0] and
                      "".join(n.edit for n in self._open(known[1])) <= "".join(n.edit for n in self._open(node))):
            return False
        self._hang(node)
        if known:
            self._drop(known[1])
        ways[state] = cost, node
        return True

    def _hang(self, node: Node) -> None:
        node.hanging += 1
        while node.hanging == 1 and node.before is not None:  # new on the tree: so may be what it hangs on
            node = node.before
            node.hanging += 1

    def _drop(self, node: Node) -> None:
        node.hanging -= 1
        while node.hanging == 0 and node.before is not None:
            node = node.before
            node.hanging -= 1

    def _insert(self, ways: dict) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in list(ways.items()):
                for initial in NEXT[state].keys() & NAMES.keys():
                    changed |= self._offer(ways, NEXT[state][initial], cost + COST[INSERT],
                                           Node(node, INSERT, NAMES[initial], None))

    def add(self, turn: tuple, role: str, must_go: bool, cut_off: bool) -> Iterator[Node]:
        """Take in the next turn; yields the edits that are now final."""
        ways: dict[int, tuple[int, Node]] = {}
        stays = CUT_OFF * cut_off
        for state, (cost, node) in self.ways.items():
            self._offer(ways, state, cost + COST[DELETE], Node(node, DELETE, None, turn))
            if must_go:
                continue
            for initial, after in NEXT[state].items():
                if role[:1] == initial:
                    self._offer(ways, after, cost + stays, Node(node, KEEP, role, turn))
                if initial in NAMES:
                    self._offer(ways, after, cost + COST[RENAME] + stays, Node(node, RENAME, NAMES[initial], turn))
        self._insert(ways)
        for (state, better), lead in LEAD.items():  # a way that can no longer win holds back no edits
            if state in ways and better in ways and ways[state][0] > ways[better][0] + lead:
                self._drop(ways.pop(state)[1])
        for _, node in self.ways.values():
            self._drop(node)
        self.ways = ways
        return self._final()

    def _final(self) -> Iterator[Node]:
        if self.root.hanging == 1:
            for node in self._open(next(iter(self.ways.values()))[1]):
                if self.root.hanging > 1 or node.hanging == 0:
                    break
                node.before, self.root = None, node
                yield node

    def end(self) -> tuple[int, list[Node]]:
        """The lowest cost, and the edits not yet yielded."""
        found = min((cost, "".join(n.edit for n in self._open(node)), state)
                    for state, (cost, node) in self.ways.items() if state in ENDS)
        return found[0], self._open(self.ways[found[2]][1])


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``, a turn's first one: ``blank``, ``duplicate`` (of an earlier turn), ``truncated`` or null.

    Also adds ``_again``: whether an equal turn stands at an earlier place.
    """
    what = F.md5(F.concat_ws(":", F.col("conv_id").cast("string"), F.length("role"), "role", "text"))
    place = F.coalesce(F.col("turn"), F.lit(-(1 << 63)))
    turns = turns.withColumns({"_what": what, "_place": place})
    first = turns.groupBy("_what").agg(F.min("_place").alias("_first"))
    last = F.regexp_extract("text", f"({NOT_BLANK})[\\x20\\x09-\\x0D]*\\z", 1)
    fault = F.when(last == "", "blank").when(F.col("_first") < F.col("_place"), "duplicate").when(
        ~last.isin(".", "!", "?"), "truncated")
    return spread_join(turns, first, "_what", by="_place").withColumn("fault", fault).drop("_what", "_place", "_first")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken in order of ``turn`` (null first), then role and
    text; a null role or text is empty, and rows without ``conv_id`` form one
    conversation.  ``edit`` is K, R, D or I; ``role`` and ``text`` are those of the
    repaired turn, null where it is deleted.  ``turn``, ``was`` (the role
    before) and ``fault`` are null for inserted turns.  The last row of a
    conversation has no edit but its ``cost``.  Rows of a conversation stand
    together in one partition.
    """
    empty = F.lit("")
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role"), empty).alias("role"),
                         F.coalesce(F.col("text"), empty).alias("text"))
    ordered = (with_faults(clean).select("conv_id", "turn", "role", "text", "fault")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    id_type = clean.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, turn long, edit string, role string, text string, was string, fault string, cost long"
    names = ["conv_id", "turn", "edit", "role", "text", "was", "fault", "cost"]

    def row(conv, node: Node) -> tuple:
        if node.turn is None:
            return conv, None, node.edit, node.role, "", None, None, None
        turn, was, text, fault = node.turn
        return conv, turn, node.edit, node.role, None if node.edit == DELETE else text, was, fault, None

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, repair, last = None, None, None
        for batch in batches:
            for one, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or one != conv:
                    if repair is not None:
                        yield from finished(conv, repair)
                    conv, repair, last = one, Repair(), None
                number, role, text, fault = turn
                if fault != "blank" and last == (number, role, text):  # equal turns at one place stand side by side
                    fault = "duplicate"
                last = number, role, text
                for node in repair.add((number, role, text, fault), role, fault in ("blank", "duplicate"), fault == "truncated"):
                    yield row(conv, node)
        if repair is not None:
            yield from finished(conv, repair)

    def finished(conv, repair: Repair) -> Iterator[tuple]:
        cost, left = repair.end()
        yield from (row(conv, node) for node in left)
        yield conv, None, None, None, None, None, None, cost

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for one in edits(batches):
            held.append(one)
            if len(held) == ROWS:
                yield as_batch(held)
                held = []
        if held:
            yield as_batch(held)

    types = pa.schema([(f.name, to_arrow(f.dataType.simpleString())) for f in clean.sparkSession.createDataFrame([], schema).schema])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], names)

    return ordered.mapInArrow(work, schema)


def to_arrow(name: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_turns`: what was wrong, the cost, the edits and the result's hash.

    ``gaps`` counts numbers missing between the first and the last turn, and
    ``illegal`` the turns whose role may not follow the one before.  ``audit`` has
    a letter per edit; ``repaired_sha256`` is the hash of the repaired turns, each
    as role, colon and text, joined by line breaks.
    """
    id_type = edits.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {id_type}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, count, audit, digest, turns, was = [], Counter(), [], sha256(), None, None
        for batch in batches:
            for conv, turn, edit, role, text, before, fault, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if edit is None:
                    found.append((conv, *(count[c] for c in counts[:-1]), cost, "".join(audit), digest.hexdigest()))
                    count, audit, digest, turns, was = Counter(), [], sha256(), None, None
                    continue
                if role is not None and edit != DELETE:
                    digest.update(f"{chr(10) if count['kept'] else ''}{role}:{text}".encode())
                    count["kept"] += 1
                audit.append(edit)
                if edit != INSERT:
                    count[fault] += 1
                    count["illegal"] += was is not None and was[:1] + before[:1] not in ("su", "ua", "au")
                    was = before
                    if turn is not None:
                        count["gaps"] += 0 if turns is None else max(turn - turns - 1, 0)
                        turns = turn
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                found = []

    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    types = [to_arrow(id_type), *[pa.int64()] * len(counts), pa.string(), pa.string()]
    return edits.mapInArrow(work, schema)
