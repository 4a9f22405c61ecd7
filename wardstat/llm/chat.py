"""Formatting conversations of any layout for training on the assistant's turns.

Chat data comes as prompts with completions, instructions with outputs, or
lists of messages.  A layout is known by the fingerprint of its nested field
paths, and a declarative mapping turns it into canonical turns: who speaks,
and the text.

The template marks each turn with control strings.  Where a text holds such a
string itself, it is escaped in a way that can be undone, so no text can end a
turn or start one.  The loss mask covers the assistant's texts and nothing
else.  Turns are formatted one by one, so a conversation of any length is never
gathered in one place.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Known layouts, the first that fits being taken.  ``needs`` lists the field paths that a row of the layout fills.
#: ``each`` names a list of messages (none: every row is a message) with the fields of speaker and text; the others
#: name the fields that each speaker's text is joined from.
LAYOUTS = (
    {"needs": ("role", "text"), "role": "role", "text": "text"},
    {"needs": ("messages[].role", "messages[].content"), "each": "messages", "role": "role", "text": "content"},
    {"needs": ("conversations[].from", "conversations[].value"), "each": "conversations", "role": "from", "text": "value"},
    {"needs": ("prompt", "completion"), "says": (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))},
    {"needs": ("prompt", "response"), "says": (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))},
    {"needs": ("instruction", "output"),
     "says": (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))},
)
#: Other names of the speakers.
SPEAKERS = {"human": "user", "gpt": "assistant"}

START, END = "<|im_start|>", "<|im_end|>"


def fingerprint(paths) -> str:
    """A short hash of a set of field paths."""
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(layout["needs"]): layout for layout in LAYOUTS}


def field_paths(schema: StructType, inside: str = "") -> list[str]:
    """All paths of a schema, ``[]`` marking the step into a list."""
    paths = []
    for field in schema.fields:
        kind, path = field.dataType, inside + field.name
        if isinstance(kind, ArrayType):
            kind, path = kind.elementType, path + "[]"
        paths += field_paths(kind, path + ".") if isinstance(kind, StructType) else [path]
    return paths


def _turns(layout: dict, present: set[str]) -> Column:
    """A row's turns in a layout, as a list of role and text; fields that the table lacks say nothing."""
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    if "says" in layout:
        said = [(role, [p for p in paths if p in present], set(paths) & set(layout["needs"])) for role, paths in layout["says"]]
        # A speaker whose fields a row may leave out has a turn only where one is filled.
        return F.array_compact(F.array(*[
            turn(F.lit(role), F.concat_ws("\n", *paths)) if needed else
            F.when(F.coalesce(*paths).isNotNull(), turn(F.lit(role), F.concat_ws("\n", *paths)))
            for role, paths, needed in said if paths]))
    if "each" not in layout:
        return F.array(turn(F.col(layout["role"]), F.col(layout["text"])))
    names = F.create_map(*[F.lit(x) for pair in SPEAKERS.items() for x in pair])
    return F.transform(layout["each"], lambda m: turn(
        F.coalesce(names[m[layout["role"]]], m[layout["role"]]), m[layout["text"]]))


def canonical_turns(records: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """``key``, ``turn``, ``role`` and ``text`` of every turn of the records.

    If the table has the fields of one known layout only, all rows follow it.
    In a table that unites several, each row's fingerprint is taken from the
    fields that it fills, among those that a layout needs; further filled
    columns do not matter.  A message row with a role or a text alone keeps its
    turn.  Rows of no known layout have no turns.  ``order`` names a column that orders rows of one
    conversation.  A null role or text counts as an empty one.
    """
    present = set(field_paths(records.schema))
    layouts = {mark: layout for mark, layout in MAPPINGS.items() if present.issuperset(layout["needs"])}
    if len(layouts) == 1:
        turns = _turns(*layouts.values(), present)
    else:
        filled = lambda path: F.when(F.col(path.partition("[]")[0]).isNotNull(), F.lit(path))
        own = lambda layout: F.md5(F.concat_ws("\n", *map(filled, sorted(layout["needs"]))).cast("binary"))
        choices = [F.when(own(layout) == mark, _turns(layout, present)) for mark, layout in layouts.items()]
        if message := next((x for x in layouts.values() if "text" in x["needs"]), None):
            choices.append(F.when(F.coalesce("role", "text").isNotNull(), _turns(message, present)))
        turns = F.coalesce(*choices) if choices else F.lit(None).cast("array<struct<role:string,text:string>>")
    place = F.col(order).cast("long") if order else F.lit(0).cast("long")
    return (records.select(F.col(key), place.alias("turn"), F.posexplode(turns).alias("_place", "_said"))
            .select(key, "turn" if order else F.col("_place").cast("long").alias("turn"), "_said.role", "_said.text"))


def escaped(text: Column) -> Column:
    """A text in which no control string can be read; ``unescaped`` undoes it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S) if "\\" in text else text


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted`` to each turn, and where in it the loss mask begins and ends (null: no loss).

    A conversation's formatted text is that of its turns in a row.
    """
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    said = F.col("role") == "assistant"
    return (turns.withColumn("_head", head).withColumn("_body", escaped(F.col("text")))
            .withColumn("formatted", F.concat("_head", "_body", F.lit(END + "\n")))
            .withColumn("loss_from", F.when(said, F.length("_head")))
            .withColumn("loss_to", F.when(said, F.length("_head") + F.length("_body")))
            .drop("_head", "_body"))


def read_back(formatted: DataFrame, key: str) -> DataFrame:
    """What each conversation says according to its formatted turns.

    ``n_turns``, ``turns_sha256`` over role and text of the turns, ``loss_chars``
    and ``loss_sha256`` of the text under the loss mask, and
    ``formatted_chars``.  The turns of a conversation pass one by one in their
    order (a null ``turn`` last, equal ones by role and text), so memory does
    not depend on its length.
    """
    marked = re.compile(re.escape(START) + r"(.*?)\n(.*)" + re.escape(END) + "\n", re.S)
    columns = [key, "formatted", "loss_from", "loss_to"]

    def work(batches):
        at, said, loss, counts = None, None, None, None
        done = []

        def close():
            if said is not None:
                done.append((at, counts[0], said.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        for batch in batches:
            for conversation, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if said is None or conversation != at:
                    close()
                    at, said, loss, counts = conversation, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, body = map(unescaped, marked.fullmatch(text).groups())
                said.update(f"{role}\n{body}\n".encode())
                counts[0] += 1
                counts[2] += len(text)
                if start is not None:
                    learned = unescaped(text[start:end])
                    loss.update(learned.encode())
                    counts[1] += len(learned)
            yield _table(done)
            done.clear()
        close()
        yield _table(done)

    def _table(rows):
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return (formatted.withColumn(key, F.col(key).cast("long")).repartition(key)
            .sortWithinPartitions(key, F.col("turn").asc_nulls_last(), "role", "text").select(*columns)
            .mapInArrow(work, f"`{key}` long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))
