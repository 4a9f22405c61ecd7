"""Byte-pair encoding of texts to token ids, and back.

The encoder reads a text as a stream.  How far a byte can influence the
tokens before it is bounded by the merge list alone: ``sufficient_lookahead``
computes that bound.  A token that ends at least this far before the end of
what has been read is final and is emitted, so memory stays constant even for
a run of letters without any space.  The decoder is the reverse state machine:
token bytes go in, characters come out as soon as they are complete.

A tokenizer is given by the path of its JSON file (byte-level BPE).
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from wardstat.sources.tables import read_table

#: Where the byte-level tokenizer cuts a text before merging within each piece.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Places where a piece begins whatever stands around them: a single space between other characters.
UNITS = re.compile(r"(?<=\S)(?= \S)")
#: Characters encoded together; what is new among them is merged in bulk.
STRETCH = 1 << 20
CACHED_UNITS = 600_000
#: Characters of all cached units; a text without spaces is one unit, however long.
CACHED_CHARS = 32 << 20
BATCH_TOKENS = 2_000_000
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: dict[int, int], letters: list[int]) -> int:
    """How many bytes before the end of a text may still be cut differently when the text goes on.

    ``merges`` lists (left, right, merged) by priority.  More text can change
    the last token, whose change can keep the token before it from merging or
    let it merge, and so on; each step needs a merge of lower priority than
    the last.  ``reach`` holds the longest such chain to the left of a token,
    built from the last merge to the first.
    """
    reach = dict.fromkeys(lengths, 0)
    for left, right, merged in reversed(merges):
        further = lengths[left] + max(reach[left], reach[merged])
        reach[left] = max(reach[left], reach[merged])
        reach[right] = max(reach[right], further)
    return max(reach[x] for x in letters)


class BytePairs(dict):
    """A tokenizer's tables; as a dict, the ids of units of text seen lately."""

    def __init__(self, source: str):
        super().__init__()
        self.chars = 0
        spec = json.loads(source)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *self.added.values()]))
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()
        self.letters = np.zeros(256, dtype=np.int64)
        for letter, b in letters.items():
            self.letters[b] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        keys = np.array([a * len(self.bytes_of) + b for a, b, _ in merges], dtype=np.int64)
        self.by_key = np.argsort(keys)
        self.pairs = np.append(keys[self.by_key], NEVER)
        self.merged = np.array([m for _, _, m in merges], dtype=np.int64)
        self.lengths = np.array([len(b) for b in self.bytes_of])
        self.lookahead = sufficient_lookahead(merges, dict(enumerate(self.lengths.tolist())), self.letters.tolist())
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def priority(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place in the merge list of each pair of tokens, or NEVER."""
        key = left * len(self.bytes_of) + right
        at = np.searchsorted(self.pairs, key)
        found = self.pairs[at] == key
        return np.where(found, self.by_key[np.where(found, at, 0)], NEVER)

    def merge(self, runs: list[bytes]) -> list[bytes]:
        """The token ids, as 32-bit numbers, of runs of equal length: the best pair merges first, the leftmost of equals."""
        tokens = self.letters[np.frombuffer(b"".join(runs), dtype=np.uint8)].reshape(len(runs), -1)
        out, rows = [b""] * len(runs), np.arange(len(runs))
        ranks = self.priority(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            width = tokens.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), dtype=np.int64)
            rank = ranks[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NEVER)
            done = rank == NEVER
            ids = tokens[done].astype(np.int32).tobytes()
            for k, row in enumerate(rows[done].tolist()):
                out[row] = ids[4 * width * k:4 * width * (k + 1)]
            rows, tokens, ranks, at, rank = (x[~done] for x in (rows, tokens, ranks, at, rank))
            if not len(rows):
                break
            line = np.arange(len(rows))
            tokens[line, at] = self.merged[rank]
            tokens = tokens[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            for near in (at - 1, at):  # the pairs to the left and right of the merged token
                i = np.flatnonzero((near >= 0) & (near < width - 2))
                ranks[i, near[i]] = self.priority(tokens[i, near[i]], tokens[i, near[i] + 1])
        return out

    def transduce(self, pieces: set[str]) -> dict[str, bytes]:
        """The token ids of each piece, read through a window of constant length.

        All pieces advance together.  Of a window that does not reach its
        piece's end only the stable tokens are emitted; the next window begins
        behind them.
        """
        window = 2 * self.lookahead + 64
        out, waiting = dict.fromkeys(pieces, b""), {p: p.encode() for p in pieces}
        while waiting:
            by_length, unfinished = defaultdict(list), {}
            for piece, rest in waiting.items():
                by_length[min(len(rest), window)].append(piece)
            for length, group in by_length.items():
                for piece, ids in zip(group, self.merge([waiting[p][:length] for p in group])):
                    if length == window < len(waiting[piece]):
                        ends = np.cumsum(self.lengths[np.frombuffer(ids, dtype=np.int32)])
                        stable = np.searchsorted(ends, window - self.lookahead, side="right")
                        ids = ids[:4 * stable]
                        unfinished[piece] = waiting[piece][ends[stable - 1]:]
                    out[piece] += ids
            waiting = unfinished
        return out

    def learn(self, units: set[str]) -> None:
        """Put the ids of new units into the cache, which is emptied when full."""
        if len(self) + len(units) > CACHED_UNITS or self.chars > CACHED_CHARS:
            self.clear()
            self.chars = 0
        # A word of letters, with or without a space before it, is one piece; most units are.
        new = {u: [u] if u.removeprefix(" ").isalpha() else PIECES.findall(u) if u not in self.added else []
               for u in units - self.keys()}
        self.chars += sum(map(len, new))
        ids = self.transduce(set(chain.from_iterable(new.values())))
        for unit, pieces in new.items():
            self[unit] = (b"".join(map(ids.__getitem__, pieces)) if pieces else
                          np.int32(self.added[unit]).tobytes())

    def stretches(self, text: str):
        """Yield the units of a text, a bounded stretch at a time."""
        for part in self.split_added.split(text) if self.split_added else [text]:
            start = 0
            while start < len(part):
                cut = UNITS.search(part, start + STRETCH) if len(part) - start > STRETCH else None
                end = cut.start() if cut else len(part)
                yield [part] if part in self.added else UNITS.split(part[start:end])
                start = end

    def encode(self, texts) -> tuple[np.ndarray, list[int]]:
        """The token ids of some texts in a row, and where each text's begin and end."""
        made, ends, read, size = [], [0], [], 0

        def emit(end: int) -> int:
            self.learn(set(chain.from_iterable(filter(None, read))))
            for units in read:
                if units is None:
                    ends.append(end)
                else:
                    made.append(b"".join(map(self.__getitem__, units)))
                    end += len(made[-1]) // 4
            read.clear()
            return end

        end = 0
        for text in texts:
            for units in self.stretches(text):
                read.append(units)
                size += len(units)
                if size > STRETCH:
                    end, size = emit(end), 0
            read.append(None)
        emit(end)
        return np.frombuffer(b"".join(made), dtype=np.int32), ends

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that form no character become U+FFFD, unknown ids nothing."""
        reader, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        known = ids[(ids >= 0) & (ids < len(self.bytes_of))]
        for start in range(0, len(known), STRETCH):
            out.append(reader.decode(b"".join(map(self.bytes_of.__getitem__, known[start:start + STRETCH].tolist()))))
        return "".join([*out, reader.decode(b"", True)])


@lru_cache(maxsize=2)
def tables(source: str) -> BytePairs:
    """A tokenizer's tables, built once in each Python worker."""
    return BytePairs(source)


def tokenizer_source(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _mapped(df: DataFrame, column: str, out: str, kind, convert, tokenizer: str | None) -> DataFrame:
    """``df`` with ``out``, made of ``column`` by ``convert(tables, arrow column)`` in slices of rows."""
    source = df.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer))  # a vocabulary: a few MB
    kept = [f for f in df.schema.fields if f.name != out]
    schema = StructType([*kept, StructField(out, kind)])
    names = [f.name for f in kept]

    def work(batches):
        known = tables(source.value)
        for batch in batches:
            given = batch.column(batch.schema.get_field_index(column))
            for start, made in convert(known, given):
                rows = batch.slice(start, len(made)).select(names)
                yield pa.RecordBatch.from_arrays([*rows.columns, made], [*names, out])

    return df.mapInArrow(work, schema)


def _encoded(known: BytePairs, texts: pa.Array):
    group, size, start = [], 0, 0
    for i, text in enumerate(texts):
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= STRETCH or i == len(texts) - 1:
            ids, ends = known.encode(group)
            yield start, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            group, size, start = [], 0, i + 1


def _decoded(known: BytePairs, rows: pa.Array):
    texts, size, start = [], 0, 0
    for i, ids in enumerate(rows):
        ids = ids.values.drop_null().to_numpy() if ids.is_valid else np.empty(0, np.int32)
        texts.append(known.decode(ids))
        size += len(ids)
        if size >= BATCH_TOKENS or i == len(rows) - 1:
            yield start, pa.array(texts, pa.string())
            texts, size, start = [], 0, i + 1


def encode(docs: DataFrame, text: str = "text", out: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """Add each text's token ids as an array of int, replacing a column of that name.

    A null text counts as an empty one and has no tokens.  The strings of
    special tokens in a text become those tokens; none are added.
    """
    return _mapped(docs, text, out, ArrayType(IntegerType(), False), _encoded, tokenizer)


def decode(docs: DataFrame, ids: str = "token_ids", out: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Add the text of each array of token ids, replacing a column of that name; null gives an empty text."""
    return _mapped(docs, ids, out, StringType(), _decoded, tokenizer)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = encode(docs).select("doc_id", "token_ids")
    return decode(tokens, out="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
