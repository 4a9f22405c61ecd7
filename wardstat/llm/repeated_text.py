"""Removing long byte strings that stand earlier in the corpus.

A string of 100 bytes that also starts earlier (in a document with a smaller
id, or further up in the same one) is a repetition, and every byte under one is
removed.  The search sorts suffixes, as a suffix array does, but only sampled
ones: of all places in a 100-byte string the one whose next 32 bytes hash
lowest.  Equal strings sample the same place, so their suffixes meet.

1. Sampled suffixes are range-partitioned by a hash of their leading bytes, with
   cuts taken from a sample, and each bucket is sorted by that hash, context and
   position.  Only equality matters here, and hashes keep it at a fixed width.  Of neighbours with equal context all but the first are
   repetitions.  Cuts may run through a group of any size.
2. Where equal leading bytes have different contexts, or a cut runs, the
   contexts are compared string by string.  Groups too large for one task are
   compared in parts, and what is left of the parts across them.
3. The repeated strings of a document are merged and removed.

Strings are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.blocks import runs
from wardstat.llm.joins import spread_join
from wardstat.llm.shingles import chunks, mix, prefix_sums, span_hash
from wardstat.llm.storage import saved
from wardstat.sources.tables import read_table

LENGTH = 100
LEAD = 32
#: Rows that one task compares of a group with equal leading bytes.
GROUP_ROWS = 20_000
#: Documents sampled to choose the cuts.
SAMPLED_DOCS = 500


def sampled_suffixes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sampled suffixes of a chunk of texts, in order.

    For each: its text, the first and last start of the strings that sampled
    it, the hash of its leading bytes, and that of all bytes of these strings.
    """
    n = len(data) - LENGTH + 1
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    whole = np.flatnonzero(text[:n] == text[LENGTH - 1:]) if n > 0 else np.zeros(0, np.int64)
    if not len(whole):
        return whole, whole, whole, whole, whole
    sums = prefix_sums(data)
    starts = np.arange(len(data) - LEAD + 1)
    leads = span_hash(sums, starts, starts + LEAD)
    # The place below the hash makes the leftmost of equals the least.
    bits = np.uint64(max(21, len(data).bit_length()))
    least = (leads >> bits << bits) | starts.astype(np.uint64)
    width, reach = 1, LENGTH - LEAD + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(whole, prepend=-2) != 1))
    first, last, at = whole[new], whole[np.append(new[1:], len(whole)) - 1], at[new]
    context = span_hash(sums, first, last + LENGTH) + mix((at - first).astype(np.uint64))
    return text[first], first - begins[text[first]], last - begins[text[first]], leads[at].view(np.int64), context.view(np.int64)


def suffix_rows(docs: DataFrame, cuts: list[tuple[int, int, int]]) -> DataFrame:
    """A row per sampled suffix of ``docs`` (``doc``, ``text``) with the bucket that ``cuts`` put it in."""
    cut_leads = np.array([c[0] for c in cuts], dtype=np.int64)

    def work(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, begins in chunks(batch.column(1)):
                text, first, last, lead, context = sampled_suffixes(data, begins)
                doc = ids[row + text]
                bucket = np.searchsorted(cut_leads, lead, side="right")
                for i in np.flatnonzero(np.isin(lead, cut_leads)).tolist():
                    bucket[i] = bisect_right(cuts, (lead[i], context[i], doc[i]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.astype(np.int32)), pa.array(lead), pa.array(context), pa.array(doc),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["bucket", "lead", "context", "doc", "first", "last"])

    return docs.mapInArrow(work, "bucket int, lead long, context long, doc long, first int, last int")


def chosen_cuts(docs: DataFrame, buckets: int) -> list[tuple[int, int, int]]:
    """Cuts between buckets, from the suffixes of a bounded sample of documents."""
    n = docs.count()
    part = F.pmod(F.xxhash64(F.lit("cut"), "doc"), F.lit(1 << 30)) / float(1 << 30)
    few = docs.where(part < min(1.0, SAMPLED_DOCS / max(n, 1)))
    sample = sorted(map(tuple, suffix_rows(few, []).where(F.pmod(F.xxhash64("doc", "first"), F.lit(8)) == 0)
                        .select("lead", "context", "doc").limit(100 * buckets).collect()))
    return sorted({sample[len(sample) * i // buckets] for i in range(1, buckets)}) if sample else []


def compared_neighbours(suffixes: DataFrame, buckets: int) -> DataFrame:
    """``doc``, ``first``, ``last`` of starts that are repetitions, or, with a ``lead``, that are still open."""

    def work(batches):
        for rows in runs(batches, "bucket"):
            lead, context, doc, first, last = (rows[i].to_numpy() for i in range(1, 6))
            order = np.lexsort((first, doc, context, lead))
            lead, context, doc, first, last = (x[order] for x in (lead, context, doc, first, last))
            group = np.append(True, lead[1:] != lead[:-1])
            head = group | np.append(True, context[1:] != context[:-1])
            heads = np.flatnonzero(head)
            # A head is alone with its leading bytes if the heads around it have others.
            alone = group[heads] & np.append(group[heads[1:]], False)
            alone[0] = False
            state = np.where(head, 1, 2)
            state[heads[alone]] = 0
            told = state > 0
            open_lead = pa.array(lead[told], mask=state[told] == 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[told]), pa.array(first[told]), pa.array(last[told]), open_lead],
                ["doc", "first", "last", "lead"])

    return (suffixes.repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(work, "doc long, first int, last int, lead long"))


def _ranges(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Successive starts of a document, sorted, as (doc, first, last)."""
    new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    return doc[new], start[new], start[np.append(new[1:], len(start)) - 1] if len(new) else start


def compared_strings(docs: DataFrame, undecided: DataFrame) -> DataFrame:
    """``doc``, ``first`` and ``last`` of the undecided starts that are repetitions.

    Where a group was compared in parts, the first of equal strings in each
    part comes back as one start with its ``string`` hash.
    """
    large = (undecided.groupBy("lead").count().where(F.col("count") > GROUP_ROWS)
             .select("lead", F.ceil(F.col("count") / GROUP_ROWS).alias("parts")))
    dealt = (undecided.join(large, "lead", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.xxhash64("lead", F.pmod(F.xxhash64("doc"), F.col("parts")))))
    asked = dealt.groupBy("doc").agg(F.collect_list(F.struct("part", F.col("parts") > 1, "first", "last")).alias("asked"))
    cut = (docs.join(asked, "doc").select("doc", F.encode("text", "utf-8").alias("bytes"), F.explode("asked").alias("a"))
           .select(F.col("a.part").alias("part"), F.col("a.col2").alias("split"), "doc", F.col("a.first").alias("first"),
                   F.substring("bytes", F.col("a.first") + 1, F.col("a.last") - F.col("a.first") + LENGTH).alias("bytes")))

    def work(batches):
        for rows in _filled(batches):
            part, split, doc, first = (rows[i].to_numpy(zero_copy_only=False) for i in range(4))
            held = rows[4].cast(pa.large_binary())
            ends = np.frombuffer(held.buffers()[1], np.int64)[held.offset:held.offset + len(held) + 1]
            data = np.frombuffer(held.buffers()[2], np.uint8)[ends[0]:ends[-1]]
            counts = np.diff(ends) - LENGTH + 1
            row = np.repeat(np.arange(len(doc)), counts)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = ends[row] - ends[0] + offset
            string = (span_hash(prefix_sums(data), at, at + LENGTH)).view(np.int64)
            doc, start, part, split = doc[row], first[row] + offset, part[row], split[row]
            order = np.lexsort((start, doc, string, part))
            doc, start, part, split, string = (x[order] for x in (doc, start, part, split, string))
            later = np.append(False, (string[1:] == string[:-1]) & (part[1:] == part[:-1]))
            found, crossing = later, ~later & split
            order = np.lexsort((start[found], doc[found]))
            of, low, high = _ranges(doc[found][order], start[found][order])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([of, doc[crossing]])),
                 pa.array(np.concatenate([low, start[crossing]]).astype(np.int32)),
                 pa.array(np.concatenate([high, start[crossing]]).astype(np.int32)),
                 pa.array(np.concatenate([np.zeros(len(of), np.int64), string[crossing]]),
                          mask=np.arange(len(of) + crossing.sum()) < len(of))], ["doc", "first", "last", "string"])

    return (cut.repartition("part").sortWithinPartitions("part")
            .mapInArrow(work, "doc long, first int, last int, string long"))


def _filled(batches, least: int = 4096):
    """Whole groups of equal ``part``, several together while they are small."""
    held, n = [], 0
    for rows in runs(batches, "part"):
        held.append(rows)
        n += len(rows)
        if n >= least:
            yield [c.combine_chunks() for c in pa.concat_tables(held).combine_chunks().columns]
            held, n = [], 0
    if held:
        yield [c.combine_chunks() for c in pa.concat_tables(held).combine_chunks().columns]


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc``, ``first`` and ``last``: ranges of starts of strings that stand earlier, of ``doc``, ``text`` rows."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = saved(compared_neighbours(suffix_rows(docs, chosen_cuts(docs, buckets)), buckets))
    strings = saved(compared_strings(docs, marks.where("lead is not null")))
    crossing = strings.where("string is not null")
    earliest = (crossing.groupBy("string").agg(F.min(F.struct("doc", "first")).alias("_first"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").select("string", "_first"))
    across = spread_join(crossing, earliest, "string", by="doc").where(F.struct("doc", "first") != F.col("_first"))
    ranges = ["doc", "first", "last"]
    return (marks.where("lead is null").select(*ranges)
            .unionByName(strings.where("string is null").select(*ranges)).unionByName(across.select(*ranges)))


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` (``key``, ``text``) with ``doc``, a number that orders its rows.

    The keys themselves are used where they tell all rows apart.  Otherwise rows
    are numbered by key (null last), equal keys by text.
    """
    repeated = docs.groupBy("key").count().where("key IS NULL OR count > 1")
    if repeated.isEmpty():
        return docs.withColumn("doc", F.col("key"))
    return saved(docs.orderBy(F.col("key").asc_nulls_last(), "text").withColumn("doc", F.monotonically_increasing_id()))


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each text.

    Every byte under a 100-byte string that also starts earlier is removed;
    ``n_spans`` counts the runs of removed bytes.  A null text counts as an
    empty one.  ``kept`` is binary, since a cut may run through a character.
    Keys are integers.  Each row is a document of its own: of rows with equal
    keys, the one whose text sorts first counts as earlier, and rows with a
    null key come last.
    """
    plain = in_order(docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text")))
    spans = (repeated_starts(plain.select("doc", "text")).groupBy("doc")
             .agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")))

    def work(batches):
        for batch in batches:
            done = []
            for text, first, last in zip(batch.column(1), batch.column(2), batch.column(3)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if not first.is_valid:
                    done.append((len(data), 0, 0, text.as_buffer().to_pybytes()))
                    continue
                cover = np.zeros(len(data) + 1, np.int64)
                np.add.at(cover, first.values.to_numpy(), 1)
                np.add.at(cover, last.values.to_numpy() + LENGTH, -1)
                gone = np.cumsum(cover)[:-1] > 0
                done.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)),
                             data[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*done) if done else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())],
                [key, "n_bytes", "n_removed", "n_spans", "kept"])

    return (plain.join(spans, "doc", "left").select("key", "text", "first", "last")
            .mapInArrow(work, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary"))


def dedup_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what is left."""
    docs = read_table(spark, data_dir, "documents")
    return (remove_repeated_text(docs)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
