"""Language identification with a string kernel.

Two texts are as similar as the character n-grams of several lengths that both
hold (a blended spectrum, presence only).  A few landmark texts span the
kernel's space (Nyström); one-versus-rest ridge regression on the similarities
to them gives a score for each language.  Since the kernel is a product of
presence vectors, the landmarks fold into one weight per n-gram and language,
and whole batches of texts are scored by one matrix product.

A long text holds nearly every n-gram, whatever its language.  It is therefore
cut into pieces of bounded length, and the mean of their scores is its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.shingles import chunks
from wardstat.sources.tables import read_table

UNKNOWN = "und"
#: n-grams are of UTF-8 bytes, each hashed to one of so many places.
LENGTHS = (1, 2, 3, 4, 5)
PLACES = 1 << 14
#: Upper bounds on what the model learns from: texts in all, and landmarks among them.
SAMPLE = 4000
LANDMARKS = 400
RIDGE = 0.1
ROWS = 512
#: Most bytes of a text that are looked at together.
PIECE = 1 << 15


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts cut into even pieces of at most ``PIECE`` bytes, and how many each text has (one at least)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    length = np.diff(ends)
    times = np.maximum(-(-length // PIECE), 1)
    of = np.repeat(np.arange(len(texts)), times)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
    begins = np.append(ends[of] + nth * length[of] // times[of], ends[-1])
    return pa.Array.from_buffers(pa.large_string(), len(of), [None, pa.py_buffer(begins), data or pa.py_buffer(b"")]), times


def presence(texts: pa.Array):
    """Yield (first row, matrix) with a row of 0 and 1 per text: which n-grams it holds."""
    for start, end, data, begins in chunks(texts, ROWS):
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        text = np.repeat(np.arange(end - start, dtype=np.int64), np.diff(begins))
        held = np.zeros((end - start) * PLACES, dtype=np.float32)
        code = np.zeros(len(data), dtype=np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            if len(data) < n:
                break
            code = code[:len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(n)
            if n in LENGTHS:
                whole = text[:len(code)] == text[n - 1:]
                place = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
                held[(text[:len(code)] * PLACES + place)[whole]] = 1
        yield start, held.reshape(-1, PLACES)


def training_sample(texts: DataFrame, key: str, text: str, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Presence vectors and languages of at most ``SAMPLE`` pieces, as evenly from all languages as they allow."""
    times = F.greatest(F.ceil(F.octet_length(text) / PIECE), F.lit(1)).cast("int")
    counts = {r[0]: r[1] for r in texts.groupBy(lang).agg(F.sum(times)).collect()}
    if not counts:
        return np.zeros((0, PLACES), np.float32), np.array([], dtype=object)
    share = {name: SAMPLE * 0.9 / len(counts) / n for name, n in counts.items()}
    limit = F.create_map(*[F.lit(x) for kv in share.items() for x in kv])[F.col(lang)]

    def is_chosen(nth: Column) -> Column:
        number = F.when(nth == 0, F.xxhash64(F.lit("sample"), key)).otherwise(F.xxhash64(F.lit("sample"), key, nth))
        return F.pmod(number, F.lit(1 << 30)) / float(1 << 30) < limit

    chosen = (texts.select(lang, text, F.filter(F.sequence(F.lit(0), times - 1), is_chosen).alias("_chosen"))
              .where(F.size("_chosen") > 0))

    def work(batches):
        for batch in batches:
            cut, n_pieces = pieces(batch.column(1))
            of = pc.list_parent_indices(batch.column(2)).to_numpy()
            at = (np.cumsum(n_pieces) - n_pieces)[of] + pc.list_flatten(batch.column(2)).to_numpy()
            langs = batch.column(0).take(pa.array(of))
            for start, held in presence(cut.take(pa.array(at))):
                bits = [row.tobytes() for row in np.packbits(held.astype(bool), axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [langs.slice(start, len(bits)), pa.array(bits, pa.binary())], ["lang", "bits"])

    rows = (chosen.mapInArrow(work, "lang string, bits binary")
            .limit(SAMPLE).collect())
    rows.sort(key=lambda r: (r.lang, bytes(r.bits)))
    bits = np.frombuffer(b"".join(bytes(r.bits) for r in rows), dtype=np.uint8).reshape(len(rows), PLACES // 8)
    return np.unpackbits(bits, axis=1).astype(np.float32), np.array([r.lang for r in rows], dtype=object)


def fit(held: np.ndarray, langs: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The languages and their weight for each n-gram place."""
    names = sorted(set(langs))
    if not names:
        return [], np.zeros((PLACES, 0), np.float32)
    unit = held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))
    marks = unit[np.random.default_rng(0).permutation(len(unit))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    large = values > 1e-6 * values[-1]
    root = vectors[:, large] / np.sqrt(values[large])
    features = (unit @ marks.T).astype(np.float64) @ root
    truth = np.where(langs[:, None] == np.array(names, dtype=object), 1.0, -1.0)
    weights = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ truth)
    return names, (marks.T.astype(np.float64) @ (root @ weights)).astype(np.float32)


def identify(docs: DataFrame, examples: DataFrame, key: str = "doc_id", text: str = "text",
             lang: str = "lang") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row, replacing columns of these names.

    ``examples`` has ``key``, ``text`` and ``lang``; rows without a text or
    language teach nothing.  Of ``docs`` only ``text`` is looked at, whole.  A
    text that is null or holds no letter is ``und`` with score 0, as is every
    text when there are no examples.
    """
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    names, weights = fit(*training_sample(
        examples.where(F.col(lang).isNotNull() & letters), key, text, lang))
    kept = docs.drop("lang_pred", "score").withColumn("_letters", letters)
    schema = kept.drop("_letters").schema.add("lang_pred", "string").add("score", "double")
    at, columns = kept.columns.index(text), kept.columns[:-1]

    def work(batches):
        for batch in batches:
            cut, n_pieces = pieces(batch.column(at))
            n, of = batch.num_rows, np.repeat(np.arange(batch.num_rows), n_pieces)
            value = np.zeros((n, len(names)))
            for start, held in presence(cut):
                one = held @ weights / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))
                np.add.at(value, of[start:start + len(held)], one)
            value /= n_pieces[:, None]
            letter = batch.column(len(columns)).to_numpy(zero_copy_only=False)
            best = value.argmax(axis=1) if names else np.zeros(n, int)
            lang_pred = [names[b] if names and has else UNKNOWN for b, has in zip(best, letter)]
            score = np.clip((value.max(axis=1) + 1) / 2, 0, 1) if names else np.zeros(n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(lang_pred, pa.string()),
                 pa.array(np.where(letter, score, 0.0).astype(np.float64))], [*columns, "lang_pred", "score"])

    return kept.mapInArrow(work, schema)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in three, by a checksum of its id."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    examples = docs.where(~held_out(F.col("doc_id")))
    return (identify(docs.select("doc_id", "text"), examples)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
