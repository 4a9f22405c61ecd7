"""From raw documents to a tokenized training corpus.

Each stage takes the documents that the one before left and returns a table
with the same columns; the last returns token ids.  ``run`` writes every
stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import bpe, line_dedup, mixing, near_duplicates, quality
from wardstat.llm.storage import saved
from wardstat.sources.tables import read_table


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, in the given columns."""
    return (docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*columns))


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are no prose or lose too much."""
    # Rows get an id so that the filter stays above the rules: pushed into them, it would repeat them all.
    judged = quality.assess(docs).withColumn("_row", F.monotonically_increasing_id())
    return _with_text(judged.where("kept AND _row >= 0"), F.col("clean_text"), docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that stand in earlier documents, and documents of which nothing is left."""
    left = line_dedup.remove_repeated_lines(docs)
    return _with_text(left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")), F.col("text"), docs.columns)


def different_rows(docs: DataFrame) -> DataFrame:
    """Each different row of ``docs`` once, with ``_row``, a hash that names it whatever its id."""
    named = docs.withColumn("_row", F.xxhash64(*docs.columns, *[F.isnull(c) for c in docs.columns]))
    again = saved(named.groupBy("_row").count().where("count > 1").select("_row"))
    return named.join(again, "_row", "left_anti").unionByName(named.join(again, "_row", "left_semi").dropDuplicates())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; ids may be null or repeated."""
    rows = different_rows(docs)
    kept = near_duplicates.near_duplicate_groups(rows, key="_row").where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its weight asks for, in training order; small sources repeat.

    Equal rows are one document.
    """
    rows = different_rows(docs)
    sized = mixing.sized_documents(rows, key="_row")
    placed = mixing.assign_positions(sized, mixing.standard_recipe(sized), key="_row")
    return mixing.in_training_order(rows, placed, key="_row").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the text again."""
    tokens = bpe.encode(docs.select("doc_id", "source", "text"))
    return (bpe.decode(tokens, out="decoded")
            .select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                    F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("reversible")))


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
