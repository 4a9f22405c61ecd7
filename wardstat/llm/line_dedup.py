"""Removing passages that repeat across documents, line by line.

A line ends at a line break or at the end of a sentence, so that a passage is
found wherever it begins and ends in a paragraph.  Every three consecutive
lines form a window, and windows overlap.  A window that also stands earlier
(in a document with a smaller id, or further up in the same one) is a
repetition; the lines under all repeated windows of a document are merged and
removed.  Single repeated lines stay, since short lines recur in independent
writing.

Only hashes of windows are shuffled to find repetitions; texts move once, to
meet the list of their lines to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.joins import spread_join
from wardstat.sources.tables import read_table

LINES = 3
#: A single line between blank ones is a passage from this many characters on; a shorter one is a heading.
PASSAGE_CHARS = 100
BLANKS = " \t\r\f\v"
#: Marks that end a sentence, and those of scripts that write no space behind them.
END_MARKS, WIDE_END_MARKS = "!?…؟।۔", "。！？"
#: A sentence's last characters.  A point after a lone letter or digit is an initial or a number, not an end.
#: The first test is a quick one that most characters fail.
SENTENCE_END = (rf"(?![ \"-\-/->@-ÿ])(?:(?:[{END_MARKS}]|\.(?<=(?:[^\p{{L}}\p{{N}}\s.]|[\p{{L}}\p{{N}}]{{2}})\.))[\"'”’»)\]]{{0,2}}(?=\s+\S)"
                rf"|[{WIDE_END_MARKS}][」』”’）]{{0,2}}(?=[^\s{WIDE_END_MARKS}」』”’）]))")


def lines_of(text: Column) -> Column:
    """The lines of a text: ``row`` (line breaks before it), ``nth`` in that row, and ``line`` with the blanks before it."""
    # No row holds a line break, so one can mark the sentence ends.
    return F.flatten(F.transform(F.split(text, "\n"), lambda whole, row: F.transform(
        F.split(F.regexp_replace(whole, SENTENCE_END, "$0\n"), "\n"),
        lambda line, nth: F.struct(row.alias("row"), nth.alias("nth"), line.alias("line")))))


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``_starts``: the first lines of each document's windows that also stand earlier."""
    bare = F.transform(lines_of(F.col(text)), lambda x: F.btrim(x["line"], F.lit(BLANKS)))
    # The last bit tells whether a line is a passage by itself.
    line_hashes = F.transform(bare, lambda line: F.when(line != "", F.shiftleft(F.xxhash64(line), 1).bitwiseOR(
        (F.length(line) >= PASSAGE_CHARS).cast("long"))))
    one, two, three = (f"get(_hashes, i + {k}) is null" for k in range(LINES))
    lone = f"if({one}, {two} or {three}, {two} and {three})"
    inside = ", ".join(f"get(_hashes, i + {k})" for k in range(LINES))
    # Blank lines have no hash; a window of blank lines, or of a heading between them, is layout and gets none either.
    windows = F.expr(
        f"if(size(_hashes) < {LINES}, array(), transform(sequence(0, greatest(size(_hashes) - {LINES}, 0)), "
        f"i -> if({lone} and coalesce({inside}, 0) % 2 = 0, null, xxhash64({inside}, "
        + ", ".join(f"get(_hashes, i + {k}) is null" for k in range(LINES)) + "))))")
    found = (docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
             .select(F.col(key), line_hashes.alias("_hashes"))
             .select(key, F.posexplode(windows).alias("_start", "_window"))
             .where("_window is not null"))
    firsts = (found.groupBy("_window")
              .agg(F.min(F.struct(key, "_start")).alias("_first"), F.count(F.lit(1)).alias("_times"))
              .where("_times > 1").drop("_times"))
    return (spread_join(found, firsts, "_window", by=key)
            .where(F.struct(key, "_start") != F.col("_first"))
            .groupBy(key).agg(F.collect_set("_start").alias("_starts")))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` with its text less the repeated passages.

    Adds ``n_lines`` (lines before, each sentence being one) and ``n_removed``.
    ``key`` orders the documents: the one with the smallest keeps a shared passage.  Rows with
    the same key count as one document; rows with a null key or text pass
    unchanged.  A text made up of repetitions alone becomes empty.
    """
    plain = docs.drop("n_lines", "n_removed", "_starts")

    def with_separator(x: Column, i: Column) -> Column:
        """A remaining line behind a line break if its row is a new one, else behind the blanks it had."""
        same_row = (i > 0) & (F.get("_left", i - 1)["row"] == x["row"])
        return (F.when(same_row, x["line"])
                .otherwise(F.concat(F.when(i > 0, "\n").otherwise(""),
                                    F.when(x["nth"] == 0, x["line"]).otherwise(F.ltrim(x["line"], F.lit(BLANKS))))))

    joined = plain.join(repeated_windows(plain, key, text), key, "left")
    covered = F.flatten(F.transform("_starts", lambda i: F.array(*[i + k for k in range(LINES)])))
    return (joined.withColumn("_lines", lines_of(F.col(text)))
            .withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)))
            .withColumn("n_lines", F.greatest("n_lines", F.lit(0)).cast("long"))
            .withColumn("_left", F.when(F.col("_starts").isNotNull(), F.transform(
                F.array_except(F.expr("sequence(0, size(_lines) - 1)"), covered), lambda i: F.get("_lines", i))))
            # A row's number keeps filters on the text above it: pushed into it, they would repeat it for every line.
            .withColumn(text, F.when(F.col("_left").isNull() | (F.monotonically_increasing_id() < 0), F.col(text))
                        .otherwise(F.array_join(F.transform("_left", with_separator), "")))
            .withColumn("n_removed", F.when(F.col("_left").isNull(), F.lit(0))
                        .otherwise(F.col("n_lines") - F.size("_left")).cast("long"))
            .select(*plain.columns, "n_lines", "n_removed"))


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand in earlier ones, with its line counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
