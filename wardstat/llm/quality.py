"""Line-first quality rules for documents.

Every line is judged first: navigation bars, boilerplate, symbol noise,
shouting and lines without an end mark fail and are removed.  A document is
then rejected when too much of its text was lost, or when its words alone show
that it is no prose (too few, or repeating themselves).

All of it is built-in column expressions over one row, so there is no shuffle
and a very long document costs only its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.line_dedup import END_MARKS, WIDE_END_MARKS
from wardstat.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
#: A sentence's end, with closing quotes or brackets behind it.
END_MARK = rf"""[.:;{END_MARKS}{WIDE_END_MARKS}]["'”’»)\]」』）]*\s*$"""
#: Phrases of page furniture; a line that holds one is boilerplate.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy",
    "accept cookies", "use cookies", "enable javascript", "javascript is disabled", "lorem ipsum",
    "sign up for our newsletter", "subscribe to our newsletter", "skip to content", "back to top",
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_LOST_SHARE = 0.5
#: A line this short in words needs no end mark: headings and list items are part of prose.
HEADING_WORDS = 12


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose; lines without a word pass, being only layout."""
    length = F.greatest(F.length(line), F.lit(1))
    symbols = F.length(line) - F.length(F.regexp_replace(line, SYMBOL, ""))
    capitals = F.length(line) - F.length(F.regexp_replace(line, r"\p{Lu}", ""))
    small = F.length(line) - F.length(F.regexp_replace(line, r"\p{Ll}", ""))
    navigation = symbols * 20 > length
    shouting = (capitals > small) & (length > 20)
    boilerplate = line.rlike("(?i)" + "|".join(BOILERPLATE))
    unfinished = ~line.rlike(END_MARK) & (F.size(F.split(line, SPACE)) > HEADING_WORDS)
    return ~(navigation | shouting | boilerplate | unfinished)


def _repeated_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: how many words lie in a five-word window that the text holds twice or more.

    Each window becomes one number, its hash above its position.  Sorted,
    equal windows are neighbours, and the positions of those count the words
    they cover.
    """
    n = REPEAT_WINDOW
    hashed = ", ".join(f"get(_hashes, i + {k})" for k in range(n))
    return (
        df.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_bits", F.length(F.bin(F.size(words))))
        .withColumn("_windows", F.expr(
            f"if(size(_hashes) < {n}, array(), transform(sequence(0, greatest(size(_hashes) - {n}, 0)), "
            f"i -> shiftleft(xxhash64({hashed}), _bits) | i))"))
        .withColumn("_windows", F.expr("sort_array(_windows)"))
        .withColumn("_at", F.expr(
            "sort_array(transform(filter(_windows, (x, k) -> "
            "shiftright(x, _bits) <=> shiftright(get(_windows, k - 1), _bits) OR "
            "shiftright(x, _bits) <=> shiftright(get(_windows, k + 1), _bits)), "
            "x -> x & (shiftleft(1L, _bits) - 1)))"))
        .withColumn(out, F.expr(
            f"aggregate(transform(_at, (x, k) -> least({n}L, coalesce(get(_at, k + 1) - x, {n}L))), "
            "0L, (total, x) -> total + x)"))
        .drop("_hashes", "_bits", "_windows", "_at"))


def assess(df: DataFrame, text: str = "text", max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Add the measures and the verdict of each document to its row.

    New columns: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words``, ``base_failed``, ``clean_text`` (the lines that pass)
    and ``kept``.  They replace columns of the same names.  A null text
    counts as an empty one; it has no words and is not kept.  To filter on the
    verdict, write the result first or tie the filter to a row id: pushed into
    the rules, a filter is planned for minutes.
    """
    text_of = F.coalesce(F.col(text), F.lit(""))
    read = (df.withColumn("_words", words_of(F.col(text)))
            .withColumn("_lines", F.split(text_of, "\n")))
    counted = _repeated_words(read, "_words", "n_repeat_words")
    worded = F.filter("_lines", lambda line: line.rlike(WORD))
    measured = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text_of) - F.length(F.regexp_replace(text_of, SYMBOL, ""))).cast("long"),
        "n_dup_lines": (F.size(worded) - F.size(F.array_distinct(worded))).cast("long"),
        "clean_text": F.array_join(F.filter("_lines", line_passes), "\n"),
    }).drop("_words", "_lines")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))
    enough = F.length("clean_text") >= F.length(text_of) * (1 - max_lost_share)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def assess_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                               "n_repeat_words", "base_failed", "kept")
