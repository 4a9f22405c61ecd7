"""Column expressions for cleaning raw encounter text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Whole-cell text placeholders the encounter feed uses for missing values.
MISSING_TOKENS = ("?", "None")

# Header names that all mean the HbA1c test result column.
A1C_ALIASES = ("a1c_result", "a1cresult", "hba1c_result")
A1C_COLUMN = "A1Cresult"

_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def null_tokens(col: Column, tokens=MISSING_TOKENS) -> Column:
    """Null when the whole cell equals one of ``tokens`` (case-sensitive, untrimmed)."""
    return F.when(col.isin(*tokens), F.lit(None).cast(StringType())).otherwise(col)


def null_sentinels(df: DataFrame, tokens=MISSING_TOKENS, columns=None) -> DataFrame:
    """Replace placeholder tokens by null in every text column (or ``columns``)."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    if columns is not None:
        text_cols &= set(columns)
    return df.select(*[
        null_tokens(F.col(c), tokens).alias(c) if c in text_cols else F.col(c)
        for c in df.columns
    ])


def bin_midpoint(col: Column, offset: int = 5) -> Column:
    """Numeric value of an age bin such as ``[70-80)``: its lower bound plus ``offset``.

    Leading and trailing brackets and parentheses are removed and the text
    before the first ``-`` must be an integer (optional sign and white space);
    anything else, including null, gives null.
    """
    stripped = F.regexp_replace(col, r"^[\[\]()]+|[\[\]()]+$", "")
    head = F.substring_index(stripped, "-", 1)
    is_int = head.rlike(r"^\s*[+-]?[0-9]+\s*$")
    value = F.try_add(strip_space(head).try_cast("int"), F.lit(offset))
    return F.when(is_int, value).cast("int")


def binary_label(col: Column, positive: str = "<30") -> Column:
    """1 when the trimmed value equals ``positive`` (case-sensitive), else 0; null gives 0."""
    return F.coalesce(strip_space(col) == F.lit(positive), F.lit(False)).cast("int")


def normalize_name(name: str) -> str:
    """Canonical column name: trimmed, lower-cased, spaces to ``_``, A1C aliases unified."""
    norm = name.strip().lower().replace(" ", "_")
    return A1C_COLUMN if norm in A1C_ALIASES else norm


def normalize_name_col(col: Column) -> Column:
    """Column version of :func:`normalize_name`, for header cells read as data."""
    norm = F.replace(F.lower(strip_space(col)), F.lit(" "), F.lit("_"))
    return F.when(norm.isin(*A1C_ALIASES), F.lit(A1C_COLUMN)).otherwise(norm)
