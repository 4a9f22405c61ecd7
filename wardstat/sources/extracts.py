"""Parser for raw CSV extract files held one text line per row.

Each file's first line is its header.  Header names are normalised, each
data line is split into cells (double quotes enclose cells, ``""`` is a
quote inside one), and cells are placed into an explicit target schema by
header name, so files may order, pad or capitalise their columns freely.
Lines whose cell count differs from the header's are quarantined with the
reason, as are all lines of files without the target column.

Everything is column expressions and one join of lines with their file's
header, so the work spreads over files and lines with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from wardstat.functions.text import normalize_name_col

# One CSV cell behind a comma: a quoted cell, or anything up to the next comma.
# The possessive groups never step back, so a cell of any length is matched
# without recursion.
CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'

# Cell texts that mean a missing value.
MISSING_CELLS = ("NA", "NULL", "None", "")

# Target schema of a parsed extract line.
EXTRACT_SCHEMA = StructType([
    StructField("encounter_id", LongType()), StructField("patient_nbr", LongType()),
    StructField("race", StringType()), StructField("gender", StringType()), StructField("age", StringType()),
    StructField("admission_type_id", IntegerType()), StructField("discharge_disposition_id", IntegerType()),
    StructField("admission_source_id", IntegerType()), StructField("time_in_hospital", IntegerType()),
    StructField("payer_code", StringType()), StructField("medical_specialty", StringType()),
    StructField("num_lab_procedures", IntegerType()), StructField("num_procedures", IntegerType()),
    StructField("num_medications", IntegerType()), StructField("number_outpatient", IntegerType()),
    StructField("number_emergency", IntegerType()), StructField("number_inpatient", IntegerType()),
    StructField("diag_1", StringType()), StructField("diag_2", StringType()), StructField("diag_3", StringType()),
    StructField("number_diagnoses", IntegerType()), StructField("max_glu_serum", StringType()),
    StructField("A1Cresult", StringType()), StructField("metformin", StringType()),
    StructField("insulin", StringType()), StructField("change", StringType()),
    StructField("diabetesmed", StringType()), StructField("readmitted", StringType()),
])

TARGET = "readmitted"
OPTIONAL = "A1Cresult"
PATIENT = "patient_nbr"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of the text files under ``path``, lines counted from 1.

    A folder partitioned by ``file_name`` names its files so; others carry their
    own names.  Lines are numbered block by block and shifted by the lines of
    the blocks before, so a large file is never read by one task.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name").cast("string") if "file_name" in raw.columns else F.col("_metadata.file_name")
    block = ["_path", "_start"]
    rows = raw.select(name.alias("file_name"), F.col("_metadata.file_path").alias("_path"),
                      F.col("_metadata.file_block_start").alias("_start"),
                      F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
              .select(*block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(*block).orderBy("_id"))
    return (rows.withColumn("_place", place).join(shifts, block)
            .select("file_name", (F.col("_before") + F.col("_place")).cast("int").alias("line_no"), "line"))


def split_cells(line: Column) -> Column:
    """The line's raw CSV cells, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Strip enclosing double quotes and turn ``""`` into ``"``."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``names``, its normalised header names in order."""
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", F.transform(split_cells(F.col("line")),
                                             lambda c: normalize_name_col(unquote(c))).alias("names")))


def header_names(lines: DataFrame) -> DataFrame:
    """One row per header cell: position, raw name, normalised name and collision flag."""
    cells = (lines.where(F.col("line_no") == 1)
             .select("file_name", F.posexplode(split_cells(F.col("line"))).alias("pos", "cell")))
    named = cells.select("file_name", (F.col("pos") + 1).cast("int").alias("position"),
                         unquote(F.col("cell")).alias("raw_name"),
                         normalize_name_col(unquote(F.col("cell"))).alias("name"))
    same = Window.partitionBy("file_name", "name")
    return named.withColumn("collision", F.count(F.lit(1)).over(same) > 1)


def conform(lines: DataFrame) -> DataFrame:
    """One row per file: has the target, needs the optional column added, status, width."""
    h = headers(lines)
    has_target = F.array_contains(F.col("names"), TARGET)
    return h.select("file_name", has_target.alias("has_target"),
                    (~F.array_contains(F.col("names"), OPTIONAL)).alias("a1c_added"),
                    F.when(has_target, "ok").otherwise("rejected").alias("status"),
                    F.size("names").cast("int").alias("n_columns"))


def _data_lines(lines: DataFrame) -> DataFrame:
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    return (data.join(headers(lines), "file_name")
            .withColumn("_cells", split_cells(F.col("line"))))


def clean_cells(cells: Column) -> Column:
    """Cells with quotes removed and missing-value tokens as null, element by element."""
    return F.transform(cells, lambda c: F.when(unquote(c).isin(*MISSING_CELLS), F.lit(None))
                       .otherwise(unquote(c)))


def _typed(text: Column, dtype) -> Column:
    if isinstance(dtype, (IntegerType, LongType)):
        return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"),
                      F.regexp_replace(text, r"^\s+|\s+$", "").try_cast(dtype))
    return text


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the well-formed data lines of files that have the target column.

    Three projections keep each generated expression small: clean the cell
    array once, pick each target column's text by header position, then type
    it.
    """
    data = _data_lines(lines)
    good = (data.where(F.array_contains(F.col("names"), TARGET) & (F.size("_cells") == F.size("names")))
            .select("file_name", F.col("line_no").cast("int").alias("line_no"), "names",
                    clean_cells(F.col("_cells")).alias("_clean")))
    texts = []
    for i, field in enumerate(EXTRACT_SCHEMA.fields):
        pos = F.array_position(F.col("names"), field.name).cast("int")
        texts.append(F.when(pos > 0, F.element_at(F.col("_clean"), pos)).alias(f"_t{i}"))
    picked = good.select("file_name", "line_no", *texts)
    return picked.select("file_name", "line_no", *[
        _typed(F.col(f"_t{i}"), f.dataType).cast(f.dataType).alias(f.name)
        for i, f in enumerate(EXTRACT_SCHEMA.fields)])


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines that do not parse, with the reason and the cell counts."""
    data = _data_lines(lines)
    has_target = F.array_contains(F.col("names"), TARGET)
    n_cells, n_expected = F.size("_cells").cast("int"), F.size("names").cast("int")
    reason = F.when(~has_target, "no_target").when(n_cells != n_expected, "cell_count")
    return (data.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", F.col("line_no").cast("int").alias("line_no"), "line", "reason",
                    n_cells.alias("n_cells"), n_expected.alias("n_expected")))


def first_rows_per_patient(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Of parsed ``rows``, each patient's with the lowest encounter id, ties to the first file and line.

    Rows without a patient number form one group; rows of files whose header
    has no such column all stay.
    """
    known = headers(lines).select("file_name", F.array_contains("names", PATIENT).alias("_known"))
    marked = rows.join(known, "file_name")
    order = F.struct(F.col("encounter_id").isNull(), "encounter_id", "file_name", "line_no")
    first = (marked.where("_known").groupBy(PATIENT)
             .agg(F.min_by(F.struct(*rows.columns), order).alias("_row")).select("_row.*"))
    return first.unionByName(marked.where("NOT _known").select(*rows.columns))
