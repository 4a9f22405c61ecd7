"""Jobs over the raw CSV extract lines: header names, schema checks, parsing
and quarantine.  Parsed rows and quarantined lines are written as tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.text import bin_midpoint, binary_label, null_sentinels
from wardstat.operators import cleaning
from wardstat.operators.followup import site_ratios
from wardstat.sources import extracts
from wardstat.sources.store import input_fingerprint, materialize
from wardstat.sources.tables import ENCOUNTER_LINES, read_first_available, read_table, table_path

log = logging.getLogger(__name__)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ENCOUNTER_LINES)


def _fingerprint(spark: SparkSession, data_dir: str, step: str) -> str:
    return input_fingerprint(spark, [table_path(data_dir, ENCOUNTER_LINES)], {"step": step, "version": 3})


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header cell of each file with its normalised name and a collision flag."""
    return extracts.header_names(lines(spark, data_dir))


def conform_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: target present, A1C column to add, status and column count."""
    return extracts.conform(lines(spark, data_dir))


def parse_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed encounter rows of the well-formed lines of accepted files (written as a table)."""
    return materialize(spark, "extract_rows", _fingerprint(spark, data_dir, "parse"),
                       lambda: extracts.parse_lines(lines(spark, data_dir)))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that cannot be loaded, with the reason (written as a table)."""
    return materialize(spark, "extract_quarantine", _fingerprint(spark, data_dir, "quarantine"),
                       lambda: extracts.quarantine_lines(lines(spark, data_dir)))


def csv_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The study cohort from a folder of CSV extract files, with each row's file and line.

    Malformed lines, and all lines of files without outcomes, are written to the
    table ``csv_quarantine``.  Files without a patient column are reported; their
    rows cannot be reduced to one per patient and all stay.
    """
    fp = input_fingerprint(spark, [folder], {"step": "csv", "version": 1})
    text = materialize(spark, "csv_lines", fp, lambda: extracts.read_lines(spark, folder))
    materialize(spark, "csv_quarantine", fp, lambda: extracts.quarantine_lines(text))
    without = extracts.headers(text).agg(*[F.count_if(~F.array_contains("names", c)).alias(c)
                                           for c in (extracts.TARGET, extracts.PATIENT)]).collect()[0]
    for column, n_files in without.asDict().items():
        if n_files:
            log.warning("%d CSV files have no column %s", n_files, column)
    rows = null_sentinels(extracts.first_rows_per_patient(extracts.parse_lines(text), text),
                          columns=extracts.EXTRACT_SCHEMA.names)
    return (rows.withColumn(extracts.TARGET, binary_label(F.col(extracts.TARGET)))
            .withColumn("age_numeric", bin_midpoint(F.col("age"))))


def table_cohort(spark: SparkSession, path: str) -> DataFrame:
    """The study cohort from a stored table of encounters with outcomes."""
    return cleaning.prepare_cohort(cleaning.conform_loaded(spark.read.parquet(path)))


def cohort_from_first_source(spark: SparkSession, table: str, csv_folder: str) -> DataFrame:
    """The study cohort from the encounter table or, where that is missing, from CSV files."""
    return read_first_available(spark, [(table, table_cohort), (csv_folder, csv_cohort)])


# ------------------------------------------------------- reference SQL

_PATTERN = r',("(?:[^"]|"")*"|[^,]*)'


def _unquote(c: str) -> str:
    return (f"CASE WHEN starts_with({c}, '\"') AND ends_with({c}, '\"') AND length({c}) >= 2 "
            f"THEN replace(substr({c}, 2, length({c}) - 2), '\"\"', '\"') ELSE {c} END")


def _normalize(c: str) -> str:
    n = f"replace(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), ' ', '_')"
    return f"CASE WHEN {n} IN ('a1c_result', 'a1cresult', 'hba1c_result') THEN 'A1Cresult' ELSE {n} END"


_CELLS = f"regexp_extract_all(',' || line, '{_PATTERN}', 1)"

HEADERS_SQL = (f"hdr AS (SELECT file_name, list_transform({_CELLS}, lambda c: {_normalize(_unquote('c'))}) "
               "AS names FROM encounter_lines WHERE line_no = 1)")

DATA_SQL = (f"{HEADERS_SQL}, dl AS (SELECT l.file_name, l.line_no, l.line, h.names, {_CELLS} AS cells "
            "FROM encounter_lines l JOIN hdr h ON l.file_name = h.file_name "
            "WHERE l.line_no > 1 AND l.line <> '')")

NORMALIZE_HEADER_NAMES_SQL = (
    f"WITH cells AS (SELECT file_name, unnest({_CELLS}) AS cell, "
    f"generate_subscripts({_CELLS}, 1) AS position FROM encounter_lines WHERE line_no = 1), "
    f"named AS (SELECT file_name, CAST(position AS INTEGER) AS position, {_unquote('cell')} AS raw_name, "
    f"{_normalize(_unquote('cell'))} AS name FROM cells) "
    "SELECT file_name, position, raw_name, name, count(*) OVER (PARTITION BY file_name, name) > 1 AS collision "
    "FROM named")

CONFORM_EXTRACT_SCHEMA_SQL = (
    f"WITH {HEADERS_SQL} SELECT file_name, list_contains(names, 'readmitted') AS has_target, "
    "NOT list_contains(names, 'A1Cresult') AS a1c_added, "
    "CASE WHEN list_contains(names, 'readmitted') THEN 'ok' ELSE 'rejected' END AS status, "
    "CAST(len(names) AS INTEGER) AS n_columns FROM hdr")


def _typed_sql(name: str, dtype) -> str:
    cell = f"cells[list_position(names, '{name}')]"
    text = _unquote(cell)
    text = f"CASE WHEN {text} IN ('NA', 'NULL', 'None', '') THEN NULL ELSE {text} END"
    sql_type = {"LongType": "BIGINT", "IntegerType": "INTEGER"}.get(type(dtype).__name__)
    if sql_type:
        return (f"CASE WHEN regexp_matches({text}, '^\\s*[+-]?[0-9]+\\s*$') THEN "
                f"TRY_CAST(regexp_replace({text}, '^\\s+|\\s+$', '', 'g') AS {sql_type}) END")
    return text


PARSE_EXTRACT_LINES_SQL = (
    f"WITH {DATA_SQL} SELECT file_name, CAST(line_no AS INTEGER) AS line_no, "
    + ", ".join(f"{_typed_sql(f.name, f.dataType)} AS \"{f.name}\"" for f in extracts.EXTRACT_SCHEMA.fields)
    + " FROM dl WHERE list_contains(names, 'readmitted') AND len(cells) = len(names)")

QUARANTINE_MALFORMED_LINES_SQL = (
    f"WITH {DATA_SQL} SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line, "
    "CASE WHEN NOT list_contains(names, 'readmitted') THEN 'no_target' ELSE 'cell_count' END AS reason, "
    "CAST(len(cells) AS INTEGER) AS n_cells, CAST(len(names) AS INTEGER) AS n_expected FROM dl "
    "WHERE NOT list_contains(names, 'readmitted') OR len(cells) <> len(names)")


def readmissions_by_site(cohort: DataFrame) -> DataFrame:
    """Observed against expected readmissions of each site of a cohort loaded from extract files.

    A site is what follows the last underscore of a file's name, as in
    ``extract_b00012_site07.csv``.
    """
    site = F.regexp_replace(F.substring_index("file_name", "_", -1), r"\.csv\z", "")
    return site_ratios(cohort.withColumn("site", site))
