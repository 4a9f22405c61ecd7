"""CSV reader: missing tokens, inferred and given types, quoted commas."""

import os
import tempfile

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wardstat.operators.cleaning import drop_present, filter_class, select_present
from wardstat.plans.extracts import cohort_from_first_source
from wardstat.sources.csv import read_csv
from wardstat.sources.extracts import read_lines


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write(text)
    return folder


def test_tokens_become_null_and_columns_stay_numeric(spark):
    path = _write('id,num_medications,specialty\n1,NA,"Surgery, General"\n2,NULL,x\n3,,y\n4,12,None\n')
    df = read_csv(spark, path)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"id": "bigint", "num_medications": "bigint", "specialty": "string"}
    rows = {r["id"]: r for r in df.collect()}
    assert [rows[i]["num_medications"] for i in (1, 2, 3, 4)] == [None, None, None, 12]
    assert rows[1]["specialty"] == "Surgery, General" and rows[4]["specialty"] is None


def test_given_schema_by_name(spark):
    path = _write("b,a\nx,5\ny,oops\n")
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType()),
                         StructField("c", StringType())])
    rows = read_csv(spark, path, schema).collect()
    assert [tuple(r) for r in rows] == [(5, "x", None), (None, "y", None)]


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 0, "a"), (2, 1, "b")], "id int, readmitted int, age string")
    assert drop_present(df, ["age", "missing"]).columns == ["id", "readmitted"]
    assert select_present(df, ["readmitted", "nope", "id"]).columns == ["readmitted", "id"]
    assert [r["id"] for r in filter_class(df, "readmitted", 1).collect()] == [2]


def test_integers_too_long_for_a_long_stay_text(spark):
    df = read_csv(spark, _write("a,b\n1,123456789012345678901234567890\n2,3\n"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string"]
    assert [r["b"] for r in df.orderBy("a").collect()] == ["123456789012345678901234567890", "3"]


def test_lines_are_numbered_across_blocks(spark):
    text = "".join(f"line {i}\n" for i in range(1, 2001)) + "\n"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = read_lines(spark, _write(text)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r["file_name"], r["line_no"], r["line"]) for r in rows] == (
        [("part.csv", i, f"line {i}") for i in range(1, 2001)] + [("part.csv", 2001, "")])


def test_cohort_falls_back_to_csv_files(spark, caplog):
    # Made-up extract: patient 7 comes twice, one line is short, ages and placeholders vary.
    path = _write("Encounter ID,patient_nbr,age,race,readmitted\n5,7,[70-80),?,NO\n3,7,[60-70),x, <30\n9,8\n4,,?,y,>30\n")
    got = cohort_from_first_source(spark, path + "/missing", path).orderBy("encounter_id").collect()
    assert [(r["line_no"], r["encounter_id"], r["race"], r["readmitted"], r["age_numeric"]) for r in got] == [
        (3, 3, "x", 1, 65), (5, 4, "y", 0, None)]
    # Without a patient column every row stays, with a warning.
    path = _write("encounter_id,readmitted\n5,NO\n5,NO\n")
    with caplog.at_level("WARNING"):
        assert cohort_from_first_source(spark, path + "/missing", path).count() == 2
    assert "patient_nbr" in caplog.text
    with pytest.raises(FileNotFoundError):
        cohort_from_first_source(spark, path + "/missing", path + "/gone")


@pytest.mark.parametrize("block", ["128m", "700", "64"])
def test_quoted_cells_hold_line_breaks(spark, block):
    """The rows do not depend on where a file is divided; the texts are made up for the test."""
    texts = ["plain", "a,b", 'say ""x""', "two\nlines", "\n\n", " \r\n ", "back\\slash", '""', "x" * 300 + "\n" + "y" * 300, "é\n" * 40]
    cells = [f'"{t}"' for t in texts] + ["", '""', "bare"]
    rows = [(i, cells[i % len(cells)]) for i in range(90)]
    folder = _write("id,\"note\"\n" + "".join(f"{i},{c}\n" for i, c in rows))
    with open(os.path.join(folder, "other.csv"), "w", newline="") as fh:
        fh.write('id,"note"\r\n500,"a\r\nb"\r\n\r\n501,c')
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        schema = StructType([StructField("id", IntegerType()), StructField("note", StringType())])
        got = {r["id"]: r["note"] for r in read_csv(spark, folder, schema, missing=()).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {i: None if c == "" else c.strip('"') if c == "bare" else c[1:-1].replace('""', '"') for i, c in rows}
    assert got == {**want, 500: "a\r\nb", 501: "c"}
