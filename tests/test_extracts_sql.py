"""Extract parsing jobs against reference SQL, plus edge cases on built lines."""

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql, data_dir
from wardstat.plans import extracts as jobs
from wardstat.sources import extracts

CASES = [
    (jobs.normalize_header_names, jobs.NORMALIZE_HEADER_NAMES_SQL),
    (jobs.conform_extract_schema, jobs.CONFORM_EXTRACT_SCHEMA_SQL),
    (jobs.parse_extract_lines, jobs.PARSE_EXTRACT_LINES_SQL),
    (jobs.quarantine_malformed_lines, jobs.QUARANTINE_MALFORMED_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def _lines(spark, files):
    rows, line_id = [], 0
    for name, texts in files.items():
        for i, text in enumerate(texts, start=1):
            line_id += 1
            rows.append((line_id, name, i, text))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_parse_edge_cases(spark):
    lines = _lines(spark, {
        "a.csv": [' Encounter ID ,Patient Nbr,HbA1c Result,num_medications,medical_specialty,readmitted',
                  '1,10,>7,NA,"Surgery, General",<30',
                  '2,11,None,12,"say ""hi""",NO',
                  '3,12,Norm,1.5,x',               # too few cells
                  '',                               # empty line, skipped
                  '4,13,Norm, 7 ,,>30'],
        "b.csv": ['encounter_id,patient_nbr', '5,14'],   # no target column
    })
    rows = {r["encounter_id"]: r for r in extracts.parse_lines(lines).collect()}
    assert set(rows) == {1, 2, 4}
    assert rows[1]["A1Cresult"] == ">7" and rows[1]["num_medications"] is None
    assert rows[1]["medical_specialty"] == "Surgery, General"
    assert rows[2]["A1Cresult"] is None and rows[2]["medical_specialty"] == 'say "hi"'
    assert rows[4]["num_medications"] == 7 and rows[4]["medical_specialty"] is None
    assert rows[4]["race"] is None and rows[4]["readmitted"] == ">30"
    bad = {(r["file_name"], r["line_no"]): r for r in extracts.quarantine_lines(lines).collect()}
    assert bad[("a.csv", 4)]["reason"] == "cell_count" and bad[("a.csv", 4)]["n_cells"] == 5
    assert bad[("b.csv", 2)]["reason"] == "no_target"
    assert len(bad) == 2
    names = {r["position"]: r for r in extracts.header_names(lines).where("file_name = 'a.csv'").collect()}
    assert names[1]["raw_name"] == " Encounter ID " and names[1]["name"] == "encounter_id"
    assert names[3]["name"] == "A1Cresult"


def test_cells_of_odd_lines(spark):
    # Made-up lines: empty cells in every place, escaped quotes, and a very long quoted cell.
    long = '"' + "a, " * 13_000 + '"'
    lines = {",a,b": ["", "a", "b"], "a,,b": ["a", "", "b"], "a,b,": ["a", "b", ""], ",": ["", ""], "": [""],
             '"x ""y"", z",1': ['"x ""y"", z"', "1"], f"1,{long},2": ["1", long, "2"]}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    from wardstat.sources.extracts import split_cells
    got = {r.line: r.cells for r in df.select("line", split_cells(F.col("line")).alias("cells")).collect()}
    assert got == lines
