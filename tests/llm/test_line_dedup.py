"""Line dedup against a plain computation."""

import re
import time

import pytest
from pyspark.sql import functions as F
from sqlcheck import data_dir

from wardstat.llm import line_dedup


END = re.compile(r"""(?:[!?…؟।۔]|(?:[^\w\s.]|_|[^\W_]{2})\.)["'”’»)\]]{0,2}(?=\s+\S)|[。！？][」』”’）]{0,2}(?=[^\s。！？」』”’）])""")


def sentences(row):
    """A row of text cut behind each sentence."""
    cuts = [0, *sorted({m.end() for i in range(len(row)) if (m := END.match(row, i))}), len(row)]
    return [row[a:b] for a, b in zip(cuts, cuts[1:])]


def plain(docs):
    """Remaining text of each (id, text): lines and sentences under a window that stood earlier go."""
    seen, out = set(), {}
    for key, text in sorted(docs):
        rows = [sentences(row) for row in text.split("\n")]
        lines = [(r, n) for r, row in enumerate(rows) for n in range(len(row))]
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(rows[r][n].strip() or None for r, n in lines[i:i + 3])
            if any(window) and window in seen:
                gone |= {*lines[i:i + 3]}
            seen.add(window)
        left = []
        for r, row in enumerate(rows):
            kept = [n for n in range(len(row)) if (r, n) not in gone]
            if kept:
                joined = "".join(row[n] for n in kept)
                left.append(joined.lstrip() if kept[0] else joined)
        out[key] = "\n".join(left)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    folder = data_dir(scale)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = plain([(k, t) for k, t in docs.items() if t is not None])
    rows = line_dedup.dedup_document_lines(spark, folder).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.text for r in rows} == {k: want.get(k) for k in docs}
    assert sum(r.n_removed for r in rows) > 0


def test_odd_rows(spark):
    # Made-up lines: overlaps with itself, blank lines, too few lines, nulls, repeated rows.
    texts = {1: "a\na\na\na\na", 2: "\n\n\n\n", 3: "x\ny", 4: "p\nq\nr\ns\nt", 5: "0\np\nq\nr\n1\nq\nr\ns\nt\n2", 6: ""}
    df = spark.createDataFrame([*texts.items(), (7, None), (None, "p\nq\nr"), (3, "x\ny")], "doc_id long, text string")
    rows = line_dedup.remove_repeated_lines(df).collect()
    assert len(rows) == 9
    got = {r.doc_id: r for r in rows}
    want = plain(texts.items())
    assert {k: got[k].text for k in texts} == want
    assert got[None].text == "p\nq\nr" and got[7].text is None and got[7].n_lines == 0
    assert got[5].text == "0\n1\n2" and got[5].n_removed == 7


def test_passage_inside_a_paragraph(spark):
    # Made-up paragraphs that quote one passage: as a whole line, and between other sentences of a line.
    passage = 'The mill closed in May. Who bought it? "Nobody did." The owner left for Graz.'
    texts = {1: f"News\n{passage}\nMore", 2: f"Other\n{passage}\nEnd", 3: f"So it was. {passage} Then rain came.\nEnd",
             4: f"Start\n{passage} Snow fell.", 5: f"It froze. {passage}\nLast", 6: "By J. R. R. Moor", 7: "For J. R. R. Hill",
             8: "雨が降った。風も吹いた。夜になった。終わり", 9: "朝。雨が降った。風も吹いた。夜になった。昼"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    assert got == texts | {2: "Other\nEnd", 3: "So it was. Then rain came.\nEnd", 4: "Start\nSnow fell.",
                           5: "It froze.\nLast", 9: "朝。昼"}
    assert got == plain(texts.items())


def test_extra_columns_stay(spark):
    df = spark.createDataFrame([(1, "a\nb\nc", "s", 5)], "doc_id long, text string, source string, n_lines int")
    assert line_dedup.remove_repeated_lines(df).columns == ["doc_id", "text", "source", "n_lines", "n_removed"]
    assert line_dedup.remove_repeated_lines(df.limit(0)).count() == 0


def test_filter_on_long_texts_is_quick(spark):
    """A filter on the text must not repeat the work for every sentence of a long document."""
    text = " ".join(f"Sentence {i} says thing {i * 7}." for i in range(2000))
    docs = spark.createDataFrame([(i, text if i < 2 else text[::-1]) for i in range(4)], "doc_id long, text string")
    start = time.monotonic()
    left = line_dedup.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    assert left.count() == 3
    assert time.monotonic() - start < 30


def test_headings_between_blank_lines_stay(spark):
    long = "a line without an end mark that goes on for more than one hundred characters and so is a passage of its own"
    texts = {1: f"\nMethods\n\nfirst text\n\n{long}\n", 2: f"\nMethods\n\nother text\n\n{long}\n"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    assert got[1] == texts[1] and "Methods" in got[2] and "other text" in got[2] and long not in got[2]
