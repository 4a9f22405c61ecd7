"""Language identification: held-out accuracy and odd texts."""

import pytest
from sqlcheck import data_dir

from wardstat.llm import language


@pytest.mark.parametrize("scale, least", [("sf0.1", 0.98), ("odd", 0.95)])
def test_accuracy_on_held_out_documents(spark, scale, least):
    folder = data_dir(scale)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = language.identify_documents(spark, folder).collect()
    assert len(rows) == len(docs)
    judged = [r for r in rows if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    right = sum(r.lang_pred == docs[r.doc_id].lang for r in judged)
    assert right >= least * len(judged) and len(judged) > len(docs) / 5
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_of_several_megabytes(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where("lang is not null and text is not null")
    asked = docs.where(language.held_out(docs.doc_id)).select("lang", "text").collect()
    joined = {}
    for r in asked:
        joined.setdefault(r.lang, []).append(r.text)
    # Texts of a language are repeated in turn until they make up 5 MB.
    long = [(name, ("\n".join(texts) * (1 + 5_000_000 // sum(map(len, texts))))[:5_000_000]) for name, texts in joined.items()]
    rows = language.identify(spark.createDataFrame(long, "truth string, text string"),
                             docs.where(~language.held_out(docs.doc_id))).select("truth", "lang_pred").collect()
    assert len(rows) > 2 and all(r.truth == r.lang_pred for r in rows), rows


def test_odd_texts_and_columns(spark):
    # Made-up texts in two invented languages.
    known = spark.createDataFrame([(i, "lorem ipsum dolor " * (i + 1), "la") for i in range(9)]
                                  + [(10 + i, "kvik brzk tvrd " * (i + 1), "xx") for i in range(9)] + [(30, None, "la"), (31, "a", None)],
                                  "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, None, "q", 3), (2, "", "q", 3), (3, "12 !?", "q", 3), (4, "dolor ipsum", "q", 3),
                                   (5, "brzk " * 100_000, "q", 3), (5, "brzk", "q", 3)],
                                  "doc_id long, text string, lang_pred string, score int")
    rows = language.identify(asked, known).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in rows) == [(1, "und"), (2, "und"), (3, "und"), (4, "la"), (5, "xx"), (5, "xx")]
    assert language.identify(asked.limit(0), known).count() == 0
    assert {r.lang_pred for r in language.identify(asked, known.limit(0)).collect()} == {"und"}
