"""The corpus pipeline: every stage's decisions take effect, and clean documents come through."""

import pytest
from sqlcheck import data_dir

import corpus_pipeline
from wardstat.llm.storage import saved


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stages(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
        assert docs.columns == columns
        assert docs.where("n_chars != length(text)").isEmpty()
        rows.append(docs.count())
    read, clean, fresh, single, mixed = rows
    assert read > clean >= fresh >= single > read / 2
    assert docs.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3
    tokens = saved(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert tokens.count() == mixed and tokens.where("not reversible").isEmpty()


def test_empty_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, ""))
    assert docs.count() == 0


def test_null_and_repeated_ids_keep_one_copy(spark):
    """Made-up documents: no text's last copy goes, and equal rows are one document."""
    words = [" ".join(f"{w}{i}" for i in range(40)) for w in ("ash", "birch", "cedar", "elm")]
    rows = [(None, words[0]), (None, words[1]), (5, words[2]), (5, words[2]), (5, words[3]), (6, words[3])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    single = saved(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert sorted(r["text"] for r in single.collect()) == sorted(words)
    mixed = corpus_pipeline.mix(spark, docs, "").groupBy("doc_id", "text").count().collect()
    assert len(mixed) == 5 and all(r["count"] == 1 for r in mixed)
