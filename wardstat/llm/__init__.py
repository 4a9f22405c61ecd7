"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on DataFrames and the job that applies it to
a folder of tables: URL rules, quality rules, exact and near deduplication of
lines, passages, documents and vectors, language identification, source
mixing, chat formatting and tokenization.
"""
