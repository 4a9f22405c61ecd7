"""Report sink: one table per result, each holding its job's rows, replaced whole on rerun."""

import tempfile

import pytest
from wardstat.sources import store


def test_stopped_publish_keeps_the_old_table(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='publish-')}/t"
    with pytest.raises(FileNotFoundError):
        store.read_published(spark, path)
    store.publish_table(spark.range(5), path)
    with pytest.raises(Exception, match="made-up failure"):  # stops while writing rows
        store.publish_table(spark.range(3).selectExpr("id", "raise_error('made-up failure for the test') AS x"), path)
    assert store.read_published(spark, path).count() == 5
    with monkeypatch.context() as stopped:  # stops with all rows written, before the pointer is
        stopped.setattr(store, "_jvm_fs", lambda *a: (_ for _ in ()).throw(OSError("made-up stop for the test")))
        with pytest.raises(OSError):
            store.publish_table(spark.range(3), path)
    assert store.read_published(spark, path).count() == 5
    store.publish_table(spark.range(2), path)
    assert store.read_published(spark, path).count() == 2
