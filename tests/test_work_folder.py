"""Tables in the shared work folder go when asked, and only those of this process."""

from __future__ import annotations

from rfmkit import session
from rfmkit.operators.writeback import stored, write_snapshot


def test_only_own_work_tables_are_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_work_paths", [])
    other = write_snapshot(spark.range(3), f"{session.checkpoint_root(spark)}/other-{tmp_path.name}")
    chosen = write_snapshot(spark.range(4), str(tmp_path / "chosen"))
    mine = stored(spark.range(5), "mine")
    session.new_work_path(spark, "never-written")
    [folder] = {file.rsplit("/", 1)[0] for file in mine.inputFiles()}
    assert session.remove_work_tables(spark) == 1
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    assert not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    assert (spark.read.parquet(other).count(), spark.read.parquet(chosen).count()) == (3, 4)
    assert session.remove_work_tables(spark) == 0
