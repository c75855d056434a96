"""Tables that many runs extend."""

from __future__ import annotations

from tillwise.sources.store import Run, latest_published, read_published


def test_a_table_that_many_runs_extended_is_gathered(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwise.sources.store.MOST_PARTS", 3)
    run = Run.start(spark, str(tmp_path), "job")
    run.write(spark.range(5000).repartition(1), "numbers")
    run.publish()
    first, parts = run.folder, []
    for i in range(8):
        stored = read_published(spark, latest_published(spark, run.job_root), "numbers")
        run = Run.start(spark, str(tmp_path), "job")
        run.append(spark.range(5000 + 3 * i, 5003 + 3 * i), stored, "numbers")
        run.publish()
        files = read_published(spark, run.folder, "numbers").inputFiles()
        parts.append(len({file.rpartition("/")[0] for file in files}))
        assert any(first in file for file in files)
    assert max(parts) <= 4 and parts.count(3) > 1
    assert sorted(r.id for r in read_published(spark, run.folder, "numbers").collect()) == list(range(5024))
