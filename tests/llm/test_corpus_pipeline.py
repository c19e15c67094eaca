import pytest

import corpus_pipeline
from podium.session import run_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_stopped_run_goes_on_after_its_last_stage(spark, data_dir, monkeypatch):
    root, folder = f"{data_dir}/sf0.001", run_dir(spark, "test")
    whole = rows(corpus_pipeline.run(spark, root))
    stages, ran = list(corpus_pipeline.STAGES), []

    def watched(name, stage):
        return name, lambda *args: ran.append(name) or stage(*args)

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*(watched(*s) for s in stages[:3]), ("stop", fail), stages[4]])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, root, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in stages])
    assert rows(corpus_pipeline.run(spark, root, folder)) == whole
    assert ran == [name for name, _ in stages]
