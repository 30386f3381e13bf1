"""Tests for publishing pipeline stages and resuming after a failure. Two stub filters replace the expensive stages."""

import pytest

import corpus_pipeline
from shelfsift.llm.token_store import read_token_store


def test_build_reruns_only_missing_or_stale_stages(
    spark, corpus, tmp_path, monkeypatch
):
    executed_stages, failing_stages = [], {"second"}

    def make_filter_stage(name, doc_id):
        def apply(spark, docs, sf_dir):
            executed_stages.append(name)
            if name in failing_stages:
                raise RuntimeError("made-up stop")
            return docs.filter(docs.doc_id != doc_id)

        return name, apply

    def build(**options):
        executed_stages.clear()
        return corpus_pipeline.build(spark, str(tmp_path), f"{tmp_path}/out", **options)

    stages = [
        make_filter_stage("first", 0),
        make_filter_stage("second", 2),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus(enumerate("abcd")).write.parquet(f"{tmp_path}/documents.parquet")

    with pytest.raises(RuntimeError, match="made-up stop"):
        build()
    failing_stages.clear()
    stage_dirs = build()
    assert executed_stages == ["second"]
    token_store = read_token_store(spark, f"{stage_dirs['token_store']}/token_store")
    assert sorted(token_store.select("doc_id", "start").collect()) == [(1, 0), (3, 2)]
    assert (build(), executed_stages) == (stage_dirs, [])

    monkeypatch.setitem(corpus_pipeline.EXTRA_INPUT_TABLES, "second", ["benchmark"])
    for item in enumerate("bc"):
        corpus([item]).write.parquet(f"{tmp_path}/benchmark.parquet", mode="append")
        stage_dirs = build()
        assert executed_stages == ["second"]
    monkeypatch.setitem(corpus_pipeline.STAGE_PARAMETERS, "second", {"width": 1})
    assert (build() != stage_dirs, executed_stages) == (True, ["second"])
    corpus([(4, "e")]).write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    stage_dirs = build()
    assert executed_stages == ["first", "second"]

    failing_stages.add("second")
    with pytest.raises(RuntimeError, match="made-up stop"):
        build(resume=False)
    assert executed_stages == ["first", "second"]
    failing_stages.clear()
    assert set(build().values()).isdisjoint(stage_dirs.values())
    assert executed_stages == ["second"]
