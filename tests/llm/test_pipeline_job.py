"""Tests for resuming the pipeline job after a failure, using stubbed stages."""

import pytest

import corpus_pipeline
from tests.llm.corpus import documents


def test_job_resumes_from_checkpoint_unless_input_changes(spark, tmp_path, monkeypatch):
    documents(spark, ["a", "b", None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(0).write.parquet(f"{tmp_path}/labels.parquet")
    stage_filters = {
        "first": "doc_id > 0",
        "second": "raise_error('stopped')",
        "last": "true",
    }
    started_stages = []

    def make_stub_stage(name: str):
        def run_stage(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(f"boolean({stage_filters[name]})")

        return name, run_stage

    def run_job(output_name: str) -> list[int]:
        paths = str(tmp_path), f"{tmp_path}/{output_name}", f"{tmp_path}/progress"
        return list(corpus_pipeline.write_corpus(spark, *paths).values())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, stage_filters))
    )
    with pytest.raises(Exception, match="stopped"):
        run_job("corpus")
    stage_filters["second"] = "doc_id < 2"
    assert run_job("corpus") == [3, 2, 1, 1]
    assert started_stages == ["first", "second", "second", "last"]
    assert spark.read.parquet(f"{tmp_path}/corpus").collect() == [(1, "b")]

    documents(spark, ["c", "d"]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_job("larger corpus") == [5, 3, 2, 2]
