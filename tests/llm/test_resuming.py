"""Test corpus checkpointing: an interrupted run resumes, and changed inputs trigger a full rerun."""

import pytest

import corpus_pipeline
from creditroll.llm.pseudonyms import SECRET_SETTING
from tests.helpers import settings
from tests.llm.corpora import make_document_table, generate_text, write_corpus

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(autouse=True)
def secret(spark):
    with settings(spark, {SECRET_SETTING: "made up for the tests"}):
        yield


def stopped(*_):
    raise InterruptedError


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    benchmark_item = generate_text("item", 40)
    clean_docs = [(i, generate_text(i, 200)) for i in range(30)]
    dirty_docs = [
        (100, None),
        (101, clean_docs[0][1]),
        (102, f"{generate_text(102, 200)} {benchmark_item}"),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        make_document_table(clean_docs + dirty_docs),
        benchmark=[(1, benchmark_item)],
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list((STAGES | {"decontamination": stopped}).items())
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.prepare_corpus(spark, corpus_dir, f"{corpus_dir}/out")

    completed_stage_stubs = {"language_id": stopped, "near_dedup": stopped}
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list((STAGES | completed_stage_stubs).items())
    )
    steps = corpus_pipeline.prepare_corpus(
        spark, corpus_dir, f"{corpus_dir}/out"
    ).collect()
    assert [step.step for step in steps] == ["documents", *STAGES, "sequences"]
    assert [step.rows for step in steps[:5]] == [33, 32, 31, 30, 30]
    sequences = spark.read.parquet(steps[-1].path).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        range(30)
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stopped) for name in STAGES])
    corpus_pipeline.main([corpus_dir, f"{corpus_dir}/out"])
    assert steps[-1].path in capsys.readouterr().out


def test_changed_documents_or_secret_trigger_full_rerun(spark, tmp_path, monkeypatch):
    def run_pipeline():
        return (
            corpus_pipeline.prepare_corpus(spark, str(tmp_path), f"{tmp_path}/out")
            .collect()[-1]
            .path
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("packing", STAGES["packing"])])
    write_corpus(tmp_path, make_document_table([(1, "one text")]))
    original_path = run_pipeline()
    with settings(spark, {SECRET_SETTING: "made up as well"}):
        new_secret_path = run_pipeline()
    write_corpus(tmp_path, make_document_table([]))
    empty_corpus_path = run_pipeline()
    assert len({original_path, new_secret_path, empty_corpus_path}) == 3
    assert [
        spark.read.parquet(path).count()
        for path in (original_path, new_secret_path, empty_corpus_path)
    ] == [1, 1, 0]
