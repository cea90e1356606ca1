from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from orderlens.llm import cli, queries, token_shards
from orderlens.sources.scratch import CHECKPOINT_DIR_KEY, materialize
from tests.llm.corpus import make_documents_df, decode_shards
from tests.support import assert_same_rows

TEXTS = [f"text number {number}" for number in range(8)]


@pytest.fixture(scope="module")
def small_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("small_corpus")
    make_documents_df(spark, TEXTS).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def patch_stages(monkeypatch, before_stage):
    """Replace each selection stage with a stub that calls ``before_stage(index)`` and drops ``doc_id == index``."""

    def make_stub_stage(stage_index):
        def stage(spark, docs, sf_dir):
            before_stage(stage_index)
            return materialize(docs).filter(f"doc_id != {stage_index}")

        return stage

    *selection_stages, write_stage = corpus_pipeline.STAGES
    stub_stages = [
        (name, make_stub_stage(i)) for i, (name, _) in enumerate(selection_stages)
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stub_stages, write_stage])


def test_job_writes_result_and_refuses_to_overwrite_output(
    spark, small_corpus, tmp_path
):
    argv = ["shuffled_shards", "--data", small_corpus, "--output", f"{tmp_path}/result"]
    cli.main(argv)
    with pytest.raises(SystemExit):
        cli.main(argv)
    assert_same_rows(
        spark.read.parquet(argv[-1]),
        queries.shuffled_shards(spark, small_corpus).collect(),
    )


def test_token_shards_are_written_to_output_dir(small_corpus, tmp_path):
    cli.main(
        ["training_sequences", "--data", small_corpus, "--output", f"{tmp_path}/shards"]
    )
    assert sorted(decode_shards(f"{tmp_path}/shards")) == TEXTS


def test_pipeline_resumes_from_failed_stage(store, small_corpus, monkeypatch, capsys):
    call_counts = Counter()
    argv = ["--data", small_corpus, "--output", store.root]

    def fail_once(stage_index):
        call_counts[stage_index] += 1
        if stage_index == 2 and call_counts[stage_index] == 1:
            raise RuntimeError("stopped while selecting")

    def write_partial_shard(pieces, shards, output_dir, *_):
        Path(output_dir).mkdir()
        Path(output_dir, "shard-0000000.bin").write_bytes(b"torn")
        raise RuntimeError("stopped while writing")

    patch_stages(monkeypatch, fail_once)
    with pytest.raises(RuntimeError, match="selecting"):
        corpus_pipeline.main(argv)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="writing"):
        patch.setattr(token_shards, "_write_range", write_partial_shard)
        corpus_pipeline.main(argv)
    for _ in range(2):
        corpus_pipeline.main(argv)
    assert call_counts == {0: 1, 1: 1, 2: 2, 3: 1}
    assert capsys.readouterr().out.split() == [f"{store.root}/shards-2"] * 2
    assert sorted(decode_shards(f"{store.root}/shards-2")) == TEXTS[4:]


def test_checkpoint_dir_holds_only_current_stage_input(
    spark, small_corpus, tmp_path, configure, monkeypatch
):
    checkpoint_counts = []
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_DIR_KEY: str(tmp_path),
        }
    )
    patch_stages(
        monkeypatch, lambda _: checkpoint_counts.append(len(list(tmp_path.iterdir())))
    )
    assert sorted(corpus_pipeline.run(spark, small_corpus).first().doc_ids) == [
        4,
        5,
        6,
        7,
    ]
    assert checkpoint_counts == [0, 1, 1, 1]
    assert list(tmp_path.iterdir()) == list(tmp_path.glob("token-shards-*"))
