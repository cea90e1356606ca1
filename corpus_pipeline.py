"""Pipeline that converts raw documents into token shards for training.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory with the ``labels`` and ``benchmark`` tables.
All stages but the last return rows of ``docs`` unmodified. The last writes the shards and returns their index.

Every stage treats null text as empty, processes long text without truncation, accepts extra columns with any name,
and returns an empty result for empty input.
"""

import logging
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import (
    cli,
    decontamination,
    mixing,
    ordinal_quality,
    queries,
    simhash,
)
from orderlens.llm.shard_files import MANIFEST_FILE
from orderlens.session import build_session
from orderlens.sources import files
from orderlens.sources.scratch import scratch_scope, temporarily
from orderlens.sources.store import Store

log = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out blank documents and those classified as more likely junk or toxic than good.

    A document with a probability of exactly 0.5 is kept, and duplicate rows get the same outcome.
    Without labels, only blank documents are dropped.
    """
    model = queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return ordinal_quality.drop_low_grades(docs, model, min_grade=queries.GOOD_GRADE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, ties on id are broken by content, and an identical row is kept at most once.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Blank documents are kept; duplicate rows get the same outcome."""
    benchmark = decontamination.Benchmark(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target word count.

    Null is treated as its own source, duplicate rows count separately, and ties on size are broken by a seeded draw.
    """
    return mixing.apply_mix(docs, queries.plan_source_mix(docs))


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Tokenise every row, spread out the upsampled duplicates, and write the sequences in training order.

    Empty text produces only an end-of-text token. Every copy of a duplicate row is written.
    """
    return queries.write_training_shards(docs, folder, scatter_repeats=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each intermediate result as Parquet.

    Each result is released as soon as the next is written, so scratch space never holds more than two of them.
    An empty table passes through every stage and produces an empty index.
    """
    *selection_stages, write_stage = (stage for _, stage in STAGES)
    docs = queries.read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for stage in selection_stages:
            with stack.pop_all(), scratch_scope():
                docs = stack.enter_context(temporarily(stage(spark, docs, sf_dir)))
        return write_stage(spark, docs, sf_dir)


def run_with_checkpoints(store: Store, sf_dir: str) -> str:
    """Like :func:`run`, but checkpoint each result to a table named after its stage and return the shard directory.

    Completed stages are skipped, so repeating the call resumes an interrupted run, and different input
    requires a different store. Each attempt at the last stage writes to a new ``shards-<number>`` directory.
    """
    spark = store.spark
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        if not store.has(name):
            with scratch_scope():
                store.write(name, stage(spark, docs, sf_dir))
        input_count, docs = docs.count(), store.read(name)
        log.info("%s: %d documents in, %d out", name, input_count, docs.count())
    attempt = files.count_glob_matches(spark, f"{store.root}/shards-*")
    if not files.read_marker(spark, f"{store.root}/shards-{attempt}/{MANIFEST_FILE}"):
        attempt += 1
        write_token_shards(spark, docs, sf_dir, f"{store.root}/shards-{attempt}")
    return f"{store.root}/shards-{attempt}"


def main(arguments: Sequence[str] | None = None) -> None:
    """Convert raw documents into token shards, resuming any interrupted run, and print the shard directory."""
    args = cli.build_base_parser("corpus_pipeline.py", main.__doc__).parse_args(
        arguments
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    print(
        run_with_checkpoints(Store(build_session(args.master), args.output), args.data)
    )


if __name__ == "__main__":
    main()
