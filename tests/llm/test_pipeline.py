import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from orderlens.llm import queries
from orderlens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    decode_shards,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_raw_rows

TABLES = ("documents", "labels", "benchmark", "pages")
QUERIES = [
    *(
        queries.personal_data,
        queries.url_verdicts,
        queries.shuffled_shards,
        queries.secrets,
        queries.benchmark_leaks,
    ),
    *(
        queries.content_lines,
        queries.quality_grades,
        queries.training_sequences,
        queries.near_duplicates,
    ),
    *(queries.source_mix, corpus_pipeline.run),
]


def get_shard_folder(index_df):
    return str(Path(index_df.inputFiles()[0].removeprefix("file://")).parents[1])


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_corpus, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in TABLES:
        queries.read_table(spark, sample_corpus, table).limit(0).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def null_corpus(spark, sample_corpus, tmp_path_factory):
    """A corpus in which each table has two all-null rows, plus extra columns with conflicting names."""
    corpus_dir = tmp_path_factory.mktemp("null_corpus")
    for table in TABLES:
        dtypes = queries.read_table(spark, sample_corpus, table).dtypes
        null_columns = {name: lit(None).cast(data_type) for name, data_type in dtypes}
        with_conflicting_columns(spark.range(2)).withColumns(
            null_columns
        ).write.parquet(f"{corpus_dir}/{table}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_queries_handle_all_null_rows(spark, null_corpus, query):
    row_count_overrides = {
        queries.benchmark_leaks: 0,
        queries.training_sequences: 1,
        corpus_pipeline.run: 0,
    }
    assert len(query(spark, null_corpus).collect()) == row_count_overrides.get(query, 2)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_processes_previous_stage_output(
    spark, sample_corpus, sample_documents
):
    docs = queries.read_table(spark, sample_corpus, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = (
            materialize(stage(spark, docs, sample_corpus))
            if len(stage_outputs) < 4
            else stage(spark, docs, sample_corpus)
        )
        stage_outputs.append(docs.collect())
    filtered, deduplicated, decontaminated, mixed, _ = stage_outputs
    assert (
        set(sample_documents)
        > set(filtered)
        > set(deduplicated)
        > set(decontaminated)
        > set(mixed)
    )

    labels = read_raw_rows(sample_corpus, "labels")
    filtered_ids = {row.doc_id for row in filtered}
    assert sum(
        (label.doc_id in filtered_ids) != (label.quality > label.toxic)
        for label in labels
    ) <= 0.01 * len(labels)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.85 * len(filtered)
    )
    items = [item.text for item in read_raw_rows(sample_corpus, "benchmark")]
    assert set(deduplicated) - set(decontaminated) == {
        row for row in deduplicated if any(item in row.text for item in items)
    }
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=1e-3)
        and max(Counter(mixed).values()) == 2
    )
    assert Counter(decode_shards(get_shard_folder(docs))) == Counter(
        row.text for row in mixed
    )


def test_readme_example_runs(spark, sample_corpus, tmp_path):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example.replace("/data/corpus", sample_corpus).replace(
            "/data/shards", str(tmp_path)
        ),
        {},
    )
    output_text = "\n".join(decode_shards(str(tmp_path)))
    assert "[email]" in output_text and "@" not in output_text


def test_pipeline_handles_edge_case_documents_end_to_end(
    spark, odd_documents, tmp_path
):
    tables = {
        "documents": with_conflicting_columns(odd_documents),
        "labels": make_df(
            spark,
            [(1, 1, 0), (None, 0, 1), (6, None, None)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": make_df(
            spark,
            [(1, generate_text(3, 20)), (None, None)],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    text_counts = Counter(
        decode_shards(get_shard_folder(corpus_pipeline.run(spark, str(tmp_path))))
    )
    assert (
        set(text_counts) == {EDGE_CASE_DOCUMENTS[i][1] for i in (4, *range(8, 14))}
        and max(text_counts.values()) == 2
    )
