"""Run the corpus operators with production settings on a folder of ``<table>.parquet`` files.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    struct,
    zeroifnull,
)

from orderlens.llm import (
    decontamination,
    line_quality,
    mixing,
    ordinal_quality,
    pii,
    pii_examples,
    pii_patterns,
    secret_samples,
    secret_scan,
    sharding,
    simhash,
    token_shards,
    url_filter,
)
from orderlens.llm.expressions import count_spans_of_kind, format_spans
from orderlens.llm.texts import to_utf8_bytes
from orderlens.llm.tokenizer import Vocabulary
from orderlens.session import apply_config_defaults
from orderlens.sources.scratch import get_shared_folder

# A document scores one point for being well written and one for being non-toxic.
GOOD_GRADE = 2
NUM_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_PASSES = 2
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Blocklist of adult, advertising, gambling and spam sites, under each top-level domain they appear in.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

# Each Python worker holds several copies of an Arrow batch, so Spark's 64 MB default would use too much memory.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session for long texts and read a corpus table."""
    apply_config_defaults(spark, _SMALL_ARROW_BATCH_CONF)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all detected spans."""
    documents = read_table(spark, folder, "documents")
    tagger = pii.fit_tagger(pii_examples.generate_pii_examples(documents))
    return _build_span_report(
        pii.find_pii(documents, tagger), pii_patterns.PATTERN_KINDS
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or blocklist."""
    rules = _create_literal_df(spark, URL_RULES).toDF("verdict", "host", "path")
    blocklist = _create_literal_df(spark, list(zip(BLOCKED_DOMAINS))).toDF("domain")
    classified_df = url_filter.classify_urls(
        read_table(spark, folder, "pages"), rules, blocklist
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its stored size (text plus an 8-byte header) and checksum.

    ``law`` is the balancing strategy, here row count. ``grown_shard`` is null because resharding reassigns all rows.
    """
    size = length(to_utf8_bytes("text")).cast("long") + 8
    checksum = crc32(to_utf8_bytes("text"))
    records = read_table(spark, folder, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    balancing_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = sharding.assign_shards(records, NUM_SHARDS)
    return sharded_df.select(
        *records.columns, balancing_strategy, "shard", "slot", grown_shard, "row_number"
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all detected spans."""
    documents = read_table(spark, folder, "documents")
    model = secret_scan.fit_markov_ratio(
        secret_samples.generate_secret_samples(documents)
    )
    return _build_span_report(
        secret_scan.find_secrets(documents, model), secret_scan.PATTERN_KINDS
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items contained in documents, with the location and similarity of each match."""
    benchmark = decontamination.Benchmark(read_table(spark, folder, "benchmark"))
    return decontamination.find_contamination(
        read_table(spark, folder, "documents"), benchmark
    )


def content_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, its fraction of content lines, and whether it is kept."""
    documents = read_table(spark, folder, "documents")
    model = line_quality.fit_line_model(
        line_quality.build_line_training_set(
            documents, read_table(spark, folder, "labels")
        )
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return line_quality.score_line_quality(documents, model).select(
        "doc_id", *metric_columns, "base_failed", "kept", "content_share"
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, its probability of reaching ``GOOD_GRADE``, and whether it is kept."""
    documents = read_table(spark, folder, "documents")
    model = train_quality_model(documents, read_table(spark, folder, "labels"))
    graded_df = ordinal_quality.grade_documents(documents, model, min_grade=GOOD_GRADE)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order, and return the sequence index."""
    return write_training_shards(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_source_mix(read_table(spark, folder, "documents"))
    selected_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", selected_words, "source", "copies"
    )


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> ordinal_quality.OrdinalModel | None:
    """Train the quality model on grades 0 to 2. Documents without a toxicity label are treated as non-toxic."""
    grade = col("quality").cast("int") + 1 - zeroifnull(col("toxic").cast("int"))
    return ordinal_quality.fit_quality_model(
        documents, labels.select("doc_id", grade.alias("grade"))
    )


def plan_source_mix(documents: DataFrame) -> DataFrame:
    """Build the mixing plan with the production weights and limits."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, MIX_BUDGET_SHARE, MIX_MAX_PASSES)


def write_training_shards(
    documents: DataFrame, folder: str | None = None, scatter_repeats: bool = False
) -> DataFrame:
    """Write token shards into ``folder``, or a new ``token-shards-*`` in the shared folder, and return their index.

    The index's ``inputFiles()`` show the latter. It outlasts the application if ``spark.checkpoint.dir`` is set.
    """
    folder = (
        folder
        or f"{get_shared_folder(documents.sparkSession).rstrip('/')}/token-shards-{uuid4().hex}"
    )
    return token_shards.write_token_shards(
        documents, folder, Vocabulary.load(), scatter_repeats=scatter_repeats
    )


def _build_span_report(tagged_df: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    spans = col("spans")
    pattern_matches = F.filter(spans, lambda span: span["kind"].isin(*pattern_kinds))
    return tagged_df.select(
        "doc_id",
        *(
            count_spans_of_kind(spans, kind).alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def _create_literal_df(spark: SparkSession, rows: Sequence[Sequence[str]]) -> DataFrame:
    return spark.tvf.inline(array(*(struct(*map(lit, row)) for row in rows)))
