"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlens.llm.feistel import Permutation
from orderlens.llm.shard_files import read_manifest, read_sequences
from orderlens.llm.tokenizer import SPLIT_PATTERN, Vocabulary
from orderlens.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that could collide with the operators' output or internal columns.
CONFLICTING_COLUMN_NAMES = """
    spans kept size count row digest draw key group fingerprint origin row_number shard slot result host path rule
    verdict listed copies weight hash line quality grade start tokens item_id n_words a.b
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 3))
        )

    sentences = (
        " ".join(generate_word() for _ in range(min(10, num_words - offset)))
        for offset in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 80), "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\r\n\x0b\x0c ", "b"),
    (None, generate_text(2, 60), "b"),
    (None, None, None),
    (5, generate_text(3, 70), "É"),
    (5, generate_text(3, 70), "É"),
    (5, "same id, other text", "a"),
    (6, "one", "b"),
    (7, "Ünï 😀 cödé\u00a0text\u2028with İ and\x00 a null\x1f sign", None),
    (8, generate_text(4, 60_000), "a"),
    (9, "x" * 200_000, "b"),
    (-10, generate_text(1, 80).upper(), "Z"),
]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_local_df(spark, rows, schema).coalesce(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index in ``texts`` as its ID."""
    return make_df(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def format_spans(spans: Iterable[Sequence]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def reference_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def decode_shards(folder: str) -> list[str]:
    """Recover the document texts from a folder of shards by inverting the permutation and decoding the tokens."""
    manifest = read_manifest(folder)
    shuffled_sequences = list(read_sequences(folder))
    permutation = Permutation(manifest.sequences, manifest.key)
    encoding = reference_encoding(Vocabulary.load())
    token_stream = np.concatenate(
        [
            shuffled_sequences[permutation.position_of(index)]
            for index in range(len(shuffled_sequences))
        ]
    )
    end_offsets = (
        np.flatnonzero(token_stream[: manifest.tokens] == manifest.end_of_text) + 1
    )
    return [
        encoding.decode(token_ids[:-1].tolist())
        for token_ids in np.split(token_stream, end_offsets)[:-1]
    ]
