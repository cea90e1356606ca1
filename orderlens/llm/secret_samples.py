"""Generate synthetic training data for the secret scanner's models when no labelled data is available.

Real keys are uniformly random, so they are simulated with hashes. Non-secret identifiers are built from words
in the corpus, so the model learns the corpus's languages, and from words common in source code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    upper,
    xxhash64,
)

from orderlens.llm.rows import sample_passages
from orderlens.sources.scratch import materialize

# Words commonly found in identifiers and paths.
_CODE_WORDS = """
    abstract access account adapter address application array async authentication background buffer builder cache
    callback check child class client column component config connection content context controller count create
    current data database default delete directory display document download element engine entry error event
    exception execute export factory field file filter find format function get global handler header helper image
    index input instance interface internal item java job json key layout length library list listener load local
    lock main manager mapping max message method min model module name network next number object offset option
    output package page parameter parser path policy private process project property provider proxy public query
    queue read record remove request resource response result schema search server service session set size source
    state status storage stream string system table test text thread timeout type update user util value version
    view window with worker write xml zone
""".split()
_WORDS_PER_PASSAGE = 24


def generate_secret_samples(
    documents: DataFrame, max_passages: int = 400, seed: int = 0
) -> DataFrame:
    """Generate about 300 rows of ``value`` and ``is_random`` for each of up to ``max_passages`` sampled passages.

    For an empty corpus, samples are generated from the built-in words only.
    """
    words = F.slice(
        regexp_extract_all(lower("passage"), lit("[a-z]{2,}"), 0), 1, _WORDS_PER_PASSAGE
    )
    passages = sample_passages(documents, max_passages, 12 * _WORDS_PER_PASSAGE, seed)
    corpus_words = passages.select(words.alias("words"), xxhash64("draw").alias("salt"))
    code_words = documents.sparkSession.range(20).select(
        split(lit(" ".join(_CODE_WORDS)), " "), "id"
    )
    exploded = corpus_words.union(code_words).select(
        "words", "salt", explode("words").alias("word")
    )
    word_hash = xxhash64(lit(seed), "salt", "word")
    parts = [
        col("word"),
        *(col("words")[pmod(F.hash(word_hash, lit(n)), size("words"))] for n in (1, 2)),
    ]
    labelled = [
        *(
            struct(value.alias("value"), lit(False).alias("is_random"))
            for value in _generate_identifiers(parts, word_hash)
        ),
        *(
            struct(value.alias("value"), lit(True).alias("is_random"))
            for value in _generate_random_strings(word_hash)
        ),
    ]
    return materialize(exploded.select(inline(array(*labelled))))


def _generate_identifiers(words: list[Column], word_hash: Column) -> list[Column]:
    """Combine the words using common naming conventions, including one variant with a numeric suffix."""
    first, *rest = words
    separator = substring(lit("_-/"), pmod(word_hash, lit(3)).cast("int") + 1, 1)
    return [
        concat(*words),
        upper(concat(*words)),
        concat(first, *map(initcap, rest)),
        concat(*map(initcap, words)),
        upper(concat_ws("_", *words)),
        call_function("concat_ws", separator, *words),
        concat(first, separator, rest[0], pmod(word_hash, lit(3000))),
    ]


def _generate_random_strings(word_hash: Column) -> list[Column]:
    """Encode one digest in common key formats: hex, Base64, URL-safe Base64 and single-case alphanumeric."""
    digest = sha2(word_hash.cast("string"), 224)
    base64 = replace(F.base64(unhex(digest)), lit("="))
    upper_case, lower_case = (
        regexp_replace(base64, f"[^{letters}0-9]", "") for letters in ("A-Z", "a-z")
    )
    return [
        left(digest, lit(20)),
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper_case,
        lower_case,
    ]
