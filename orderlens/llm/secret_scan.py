"""Detect credentials in text using only built-in DataFrame functions.

Regular expressions match well-known formats. In addition, every long run of key characters is scored under two
character-level Markov chains, one for random strings and one for ordinary identifiers, and is reported if it is
much more likely to be random.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from orderlens.llm.expressions import constant_array, let, null_to_empty, prefix_scan
from orderlens.llm.rows import bounded_sample

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Patterns for assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}"
# State 0 represents both the start of a string and any character outside KEY_CHARACTERS.
_NUM_STATES = len(KEY_CHARACTERS) + 1


@dataclass(frozen=True)
class MarkovRatioModel:
    """``log P(next | previous, random) - log P(next | previous, ordinary)`` for every pair of states."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio in nats. A positive score means it is more likely random."""
        lookup_table = constant_array(self.log_ratios, "double")
        return aggregate(
            _transition_indices(value),
            lit(0.0),
            lambda acc, transition: acc + lookup_table[transition],
        )


def fit_markov_ratio(
    samples: DataFrame, max_samples: int = 200_000, smoothing: float = 0.5
) -> MarkovRatioModel:
    """Fit the model on transition counts from up to ``max_samples`` distinct samples (``value``, boolean ``is_random``).

    ``smoothing`` is added to every count. Samples containing nulls are ignored; with no samples every score is 0.
    """
    training_df = bounded_sample(
        samples.select("value", "is_random").dropna().distinct(), max_samples, seed=0
    )
    transitions = training_df.select(
        "is_random", explode(_transition_indices(col("value"))).alias("cell")
    )
    counts, totals = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "cell").count().collect()
    ):
        counts[is_random, transition] = count
        totals[is_random, transition // _NUM_STATES] += count

    def probability(is_random: bool, transition: int) -> float:
        return (counts[is_random, transition] + smoothing) / (
            totals[is_random, transition // _NUM_STATES] + smoothing * _NUM_STATES
        )

    ratios = (
        probability(True, transition) / probability(False, transition)
        for transition in range(_NUM_STATES**2)
    )
    return MarkovRatioModel(tuple(round(math.log(ratio), 3) for ratio in ratios))


def find_secrets(
    documents: DataFrame, model: MarkovRatioModel, min_score: float = 12.0
) -> DataFrame:
    """Add a ``spans`` column with each finding's ``kind``, ``start`` and exclusive ``end`` in code points.

    The kinds are ``assign``, ``access``, ``hex`` and ``random`` (a score of at least ``min_score``). Spans of the
    same kind never overlap, but spans of different kinds may. They are sorted by start, then by kind in that order.
    Null or empty texts have no spans. Duplicate rows get identical spans, and an existing ``spans`` column is replaced.
    Texts are never truncated, and empty input returns an empty result. No shuffle is required.
    """
    text = null_to_empty("text")
    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    random_strings = F.filter(
        _find_matches(text, _CANDIDATE_PATTERN),
        lambda match: model.score(match["value"]) >= min_score,
    )
    matches_by_kind = (
        assignments,
        _find_matches(text, _ACCESS_KEY_PATTERN),
        _find_matches(text, _HEX_PATTERN),
        random_strings,
    )

    def to_sort_keys(rank: int, matches: Column) -> Column:
        return transform(
            matches, lambda match: array(match["start"], lit(rank), match["end"])
        )

    def to_span(sort_key: Column) -> Column:
        kind = lit([*PATTERN_KINDS, RANDOM_KIND])[sort_key[1]]
        return struct(
            kind.alias("kind"), sort_key[0].alias("start"), sort_key[2].alias("end")
        )

    sorted_keys = sort_array(
        concat(
            *(
                to_sort_keys(rank, matches)
                for rank, matches in enumerate(matches_by_kind)
            )
        )
    )
    return documents.withColumn("spans", transform(sorted_keys, to_span))


def _transition_indices(value: Column) -> Column:
    """Return each character's index in the flattened transition matrix: ``previous_state * _NUM_STATES + state``."""

    def state_at(bigram: Column, position: int) -> Column:
        return instr(lit(KEY_CHARACTERS), substring(bigram, position, 1))

    bigrams = regexp_extract_all(concat(lit(" "), value), lit("(?s)(?=(..))"), 1)
    return transform(
        bigrams, lambda bigram: state_at(bigram, 1) * _NUM_STATES + state_at(bigram, 2)
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of every match, using cumulative match and gap lengths as offsets."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        return when(size(values) > 0, zip_with(values, ends, to_match)).otherwise(
            array()
        )

    def to_match(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)
