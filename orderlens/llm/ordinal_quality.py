"""Grade documents using ordinal regression on hashed text features.

This is a cumulative link model: ``P(grade > grades[k]) = sigmoid(weights . features - thresholds[k])``.
All grades share the same weights and the thresholds are increasing, so the cumulative probabilities are monotonic.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.llm.optimize import dot, minimize
from orderlens.llm.rows import sample_labelled_documents, with_struct_fields
from orderlens.llm.texts import Tokens, decode, map_texts, mix64, share
from orderlens.sources.scratch import scratch_scope

FEATURE_BITS = 18
_STEM_LENGTH = 4
_FIT_STEPS = 50
# Scale of the prior on feature weights, and the pseudo-count of average documents that smooths each feature's ratings.
_PRIOR_WIDTH, _PRIOR_DOCUMENTS = 13.0, 10


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.count)


@dataclass(frozen=True)
class OrdinalModel:
    """Model parameters: ascending ``grades``, a threshold between adjacent grades, and a weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade (columns) for each text (rows)."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        tail_probs = _sigmoid(features.times(self.weights)[:, None] - bounds)
        return tail_probs[:, :-1] - tail_probs[:, 1:]


@scratch_scope()
def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_documents: int = 6_000,
    max_chars: int = 20_000_000,
    penalty: float = 0.3,
    seed: int = 0,
) -> OrdinalModel | None:
    """Fit on ``ratings`` (``doc_id``, numeric ``grade``; higher is better), with an L2 ``penalty`` on the weights.

    A feature is regularised less the further its documents' ratings deviate from the mean,
    so a few rare but predictive words can outweigh a long, otherwise ordinary text.

    Training uses a seeded sample of at most ``max_documents`` rated documents and ``max_chars`` characters.
    Ratings with a null grade or no matching document are ignored. Identical ratings are deduplicated, while
    conflicting ratings for a document are all used. Returns None if there are no usable ratings.
    """
    valid_ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    sample = sample_labelled_documents(
        documents, valid_ratings, max_documents, max_chars, seed
    )
    features = map_texts(
        "text", _extract_feature_lists, "columns array<int>, values array<float>"
    )
    table = (
        with_struct_fields(sample, features)
        .select("draw", "grade", "columns", "values")
        .toArrow()
        .sort_by("draw")
    )
    if not table.num_rows:
        return None
    matrix = SparseRows(
        table.num_rows,
        pc.list_parent_indices(table["columns"]).to_numpy(),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
    )
    grades = table["grade"].to_numpy()
    prior_widths = _prior_widths(matrix, grades)
    scaled_matrix = replace(matrix, values=matrix.values * prior_widths[matrix.columns])
    model = fit_cumulative_link(scaled_matrix, grades, len(prior_widths), penalty)
    return replace(model, weights=model.weights * prior_widths)


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``, without a shuffle.

    A document is kept if its tail probability is at least ``min_probability``. Null or blank texts get null
    scores and are not kept. If ``model`` is None, all scores are null and every non-blank text is kept, since
    there is no basis for rejecting it. Duplicate rows get the same scores, and existing columns with these names
    are overwritten. Long texts are not truncated, and empty input returns an empty result.
    """
    return with_struct_fields(
        documents,
        _build_grade_column(documents.sparkSession, model, min_grade, min_probability),
    )


def drop_low_grades(
    documents: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that :func:`grade_documents` marks as ``kept``, leaving their columns unchanged."""
    return documents.filter(
        _build_grade_column(documents.sparkSession, model, min_grade, min_probability)[
            "kept"
        ]
    )


def extract_hashed_features(texts: Sequence[bytes]) -> SparseRows:
    """Hash each token's word, stem and surface form (case, trailing punctuation, and whether it is a direct repeat).

    Each feature value is the square root of its relative frequency, so the norm is roughly independent of text length.
    """
    tokens = Tokens([decode(text) for text in texts])
    hasher = tokens.lower_case_hashes()
    word_hashes = hasher(tokens.starts, tokens.ends)
    stem_hashes = hasher(
        tokens.starts, np.minimum(tokens.starts + _STEM_LENGTH, tokens.ends)
    )
    is_repeat = np.zeros(len(tokens), np.uint8)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        tokens.owner[1:] == tokens.owner[:-1]
    )
    surface_hashes = mix64(
        hasher(tokens.ends, tokens.gap_ends()) + tokens.shapes() * 2 + is_repeat
    )
    buckets = (
        np.stack([word_hashes, mix64(stem_hashes), surface_hashes])
        >> (64 - FEATURE_BITS)
    ).astype(np.int64)
    flat_indices, counts = np.unique(
        buckets + (tokens.owner << FEATURE_BITS), return_counts=True
    )
    rows = flat_indices >> FEATURE_BITS
    values = np.sqrt(counts / np.diff(tokens.first_token)[rows]).astype(np.float32)
    return SparseRows(
        len(texts),
        rows,
        (flat_indices & ((1 << FEATURE_BITS) - 1)).astype(np.int32),
        values,
    )


def fit_cumulative_link(
    features: SparseRows, ratings: np.ndarray, num_features: int, penalty: float
) -> OrdinalModel:
    """Fit a cumulative link model by penalised maximum likelihood on a matrix with ``num_features`` columns.

    The parameter vector holds the first threshold, the log increments between successive thresholds, and the weights.
    """
    grades, grade_indices = np.unique(ratings, return_inverse=True)
    num_thresholds = len(grades) - 1

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum(
                np.append(
                    parameters[:num_thresholds][:1],
                    np.exp(parameters[1:num_thresholds]),
                )
            ),
            parameters[num_thresholds:],
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(parameters)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights)
        lower = bounds[grade_indices] - scores
        upper = bounds[grade_indices + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) to avoid losing precision in either tail.
        interval_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(interval_factor)
        ).sum()
        grad_interval = (1 - interval_factor) / interval_factor
        grad_lower = _sigmoid(lower) + grad_interval
        grad_upper = -_sigmoid(-upper) - grad_interval
        grad_bounds = np.bincount(
            grade_indices, grad_lower, num_thresholds + 2
        ) + np.bincount(grade_indices + 1, grad_upper, num_thresholds + 2)
        grad_increments = np.cumsum(grad_bounds[1:-1][::-1])[::-1]
        grad_increments[1:] *= np.diff(thresholds)
        grad_weights = np.bincount(
            features.columns,
            (-grad_lower - grad_upper)[features.rows] * features.values,
            num_features,
        )
        return loss + penalty * dot(weights, weights) / 2, np.concatenate(
            [grad_increments, grad_weights + penalty * weights]
        )

    return OrdinalModel(
        grades,
        *unpack(
            minimize(objective, np.zeros(num_thresholds + num_features), _FIT_STEPS)
        ),
    )


def _prior_widths(features: SparseRows, ratings: np.ndarray) -> np.ndarray:
    z_scores = (ratings - ratings.mean()) / (ratings.std() or 1.0)
    z_score_sums = np.bincount(
        features.columns, z_scores[features.rows], 1 << FEATURE_BITS
    )
    smoothed_doc_counts = (
        np.bincount(features.columns, minlength=1 << FEATURE_BITS) + _PRIOR_DOCUMENTS
    )
    return (_PRIOR_WIDTH * np.abs(z_score_sums) / smoothed_doc_counts).astype(
        np.float32
    )


def _build_grade_column(
    spark: SparkSession,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float,
) -> Column:
    get_model = share(spark, model)

    def grade_batch(texts: list[bytes]) -> list[tuple]:
        if (fitted_model := get_model()) is None:
            return [(None, None, bool(text.strip())) for text in texts]
        probabilities = fitted_model.probabilities(extract_hashed_features(texts))
        expected_grades = (probabilities * fitted_model.grades).sum(axis=1).tolist()
        tail_probs = (
            probabilities[:, fitted_model.grades >= min_grade].sum(axis=1).tolist()
        )
        return [
            (
                (expected_grade, tail_prob, tail_prob >= min_probability)
                if text.strip()
                else (None, None, False)
            )
            for text, expected_grade, tail_prob in zip(
                texts, expected_grades, tail_probs
            )
        ]

    return map_texts(
        "text",
        grade_batch,
        "expected_grade double, tail_probability double, kept boolean",
    )


def _extract_feature_lists(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    features = extract_hashed_features(texts)
    row_ends = np.searchsorted(features.rows, np.arange(1, len(texts)))
    return list(
        zip(np.split(features.columns, row_ends), np.split(features.values, row_ends))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
