"""A linear-chain conditional random field that labels each line of a text as content or boilerplate."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from orderlens.llm.optimize import minimize
from orderlens.llm.texts import decode

CONTENT, BOILERPLATE = 0, 1
SYMBOLS = b"#*$%&|<>"
FEATURE_COUNT = 16

# Phrases typical of legal notices and site navigation.
_BOILERPLATE_PATTERN = re.compile(
    rb"copyright|rights reserved|licen[cs]e|cookie|privacy|terms of|subscribe|sign in|read more"
)
_SENTENCE_ENDS = (".", "?", "!", '"', "”", "。", "？", "！")
_FIT_STEPS = 80


def extract_line_features(lines: Sequence[bytes]) -> np.ndarray:
    """Return a feature matrix with one row per line of a text. Lines must not be blank."""
    rows, seen = [], set()
    for line_idx, line in enumerate(lines):
        words, num_bytes, text = line.split(), len(line), decode(line).rstrip()
        num_words = len(words)
        length_features = (
            min(math.log(num_words), 5) / 5,
            num_words <= 3,
            num_words <= 8,
            num_words <= 20,
        )
        char_classes = (SYMBOLS, b"!", b"0123456789")
        char_ratios = [
            min((num_bytes - len(line.translate(None, chars))) / num_words, 1)
            for chars in char_classes
        ]
        lexical_features = (
            1 - len(set(words)) / num_words,
            num_words <= 40 and bool(_BOILERPLATE_PATTERN.search(line.lower())),
        )
        shape_features = (
            text.isupper(),
            text[:1].isupper(),
            text.endswith(_SENTENCE_ENDS),
        )
        context_features = (line_idx == 0, line_idx == len(lines) - 1, line in seen)
        rows.append(
            (
                1,
                *length_features,
                *char_ratios,
                *lexical_features,
                *shape_features,
                *context_features,
            )
        )
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, FEATURE_COUNT)


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature ``weights`` for the boilerplate label, and ``transitions[previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[int]:
        """Return the most probable line labels using the Viterbi algorithm. Ties resolve to content."""
        emissions = (features * self.weights).sum(axis=1).tolist()
        if not emissions:
            return []
        incoming_transitions = self.transitions.T.tolist()
        best_scores, backpointers = (0.0, emissions[0]), []
        for emission in emissions[1:]:
            path_scores = [
                (
                    best_scores[CONTENT] + incoming[CONTENT],
                    best_scores[BOILERPLATE] + incoming[BOILERPLATE],
                )
                for incoming in incoming_transitions
            ]
            backpointers.append([scores.index(max(scores)) for scores in path_scores])
            best_scores = (
                max(path_scores[CONTENT]),
                max(path_scores[BOILERPLATE]) + emission,
            )
        labels = [best_scores.index(max(best_scores))]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def fit_linear_chain_crf(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]], penalty: float
) -> LineModel:
    """Fit an L2-regularized maximum-likelihood model, given one pair of line features and labels per text."""
    sequences = sorted(
        (seq for seq in sequences if len(seq[1])), key=lambda seq: -len(seq[1])
    )
    if not sequences:
        return _unpack_model(np.zeros(FEATURE_COUNT + 4))
    features, labels = map(np.concatenate, zip(*sequences))
    lengths = np.array([len(seq[1]) for seq in sequences])
    first_idx = np.cumsum(lengths) - lengths
    last_idx = np.cumsum(lengths) - 1
    # Group line indices by position, from the second line on, to vectorize each forward-backward step across texts.
    step_indices = [
        first_idx[lengths > offset] + offset for offset in range(1, lengths[0])
    ]
    non_first_idx = np.setdiff1d(np.arange(len(labels)), first_idx)
    observed = np.append(
        labels @ features,
        np.bincount(2 * labels[non_first_idx - 1] + labels[non_first_idx], minlength=4),
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = _unpack_model(parameters)
        emissions = np.outer(features @ model.weights, [0, 1])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for line_idx in step_indices:
            forward[line_idx] += np.logaddexp.reduce(
                forward[line_idx - 1, :, None] + model.transitions, axis=1
            )
        for line_idx in reversed(step_indices):
            suffix_scores = emissions[line_idx] + backward[line_idx]
            backward[line_idx - 1] = np.logaddexp.reduce(
                model.transitions + suffix_scores[:, None, :], axis=2
            )
        log_normalizers = np.logaddexp.reduce(forward[last_idx], axis=1)
        backward -= np.repeat(log_normalizers, lengths)[:, None]
        pair_marginals = np.exp(
            forward[non_first_idx - 1, :, None]
            + model.transitions
            + (emissions + backward)[non_first_idx, None, :]
        )
        expected = np.append(
            np.exp(forward + backward)[:, BOILERPLATE] @ features,
            pair_marginals.sum(axis=0),
        )
        loss = (
            log_normalizers.sum()
            - observed @ parameters
            + penalty * (parameters @ parameters) / 2
        )
        return loss, expected - observed + penalty * parameters

    return _unpack_model(minimize(objective, np.zeros(FEATURE_COUNT + 4), _FIT_STEPS))


def _unpack_model(parameters: np.ndarray) -> LineModel:
    return LineModel(
        parameters[:FEATURE_COUNT], parameters[FEATURE_COUNT:].reshape(2, 2)
    )
