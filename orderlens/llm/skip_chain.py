"""A skip-chain conditional random field with loopy belief propagation.

In addition to the linear chain between adjacent tokens, skip edges link distant mentions of the same word and share
one table of potentials (Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities", 2004).
Label 0 marks non-entity tokens. Arrays have one row per label and one column per token or edge.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BELIEF_PROPAGATION_SWEEPS = 8


class Graph(NamedTuple):
    """Token graph for a batch of texts: rows of feature IDs, each text's first token index, and skip edge endpoints."""

    features: np.ndarray
    text_firsts: np.ndarray
    earlier: np.ndarray
    later: np.ndarray


class Beliefs(NamedTuple):
    """Each token's label probabilities, and the expected counts of label pairs on chain and on skip edges."""

    tokens: np.ndarray
    chain_pairs: np.ndarray
    skip_pairs: np.ndarray


@dataclass(frozen=True)
class SkipChainModel:
    """Log-potentials: ``unary[label, feature]``, ``chain[label, next label]`` and ``skip[label, later label]``."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def infer(self, graph: Graph) -> Beliefs:
        """Run sum-product message passing. Each sweep updates all messages in parallel, propagating evidence one edge.

        The number of sweeps is fixed, so a text's result does not depend on the other texts in the batch.
        """
        scores = sum(self.unary.take(row, axis=1) for row in graph.features)
        unary = np.exp(scores - scores.max(axis=0))
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        first_tokens = graph.text_firsts
        mentions, endpoints = np.unique(
            np.concatenate([graph.earlier, graph.later]), return_inverse=True
        )
        forward = np.ones_like(unary)
        backward = np.ones_like(unary)
        local = unary.copy()
        skip_messages = np.ones((len(unary), len(endpoints)), unary.dtype)

        def compute_skip_cavities() -> list[np.ndarray]:
            beliefs = _normalize_messages(
                local[:, mentions] * forward[:, mentions] * backward[:, mentions]
            )
            return np.split(beliefs[:, endpoints] / skip_messages, 2, axis=1)

        for _ in range(_BELIEF_PROPAGATION_SWEEPS):
            forward[:, 1:] = _normalize_messages(chain.T @ (local * forward))[:, :-1]
            backward[:, :-1] = _normalize_messages(chain @ (local * backward))[:, 1:]
            forward[:, first_tokens] = backward[:, first_tokens - 1] = 1
            earlier_cavity, later_cavity = compute_skip_cavities()
            skip_messages = _normalize_messages(
                np.hstack([skip @ later_cavity, skip.T @ earlier_cavity])
            )
            mention_scores = scores[:, mentions] + [
                np.bincount(endpoints, row, len(mentions))
                for row in np.log(skip_messages)
            ]
            local[:, mentions] = np.exp(mention_scores - mention_scores.max(axis=0))
        chain_mask = np.ones(unary.shape[1], unary.dtype)
        chain_mask[first_tokens] = 0
        return Beliefs(
            _normalize_messages(local * forward * backward),
            _expected_pair_counts(
                chain,
                (local * forward)[:, :-1],
                (local * backward)[:, 1:],
                chain_mask[1:],
            ),
            _expected_pair_counts(skip, *compute_skip_cavities()),
        )


def fit_skip_chain(
    batches: Sequence[tuple[Graph, np.ndarray]],
    num_labels: int,
    num_features: int,
    epochs: int = 6,
    learning_rate: float = 0.5,
) -> SkipChainModel:
    """Fit the model on (graph, true labels) batches with AdaGrad. The gradient is observed minus expected counts."""
    shapes = (
        (num_labels, num_features),
        (num_labels, num_labels),
        (num_labels, num_labels),
    )
    params = [np.zeros(shape, np.float32) for shape in shapes]
    accumulators = [np.ones(shape) for shape in shapes]
    model = SkipChainModel(*params)
    for graph, true_labels in list(batches) * epochs:
        beliefs = model.infer(graph)
        observed = np.eye(num_labels)[:, true_labels]
        non_first_tokens = np.setdiff1d(np.arange(len(true_labels)), graph.text_firsts)
        errors = np.tile(observed - beliefs.tokens, len(graph.features))
        gradients = (
            np.array(
                [
                    np.bincount(graph.features.ravel(), row, num_features)
                    for row in errors
                ]
            ),
            observed[:, non_first_tokens - 1] @ observed[:, non_first_tokens].T
            - beliefs.chain_pairs,
            observed[:, graph.earlier] @ observed[:, graph.later].T
            - beliefs.skip_pairs,
        )
        for param, accumulator, gradient in zip(params, accumulators, gradients):
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
    return model


def _normalize_messages(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=0)


def _expected_pair_counts(
    potentials: np.ndarray,
    left_cavity: np.ndarray,
    right_cavity: np.ndarray,
    weights: np.ndarray | int = 1,
) -> np.ndarray:
    """Sum pairwise marginals over edges, given each endpoint's cavity distribution (its belief without that edge)."""
    normalizers = ((potentials.T @ left_cavity) * right_cavity).sum(axis=0)
    return potentials * ((left_cavity * (weights / normalizers)) @ right_cavity.T)
