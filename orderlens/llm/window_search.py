"""Sliding-window search for near-duplicates of benchmark items in a batch of texts. Runs on the executors."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from orderlens.llm.hamming_index import HammingIndex
from orderlens.llm.texts import RollingHash, Tokens, expand_ranges

# Weights are integers so that SimHash votes and similarities do not depend on summation order.
FULL_WEIGHT = 64
_FILTER_BITS = 22
_WINDOWS_PER_BATCH = 2048


@dataclass(frozen=True)
class SearchSettings:
    """Match thresholds. A window must pass both the SimHash distance and the weighted Jaccard similarity check.

    At a similarity of 0.8, the Hamming distance to the item is about 10 bits, and at most 15 bits in 97% of cases.
    """

    shingle_words: int = 5
    radius: int = 15
    min_similarity: float = 0.8


class Match(NamedTuple):
    """A verified matching window, with start and end offsets in code points."""

    text: int
    item: int
    start: int
    end: int
    distance: int
    similarity: float


class Shingles:
    """Hashes of all n-grams of ``size`` lower-cased tokens. Index ``i`` is the shingle starting at token ``i``."""

    def __init__(self, tokens: Tokens, size: int) -> None:
        word_hashes = tokens.lower_case_hashes()(tokens.starts, tokens.ends)
        starts = np.arange(len(tokens))
        self.hashes = RollingHash(word_hashes)(
            starts, np.minimum(starts + size, len(tokens))
        )
        self.left_in_text = tokens.first_token[tokens.owner + 1] - starts - size + 1
        self.begins_text = np.diff(tokens.owner, prepend=-1) > 0


class ItemIndex:
    """Search index over benchmark items, each given as the hashes and weights of its ``size``-word shingles."""

    def __init__(
        self,
        items: Sequence[tuple[np.ndarray, np.ndarray]],
        size: int,
        settings: SearchSettings,
    ) -> None:
        self._size, self._settings = size, settings
        self._items = [hashes for hashes, _ in items]
        self._widths = np.array([len(hashes) for hashes in self._items])
        self._fingerprints = np.concatenate(
            [
                _votes_to_fingerprint(
                    _weighted_bit_votes(*item).sum(axis=0, keepdims=True)
                )
                for item in items
            ]
        )
        self._known, first_indices = np.unique(
            np.concatenate(self._items), return_index=True
        )
        self._known_weights = np.concatenate([weights for _, weights in items])[
            first_indices
        ]
        self._maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_known[self._known >> (64 - _FILTER_BITS)] = True
        self._by_width: dict[int, HammingIndex] = {}

    def search(self, texts: Sequence[str]) -> list[Match]:
        """Return the most similar matching window for each (text, item) pair, keeping the first on ties."""
        tokens = Tokens(texts)
        shingles = Shingles(tokens, self._size)
        best_matches: dict[tuple[int, int], Match] = {}
        for start, item_idx, distance in self._close_windows(shingles):
            text_idx = int(tokens.owner[start])
            width = min(self._widths[item_idx], shingles.left_in_text[start])
            best_similarity = (
                best_matches[text_idx, item_idx].similarity
                if (text_idx, item_idx) in best_matches
                else 0.0
            )
            if best_similarity == 1.0:
                continue
            similarity = self._similarity(
                shingles.hashes[start : start + width], self._items[item_idx]
            )
            if (
                similarity > best_similarity
                and similarity >= self._settings.min_similarity
            ):
                span = np.array(
                    [tokens.starts[start], tokens.ends[start + width + self._size - 2]]
                )
                best_matches[text_idx, item_idx] = Match(
                    text_idx,
                    item_idx,
                    *(span - tokens.text_starts[text_idx]).tolist(),
                    distance,
                    similarity,
                )
        return sorted(best_matches.values())

    def _close_windows(self, shingles: Shingles) -> Iterator[tuple[int, int, int]]:
        """Yield (start shingle, item index, distance) for each window within the Hamming radius of an item."""
        for width, starts in self._possible_windows(shingles):
            item_indices = np.flatnonzero(self._widths == width)
            if width not in self._by_width:
                self._by_width[width] = HammingIndex(
                    self._fingerprints[item_indices], self._settings.radius
                )
            for batch_starts in np.split(
                starts, range(_WINDOWS_PER_BATCH, len(starts), _WINDOWS_PER_BATCH)
            ):
                ends = batch_starts + np.minimum(
                    shingles.left_in_text[batch_starts], width
                )
                window_hits, item_hits, distances = self._by_width[width].search(
                    self._fingerprint(shingles.hashes, batch_starts, ends)
                )
                yield from zip(
                    batch_starts[window_hits].tolist(),
                    item_indices[item_hits].tolist(),
                    distances.tolist(),
                )

    def _possible_windows(self, shingles: Shingles) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item width with the start positions of the candidate windows that could pass verification.

        Shingles that occur in no item have the maximum weight, so a window's fraction of known shingles is an
        upper bound on its similarity. Pruning on that bound avoids computing fingerprints without changing the
        result. A text shorter than the width is treated as a single window.
        """
        known_positions = np.flatnonzero(
            self._maybe_known[shingles.hashes >> (64 - _FILTER_BITS)]
        )
        for width in np.unique(self._widths).tolist():
            min_known = max(math.floor(self._settings.min_similarity * width), 1)
            earliest = np.maximum(known_positions[min_known - 1 :] - width + 1, 0)
            latest = known_positions[: len(earliest)]
            if (is_feasible := earliest <= latest).any():
                earliest = earliest[is_feasible]
                ends = latest[is_feasible] + 1
                _, starts = expand_ranges(
                    np.maximum(earliest, np.append(0, ends[:-1])), ends
                )
                min_width = np.where(shingles.begins_text[starts], min_known, width)
                yield width, starts[shingles.left_in_text[starts] >= min_width]

    def _fingerprint(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute each window's weighted SimHash using prefix sums over the shingles that the windows cover."""
        _, covered = expand_ranges(np.maximum(starts, np.append(0, ends)[:-1]), ends)
        prefix_sums = np.zeros((len(covered) + 1, 64), np.int32)
        np.cumsum(
            _weighted_bit_votes(hashes[covered], self._weights(hashes[covered])),
            axis=0,
            dtype=np.int32,
            out=prefix_sums[1:],
        )
        offsets = np.searchsorted(covered, starts)
        return _votes_to_fingerprint(
            prefix_sums[offsets + ends - starts] - prefix_sums[offsets]
        )

    def _weights(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
        return np.where(
            self._known[indices] == hashes, self._known_weights[indices], FULL_WEIGHT
        )

    def _similarity(self, window_hashes: np.ndarray, item_hashes: np.ndarray) -> float:
        """Compute the weighted Jaccard similarity of two multisets of shingles."""
        window_counts, item_counts = (
            Counter(zip(hashes.tolist(), self._weights(hashes).tolist()))
            for hashes in (window_hashes, item_hashes)
        )
        intersection, union = (
            sum(weight for _, weight in counts.elements())
            for counts in (window_counts & item_counts, window_counts | item_counts)
        )
        return intersection / union


def _weighted_bit_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each shingle's 64 SimHash votes: its weight where the hash bit is set, and the negated weight otherwise."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).view(np.int8)
    return (2 * bits - 1) * weights.astype(np.int8)[:, None]


def _votes_to_fingerprint(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0).view(np.uint64)
