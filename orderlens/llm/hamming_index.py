"""Find all 64-bit fingerprints within a Hamming radius using multi-index hashing.

Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one of their four 16-bit blocks
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each fingerprint is indexed under
all block values within that distance of its own, so a query takes four lookups and has no false negatives.
"""

import numpy as np

from orderlens.llm.texts import expand_ranges

_NUM_BLOCKS = 4


class HammingIndex:
    """An index of unsigned ``fingerprints`` for searches within ``radius`` bits."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(1 << 16, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            neighbours = (block[:, None] ^ flip_masks).ravel()
            sort_order = np.argsort(neighbours, kind="stable")
            self._tables.append(
                (
                    neighbours[sort_order],
                    (sort_order // len(flip_masks)).astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, fingerprint index and Hamming distance of each distinct pair within the radius."""
        pair_keys = []
        num_fingerprints = len(self._fingerprints)
        for block, (values, postings) in zip(_split_into_blocks(queries), self._tables):
            query_idx, entry_idx = expand_ranges(
                np.searchsorted(values, block), np.searchsorted(values, block, "right")
            )
            in_radius = (
                np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints[postings[entry_idx]]
                )
                <= self._radius
            )
            pair_keys.append(
                query_idx[in_radius] * num_fingerprints + postings[entry_idx[in_radius]]
            )
        query_idx, match_idx = np.divmod(
            np.unique(np.concatenate(pair_keys)), num_fingerprints
        )
        return (
            query_idx,
            match_idx,
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[match_idx]),
        )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, _NUM_BLOCKS).T
