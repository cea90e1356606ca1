"""Batched byte-level BPE tokenisation using a public rank file."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from orderlens.llm.texts import decode

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation regex that these vocabularies apply before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_WHITESPACE_CODE_POINT = 0x3000
# Delimits words encoded in a single call. It cannot occur inside a word, because texts are split before such a space.
_WORD_SEPARATOR = "\x01 "


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE merge ranks. The id after the highest rank is the end-of-text token."""

    name: str
    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a rank file on the driver. Defaults to ``DEFAULT_RANK_FILE`` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a rank file, or name its folder in TOKENIZER_DIR."
            )
        rank_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        entries = (
            line.rpartition(b" ") for line in rank_file.read_bytes().splitlines()
        )
        return cls(
            rank_file.name,
            {base64.b64decode(token): int(rank) for token, _, rank in entries},
        )

    @property
    def end_of_text(self) -> int:
        """The id of the end-of-text token appended to each text."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype that can represent every token id."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")


class BatchEncoder:
    """Encodes a batch of texts, deduplicating words so that each distinct word is encoded only once.

    The output is identical to encoding each text separately. No match of the split pattern crosses from a
    non-whitespace character into whitespace, so texts can safely be split at those boundaries.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._dtype = vocabulary.dtype
        self._end_of_text = vocabulary.end_of_text
        special_tokens = {_WORD_SEPARATOR: self._end_of_text}
        self._encoding = tiktoken.Encoding(
            vocabulary.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens=special_tokens,
        )
        whitespace = filter(
            str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
        )
        self._ends_visible = np.ones(256, bool)
        self._ends_visible[[char.encode()[-1] for char in whitespace]] = False

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with end-of-text after each text, and each text's exclusive end offset."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        text_ends = np.cumsum([len(text) for text in texts])
        spaces = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[0] = is_boundary[text_ends] = is_boundary[
            spaces[self._ends_visible[data[spaces - 1]]]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        )
        token_ids = self._encode_each(words.dictionary).take(words.indices)
        token_ends = token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_ends)
        ]
        return np.insert(
            token_ids.values.to_numpy(), token_ends, self._end_of_text
        ), token_ends + np.arange(1, len(texts) + 1)

    def _encode_each(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word. A single batched call is twice as fast as one call per word."""
        joined = decode(
            _WORD_SEPARATOR.encode().join([*words.to_numpy(zero_copy_only=False), b""])
        )
        token_ids = self._encoding.encode_to_numpy(joined, allowed_special="all")
        is_separator = token_ids == self._end_of_text
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return pa.LargeListArray.from_arrays(
            offsets, token_ids[~is_separator].astype(self._dtype)
        )
