"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoptrail.llm import ragged

_ALL_BYTES = bytes(range(256))


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        vocabulary: The distinct words as UTF-8, with A-Z lowercased unless ``keep_case`` was set.
        ids: Each word's index in the vocabulary.
        bounds: Text ``i`` has the words ``bounds[i]:bounds[i + 1]``.
        starts: Each word's start byte offset in the concatenated texts.
        ends: Each word's end byte offset (exclusive).
    """

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def byte_class(pattern: bytes) -> bytes:
    """Return the byte values matched by a character class such as ``[a-z]``."""
    return b"".join(re.findall(pattern, _ALL_BYTES))


WHITESPACE = byte_class(rb"[\x20\x09-\x0D]")


def split_words(
    texts: pa.Array, separators: bytes, *, alone: bytes = b"", keep_case: bool = False
) -> TokenizedTexts:
    """Split texts into words on ``separators``. Each byte in ``alone`` becomes a standalone word."""
    data, text_bounds = ragged.flatten_bytes(texts)
    data = data.tobytes()
    in_word = ~_byte_membership_mask(data, separators)
    is_joinable = in_word & ~_byte_membership_mask(data, alone) if alone else in_word
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_joinable[1:] & is_joinable[:-1])
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    word_bytes = data.translate(None if keep_case else _ALL_BYTES.lower(), separators)
    encoded = ragged.binary_array(
        word_bytes, ragged.sizes_to_bounds(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_bounds),
        starts,
        ends,
    )


def code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets like ``TokenizedTexts.starts`` to code point offsets within the texts at ``text_indices``."""
    if not len(text_indices):
        return offsets
    data, text_bounds = ragged.flatten_bytes(texts)
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    text_starts = text_bounds[text_indices]
    return (
        offsets
        - text_starts
        - (
            np.searchsorted(continuation_offsets, offsets)
            - np.searchsorted(continuation_offsets, text_starts)
        )
    )


def _byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(value in members for value in _ALL_BYTES)), bool
    )
