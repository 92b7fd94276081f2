"""Feature extraction for the secret tagger: token shape, surrounding words and file type."""

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm import ragged
from shoptrail.llm.words import WHITESPACE, byte_class, split_words

FEATURE_BITS = 19

_PUNCTUATION = string.punctuation.encode()

# Padding tokens before and after each text. Matches the lookback distance, so context never crosses into another text.
_PADDING_TOKENS = 2

# Gap types between adjacent tokens: none (0), whitespace (1) or line break (2).
_LINE_BREAK = 2

# Character classes, one per token shape bit. Random keys switch frequently between the first three.
_SHAPE_CLASSES = (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[g-zG-Z]", rb"[\x80-\xFF]")
_LENGTH_BUCKETS = np.array([1, 2, 3, 4, 6, 8, 10, 13, 16, 20, 24, 32, 48, 80])


class TokenSequence:
    """A batch of texts tokenized into one sequence of alphanumeric runs and single punctuation marks.

    Attributes:
        real: Mask that is False for the padding tokens between texts.
        bounds: Token offsets. Text ``i``, including its leading padding, is ``bounds[i]:bounds[i + 1]``.
        starts: Start byte offset of each token in the concatenated texts.
        ends: Exclusive end byte offset of each token.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, WHITESPACE, alone=_PUNCTUATION, keep_case=True)
        pad_positions = np.repeat(words.bounds, _PADDING_TOKENS)
        self._texts = texts
        self._traits = _traits(pa.concat_arrays([words.vocabulary, pa.array([b""])]))
        self._ids = np.insert(words.ids, pad_positions, len(words.vocabulary))
        self.real = self._ids < len(words.vocabulary)
        self.bounds = words.bounds + _PADDING_TOKENS * np.arange(len(words.bounds))
        self.starts = np.insert(words.starts, pad_positions, -1)
        self.ends = np.insert(words.ends, pad_positions, -1)
        self._gaps = np.r_[True, self.starts[1:] != self.ends[:-1], True].astype(
            np.uint8
        )
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(ragged.flatten_bytes(texts)[0] == ord("\n"))
        )
        line_starts = line_starts[~np.isin(line_starts, words.bounds)]
        self._gaps[
            line_starts + np.searchsorted(pad_positions, line_starts, "right")
        ] = _LINE_BREAK
        self._key_file = pc.match_substring_regex(texts, "PRIVATE KEY-----").to_numpy(
            zero_copy_only=False
        )

    def can_continue(self) -> np.ndarray:
        """Return a mask of tokens that can continue a secret. The only whitespace allowed is a line break in a key file."""
        return (self._gaps[:-1] == 0) | (
            (self._gaps[:-1] == _LINE_BREAK) & self._per_token(self._key_file)
        )

    def features(self) -> np.ndarray:
        """Return a matrix of feature ids with one row per token."""
        return np.vstack(
            [table.astype(np.int32)[:, index] for table, index in self._lookups()]
        ).T

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights[features()].sum(axis=1)``, summing only once per distinct token."""
        return sum(
            weights.take(table, axis=0).sum(axis=0).take(index, axis=0)
            for table, index in self._lookups()
        )

    def _lookups(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lookup tables of feature ids, each paired with every token's column index into the table."""
        ids, attributes = self._ids, self._traits
        is_word = (attributes["mark"] == 0)[ids]
        word_ids = ids[is_word]
        words_seen = np.cumsum(is_word)
        feature_templates = {
            "token": (ids, ("word", "prefix", "shape", "mixture")),
            "token before": (np.roll(ids, 1), ("shape",)),
            "second token before": (np.roll(ids, 2), ("mark",)),
            "token after": (np.roll(ids, -1), ("shape",)),
            "word before": (
                word_ids[words_seen - is_word - 1],
                ("word", "suffix", "mixture"),
            ),
            "second word before": (word_ids[words_seen - is_word - 2], ("word",)),
            "word after": (word_ids.take(words_seen, mode="clip"), ("word", "mixture")),
        }
        for position, (index, names) in feature_templates.items():
            yield np.stack(
                [
                    _hash_features(f"{name} of {position}", attributes[name])
                    for name in names
                ]
            ), index
        for name, index in (*self._run_traits(), *self._file_traits()):
            yield _hash_features(name, np.arange(index.max() + 1))[None], index

    def _run_traits(self) -> Iterator[tuple[str, np.ndarray]]:
        """Yield features of the whitespace-delimited run containing each token, and of the gaps around the token."""
        has_gap = self._gaps > 0
        run_bounds = np.flatnonzero(has_gap)
        length_buckets = _bucketize_lengths(
            self.ends[run_bounds[1:] - 1] - self.starts[run_bounds[:-1]]
        )
        transition_buckets = _bucketize_lengths(
            ragged.segment_sums(self._traits["switches"][self._ids], run_bounds)
        )
        run_indices = np.cumsum(has_gap[:-1]) - 1
        adjacent_gaps = self._gaps[:-1] << 2 | self._gaps[1:]
        yield "run", (transition_buckets << 4 | length_buckets)[run_indices]
        yield "edges of run", transition_buckets[run_indices] << 4 | adjacent_gaps
        yield "edges of mark", self._traits["mark"][self._ids] << 4 | adjacent_gaps

    def _file_traits(self) -> Iterator[tuple[str, np.ndarray]]:
        """Yield a file type feature: whether each token's text looks like config, code or a private key file."""
        punctuation = self._traits["mark"].astype(np.uint8)[self._ids]
        token_counts = np.diff(self.bounds)
        line_counts = pc.count_substring(self._texts, "\n").to_numpy() + 1
        assignment_counts = ragged.segment_sums(
            (punctuation == ord("=")) | (punctuation == ord(":")), self.bounds
        )
        is_config = (assignment_counts >= 3) & (2 * assignment_counts >= line_counts)
        is_code = 3 * ragged.segment_sums(punctuation > 0, self.bounds) > token_counts
        yield "file", self._per_token(is_config + 2 * is_code + 4 * self._key_file)

    def _per_token(self, per_text_values: np.ndarray) -> np.ndarray:
        return np.pad(
            np.repeat(per_text_values, np.diff(self.bounds)), (0, _PADDING_TOKENS)
        )


def _traits(vocabulary: pa.BinaryArray) -> dict[str, np.ndarray]:
    """Compute integer-encoded attributes for each token in the vocabulary."""
    data, bounds = ragged.flatten_bytes(vocabulary)
    lengths = np.diff(bounds)
    class_lookup = np.zeros(256, np.uint8)
    for bit, pattern in enumerate(_SHAPE_CLASSES):
        class_lookup[list(byte_class(pattern))] |= 1 << bit
    data = np.pad(data, (0, 8))
    class_bits = class_lookup[data]
    shape = np.bitwise_or.reduceat(class_bits, bounds[:-1]).astype(np.int64)
    class_bits &= 0b111
    is_transition = np.r_[
        False,
        (class_bits[1:] != class_bits[:-1])
        & (class_bits[1:] > 0)
        & (class_bits[:-1] > 0),
    ]
    is_transition[bounds] = False
    transition_counts = ragged.segment_sums(is_transition, bounds)

    def pack_bytes(starts: np.ndarray, max_bytes: int) -> np.ndarray:
        eight_bytes = (
            np.lib.stride_tricks.sliding_window_view(data, 8)[starts]
            .view("<i8")
            .ravel()
        )
        return eight_bytes & (1 << 8 * np.minimum(lengths, max_bytes)) - 1

    lowercase_mask = 0x20202020202020
    punctuation = np.where(shape == 0, pack_bytes(bounds[:-1], 1), 0)
    return {
        "word": pack_bytes(bounds[:-1], 7)
        | lowercase_mask
        | np.minimum(lengths, 12) << 56,
        "prefix": pack_bytes(bounds[:-1], 3),
        "suffix": pack_bytes(np.maximum(bounds[1:] - 3, bounds[:-1]), 3)
        | lowercase_mask,
        "mark": punctuation,
        "shape": (punctuation << 5 | shape) << 4 | _bucketize_lengths(lengths),
        "switches": transition_counts,
        "mixture": _bucketize_lengths(transition_counts) << 4
        | _bucketize_lengths(lengths),
    }


def _bucketize_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        _LENGTH_BUCKETS, np.arange(_LENGTH_BUCKETS[-1] + 1), "right"
    ).take(lengths, mode="clip")


def _hash_features(name: str, values: np.ndarray) -> np.ndarray:
    """Map the values of a named feature to feature ids using the hashing trick."""
    hashes = (
        values.astype(np.uint64) ^ np.uint64(zlib.crc32(name.encode()) << 24)
    ) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.intp)
