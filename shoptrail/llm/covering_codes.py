"""Covering codes whose codewords serve as bucket keys for 64-bit fingerprints.

Every point is within the covering radius of one codeword, its home codeword. By the triangle inequality, any
point within Hamming distance ``threshold`` of it is within radius plus threshold of that same codeword.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from shoptrail.llm import ragged


@dataclass(frozen=True)
class PerfectCode:
    """A cyclic binary code whose Hamming balls of ``radius`` partition all words of ``length`` bits."""

    length: int
    radius: int
    generator: int

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
        degree = self.generator.bit_length() - 1
        for bit in range(self.length - 1, degree - 1, -1):
            words = words ^ (words >> bit & 1) * (self.generator << bit - degree)
        return words


GOLAY = PerfectCode(length=23, radius=3, generator=0b110001110101)
HAMMING = PerfectCode(length=63, radius=1, generator=0b1000011)


class CoveringCode:
    """The direct sum of ``n_blocks`` copies of a perfect code.

    Fingerprints are first XOR-folded to the combined code length, which never increases Hamming distance.
    Each block may then differ from a codeword by the code's radius, with a budget of ``threshold``
    extra bits shared across all blocks.
    """

    def __init__(self, code: PerfectCode, n_blocks: int, threshold: int) -> None:
        self._code = code
        self._blocks = n_blocks
        self._threshold = threshold
        bit_masks = [1 << bit for bit in range(code.length)]
        weights = range(code.radius + threshold + 1)
        errors = np.array(
            [
                sum(flipped_bits)
                for weight in weights
                for flipped_bits in combinations(bit_masks, weight)
            ]
        )
        syndromes = code.syndromes(errors)
        order = np.argsort(syndromes, kind="stable")
        # Error patterns (XOR masks from a word to nearby codewords), sorted by syndrome and then Hamming weight.
        self._errors = errors[order]
        self._excess = np.maximum(
            np.bitwise_count(self._errors).astype(np.int8) - code.radius, 0
        )
        self._first = ragged.sizes_to_bounds(np.bincount(syndromes))
        self._within = np.stack(
            [
                ragged.segment_sums(self._excess <= budget, self._first)
                for budget in range(threshold + 1)
            ]
        )

    @property
    def most_replicas(self) -> int:
        """An upper bound on the number of codewords that ``near`` returns for one fingerprint."""
        return int(self._within.max()) ** self._blocks

    def home(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the nearest codeword for each fingerprint, the only one within the code's radius in every block."""
        return self._near(fingerprints, 0)[1]

    def near(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (fingerprint indices, codewords) for all codewords within radius plus threshold of a fingerprint."""
        return self._near(fingerprints, self._threshold)

    def _near(
        self, fingerprints: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        length = self._code.length * self._blocks
        unsigned = fingerprints.view(np.uint64)
        folded = (
            (unsigned ^ unsigned >> np.uint64(length)) % np.uint64(1 << length)
        ).astype(np.int64)
        fingerprint_indices = np.arange(len(folded))
        codewords = folded
        budget = np.full(len(folded), threshold)
        for shift in range(0, length, self._code.length):
            syndromes = self._code.syndromes(
                folded >> shift & (1 << self._code.length) - 1
            )[fingerprint_indices]
            counts = self._within[budget, syndromes]
            parent_indices = ragged.parent_indices(counts)
            error_indices = ragged.concat_ranges(self._first[syndromes], counts)
            codewords = codewords[parent_indices] ^ self._errors[error_indices] << shift
            fingerprint_indices = fingerprint_indices[parent_indices]
            budget = budget[parent_indices] - self._excess[error_indices]
        return fingerprint_indices, codewords
