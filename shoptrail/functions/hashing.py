"""Deterministic pseudo-random values derived from a row's key rather than its position in the input.

Unlike ``F.rand``, these values do not change when a task is retried on reordered input.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_sort_key(seed: int | str, *keys: Column | str) -> Column:
    """Return a sort key that orders rows pseudo-randomly, with a different order for each seed."""
    return xxhash64(lit(seed), *keys)


def uniform(seed: int | str, *keys: Column | str) -> Column:
    """Return a value uniformly distributed over [0, 1)."""
    return shiftrightunsigned(random_sort_key(seed, *keys), 11) / float(2**53)


def uniform_matrix(seed: int, keys: np.ndarray, num_columns: int) -> np.ndarray:
    """Return a row of independent uniform values in [0, 1) for each 64-bit key. For use inside tasks."""
    row_seeds = _splitmix64(
        keys.astype(np.uint64) ^ _splitmix64(np.array([seed % 2**64], np.uint64))
    )
    return (
        _splitmix64(row_seeds[:, None] + np.arange(num_columns, dtype=np.uint64)) >> 11
    ) / 2.0**53


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket id from 0 to ``num_buckets`` - 1."""
    return pmod(xxhash64(*keys), num_buckets).cast("int")


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64 (Steele, Lea and Flood, 2014)."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
